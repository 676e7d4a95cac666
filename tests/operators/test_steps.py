import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from loadbay.errors import ValidationError
from loadbay.operators.steps import apply_steps, is_deterministic
from tests.helpers import assert_rows


def test_steps_are_applied_sequentially(frame):
    steps = [
        {"rename": {"A.B": "x", "absent": "y"}},
        {"cast": {"x": "int", "n": "int"}},
        {"expr": {"twice": "x * 2", "x": "twice + 1", "one": 1}},
    ]
    result_df = apply_steps(
        frame("`a.b` string, n double", (" 4", 1.9), ("four", 3e10)), steps
    )
    assert result_df.columns == ["x", "n", "twice", "one"]
    assert_rows(result_df, [(9, 1, 8, 1), (None, None, None, 1)])


@pytest.mark.parametrize(
    "step",
    [
        {"keep": {"a": 1}},
        {"rename": {"a": "c"}, "cast": {"c": "int"}},
        {"rename": {"a": "B"}},
        {"cast": {"absent": "int"}},
        {"cast": {"a": "no such type"}},
        {"cast": {"a": {"type": "int", "stict": True}}},
        {"expr": {"c": "absent + 1"}},
        {"expr": {"c": "a +"}},
        {"expr": "a"},
        "rename",
    ],
)
def test_invalid_step_raises_validation_error(frame, step):
    with pytest.raises(ValidationError) as exc_info:
        apply_steps(frame("a string, b string"), [step])
    assert exc_info.value.stage == "transform"


def test_strict_cast_rejects_malformed_values_but_allows_nulls(frame):
    steps = [{"cast": {"a": {"type": "int", "strict": True}}}]
    assert_rows(apply_steps(frame("a string", ("1",), (None,)), steps), [(1,), (None,)])
    with pytest.raises(SparkRuntimeException, match="a value of a"):
        apply_steps(frame("a string", ("x",)), steps).collect()


def test_expressions_support_windows_generators_subqueries_and_udfs(spark, frame):
    @F.pandas_udf("string")
    def to_upper(text: pd.Series) -> pd.Series:
        return text.str.upper()

    spark.udf.register("shout", to_upper)
    frame("code string, rate int", ("a", 10)).createOrReplaceTempView("rates")
    derived_columns = {
        "item": "explode(items)",
        "place": "row_number() OVER (PARTITION BY id ORDER BY item)",
        "rate": "(SELECT max(rate) FROM rates WHERE code = item)",
        "loud": "shout(item)",
    }
    result_df = apply_steps(
        frame("id int, items array<string>", (1, ["b", "a"])),
        [{"expr": derived_columns}],
    )
    assert_rows(
        result_df.select(*derived_columns), [("a", 1, 10, "A"), ("b", 2, None, "B")]
    )


def test_only_pure_builtin_expressions_are_deterministic(spark):
    spark.udf.register("Dice", lambda: 4)
    assert is_deterministic(spark, ["lower(trim(email))", "ship.city", "amount * 1.5"])
    for sql in (
        "UUID()",
        "current_date",
        "rank() OVER (ORDER BY a)",
        "(SELECT 1 FROM rates)",
        "dice()",
        "ops.dice()",
    ):
        assert not is_deterministic(spark, ["a + 1", sql])
