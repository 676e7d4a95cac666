import pytest

from loadbay.errors import SchemaDriftError, ValidationError
from loadbay.operators.schemas import compare_schema, require_schema, union_evolving
from tests.helpers import assert_rows

SCHEMA = "id int, price decimal(10,2), tags array<float>, point struct<a:int>"


@pytest.mark.parametrize(
    ("name", "expected_type", "verdict"),
    [
        ("id", "int", "ok"),
        ("id", "INTEGER", "ok"),
        ("id", "IntegerType()", "ok"),
        ("price", "DecimalType(10, 2)", "ok"),
        ("tags", "ArrayType(FloatType(), False)", "ok"),
        ("point", "StructType([StructField('a', IntegerType(), True)])", "ok"),
        ("id", "bigint", "mismatch"),
        ("id", "LongType()", "mismatch"),
        ("id", "no such type", "mismatch"),
        ("point", "struct<b:int>", "mismatch"),
        ("ID", "int", "missing"),
    ],
)
def test_compares_types_exactly_in_ddl_or_datatype_notation(
    frame, name, expected_type, verdict
):
    assert (
        compare_schema(frame(SCHEMA).schema, {name: expected_type})[0].verdict
        == verdict
    )


def test_require_schema_raises_on_first_invalid_column(frame):
    with pytest.raises(ValidationError, match=r"price is decimal\(10,2\), not double"):
        require_schema(
            frame(SCHEMA).schema, {"id": "int", "price": "double", "absent": "int"}
        )


def test_union_fills_missing_columns_with_nulls_and_widens_types(frame):
    existing_df = frame("id int, name string, sizes array<bigint>", (1, "a", [1]))
    batch_df = frame("score double, ID bigint, sizes array<int>", (0.5, 2**40, [2]))
    result_df = union_evolving(existing_df, batch_df)
    assert result_df.dtypes == [
        ("id", "bigint"),
        ("name", "string"),
        ("sizes", "array<bigint>"),
        ("score", "double"),
    ]
    assert_rows(result_df, [(1, "a", [1], None), (2**40, None, [2], 0.5)])
    assert union_evolving(None, batch_df) is batch_df


@pytest.mark.parametrize(
    ("stored", "batch"),
    [("int", "string"), ("bigint", "double"), ("decimal(5,2)", "decimal(5,3)")],
)
def test_union_rejects_incompatible_type_changes(frame, stored, batch):
    with pytest.raises(SchemaDriftError, match="column id"):
        union_evolving(frame(f"id {stored}"), frame(f"id {batch}"))
