import math
import random

from loadbay.operators.json_text import json_fields
from loadbay.operators.profiles import (
    profile_cast_failures,
    infer_text_types,
    profile_columns,
)
from loadbay.operators.quantiles import exact_percentiles
from tests.helpers import assert_rows


def test_percentiles_are_exact_when_group_spans_range_partitions(frame, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(3)
    groups = {
        "large": [rng.uniform(-1e6, 1e6) for _ in range(5000)],
        "ties": [float(rng.randint(0, 3)) for _ in range(701)],
        "hundred": [float(value) for value in range(100)],
        None: [2.5],
    }
    df = frame(
        "name string, value double",
        ("ties", None),
        *((n, value) for n in groups for value in groups[n])
    )
    percentiles = {"low": 1, "middle": 50, "high": 99, "top": 100}
    expected = [
        (
            name,
            *(
                sorted(values)[math.ceil(len(values) * percentile / 100) - 1]
                for percentile in percentiles.values()
            ),
        )
        for name, values in groups.items()
    ]
    assert_rows(exact_percentiles(df, "name", "value", percentiles), expected)


def test_empty_string_is_not_null_and_distinct_count_spans_batches(frame):
    df = frame(
        "day int, a string, b string",
        (1, "", None),
        (1, "x", None),
        (2, "x", None),
        (2, "X", None),
    )
    assert_rows(
        profile_columns(df, ["a", "b"], "day"),
        [("a", 1, 2, 0, 2), ("a", 2, 2, 0, 2), ("a", None, 4, 0, 3)]
        + [("b", 1, 2, 2, 0), ("b", 2, 2, 2, 0), ("b", None, 4, 4, 0)],
    )


def test_most_frequent_cast_failure_breaks_ties_by_smallest_value(frame):
    df = frame(
        "day int, n string",
        (1, "b"),
        (1, "b"),
        (1, "a"),
        (1, "a"),
        (1, ""),
        (1, "7"),
        (2, None),
    )
    assert_rows(
        profile_cast_failures(df, {"n": "int"}, ["day"]),
        [(1, "n", 0, 1, 5, "a"), (2, "n", 1, 0, 0, None)],
    )


def test_infers_first_type_compatible_with_all_values(frame):
    cases = [
        ("bigint", ["007", " -1 ", None]),
        ("double", ["1", "9223372036854775808"]),
        ("double", ["1.", "2"]),
        ("double", ["1.0"]),
        ("string", ["2024", "2024-02-29"]),
        ("date", ["2024-02-29"]),
        ("timestamp", ["2024-02-29", "2024-02-29T10:00:00"]),
        ("string", ["2023-02-29"]),
        ("string", ["1", "NaN"]),
        ("string", ["1", " "]),
        ("string", [None]),
    ]
    df = frame(
        "id int, value string",
        *((i, value) for i, (_, values) in enumerate(cases) for value in values)
    )
    expected = [
        (i, len(values) - values.count(None), type_name)
        for i, (type_name, values) in enumerate(cases)
    ]
    assert_rows(infer_text_types(df, "value", ["id"]), expected)


def test_duplicate_json_key_uses_last_value(frame):
    text = '{"a":1,"b":1.0,"c":{"a":1,"a":2},"a":"1","d":' + "9" * 50 + "}"
    expected = [("a", "string"), ("b", "number"), ("c", "object"), ("d", "integer")]
    assert_rows(json_fields(frame("text string", (text,), ("[]",)), "text"), expected)
