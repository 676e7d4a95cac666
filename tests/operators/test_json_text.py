import json

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadbay.operators.json_text import (
    json_fields,
    scalar_or_its_text,
    with_json_object,
)
from tests.helpers import assert_rows, get_executed_plan

TYPE_NAMES = {
    str: "string",
    int: "integer",
    float: "number",
    bool: "boolean",
    dict: "object",
    list: "array",
}


def assert_parsed(frame, schema, cases, *reader):
    assert_rows(
        with_json_object(
            frame("text string", *zip(cases)), "parsed", F.col("text"), schema, *reader
        ),
        cases.items(),
    )


def test_parsing_requires_exactly_one_complete_object(frame):
    # Each input is deliberately invalid in a different way.
    invalid_texts = [
        None,
        "",
        "null",
        "7",
        '"text"',
        '[{"a":1}]',
        '{"a":1',
        '{"a":"1',
        '{"a":1}}',
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{"end":"."}]}',
        '{"a":1}]}',
        '{"a":1},0]',
        '{"a":1},"b":2',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        '{"b":[1,,2],"a":1}',
        '{"b":"line\nbreak","a":1}',
    ]
    valid_cases = {' {"a":1}\n': (1,), "{}": (None,)}
    assert_parsed(frame, "a int", valid_cases | dict.fromkeys(invalid_texts))
    assert_rows(
        json_fields(frame("text string", *zip([*valid_cases, *invalid_texts])), "text"),
        [("a", "integer")],
    )


def test_type_mismatch_nulls_only_the_affected_field(frame):
    cases = {
        '{"s":"5","n":5,"x":5,"b":true}': ("5", 5, 5.0, True),
        '{"s":5,"n":"5","x":"5","b":"true"}': (None, None, None, None),
        '{"s":"","n":5.0,"x":1e2,"b":1}': ("", None, 100.0, None),
        '{"S":"x","n":2147483648,"x":[1],"b":null}': (None, None, None, None),
        r'{"s":"=\"é\\","n":1,"n":2}': ('="é\\', 2, None, None),
    }
    assert_parsed(frame, "s string, n int, x double, b boolean", cases)


def test_parses_nested_values(frame):
    items = [(None,), None, None, (4,)]
    cases = {
        '{"o":{"k":1},"l":[{"k":"two"},3,null,{"k":4}],"m":{"a":1,"a":2}}': (
            (1,),
            items,
            {"a": 2},
        ),
        r'{"o":"{\"k\":1}","l":"[]","m":[]}': (None, None, None),
        '{"o":{},"l":[]}': ((None,), [], None),
    }
    schema = "o struct<k:int>, l array<struct<k:int>>, m map<string,int>"
    assert_parsed(frame, schema, cases)


def test_scalars_can_be_coerced_to_string(frame):
    cases = {
        '{"s":10115}': ("10115",),
        '{"s":true}': ("true",),
        '{"s":"x"}': ("x",),
        '{"s":[1]}': (None,),
    }
    assert_parsed(frame, "s string", cases, scalar_or_its_text)


def test_field_filters_do_not_reparse_json(spark):
    json_df = spark.range(3).selectExpr("to_json(struct(id AS a, id AS b)) AS text")
    filtered_df = (
        with_json_object(json_df, "found", F.col("text"), "a int, b int")
        .select("found.*")
        .filter("a > 0 AND b > 0")
    )
    assert get_executed_plan(filtered_df).count("parseJson") == 1


def test_long_json_is_parsed_without_truncation(frame):
    value = 'a"\\' * 200_000
    text = json.dumps({"s": value})
    assert_parsed(frame, "s string", {text: (value,), text[:-5]: None})


json_values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(), children, max_size=3),
    max_leaves=5,
)


@given(
    st.lists(
        st.dictionaries(st.text(), json_values, max_size=4), min_size=20, max_size=30
    )
)
def test_field_names_and_types_match_python_reference(frame, documents):
    json_df = frame("text string", *((json.dumps(document),) for document in documents))
    fields_df = json_fields(json_df, "text")
    expected = [
        (key, TYPE_NAMES.get(type(value), "null"))
        for document in documents
        for key, value in document.items()
    ]
    assert_rows(fields_df, expected)
