import pytest

from loadbay.operators.history import History, latest_per_key
from tests.helpers import assert_rows

SCHEMA = "key string, load int, line int, value string"
ROWS = [
    ("a", 1, 9, "x"),
    ("a", 2, 1, "skipped"),
    ("a", 2, 2, None),
    ("a", 3, 3, None),
    ("a", 4, 4, "x"),
    ("A", 1, 5, None),
    ("A", 3, 6, "y"),
    ("", 4, 7, None),
    (None, 1, 8, "n"),
    (None, 2, 10, "n"),
]


@pytest.fixture
def history(frame):
    return History(frame(SCHEMA, *ROWS), ["key"], "load", "line")


def test_null_keys_are_not_deduplicated(frame):
    latest_df = latest_per_key(
        frame(SCHEMA, *ROWS), ["key"], ["load", "line"], keep_null_keys=True
    )
    assert_rows(latest_df.select("line"), zip([4, 6, 7, 8, 10]))


def test_as_of_returns_whole_rows_and_ignores_later_loads(history):
    assert_rows(history.as_of(2), [("a", 2, 2, None), ("A", 1, 5, None)])


def test_changes_since_ignores_reverted_values(history):
    assert_rows(
        history.changes_since(1, ["value"]),
        [("A", "changed", None, "y"), ("", "added", None, None)],
    )


def test_periods_are_contiguous_and_reverted_values_start_new_period(history):
    assert_rows(
        history.periods(["value"]),
        [
            ("a", 1, 2, "x"),
            ("a", 2, 4, None),
            ("a", 4, None, "x"),
            ("A", 1, 3, None),
            ("A", 3, None, "y"),
            ("", 4, None, None),
        ],
    )
