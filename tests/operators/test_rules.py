from math import nan

import pytest

from loadbay.errors import ValidationError
from loadbay.operators.rules import (
    mark_rule_violations,
    find_rejected_batches,
    require_rules,
    rule_report,
)
from tests.helpers import assert_rows

SCHEMA = "count int, part string, amount double"
ROWS = [
    (1, "a", 10.0),
    (1, "b", -1.0),
    (2, "a", None),
    (None, "c", nan),
    (None, "c", 7.0),
]
RULES = [
    {"custom": "amount > 0", "unique": ["count"], "non_null": ["count", "amount"]},
    {"unique": ["count", "part"]},
]


def test_report_counts_violating_rows_and_duplicate_keys(frame):
    assert_rows(
        rule_report(frame(SCHEMA, *ROWS), RULES),
        [
            (1, "non_null", "count", 2, 2, 0, False),
            (2, "non_null", "amount", 1, 1, 0, False),
            (3, "unique", "count", 2, 4, 0, False),
            (4, "custom", "amount > 0", 1, 1, 1, False),
            (5, "unique", "count,part", 1, 2, 0, False),
        ],
    )


def test_empty_batch_passes_all_rules(frame):
    assert_rows(
        rule_report(frame(SCHEMA), RULES).select(
            "violations", "rows_involved", "passed"
        ),
        [(0, 0, True)] * 5,
    )
    require_rules(frame(SCHEMA), RULES)


def test_validation_error_reports_first_failing_rule(frame):
    with pytest.raises(
        ValidationError, match=r"rule 2 \(unique: count\) is broken by 2 repeated keys"
    ):
        require_rules(
            frame(SCHEMA, *ROWS),
            [{"non_null": "part"}, {"unique": "count"}, {"custom": "false"}],
        )


def test_batches_are_validated_independently(frame):
    rejected = find_rejected_batches(
        frame(SCHEMA, *ROWS), [{"unique": ["count"]}, {"custom": "amount > 0"}], "part"
    )
    assert {batch: reason[:6] for batch, reason in rejected.items()} == {
        "b": "rule 2",
        "c": "rule 1",
    }


@pytest.mark.parametrize(
    "rule",
    [
        {"custom": "absent > 0"},
        {"custom": "amount >"},
        {"custom": "part"},
        {"custom": "sum(amount) > 0"},
        {"custom": "amount / 0 > 0"},
        {"non_null": ["absent"]},
        {"unique": ["absent"]},
        {"uniqe": ["part"]},
        "non_null",
    ],
)
def test_invalid_rule_raises_validation_error(frame, rule):
    with pytest.raises(ValidationError):
        require_rules(frame(SCHEMA, *ROWS), [rule])


def test_rows_are_marked_with_all_violated_rules(frame):
    rules = [{"non_null": ["count"], "unique": ["count"], "custom": "amount > 0"}]
    marked_df = mark_rule_violations(frame(SCHEMA, *ROWS), rules)
    expected_violations = [
        ["unique"],
        ["unique", "custom"],
        [],
        ["non_null", "unique"],
        ["non_null", "unique"],
    ]
    assert_rows(
        marked_df,
        [(*row, violations) for row, violations in zip(ROWS, expected_violations)],
    )
