import math

import pytest

from loadbay.operators import merge_reports
from loadbay.operators.merge_reports import preview_merges
from tests.helpers import assert_rows

SCHEMA = "k string, status string, amount double"
CONTENTS = [
    ("paid", 1.0),
    ("paid", 2.0),
    ("paid", 3.0),
    ("paid", math.nan),
    (None, None),
    ("", 0.0),
]
LOW, MIDDLE, HIGH, NAN, NULLS, ZERO = CONTENTS
STORED = {
    "once": [LOW],
    "nulls": [NULLS],
    "copies": [NAN] * 3,
    "twice": [NULLS, HIGH],
    "often": [LOW, LOW, MIDDLE, MIDDLE, MIDDLE, HIGH],
    "": [NULLS, NULLS, ZERO, NAN, NAN],
    "absent": [],
    None: [LOW, NULLS, NULLS],
}


@pytest.fixture
def preview(frame):
    target_df = frame(
        SCHEMA,
        *((key, *content) for key, contents in STORED.items() for content in contents),
    )

    def run_preview(*source_rows, compare_cols=("status", "amount")):
        return preview_merges(
            target_df,
            frame(f"batch int, {SCHEMA}", *source_rows),
            ["k"],
            "batch",
            compare_cols,
        )

    return run_preview


@pytest.mark.parametrize("broadcast_threshold", ["10m", "-1"])
def test_target_rows_that_differ_from_source_count_as_changed(
    preview, configure, broadcast_threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold})
    source_rows, expected = [], []
    for batch, (key, content) in enumerate(
        (key, content) for key in STORED for content in CONTENTS
    ):
        matched = [] if key is None else STORED[key]
        source_rows.append((batch, key, *content))
        expected.append(
            (
                batch,
                int(not matched),
                len(matched),
                sum(row is not content for row in matched),
                0,
                False,
            )
        )
    assert_rows(preview(*source_rows), expected)


def test_counts_are_aggregated_per_batch(preview):
    duplicate_rows = [(1, key, *LOW) for key in ("often", "absent", None)] * 2
    null_batch_rows = [
        (None, "often", *MIDDLE),
        (None, "", "", -0.0),
        (None, "once", *LOW),
    ]
    source_rows = [*duplicate_rows, (1, "twice", *HIGH), *null_batch_rows]
    assert_rows(
        preview(*source_rows), [(1, 4, 2, 1, 6, True), (None, 0, 12, 7, 0, False)]
    )
    assert_rows(
        preview(*source_rows, compare_cols=[]),
        [(1, 4, 2, 0, 6, True), (None, 0, 12, 0, 0, False)],
    )
    assert_rows(preview(), [])


def test_content_lookup_runs_only_for_rows_not_resolved_by_key(preview, monkeypatch):
    looked_up_keys = []
    original_lookup = merge_reports.lookup

    def lookup_spy(df, *args, **kwargs):
        if "batch" in df.columns:
            looked_up_keys.extend(df.select("k").collect())
        return original_lookup(df, *args, **kwargs)

    monkeypatch.setattr(merge_reports, "lookup", lookup_spy)
    preview(*((1, key, *LOW) for key in STORED))
    assert_rows(looked_up_keys, [("often",), ("",), (None,)])
