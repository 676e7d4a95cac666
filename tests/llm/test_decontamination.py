import random

import numpy as np
import pytest

from loadbay.llm import decontamination
from loadbay.llm.decontamination import decontaminate, find_contamination
from tests.helpers import assert_rows, get_executed_plan
from tests.llm import plain

QUESTION = plain.generate_prose(1, 20)
ITEMS = [
    (9, QUESTION),
    (10, f"{QUESTION} {plain.generate_prose(2, 9)}"),
    (10, "Two words"),
    (11, "straße 日本語のテキスト"),
    (11, "straße 日本語のテキスト"),
    (None, "one"),
    (12, None),
    (13, " ... "),
]
RESULT_COLUMNS = ["doc_id", "n_words", "n_hit", "item_ids", "contaminated"]


def expected_rows(texts, items, width=13):
    return [
        (doc_id, *overlap)
        for doc_id, overlap in enumerate(
            plain.compute_contamination(texts, items, width)
        )
    ]


@pytest.fixture
def benchmark(frame):
    return frame("item_id long, text string", *ITEMS)


@pytest.mark.parametrize("bytes_per_pass", [10_000, 150])
def test_contamination_matches_reference_for_any_number_of_passes(
    documents, benchmark, bytes_per_pass
):
    words = QUESTION.split()
    texts = [
        *plain.EDGE_CASE_TEXTS,
        ", ".join(words).upper() + " two-words",
        " ".join(words[:12]),
        " ".join(words[12:]),
        *[f"{plain.generate_prose(3, 247)} {' '.join(words[4:17])}"] * 2,
        f"{plain.generate_prose(3, 248)} {' '.join(words[4:17])}",
        f"{plain.generate_prose(4, 200_000)} {QUESTION}",
    ]
    result = find_contamination(
        documents(texts), benchmark, bytes_per_pass=bytes_per_pass
    )
    assert_rows(result.select(*RESULT_COLUMNS), expected_rows(texts, ITEMS))


def test_matches_are_verified_even_if_all_hashes_collide(documents, frame, monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "WindowHasher",
        lambda _: lambda starts, _: np.zeros(len(starts), np.uint64),
    )
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abc", k=size)) for size in range(30)]
    items = [
        (item_id, " ".join(rng.choices("abc", k=3 + item_id))) for item_id in range(5)
    ]
    result = find_contamination(
        documents(texts), frame("item_id long, text string", *items), width=4
    )
    assert_rows(result.select(*RESULT_COLUMNS), expected_rows(texts, items, 4))


def test_removing_documents_or_spans_preserves_other_data(frame, benchmark):
    schema = "doc_id long, text string, contaminated string, row int"
    clean_rows = [
        (None, None, "mine", 1),
        (2, "Nothing here.", None, 2),
        (2, "Nothing here.", None, 2),
    ]
    df = frame(schema, *clean_rows, (3, f"Über: {QUESTION}! Two Words?", "mine", 3))
    assert_rows(decontaminate(df, benchmark), clean_rows)
    assert_rows(
        decontaminate(df, benchmark, "spans"), [*clean_rows, (3, "Über: ?", "mine", 3)]
    )


def test_empty_tables(documents, benchmark):
    assert find_contamination(documents([]), benchmark).collect() == []
    assert_rows(
        find_contamination(documents(["one"]), benchmark.limit(0)).select(
            *RESULT_COLUMNS
        ),
        [(0, 1, 0, [], False)],
    )


def test_documents_are_scanned_once_and_not_shuffled(documents, benchmark):
    plan = get_executed_plan(decontaminate(documents(["one", "two"]), benchmark))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
