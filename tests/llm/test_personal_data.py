"""All names, addresses and numbers in this module are synthetic test data."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from loadbay.llm import labelers
from loadbay.llm.labelers import STRICT_KINDS
from loadbay.llm.personal_data import (
    find_personal_data,
    mask_personal_data,
    train_span_classifier,
)
from loadbay.llm.weak_supervision import estimate_accuracies, fit_logistic, sigmoid
from tests.helpers import assert_rows
from tests.llm import plain

PII_TEMPLATES = [
    ("phone_like", "Please call <(4##) 5##-####> after six."),
    ("phone_like", "Telefon <030 #######> anrufen."),
    ("email_like", "Write to <jo.### [at] gmail [dot] com> soon."),
    ("national_id", "Her SSN is <1##-1#-1###>."),
    ("iban", "Pay to IBAN <DE89 3704 0044 0532 0130 00> please."),
    ("birth_date", "He was born on <1#.04.19##> in town."),
    ("address", "She lives at <1## Maple Street> now."),
    ("ip_like", "The client <2001:db8::1###> logged in."),
    ("name", "We met <Maria Schmidt> there."),
    ("name", "It was Dr. <Okonkwo> who came."),
]
NON_PII_TEMPLATES = [
    "Your order 4##-5##-#### has shipped.",
    "It was released on 1#.04.20## in town.",
    "The war of 19##-19## is over.",
    "Look at example.com for more.",
    "We met at 1#:3#:2# near Central Park in New York.",
    "Visit the John Miller Museum or read Modern Gardens.",
    "It costs 2## ### ### EUR.",
]


def generate_sentences(seed: int, count: int) -> list[tuple[str, list[tuple]]]:
    rng, sentences = random.Random(seed), []
    for kind, template in rng.choices(
        PII_TEMPLATES + [(None, template) for template in NON_PII_TEMPLATES], k=count
    ):
        annotated = "".join(
            str(rng.randrange(10)) if char == "#" else char for char in template
        )
        expected_spans = (
            [(kind, annotated.index("<"), annotated.index(">") - 1)] if kind else []
        )
        sentences.append((annotated.replace("<", "").replace(">", ""), expected_spans))
    return sentences


@pytest.fixture(scope="module")
def classifier(documents):
    return train_span_classifier(
        documents([text for text, _ in generate_sentences(1, 1500)]),
        examples_per_kind=200,
    )


def test_expectation_maximisation_recovers_labeler_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65])
    labels = rng.choice([-1, 1], (20_000, 1))
    votes = np.where(rng.random((20_000, 4)) < accuracies, labels, -labels) * (
        rng.random((20_000, 4)) < 0.7
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_accuracies(patterns, counts, np.full(4, 0.8)) == pytest.approx(
        accuracies, abs=0.02
    )


def test_classifier_learns_soft_labels():
    features = np.repeat([[0, 1], [0, 2]], 500, axis=0)
    targets = np.repeat([0.9, 0.2], 500)
    weights = fit_logistic(features, targets, np.zeros(4))
    assert sigmoid(weights[[1, 2]] + weights[0]) == pytest.approx([0.9, 0.2], abs=0.02)


def test_precision_and_recall_on_held_out_sentences(documents, classifier):
    texts, ground_truth = zip(*generate_sentences(2, 600), strict=True)
    rows = find_personal_data(documents(texts), classifier).collect()
    actual = {(row.doc_id, *span[:3]) for row in rows for span in row.spans}
    expected = {
        (doc_id, *span) for doc_id, spans in enumerate(ground_truth) for span in spans
    }
    assert len(actual & expected) >= 0.95 * max(len(actual), len(expected)), {
        texts[span[0]][:30] for span in actual ^ expected
    }


def test_strict_patterns_match_python_reference(documents, classifier):
    rng = random.Random(1)
    parts = [
        "a",
        "b.c",
        "@",
        "@x.y",
        ".",
        "-",
        " ",
        "+1",
        "(",
        "255.",
        "256",
        "007.",
        "0",
        "4242 4242",
        "12",
        "é😀",
    ]
    parts.append("\N{ARABIC-INDIC DIGIT THREE}")
    texts = [
        *plain.EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=80)) for _ in range(600)),
    ]
    rows = find_personal_data(documents(texts), classifier).orderBy("doc_id").collect()
    expected = [plain.spans(text, plain.PII_PATTERNS) for text in texts]
    assert [
        [span[:3] for span in row.spans if span.kind in STRICT_KINDS] for row in rows
    ] == expected
    assert {kind for spans in expected for kind, *_ in spans} == set(STRICT_KINDS)


@pytest.mark.parametrize("run", ["a", "1", "1.", "a.", "+1", "a@"])
def test_scans_long_repetitive_text_in_linear_time(classifier, run):
    text = f"{run * 200_000} or jo@mail.example"
    [spans] = classifier.spans_in(pa.array([text]))
    assert spans[-1][:3] == ("email", len(text) - 15, len(text))


def test_masking_handles_duplicates_column_collisions_and_empty_input(frame):
    unchanged = [(None, None, 1), (2, "Nobody here.", None), (2, "Nobody here.", None)]
    df = frame(
        "doc_id long, text string, spans int",
        *unchanged,
        (3, "Mr John Smith, jo@mail.example", 1),
    )
    untrained = train_span_classifier(df.limit(0))
    assert_rows(
        mask_personal_data(df, untrained), [*unchanged, (3, "Mr [NAME], [EMAIL]", 1)]
    )
    assert find_personal_data(df.limit(0), untrained).collect() == []


def test_prefilters_do_not_drop_candidates(monkeypatch):
    # Synthetic email addresses in every format that produces a candidate.
    at_variants = ["@", " @ ", " at ", " AT ", "[at]", " ( At ) "]
    dot_variants = [".", " dot ", " DOT ", "[dot]", " ( Dot ) "]
    hosts = ["gmail", "bücher", "my-host_1", "почта"]
    emails = [
        f"write to jane.doe{at}{host}{dot}com"
        for at, host, dot in product(at_variants, hosts, dot_variants)
    ]
    texts = pa.array(emails + [text for text, _ in generate_sentences(0, 200)])
    prefiltered = labelers.find_candidates(texts)
    monkeypatch.setattr(labelers, "_SCREENS", {"": labelers.KINDS})
    assert prefiltered == labelers.find_candidates(texts)
    assert (
        prefiltered[emails.index("write to jane.doe at gmail.com")][0].value
        == "jane.doe at gmail.com"
    )
