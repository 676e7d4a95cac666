"""PII detection with weak supervision: estimate labeler accuracies from their votes, then train a span classifier."""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.folders import staged
from loadbay.llm import flat
from loadbay.llm.batches import sanitize_text, with_arrow_columns
from loadbay.llm.labelers import (
    KINDS,
    LABELERS,
    STRICT_KINDS,
    Candidate,
    find_candidates,
    extract_features,
    apply_labelers,
)
from loadbay.llm.spans import Span, with_masked_text, with_spans
from loadbay.llm.weak_supervision import (
    estimate_accuracies,
    fit_logistic,
    logit,
    sigmoid,
)

# Baseline log odds for a candidate with no positive votes.
UNSUPPORTED_LOG_ODDS = -2.0

_FEATURE_BUCKETS = 1 << 18
_VOTE_WEIGHTS_SHAPE = (len(KINDS), len(LABELERS) + 1, 3)


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression over a candidate's votes and hashed features, with estimated `accuracies[kind, labeler]`."""

    accuracies: np.ndarray
    weights: np.ndarray
    accept_from: float = 0.55

    def reliabilities(self) -> dict[str, dict[str, float]]:
        names = [labeler.__name__ for labeler in LABELERS]
        by_kind = zip(KINDS, self.accuracies.tolist(), strict=True)
        return {
            kind: dict(zip(names, accuracies, strict=True))
            for kind, accuracies in by_kind
        }

    def spans_in(self, texts: pa.Array) -> list[list[Span]]:
        return [
            self._accepted(candidates) if candidates else []
            for candidates in find_candidates(texts)
        ]

    def _accepted(self, candidates: list[Candidate]) -> list[Span]:
        """Return all strict matches, plus other candidates that meet the threshold, resolving overlaps by confidence."""
        features = _feature_indices(
            *map(np.array, zip(*map(_described, candidates), strict=True))
        )
        scored = zip(
            sigmoid(self.weights[features].sum(axis=1)).tolist(),
            candidates,
            strict=True,
        )
        covered_mask = bytearray(max(candidate.end for candidate in candidates))
        accepted = []
        for confidence, candidate in sorted(
            scored, key=lambda pair: (-pair[0], pair[1])
        ):
            if (
                candidate.is_strict
                or confidence >= self.accept_from
                and not any(covered_mask[candidate.start : candidate.end])
            ):
                covered_mask[candidate.start : candidate.end] = b"\1" * len(
                    candidate.value
                )
                accepted.append(
                    (
                        candidate.start,
                        KINDS.index(candidate.kind),
                        candidate,
                        confidence,
                    )
                )
        return [
            Span(_span_kind(candidate), start, candidate.end, start, score)
            for start, _, candidate, score in sorted(accepted)
        ]


def train_span_classifier(
    documents: DataFrame, *, text: str = "text", examples_per_kind: int = 20_000
) -> SpanClassifier:
    """Train a PII span classifier on unlabelled text.

    Spark counts vote patterns across all documents; each kind has at most `3 ** len(LABELERS)` patterns.
    Expectation-maximisation estimates each labeler's accuracy from these counts, which gives every candidate a soft
    label. The classifier is fitted on the distinct candidates, downsampled by hash to about `examples_per_kind` per
    kind if there are more. If there are no candidates, all labelers are weighted equally.
    """
    candidates_df = with_arrow_columns(
        documents.select(sanitize_text(text).alias("text")),
        [F.col("text")],
        "found array<struct<kind: int, votes: array<int>, traits: array<int>>>",
        lambda texts: [
            [list(map(_described, candidates)) for candidates in find_candidates(texts)]
        ],
    )
    with staged(
        candidates_df.select(F.inline("found"))
        .groupBy("kind", "votes", "traits")
        .count()
    ) as examples_df:
        patterns = examples_df.groupBy("kind", "votes").agg(
            F.sum("count").alias("all"), F.count("*").alias("distinct")
        )
        patterns = patterns.toArrow()
        distinct_counts = np.bincount(
            patterns["kind"].to_numpy(), patterns["distinct"].to_numpy(), len(KINDS)
        )
        sample_bucket = F.pmod(
            F.xxhash64("votes", "traits"),
            F.lit([max(int(count), 1) for count in distinct_counts])[F.col("kind")],
        )
        sample = examples_df.filter(sample_bucket < examples_per_kind).toArrow()

    kinds, votes, counts = (
        patterns["kind"].to_numpy(),
        _to_matrix(patterns["votes"]),
        patterns["all"].to_numpy(),
    )
    votes, priors = votes.reshape(-1, len(LABELERS)), np.array(list(LABELERS.values()))
    kind_masks = (kinds == kind for kind in range(len(KINDS)))
    accuracies = np.array(
        [estimate_accuracies(votes[mask], counts[mask], priors) for mask in kind_masks]
    )
    label_model = _label_model_weights(accuracies)
    if not len(sample):
        return SpanClassifier(accuracies, label_model)
    features = _feature_indices(
        sample["kind"].to_numpy(),
        _to_matrix(sample["votes"]),
        _to_matrix(sample["traits"]),
    )
    soft_labels = sigmoid(label_model[features].sum(axis=1))
    # Initialise at half the vote weights so the hashed features also pick up signal, which lets the model generalise.
    return SpanClassifier(
        accuracies, fit_logistic(features, soft_labels, label_model / 2)
    )


def find_personal_data(
    documents: DataFrame, classifier: SpanClassifier, *, text: str = "text"
) -> DataFrame:
    """Add or replace a `spans` column listing the PII in each text, sorted by start offset and kind.

    The kinds `email`, `ip`, `card` and `phone` are strict matches, which are always reported and may overlap. Other
    kinds are reported only if the classifier accepts them: `email_like`, `ip_like`, `card_like` and `phone_like` for
    non-standard formats, plus `national_id`, `iban`, `birth_date`, `address` and `name`. Each span's `confidence` is
    the classifier score. Null or empty text has no spans. Rows are scanned independently, in linear time.
    """
    return with_spans(documents, text, classifier.spans_in)


def mask_personal_data(
    documents: DataFrame,
    classifier: SpanClassifier,
    *,
    text: str = "text",
    mask: str = "[{kind}]",
    length: str | None = None,
) -> DataFrame:
    """Replace each span detected by `find_personal_data` with `mask`, e.g. `[EMAIL]`.

    No rows are dropped, and null text stays null. The `length` column (in code points) is updated for modified rows.
    """
    return with_masked_text(documents, text, classifier.spans_in, mask, length)


def _span_kind(found: Candidate) -> str:
    return (
        f"{found.kind}_like"
        if found.kind in STRICT_KINDS and not found.is_strict
        else found.kind
    )


def _described(found: Candidate) -> tuple[int, list[int], list[int]]:
    """Return the kind index, votes and hashed features. Hashing keeps PII out of the shared folder and the model."""
    hashed_features = [
        zlib.crc32(feature.encode()) % _FEATURE_BUCKETS
        for feature in extract_features(found)
    ]
    return KINDS.index(found.kind), apply_labelers(found), hashed_features


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    values, offsets = flat.from_lists(lists)
    return values.reshape(len(lists), offsets[min(1, len(lists))])


def _feature_indices(
    kinds: np.ndarray, votes: np.ndarray, hashed_features: np.ndarray
) -> np.ndarray:
    """Return each candidate's weight indices for its hashed features, its votes and an any-positive-vote indicator."""
    votes_with_support = np.column_stack([votes, (votes > 0).any(axis=1)])
    vote_indices = np.ravel_multi_index(
        (kinds[:, None], np.arange(len(LABELERS) + 1), votes_with_support + 1),
        _VOTE_WEIGHTS_SHAPE,
    )
    return np.column_stack([hashed_features, _FEATURE_BUCKETS + vote_indices])


def _label_model_weights(accuracies: np.ndarray) -> np.ndarray:
    """Return weights that compute a candidate's log odds from its votes alone."""
    weights = np.zeros(_VOTE_WEIGHTS_SHAPE)
    weights[:, :-1] = logit(accuracies)[..., None] * [-1, 0, 1]
    weights[:, -1, 1] = UNSUPPORTED_LOG_ODDS
    return np.concatenate([np.zeros(_FEATURE_BUCKETS), weights.ravel()])
