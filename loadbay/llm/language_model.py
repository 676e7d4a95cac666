"""Naive Bayes language identification model over hashed byte n-grams, trained with Spark."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.functions.columns import column
from loadbay.llm import flat
from loadbay.llm.batches import iter_slices, sanitize_text

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_GRAM_BYTES, _BUCKET_BITS = 4, 17
_SPACE = ord(" ")
_LETTERS = bytes(
    code if code > 127 or bytes([code]).isalpha() else _SPACE for code in range(256)
).lower()

# Probability mass spread uniformly over all n-grams, so that a single unseen n-gram can't rule out a language.
_SMOOTHING = 0.2


@dataclass(frozen=True)
class LanguageModel:
    """An n-gram model where `weights[language, bucket]` is the log-likelihood ratio against a uniform distribution."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return scores with a row per text, a column per language, and a final all-zero column for unknown languages.

        N-grams overlap, so the sums are divided by the n-gram length to count each byte once.
        """
        buckets, offsets = _hash_ngrams(texts)
        scores = np.zeros((len(texts), len(self.languages) + 1))
        nonempty = np.flatnonzero(np.diff(offsets))
        for language_id, weights in enumerate(self.weights):
            scores[nonempty, language_id] = (
                np.add.reduceat(weights[buckets], offsets[nonempty]) / _GRAM_BYTES
            )
        return scores


def train_language_model(
    training_df: DataFrame,
    *,
    text: str = "text",
    language: str = "lang",
    texts_per_language: int = 20_000,
) -> LanguageModel:
    """Train on the n-gram counts of whole labelled texts, downsampling larger languages to about `texts_per_language`.

    Unlabelled rows are ignored. If no rows are labelled, the model has no languages.
    """
    df = training_df.select(
        column(language).cast("string").alias("language"),
        sanitize_text(text).alias("text"),
    )
    df = df.filter(~F.col("language").isin("", UNDETERMINED))
    text_counts = dict(
        df.groupBy("language").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"the column {language} has more than {MAX_LANGUAGES} different labels"
        )
    languages = tuple(sorted(text_counts))
    sample = df.sampleBy(
        "language",
        {
            name: min(1.0, texts_per_language / count)
            for name, count in text_counts.items()
        },
        0,
    )
    partial_counts = sample.mapInArrow(
        lambda batches: _count_ngrams(batches, languages), "cell long, count long"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()

    counts = np.zeros((len(languages), 1 << _BUCKET_BITS), np.float32)
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    likelihood_ratios = counts / np.maximum(counts.mean(axis=1, keepdims=True), 1e-12)
    return LanguageModel(
        languages, np.log((1 - _SMOOTHING) * likelihood_ratios + _SMOOTHING)
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], languages: tuple[str, ...]
) -> Iterator[pa.RecordBatch]:
    language_to_id = {name: index for index, name in enumerate(languages)}
    counts = np.zeros(len(languages) << _BUCKET_BITS, np.int64)
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            buckets, offsets = _hash_ngrams(batch["text"][row_slice])
            language_ids = np.array(
                [
                    language_to_id[name]
                    for name in batch["language"][row_slice].to_pylist()
                ]
            )
            np.add.at(
                counts,
                np.repeat(language_ids << _BUCKET_BITS, np.diff(offsets)) + buckets,
                1,
            )
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "count": counts[cells]})


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-grams ending at each letter or just after a word. Return their buckets and the per-text offsets."""
    raw, offsets = flat.from_texts(texts)
    # Pad between texts with spaces so that no n-gram spans two texts.
    letters = np.frombuffer(raw.tobytes().translate(_LETTERS), np.uint8)
    padded = np.insert(letters, np.repeat(offsets, _GRAM_BYTES), _SPACE)
    ngrams = np.ndarray(len(padded) - _GRAM_BYTES + 1, "<u4", padded, strides=(1,))
    is_letter = padded != _SPACE
    starts = np.flatnonzero(
        is_letter[_GRAM_BYTES - 1 :] | is_letter[_GRAM_BYTES - 2 : -1]
    )
    buckets = (ngrams[starts] * np.uint32(0x9E3779B1)) >> np.uint32(32 - _BUCKET_BITS)
    return buckets.astype(np.intp), np.searchsorted(
        starts, offsets + _GRAM_BYTES * np.arange(len(offsets))
    )
