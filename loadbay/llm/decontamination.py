"""Benchmark decontamination: find and remove word n-grams of benchmark items in training texts."""

from __future__ import annotations

import math
from fractions import Fraction
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.folders import materialize
from loadbay.frames import union_all
from loadbay.functions.columns import column
from loadbay.llm import flat
from loadbay.llm.batches import sanitize_text, with_arrow_columns
from loadbay.llm.words import SPLIT_AT_PUNCTUATION, WindowHasher, Words
from loadbay.operators.joins import lookup

# An index is about six times the size of the benchmark text it is built from.
BENCHMARK_BYTES_PER_PASS = 16 * 1024 * 1024

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_CONTAMINATION_SCHEMA = f"n_words long, n_hit long, item_ids array<string>, hit_spans {_SPANS_TYPE}, clean_text string"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    width: int = 13,
    min_hit_ratio: float = 0.05,
    bytes_per_pass: int = BENCHMARK_BYTES_PER_PASS,
) -> DataFrame:
    """Add columns describing each document's n-gram overlap with the items in `benchmark`.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Each item is split into n-grams
    of `width` words; a shorter item forms a single n-gram. A document word is a hit if it falls within a matching
    n-gram. Candidate matches are found by hash and then verified word by word.

    Adds `n_words`, `n_hit`, `item_ids` (distinct, sorted as strings), `hit_spans` (0-based word positions, end
    exclusive), `clean_text` (the text without those spans) and `contaminated` (at least one hit and a hit ratio of at
    least `min_hit_ratio`), replacing existing columns of the same names. A null text has no words and stays null.
    Items without words match nothing, items with a null id match but aren't listed, and duplicate items count once.

    The benchmark is sized and then broadcast to avoid shuffling the documents. If it exceeds `bytes_per_pass`, it is
    split into partitions of about that size, with one pass over the documents for each. The result is the same.
    """
    items = benchmark.select(
        column(item_id).cast("string").alias("id"),
        sanitize_text(item_text).alias("text"),
    ).distinct()
    *prior_partitions, last_partition = _partition_benchmark(items, bytes_per_pass)
    df = documents.select(
        F.struct("*").alias("row"),
        column(text).cast("string").alias("text"),
        F.array().cast(_SPANS_TYPE).alias("earlier_spans"),
        F.array().cast("array<string>").alias("earlier_ids"),
    )
    if prior_partitions:
        df = _with_prior_pass_matches(df, prior_partitions, width)
    threshold = Fraction(str(min_hit_ratio)).limit_denominator(1_000_000)
    n_hit = F.col("n_hit")
    n_words = F.col("n_words")
    added_cols = {
        "n_words": n_words,
        "n_hit": n_hit,
        "item_ids": F.sort_array(F.array_union("item_ids", "earlier_ids")),
        "hit_spans": F.col("hit_spans"),
        "clean_text": F.coalesce("clean_text", "text"),
        "contaminated": (n_hit > 0)
        & (n_hit * threshold.denominator >= n_words * threshold.numerator),
    }
    output_cols = {
        name: F.col("row")[name] for name in documents.drop(*added_cols).columns
    } | added_cols
    return _scan_for_matches(df, last_partition, width).select(
        *(expr.alias(name) for name, expr in output_cols.items())
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    remove: Literal["documents", "spans"] = "documents",
    *,
    text: str = "text",
    **options,
) -> DataFrame:
    """Drop contaminated documents or, with `remove="spans"`, remove every matched span from the text.

    All other values are unchanged. `options` are forwarded to `find_contamination`.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    wrapped_df = documents.select(
        F.struct("*").alias("original"), column(text).alias("text")
    )
    scanned_df = find_contamination(wrapped_df, benchmark, **options)
    if remove == "documents":
        return scanned_df.filter(~F.col("contaminated")).select("original.*")
    output_cols = {name: scanned_df["original"][name] for name in documents.columns} | {
        text: scanned_df["clean_text"]
    }
    return scanned_df.select(*(expr.alias(name) for name, expr in output_cols.items()))


def _partition_benchmark(items: DataFrame, bytes_per_partition: int) -> list[DataFrame]:
    total_bytes = (
        items.select(F.sum(F.octet_length(F.concat_ws(" ", "id", "text")))).first()[0]
        or 1
    )
    n_partitions = math.ceil(total_bytes / bytes_per_partition)
    return [
        items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(n_partitions)) == i)
        for i in range(n_partitions)
    ]


def _with_prior_pass_matches(
    df: DataFrame, partitions: list[DataFrame], width: int
) -> DataFrame:
    """Scan against each benchmark partition, deduplicate the matches and join them back on the text digest."""
    keyed_df = df.withColumn("digest", F.sha2("text", 256))
    match_dfs = (
        _scan_for_matches(keyed_df, partition, width)
        .filter("n_hit > 0")
        .select("digest", "hit_spans", "item_ids")
        for partition in partitions
    )
    aggregated_df = (
        union_all(materialize(match_df.distinct()) for match_df in match_dfs)
        .groupBy("digest")
        .agg(
            F.flatten(F.collect_list("hit_spans")).alias("spans"),
            F.flatten(F.collect_list("item_ids")).alias("ids"),
        )
    )
    prior_match_cols = {
        "earlier_spans": F.coalesce("spans", "earlier_spans"),
        "earlier_ids": F.coalesce("ids", "earlier_ids"),
    }
    return lookup(keyed_df, aggregated_df, ["digest"]).withColumns(prior_match_cols)


def _scan_for_matches(df: DataFrame, items: DataFrame, width: int) -> DataFrame:
    broadcast_index = df.sparkSession.sparkContext.broadcast(
        tuple(_NgramIndex.of(items.toArrow(), width))
    )
    input_cols = [sanitize_text("text"), F.col("earlier_spans")]
    return with_arrow_columns(
        df,
        input_cols,
        _CONTAMINATION_SCHEMA,
        lambda texts, spans: _compute_contamination(
            _NgramIndex(*broadcast_index.value), texts, spans
        ),
    )


class _NgramIndex(NamedTuple):
    """Index of distinct benchmark n-grams, sorted by hash. All fields are plain arrays so they can be broadcast."""

    item_words: tuple
    item_ids: pa.Array
    distinct_widths: np.ndarray
    sieve: np.ndarray
    hashes: np.ndarray
    firsts: np.ndarray
    widths: np.ndarray
    items: np.ndarray
    item_offsets: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, width: int) -> _NgramIndex:
        words = Words.of(items["text"].combine_chunks(), SPLIT_AT_PUNCTUATION)
        starts, widths = words.windows(width)
        hashes = WindowHasher(words)(starts, widths).view(np.int64)
        order = np.argsort(hashes)
        hashes = hashes[order]
        starts = starts[order]
        widths = widths[order]

        hash_ties = np.flatnonzero(
            (hashes[1:] == hashes[:-1]) & (widths[1:] == widths[:-1])
        )
        is_new = np.ones(len(hashes), bool)
        is_new[hash_ties + 1] = ~_ngrams_equal(
            words, starts[hash_ties], words, starts[hash_ties + 1], widths[hash_ties]
        )
        bloom_filter = np.zeros(1 << max(16, (8 * len(hashes)).bit_length()), bool)
        bloom_filter[hashes & (len(bloom_filter) - 1)] = True
        return cls(
            item_words=(
                words.data,
                words.starts.astype(np.int32),
                words.ends.astype(np.int32),
                words.offsets,
            ),
            item_ids=items["id"].combine_chunks(),
            distinct_widths=np.unique(widths),
            sieve=bloom_filter,
            hashes=hashes[is_new],
            firsts=starts[is_new].astype(np.int32),
            widths=widths[is_new].astype(np.int16),
            items=words.text_of(starts).astype(np.int32),
            item_offsets=np.append(np.flatnonzero(is_new), len(is_new)).astype(
                np.int32
            ),
        )

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and n-gram id of every match in `words`."""
        hasher = WindowHasher(words)
        item_words = Words(*self.item_words)
        matches = [np.empty((2, 0), np.int64)]
        for width in self.distinct_widths:
            positions = flat.concat_ranges(
                words.offsets[:-1], np.maximum(words.counts - width + 1, 0)
            )
            hashes = hasher(positions, width).view(np.int64)
            candidates = np.flatnonzero(self.sieve[hashes & (len(self.sieve) - 1)])
            lower_bounds = np.searchsorted(self.hashes, hashes[candidates])
            match_counts = (
                np.searchsorted(self.hashes, hashes[candidates], side="right")
                - lower_bounds
            )
            hash_matches = np.stack(
                [
                    np.repeat(positions[candidates], match_counts),
                    flat.concat_ranges(lower_bounds, match_counts),
                ]
            )
            positions, ngram_ids = hash_matches = hash_matches[
                :, self.widths[hash_matches[1]] == width
            ]
            matches.append(
                hash_matches[
                    :,
                    _ngrams_equal(
                        words,
                        positions,
                        item_words,
                        self.firsts[ngram_ids],
                        self.widths[ngram_ids],
                    ),
                ]
            )
        positions, ngram_ids = np.concatenate(matches, axis=1)
        return positions, ngram_ids

    def ids_per_text(
        self, texts: np.ndarray, ngram_ids: np.ndarray, text_count: int
    ) -> pa.Array:
        """Return, for each text, the ids of the benchmark items that share an n-gram with it."""
        texts, ngram_ids = _distinct_pairs(texts, ngram_ids)
        item_counts = self.item_offsets[ngram_ids + 1] - self.item_offsets[ngram_ids]
        items = self.items[
            flat.concat_ranges(self.item_offsets[ngram_ids], item_counts)
        ]
        texts, items = _distinct_pairs(np.repeat(texts, item_counts), items)
        ids = self.item_ids.take(items)
        texts_with_ids = texts[ids.is_valid().to_numpy(zero_copy_only=False)]
        return flat.to_lists(
            ids.drop_null(), np.searchsorted(texts_with_ids, np.arange(text_count + 1))
        )


def _distinct_pairs(
    firsts: np.ndarray, seconds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed = np.unique((firsts << 32) | seconds)
    return packed >> 32, packed & 0xFFFFFFFF


def _ngrams_equal(
    words: Words,
    firsts: np.ndarray,
    other_words: Words,
    other_firsts: np.ndarray,
    widths: np.ndarray,
):
    """Return a mask of the n-gram pairs that match word for word."""
    is_equal = np.ones(len(firsts), bool)
    for offset in range(widths.max(initial=0)):
        in_range = np.flatnonzero(widths > offset)
        words_equal = pc.equal(
            words.spelled(firsts[in_range] + offset),
            other_words.spelled(other_firsts[in_range] + offset),
        )
        is_equal[in_range] &= words_equal.to_numpy(zero_copy_only=False)
    return is_equal


def _compute_contamination(
    index: _NgramIndex, texts: pa.Array, earlier_spans: pa.Array
) -> tuple:
    words = Words.of(texts, SPLIT_AT_PUNCTUATION)
    positions, ngram_ids = index.occurrences(words)
    is_hit = np.zeros(len(words.starts), bool)
    is_hit[flat.concat_ranges(positions, index.widths[ngram_ids])] = True
    starts, ends = (field.to_numpy() for field in earlier_spans.flatten().flatten())
    is_hit[
        flat.concat_ranges(
            words.offsets[earlier_spans.value_parent_indices().to_numpy()] + starts,
            ends - starts,
        )
    ] = True

    hit_positions = np.flatnonzero(is_hit)
    run_offsets = flat.run_offsets(
        hit_positions - np.arange(len(hit_positions)), words.text_of(hit_positions)
    )
    first_words = hit_positions[run_offsets[:-1]]
    last_words = hit_positions[run_offsets[1:] - 1]
    span_offsets = np.searchsorted(first_words, words.offsets)
    text_starts = words.offsets[words.text_of(first_words)]
    spans = pa.StructArray.from_arrays(
        [first_words - text_starts, last_words + 1 - text_starts], ["start", "end"]
    )
    return (
        words.counts,
        flat.segment_sums(is_hit, words.offsets),
        index.ids_per_text(words.text_of(positions), ngram_ids, len(texts)),
        flat.to_lists(spans, span_offsets),
        _remove_spans(
            texts, words.starts[first_words], words.ends[last_words], span_offsets
        ),
    )


def _remove_spans(
    texts: pa.Array, starts: np.ndarray, ends: np.ndarray, span_offsets: np.ndarray
) -> list[str | None]:
    """Remove the byte spans from each text. Texts without spans return None to avoid sending them back to the JVM."""
    data, offsets = flat.from_texts(texts)
    clean_texts: list[str | None] = [None] * len(texts)
    for row in np.flatnonzero(np.diff(span_offsets)):
        row_spans = slice(span_offsets[row], span_offsets[row + 1])
        clean_ranges = zip(
            [offsets[row], *ends[row_spans]],
            [*starts[row_spans], offsets[row + 1]],
            strict=True,
        )
        clean_texts[row] = b"".join(
            data[start:end].tobytes() for start, end in clean_ranges
        ).decode()
    return clean_texts
