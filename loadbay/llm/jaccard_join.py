"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical shingle sets, using the document with the smallest id as the representative.
2. Order shingles by corpus-wide frequency (`shingle_order`).
3. Build signatures from each set's prefix: single rare tokens and combinations of frequent ones (`prefix_signatures`).
4. Verify the exact similarity of sets that share a signature (`tiles`).

Shingles are compared as 64-bit hashes. Candidates are never dropped, sampled or capped.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.folders import Materializer, materialize
from loadbay.functions.columns import column
from loadbay.llm import flat
from loadbay.llm.batches import sanitize_text, with_streamed_arrow_columns
from loadbay.llm.components import connected_components
from loadbay.llm.prefix_signatures import prefix_signatures
from loadbay.llm.scratch import broadcast_if_small, scratch
from loadbay.llm.shingle_order import (
    ShingleFrequencies,
    frequency_level,
    token_level,
    assign_partitions,
)
from loadbay.llm.tiles import count_similar_pairs, verified_links
from loadbay.llm.words import shingle_sets
from loadbay.operators.joins import lookup


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose `width`-word shingle sets have a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than `width` words forms a single shingle.
    Null texts and texts without words never match.

    The other fields tune performance and never affect the result. Each document frequency threshold in `combine_from`
    adds one shingle to a signature. Shingles in at least `hot_from` documents are salted to avoid skew when counting.
    """

    width: int = 5
    threshold: float = 0.8
    combine_from: tuple[int, ...] = (32, 1024)
    hot_from: int = 1000
    shingles_per_task: int = 1_500_000

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )

    @property
    def fraction(self) -> Fraction:
        return Fraction(str(self.threshold)).limit_denominator(1_000_000)


NEAR_DUPLICATE_SIMILARITY = SimilarityConfig()


def find_similar_groups(
    documents: DataFrame,
    config: SimilarityConfig = NEAR_DUPLICATE_SIMILARITY,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's integer `key`, `n_shingles` and `component_id`, the smallest key in its connected component.

    Each row is treated as a separate document, even if its key is duplicated or null. A component with only null keys
    has a null `component_id`. Other columns are ignored, and empty input returns no rows.

    Each set is first compared with its pivot, the most typical set it shares a signature with. This connects large
    near-duplicate groups in linear time, so only pairs still in different components are compared afterwards.
    """
    corpus = _Corpus(documents.select(column(key), column(text)), key, text)
    groups = corpus.with_keys(_compute_groups(corpus.texts, config), "id", "component")
    return groups.toDF(key, "n_shingles", "component_id")


def find_similar_groups_with_degree(
    documents: DataFrame,
    config: SimilarityConfig = NEAR_DUPLICATE_SIMILARITY,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Like `find_similar_groups`, but add `n_links`: how many other rows each row matches, including exact duplicates.

    Counting compares every pair in a near-duplicate group, so runtime is quadratic in the group's distinct sets.
    Pairs are distributed across tiles and aggregated there, without materializing a row per pair.
    """
    corpus = _Corpus(documents.select(column(key), column(text)), key, text)
    groups = corpus.with_keys(
        _compute_groups_with_degree(corpus.texts, config), "id", "component"
    )
    return groups.toDF(key, "n_shingles", "component_id", "n_links")


def find_similar_pairs(
    documents: DataFrame,
    config: SimilarityConfig = NEAR_DUPLICATE_SIMILARITY,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs `(a, b, similarity)` of distinct sets, and a mapping from `key` to `representative`.

    Pairs hold representatives (the smallest key per shingle set), smaller key first. Keys are handled as in
    `find_similar_groups`; use that function instead when near-duplicate groups are too large to enumerate their pairs.
    """
    corpus = _Corpus(documents.select(column(key), column(text)), key, text)
    with scratch() as keep:
        join = _SimilarityJoin(corpus.texts, config, keep)
        members = corpus.with_keys(
            join.members.drop("size"), "id", "representative"
        ).toDF(key, "representative")
        return materialize(corpus.with_keys(join.all_links(), "a", "b")), materialize(
            members
        )


def drop_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = NEAR_DUPLICATE_SIMILARITY,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the row with the smallest key in each group from `find_similar_groups`, unchanged.

    Deduplication is based on text only, so rows that merely share a key are all kept. Null keys sort last, and ties
    between equal keys are broken deterministically by a hash of the whole row.
    """
    corpus = _Corpus(documents, key, text)
    duplicates = (
        _compute_groups(corpus.texts, config).where("id != component").select("id")
    )
    return corpus.rows.join(broadcast_if_small(duplicates), "id", "left_anti").select(
        "row.*"
    )


class _Corpus:
    """Documents with a unique `id` in key order: the key itself, or a surrogate if any key is duplicated or null."""

    def __init__(self, documents: DataFrame, key: str, text: str):
        keyed_rows = documents.select(
            column(key).cast("long").alias("key"), F.struct("*").alias("row")
        )
        self._is_numbered = (
            keyed_rows.groupBy("key").count().where("count > 1 OR key IS NULL").count()
            > 0
        )
        self.rows = (
            _assign_row_ids(keyed_rows)
            if self._is_numbered
            else keyed_rows.withColumn("id", F.col("key"))
        )
        self.texts = self.rows.select(
            "id", F.col("row")[text].alias("text")
        ).withColumn("text", sanitize_text("text"))

    def with_keys(self, df: DataFrame, *id_cols: str) -> DataFrame:
        """Replace the ids in `id_cols` with the original document keys."""
        for id_col in id_cols if self._is_numbered else ():
            keys = self.rows.select(F.col("id").alias(id_col), "key")
            df = lookup(df, keys, [id_col]).withColumn(id_col, F.col("key")).drop("key")
        return df


def _assign_row_ids(df: DataFrame) -> DataFrame:
    """Assign ids, materialized to be stable across task retries. Sorting by `split` spreads out even identical rows."""
    hashed_rows = df.withColumns(
        {
            "digest": F.xxhash64(F.col("row").cast("string")),
            "split": F.spark_partition_id(),
        }
    )
    sorted_rows = hashed_rows.orderBy(F.asc_nulls_last("key"), "digest", "split")
    return materialize(
        sorted_rows.select("key", "row", F.monotonically_increasing_id().alias("id"))
    )


def _compute_groups(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    with scratch() as keep:
        join = _SimilarityJoin(texts, config, keep)
        labelled = lookup(
            join.members,
            join.components().toDF("representative", "component"),
            ["representative"],
        )
        return materialize(
            labelled.select(
                "id",
                "size",
                F.coalesce("component", "representative").alias("component"),
            )
        )


def _compute_groups_with_degree(
    texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    with scratch() as keep:
        join = _SimilarityJoin(texts, config, keep)
        copy_counts = keep(
            join.members.groupBy(F.col("representative").alias("id")).agg(
                F.count("*").alias("copies")
            )
        )
        link_counts = keep(join.link_counts(copy_counts))
        components = connected_components(
            link_counts.select("id", "leader").toDF("a", "b"), keep
        )
        degrees = link_counts.groupBy("id").agg(F.sum("partners").alias("partners"))
        set_stats = (
            copy_counts.join(degrees, "id", "left")
            .join(components, "id", "left")
            .select(
                F.col("id").alias("representative"),
                F.coalesce("component", "id").alias("component"),
                (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias(
                    "n_links"
                ),
            )
        )
        labelled = lookup(
            join.members, set_stats.where("n_links > 0"), ["representative"]
        ).fillna(0, ["n_links"])
        return materialize(
            labelled.select(
                "id",
                "size",
                F.coalesce("component", "id").alias("component"),
                "n_links",
            )
        )


class _SimilarityJoin:
    """Holds the exact duplicates, shared signatures and candidate sets of `texts(id, text)`. Ids must be unique."""

    def __init__(self, texts: DataFrame, config: SimilarityConfig, keep: Materializer):
        self._similarity, self._keep = config, keep
        frequencies = ShingleFrequencies(
            texts, config.width, config.shingles_per_task, config.hot_from, keep
        )
        self.members = keep(_assign_representatives(frequencies.sets()))
        self._postings = keep(
            _find_shared_signatures(
                keep(_build_signatures(frequencies, self.members, config))
            )
        )
        pivots = keep(
            self._postings.groupBy("id").agg(
                F.max_by("pivot", "sharers").alias("pivot")
            )
        )
        self._sets = keep(
            _with_shingles(texts.join(broadcast_if_small(pivots), "id"), config.width)
        )

    def all_links(self) -> DataFrame:
        return self._verify(self._unconnected_postings(), spanning=False)

    def link_counts(self, copy_counts: DataFrame) -> DataFrame:
        threshold = self._similarity.fraction
        shingles_per_task = self._similarity.shingles_per_task
        sets = self._sets.join(copy_counts.where("copies > 1"), "id", "left").fillna(
            1, ["copies"]
        )
        return count_similar_pairs(
            self._unconnected_postings(), sets, threshold, shingles_per_task, self._keep
        )

    def _unconnected_postings(self) -> DataFrame:
        tile_groups = self._sets.select(
            "id", F.col("id").alias("component"), F.col("pivot").alias("team")
        )
        return self._postings.join(tile_groups, "id")

    def components(self) -> DataFrame:
        initial_components = connected_components(self._links_to_pivots(), self._keep)
        labelled = self._sets.select("id", "pivot").join(
            initial_components, "id", "left"
        )
        component = F.coalesce("component", "id")
        pivot_component = F.coalesce("anchor", "pivot")
        # Sets left outside their pivot's component get a separate, common `team` key so that they share tiles.
        tile_groups = lookup(
            labelled, initial_components.toDF("pivot", "anchor"), ["pivot"]
        ).select(
            "id",
            component.alias("component"),
            F.xxhash64(pivot_component, component == pivot_component).alias("team"),
        )
        remaining_links = self._verify(
            self._postings.join(tile_groups, "id"), spanning=True
        )
        return connected_components(
            remaining_links.select("a", "b").union(initial_components), self._keep
        )

    def _links_to_pivots(self) -> DataFrame:
        threshold = self._similarity.fraction
        pivots = self._sets.select(
            F.col("id").alias("pivot"), F.col("shingles").alias("theirs")
        )
        pairs = lookup(self._sets.where("id != pivot"), pivots, ["pivot"], "inner")
        overlap = F.size(F.array_intersect("shingles", "theirs")).cast("long")
        total_size = F.size("shingles").cast("long") + F.size("theirs")
        is_similar = (
            overlap * (threshold.denominator + threshold.numerator)
            >= total_size * threshold.numerator
        )
        return pairs.where(is_similar).select("id", "pivot").toDF("a", "b")

    def _verify(self, postings: DataFrame, *, spanning: bool) -> DataFrame:
        threshold = self._similarity.fraction
        shingles_per_task = self._similarity.shingles_per_task
        return verified_links(
            postings,
            self._sets,
            threshold,
            shingles_per_task,
            self._keep,
            spanning=spanning,
        )


def _assign_representatives(sets: DataFrame) -> DataFrame:
    """Return `(id, size, representative)` for each set. Empty sets are not treated as duplicates of each other."""
    dedup_keys = ["size", "digest", "check"]
    groups = (
        sets.where("size > 0")
        .groupBy(*dedup_keys)
        .agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    )
    members = lookup(sets, groups.where("copies > 1"), dedup_keys)
    return members.select(
        "id", "size", F.coalesce("first", "id").alias("representative")
    )


def _build_signatures(
    frequencies: ShingleFrequencies, members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the `(signature, id, size, reach)` rows for each representative."""
    num_partitions = frequencies.parts

    @F.arrow_udf("int")
    def get_partition_id(ids: pa.Array) -> pa.Array:
        return pa.array(assign_partitions(ids.to_numpy(), num_partitions), pa.int32())

    representatives = members.where("id = representative").select(
        get_partition_id("id").alias("part"), "id", "size"
    )
    cogrouped = representatives.groupBy("part").cogroup(
        frequencies.shared_tokens().groupBy("part")
    )
    return cogrouped.applyInArrow(
        lambda sets, tokens: _compute_signature_batch(sets, tokens, config),
        "signature long, id long, size long, reach long",
    )


def _compute_signature_batch(
    sets: pa.Table, shared_tokens: pa.Table, config: SimilarityConfig
) -> pa.Table:
    ids = sets["id"].to_numpy()
    sizes = sets["size"].to_numpy()
    set_indices = pd.Index(ids).get_indexer(flat.from_lists(shared_tokens["ids"])[0])
    tokens = flat.from_lists(shared_tokens["tokens"])[0]
    # Most sets have too many unique shingles to reach the threshold, so prune them before sorting.
    shared_counts = np.bincount(set_indices + 1, minlength=len(ids) + 1)[1:]
    is_candidate = (
        shared_counts * config.fraction.denominator >= sizes * config.fraction.numerator
    )
    token_mask = np.append(is_candidate, False)[set_indices]
    tokens = tokens[token_mask][
        np.lexsort((tokens[token_mask], set_indices[token_mask]))
    ]
    arity_thresholds = frequency_level(np.sort(config.combine_from))
    arities = 1 + np.searchsorted(arity_thresholds, token_level(tokens), side="right")
    signatures = prefix_signatures(
        sizes,
        flat.lengths_to_offsets(shared_counts * is_candidate),
        tokens,
        arities,
        config.fraction,
    )
    return pa.table(
        {
            "signature": signatures.value,
            "id": ids[signatures.owner],
            "size": sizes[signatures.owner],
            "reach": signatures.reach,
        }
    )


def _find_shared_signatures(signatures: DataFrame) -> DataFrame:
    """Return signatures shared with another set of compatible size, with their set count (`sharers`) and `pivot`.

    The pivot is the set with the fewest rarer tokens relative to its size, making it the most likely to match the rest.
    """
    buckets = signatures.groupBy("signature").agg(
        F.count("*").alias("sharers"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("greatest_reach"),
        F.max_by("id", F.expr("shiftleft(reach * 4096 div size, 32) + hash(id)")).alias(
            "pivot"
        ),
    )
    postings = lookup(signatures, buckets.where("sharers > 1"), ["signature"], "inner")
    return postings.where("least_size <= reach AND size <= greatest_reach").drop(
        "least_size", "greatest_reach"
    )


def _with_shingles(texts: DataFrame, width: int) -> DataFrame:
    def compute_shingles(batch: pa.Array) -> list[pa.Array]:
        return [flat.to_lists(*shingle_sets(batch, width))]

    renamed = texts.withColumnRenamed("text", "shingles")
    return with_streamed_arrow_columns(
        renamed, F.col("shingles"), "shingles array<long>", compute_shingles
    )
