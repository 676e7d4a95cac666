"""Verify all pairs of sets that share a signature, using bounded-size tiles instead of one row per pair.

Sets are grouped by the `team` column. Two groups are compared if their members share a signature, and large group pairs
are split into a grid of tiles. Each set is shuffled once per tile, regardless of how many signatures or matches it has there.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.folders import Materializer
from loadbay.llm import flat
from loadbay.operators.joins import lookup

_GROUP_PAIR_KEYS = ["left_team", "right_team"]
_SETS_PER_SIDE = 500


def verified_links(
    postings: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    shingles_per_task: int,
    materializer: Materializer,
    *,
    spanning: bool,
) -> DataFrame:
    """Return `(a, b, similarity)` for candidate pairs whose Jaccard similarity is at least `threshold`.

    Candidates are sets in different components that share a signature and have sizes within each other's `reach`.
    `postings` has columns `(signature, id, size, reach, component, team)` and `sets` has `(id, shingles)`. `team` only
    affects how the work is partitioned. With `spanning`, a tile omits links between sets it has already connected.
    """
    candidates = materializer(_find_candidate_groups(postings))
    tiled_sets = lookup(
        _assign_tiles(candidates, shingles_per_task // 4),
        sets.select("id", "shingles"),
        ["id"],
        "inner",
    )
    return tiled_sets.groupBy(*_GROUP_PAIR_KEYS, "row", "column").applyInArrow(
        lambda tile: _verify(tile, threshold, spanning),
        "a long, b long, similarity double",
    )


def count_similar_pairs(
    postings: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    shingles_per_task: int,
    materializer: Materializer,
) -> DataFrame:
    """Aggregate the links that `verified_links` would return into `(id, leader, partners)` rows per tile.

    `sets` also needs a `copies` column, which weights the match count `partners`. Sets connected within a tile share a
    `leader`, the id of one of them. Each pair is compared in only one tile, so a set's counts can be summed across tiles.
    """
    assignments = _assign_tiles(
        materializer(_find_candidate_groups(postings)), shingles_per_task // 4
    )
    tiled_sets = lookup(
        assignments, sets.select("id", "shingles", "copies"), ["id"], "inner"
    )
    return tiled_sets.groupBy(*_GROUP_PAIR_KEYS, "row", "column").applyInArrow(
        lambda tile: _count_tile_pairs(tile, threshold),
        "id long, leader long, partners long",
    )


def _find_candidate_groups(postings: DataFrame) -> DataFrame:
    """Pair each set with every group that may contain a new match, and collect the signatures they share."""
    group_stats = postings.groupBy(
        F.col("signature").alias("their_signature"), F.col("team").alias("their_team")
    ).agg(
        F.min("size").alias("their_size"),
        F.max("reach").alias("their_reach"),
        F.when(F.min("component") == F.max("component"), F.min("component")).alias(
            "their_only_component"
        ),
    )
    join_condition = (
        F.col("signature").eqNullSafe(F.col("their_signature"))
        & ~F.col("component").eqNullSafe(F.col("their_only_component"))
        & (F.col("their_size") <= F.col("reach"))
        & (F.col("size") <= F.col("their_reach"))
    )
    candidates = postings.join(group_stats, join_condition).groupBy(
        "id", "size", "component", "team", "their_team"
    )
    group = F.col("team")
    other_group = F.col("their_team")
    return candidates.agg(F.collect_list("signature").alias("signatures")).select(
        "id",
        "size",
        "component",
        "signatures",
        F.least(group, other_group).alias("left_team"),
        F.greatest(group, other_group).alias("right_team"),
        F.explode(
            F.array_distinct(F.array(group <= other_group, group < other_group))
        ).alias("is_left"),
    )


def _assign_tiles(candidates: DataFrame, shingles_per_side: int) -> DataFrame:
    """Replicate each left set across one row of its group pair's grid, and each right set across one column.

    A group paired with itself uses only the upper triangle of the grid.
    """
    is_left = F.col("is_left")
    load = F.col("size") / shingles_per_side + 1 / _SETS_PER_SIDE
    grid_sizes = candidates.groupBy(*_GROUP_PAIR_KEYS).agg(
        F.ceil(F.sum(F.when(is_left, load))).alias("rows"),
        F.ceil(F.sum(F.when(~is_left, load))).alias("columns"),
    )

    def explode_grid_indices(count_col: str, is_hashed: Column) -> Column:
        hashed_index = F.array(F.pmod(F.xxhash64("id"), count_col))
        all_indices = F.sequence(F.lit(0), F.col(count_col) - 1)
        return F.explode(F.when(is_hashed, hashed_index).otherwise(all_indices))

    return (
        lookup(candidates, grid_sizes.dropna(), _GROUP_PAIR_KEYS, "inner")
        .withColumn("row", explode_grid_indices("rows", is_left))
        .withColumn("column", explode_grid_indices("columns", ~is_left))
        .filter("left_team != right_team OR row <= column")
        .withColumn("is_mirrored", F.expr("left_team = right_team AND row = column"))
        .drop("rows", "columns", "size")
    )


class _TileSets:
    """A tile's sets, dictionary-encoded so that one set can be intersected with many others at once."""

    def __init__(self, lists: pa.ChunkedArray):
        values, self._offsets = flat.from_lists(lists)
        encoded = pa.array(values).dictionary_encode()
        self._codes = encoded.indices.to_numpy()
        self._marks = np.zeros(len(encoded.dictionary), bool)
        self.sizes = np.diff(self._offsets)

    def overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        probe_codes = self._codes[self._offsets[probe] : self._offsets[probe + 1]]
        self._marks[probe_codes] = True
        is_shared = self._marks[
            self._codes[
                flat.concat_ranges(self._offsets[candidates], self.sizes[candidates])
            ]
        ]
        self._marks[probe_codes] = False
        return flat.segment_sums(
            is_shared, flat.lengths_to_offsets(self.sizes[candidates])
        )


def _verify(tile: pa.Table, threshold: Fraction, spanning: bool) -> pa.Table:
    ids, components, is_left = (
        tile[name].to_numpy().copy() for name in ("id", "component", "is_left")
    )
    signatures = _TileSets(tile["signatures"])
    shingles = _TileSets(tile["shingles"])
    right = np.flatnonzero(~is_left)
    is_mirrored = tile["is_mirrored"][0].as_py()
    links = [(ids[:0], ids[:0], np.empty(0))]
    for probe in np.flatnonzero(is_left):
        candidates = right[
            (components[right] != components[probe])
            & ((ids[right] > ids[probe]) | (not is_mirrored))
        ]
        candidates = candidates[signatures.overlaps(probe, candidates) > 0]
        intersection = shingles.overlaps(probe, candidates)
        union = shingles.sizes[probe] + shingles.sizes[candidates] - intersection
        matches = np.flatnonzero(
            intersection * threshold.denominator >= union * threshold.numerator
        )
        if spanning and len(matches):
            matched_components, first_indices = np.unique(
                components[candidates[matches]], return_index=True
            )
            components[np.isin(components, matched_components)] = components[probe]
            matches = matches[first_indices]
        match_ids = ids[candidates[matches]]
        links.append(
            (
                np.minimum(match_ids, ids[probe]),
                np.maximum(match_ids, ids[probe]),
                (intersection / union)[matches],
            )
        )
    return pa.table(
        [np.concatenate(field) for field in zip(*links, strict=True)],
        ["a", "b", "similarity"],
    )


def _count_tile_pairs(tile: pa.Table, threshold: Fraction) -> pa.Table:
    ids, copies, is_left = (
        tile[name].to_numpy() for name in ("id", "copies", "is_left")
    )
    signatures = _TileSets(tile["signatures"])
    shingles = _TileSets(tile["shingles"])
    right = np.flatnonzero(~is_left)
    is_mirrored = tile["is_mirrored"][0].as_py()
    leaders = ids.copy()
    match_counts = np.zeros_like(ids)
    for probe in np.flatnonzero(is_left):
        candidates = right[ids[right] > ids[probe]] if is_mirrored else right
        candidates = candidates[signatures.overlaps(probe, candidates) > 0]
        intersection = shingles.overlaps(probe, candidates)
        union = shingles.sizes[probe] + shingles.sizes[candidates] - intersection
        matches = candidates[
            intersection * threshold.denominator >= union * threshold.numerator
        ]
        match_counts[probe] += copies[matches].sum()
        match_counts[matches] += copies[probe]
        leaders[np.isin(leaders, leaders[matches])] = leaders[probe]
    return pa.table({"id": ids, "leader": leaders, "partners": match_counts}).filter(
        match_counts > 0
    )
