"""Order each document's shingles by their document frequency across the corpus.

Shingles are hash-partitioned into shards as arrays of 31-bit fingerprints and counted per shard. Those found in at least
two documents are returned as tokens: integers that sort by frequency, then shard, then fingerprint. A fingerprint
collision only overestimates a frequency, which costs an extra comparison but never drops a link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.folders import Materializer
from loadbay.llm import flat
from loadbay.llm.batches import SLICE_SIZE, iter_slices
from loadbay.llm.words import shingle_sets

# Maximum number of high-frequency shingles to broadcast with their counts. All others are counted in their shards.
MAX_HOT_SHINGLES = 1_000_000

_MIN_REPEATS_IN_SLICE = 3
_LEVEL_SHIFT, _SHARD_SHIFT = 56, 31


def frequency_level(count: np.ndarray) -> np.ndarray:
    """Quantize counts to a 7-bit logarithmic scale."""
    return np.minimum(4 * np.log2(count), 127).astype(np.int64)


def token_level(tokens: np.ndarray) -> np.ndarray:
    return tokens >> _LEVEL_SHIFT


def assign_partitions(ids: np.ndarray, num_partitions: int) -> np.ndarray:
    """Hash each document id to the partition that collects its tokens."""
    return _assign_shards(flat.mix64(ids.view(np.uint64)), num_partitions)


class ShingleFrequencies:
    """Shingle sets and document frequencies for `texts(id, text)`. Ids must be unique."""

    def __init__(
        self,
        texts: DataFrame,
        width: int,
        shingles_per_task: int,
        hot_threshold: int,
        keep: Materializer,
    ):
        self._texts = texts
        self._width = width
        self._hot_from = hot_threshold
        self._tallies = keep(
            texts.mapInArrow(
                lambda batches: _summarize_slices(batches, width),
                "sets array<struct<id: long, size: long, digest: long, check: long>>,"
                "repeats array<struct<shingle: long, count: long>>",
            )
        )
        num_shingles = self.sets().select(F.sum("size")).first()[0] or 0
        shuffle_partitions = int(
            texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        # Distribute small corpora across the cluster too, unless the tasks would become too small.
        min_partitions = min(shuffle_partitions, 64 * num_shingles // shingles_per_task)
        self.parts = min(
            max(1, min_partitions, math.ceil(num_shingles / shingles_per_task)),
            1 << (_LEVEL_SHIFT - _SHARD_SHIFT),
        )

    def sets(self) -> DataFrame:
        """Return `(id, size, digest, check)` per shingle set. `digest` and `check` form a 128-bit hash of the set."""
        return self._tallies.select(F.inline("sets"))

    def shared_tokens(self) -> DataFrame:
        """Return `(part, ids, tokens)` for shingles that occur in multiple documents.

        `ids` and `tokens` are parallel arrays, grouped by the partition that `assign_partitions` gives each id.
        """
        width, num_partitions = self._width, self.parts
        hot = self._texts.sparkSession.sparkContext.broadcast(self._hot_shingles())
        sharded = self._texts.mapInArrow(
            lambda batches: _shard_shingles(
                batches, width, num_partitions, hot.value[0]
            ),
            "part int, ids array<long>, tokens array<int>",
        )
        return sharded.groupBy("part").applyInArrow(
            lambda shard: _count_shard(shard, num_partitions, hot.value[1]),
            "part int, ids array<long>, tokens array<long>",
        )

    def _hot_shingles(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingles frequent enough to skew their shard, along with their tokens."""
        counts = (
            self._tallies.select(F.inline("repeats"))
            .groupBy("shingle")
            .agg(F.sum("count").alias("count"))
        )
        hot = (
            counts.where(F.col("count") >= self._hot_from)
            .orderBy(F.desc("count"))
            .limit(MAX_HOT_SHINGLES)
            .toArrow()
        )
        shingles = hot["shingle"].to_numpy()
        shards = _assign_shards(shingles.view(np.uint64), self.parts)
        fingerprints = _fingerprint(shingles)
        return shingles, _encode_token(hot["count"].to_numpy(), shards, fingerprints)


def _assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    return (((hashes >> np.uint64(32)) * np.uint64(num_shards)) >> np.uint64(32)).view(
        np.int64
    )


def _fingerprint(shingles: np.ndarray) -> np.ndarray:
    return (shingles & ((1 << _SHARD_SHIFT) - 1)).astype(np.int32)


def _encode_token(
    count: np.ndarray, shard: np.ndarray | int, fingerprint: np.ndarray
) -> np.ndarray:
    return (
        (frequency_level(count) << _LEVEL_SHIFT) | (shard << _SHARD_SHIFT) | fingerprint
    )


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"], 2 * SLICE_SIZE):
            yield batch["id"][row_slice].to_numpy(), *shingle_sets(
                batch["text"][row_slice], width
            )


def _summarize_slices(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per slice, with a summary of each set and the counts of shingles repeated within the slice."""

    def to_single_row_list(**fields: np.ndarray) -> pa.Array:
        records = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return flat.to_lists(records, np.array([0, len(records)]))

    for ids, shingles, offsets in _shingle_batches(batches, width):
        digest = flat.segment_sums(shingles, offsets)
        check = flat.segment_sums(
            flat.mix64(shingles.view(np.uint64)).view("i8"), offsets
        )
        unique_shingles, counts = np.unique(shingles, return_counts=True)
        is_repeated = counts >= _MIN_REPEATS_IN_SLICE
        yield pa.record_batch(
            {
                "sets": to_single_row_list(
                    id=ids, size=np.diff(offsets), digest=digest, check=check
                ),
                "repeats": to_single_row_list(
                    shingle=unique_shingles[is_repeated], count=counts[is_repeated]
                ),
            }
        )


def _pack_by_partition(
    partitions: np.ndarray, ids: np.ndarray, tokens: np.ndarray
) -> pa.RecordBatch:
    """Pack ids and tokens into one row per partition. Equal ids stay adjacent so they compress well in the shuffle."""
    order = flat.stable_argsort(partitions)
    offsets = flat.run_offsets(partitions[order])
    list_columns = {
        "ids": flat.to_lists(ids[order], offsets),
        "tokens": flat.to_lists(tokens[order], offsets),
    }
    return pa.record_batch(
        {"part": partitions[order[offsets[:-1]]].astype(np.int32), **list_columns}
    )


def _shard_shingles(
    batches: Iterator[pa.RecordBatch],
    width: int,
    num_shards: int,
    hot_shingles: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Assign shingles to shards. Hot shingles are salted by document id and sent as `~position` in `hot_shingles`."""
    hot_index = pd.Index(hot_shingles)
    for ids, shingles, offsets in _shingle_batches(batches, width):
        ids = np.repeat(ids, np.diff(offsets))
        shards = _assign_shards(shingles.view(np.uint64), num_shards)
        fingerprints = _fingerprint(shingles)
        positions = hot_index.get_indexer(shingles)
        salted = np.flatnonzero(positions >= 0)
        shards[salted], fingerprints[salted] = (
            assign_partitions(ids[salted], num_shards),
            ~positions[salted],
        )
        yield _pack_by_partition(shards, ids, fingerprints)


def _count_shard(
    shard: pa.Table, num_partitions: int, hot_tokens: np.ndarray
) -> pa.Table:
    (ids, _), (fingerprints, _) = flat.from_lists(shard["ids"]), flat.from_lists(
        shard["tokens"]
    )
    order = flat.stable_argsort(fingerprints)
    run_lengths = np.diff(flat.run_offsets(fingerprints[order])).astype(np.int32)
    counts = np.empty(len(order), np.int32)
    counts[order] = np.repeat(run_lengths, run_lengths)

    shared = np.flatnonzero((counts > 1) | (fingerprints < 0))
    ids = ids[shared]
    fingerprints = fingerprints[shared]
    tokens = _encode_token(counts[shared], shard["part"][0].as_py(), fingerprints)
    tokens[fingerprints < 0] = hot_tokens[~fingerprints[fingerprints < 0]]
    return pa.Table.from_batches(
        [_pack_by_partition(assign_partitions(ids, num_partitions), ids, tokens)]
    )
