"""Batched byte-pair encoding (BPE) merges, applied in vectorised rounds over a flat array of symbols."""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd

from loadbay.llm import flat

NO_MERGE = np.iinfo(np.int32).max

# Each round applies one merge per word, so the vectorised path is quadratic in word length.
MAX_VECTORIZED_WORD_LENGTH = 512


class MergeTable:
    """Lookup table of ranked BPE merge rules. Lower ranks merge first, with ties broken left to right."""

    def __init__(self, merges: Mapping[tuple[int, int], tuple[int, int]]):
        """Build the table from `merges`, which maps `(left, right)` symbol pairs to `(rank, merged_symbol)`."""
        self._pairs = pd.Index(
            [(left << 32) + right for left, right in merges], dtype=np.int64
        )
        # Unknown pairs get index -1, which selects the trailing sentinel entry.
        self._ranks, self._merged = np.array(
            [*merges.values(), (NO_MERGE, 0)], np.int32
        ).T.copy()

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge pairs within each word until no rule applies. Return the remaining symbols and new word offsets."""
        lengths = np.diff(offsets)
        is_short = lengths <= MAX_VECTORIZED_WORD_LENGTH
        results = symbols.astype(np.int32)
        keep_mask = np.ones(len(symbols), bool)
        self._merge_in_rounds(
            results, keep_mask, offsets[:-1][is_short], lengths[is_short]
        )
        if not is_short.all():
            merges = dict(
                zip(
                    self._pairs.tolist(),
                    zip(self._ranks.tolist(), self._merged.tolist()),
                )
            )
            for word_idx in np.flatnonzero(~is_short):
                word_slice = slice(offsets[word_idx], offsets[word_idx + 1])
                results[word_slice], keep_mask[word_slice] = _merge_by_queue(
                    results[word_slice].tolist(), merges
                )
        return results[keep_mask], flat.lengths_to_offsets(keep_mask)[offsets]

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer((left.astype(np.int64) << 32) + right)

    def _merge_in_rounds(
        self,
        symbols: np.ndarray,
        keep_mask: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ):
        """In each round, merge every word's lowest-rank pair in place, then drop consumed symbols and finished words."""
        positions = flat.concat_ranges(starts, lengths)
        pair_ids = np.full(len(positions), -1, np.int32)
        pair_ids[:-1] = self._find(symbols[positions[:-1]], symbols[positions[1:]])
        pair_ids[np.cumsum(lengths) - 1] = -1
        while len(lengths):
            offsets = flat.lengths_to_offsets(lengths)
            priority_keys = (self._ranks[pair_ids].astype(np.int64) << 32) | np.arange(
                len(pair_ids)
            )
            min_keys = np.minimum.reduceat(priority_keys, offsets[:-1])
            has_merge = (min_keys >> 32) < NO_MERGE
            merge_idx = min_keys[has_merge] & 0xFFFFFFFF

            symbols[positions[merge_idx]] = self._merged[pair_ids[merge_idx]]
            keep_mask[positions[merge_idx + 1]] = False
            pair_ids[merge_idx] = -1
            idx_with_next = merge_idx[merge_idx + 2 < offsets[1:][has_merge]]
            idx_with_prev = merge_idx[merge_idx > offsets[:-1][has_merge]]
            pair_ids[idx_with_next] = self._find(
                symbols[positions[idx_with_next]], symbols[positions[idx_with_next + 2]]
            )
            pair_ids[idx_with_prev - 1] = self._find(
                symbols[positions[idx_with_prev - 1]], symbols[positions[idx_with_prev]]
            )

            active_mask = np.repeat(has_merge, lengths)
            active_mask[merge_idx + 1] = False
            positions = positions[active_mask]
            pair_ids = pair_ids[active_mask]
            lengths = lengths[has_merge] - 1


def _merge_by_queue(
    symbols: list[int], merges: Mapping[int, tuple[int, int]]
) -> tuple[list[int], list[bool]]:
    """Merge one long word in O(n log n) using a priority queue, in the same order as the vectorised path."""
    end = len(symbols)
    prev_idx = list(range(-1, end))
    next_idx = list(range(1, end + 1))
    keep_mask = [True] * end
    queue: list[tuple[int, int, int]] = []

    def lookup_merge(left: int) -> tuple[int, int] | None:
        if left < 0 or not keep_mask[left] or next_idx[left] == end:
            return None
        return merges.get((symbols[left] << 32) + symbols[next_idx[left]])

    def enqueue_merge(left: int) -> None:
        if rule := lookup_merge(left):
            heapq.heappush(queue, (rule[0], left, rule[1]))

    for position in range(end):
        enqueue_merge(position)
    while queue:
        rank, position, merged = heapq.heappop(queue)
        if lookup_merge(position) == (rank, merged):
            right = next_idx[position]
            symbols[position], keep_mask[right] = merged, False
            next_idx[position], prev_idx[next_idx[right]] = next_idx[right], position
            enqueue_merge(prev_idx[position])
            enqueue_merge(position)
    return symbols, keep_mask
