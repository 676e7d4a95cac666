"""Prefix filtering with k-wise token signatures, where any two similar sets share at least one signature.

Tokens are sorted by ascending frequency and partitioned into classes. A rare token is a signature on its own, while
frequent tokens are combined into pairs or triples. If a set has `n` tokens in a class that uses `k`-combinations and
shares no such combination with another set, at least `n - k + 1` of them are missing from that set. The prefix is
extended until the total number of missing tokens exceeds what the similarity threshold allows. See Wang, Xiao, Qin,
Wang, Zhang and Ishikawa, "Local Similarity Search for Unstructured Text" (SIGMOD 2016).
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from loadbay.llm import flat

_SINGLE_TOKENS = 1 << 40


class Signatures(NamedTuple):
    """Parallel arrays of each signature's set index, hash, and largest set size for which it can be the first match."""

    owner: np.ndarray
    value: np.ndarray
    reach: np.ndarray


def prefix_signatures(
    sizes: np.ndarray,
    offsets: np.ndarray,
    tokens: np.ndarray,
    arities: np.ndarray,
    threshold: Fraction,
) -> Signatures:
    """Generate signatures such that sets with Jaccard similarity >= `threshold` share one within each other's `reach`.

    `tokens` holds each set's tokens in global order, delimited by `offsets`, and `arities` gives the combination size
    for each token's class. Tokens unique to one set sort first; they are omitted from `tokens` but counted in `sizes`.

    Each class is hash-partitioned into groups and tokens are only combined within a group, which keeps the signature
    count linear in the set size. The group count depends on the smaller set of a pair, so each set generates
    signatures for every group count it could be compared under.
    """
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    n_unshared = sizes - np.diff(offsets)
    max_missing = sizes - min_overlap

    def get_group_bits(size: np.ndarray) -> np.ndarray:
        return np.log2(np.maximum(size * float(1 - threshold) / 2, 1)).astype(np.int64)

    def build_signatures(
        set_ids: np.ndarray, group_counts: np.ndarray, token_arities: np.ndarray
    ) -> tuple[Signatures, np.ndarray]:
        lengths = np.diff(offsets)[set_ids]
        token_idx = flat.concat_ranges(offsets[set_ids], lengths)
        segment_ids = flat.segment_ids(lengths)
        hashes = flat.mix64(
            tokens[token_idx].view(np.uint64)
            + group_counts.view(np.uint64)[segment_ids] * flat.GOLDEN_GAMMA
        )
        arity = token_arities[token_idx]
        group_ids = np.where(
            arity > 1, hashes.view(np.int64) & (group_counts[segment_ids] - 1), 0
        )
        order = np.lexsort((group_ids, arity, segment_ids))
        rank_in_group = np.empty(len(token_idx), np.int64)
        rank_in_group[order] = flat.concat_ranges(
            0,
            np.diff(
                flat.run_offsets(segment_ids[order], arity[order], group_ids[order])
            ),
        )

        ends_combination = rank_in_group >= arity - 1
        cumulative_ends = flat.lengths_to_offsets(ends_combination)
        bounds = flat.lengths_to_offsets(lengths)
        n_missing = (
            cumulative_ends[:-1]
            + (n_unshared[set_ids] - cumulative_ends[bounds[:-1]])[segment_ids]
        )
        last_idx = np.flatnonzero(
            (ends_combination & (n_missing <= max_missing[set_ids][segment_ids]))[order]
        )
        last_idx, values = _combinations(
            hashes[order], rank_in_group[order], last_idx, arity[order][last_idx]
        )
        owner_ids = set_ids[segment_ids[order[last_idx]]]
        max_overlap = sizes[owner_ids] - n_missing[order[last_idx]]
        max_match_size = (
            max_overlap
            * (threshold.numerator + threshold.denominator)
            // threshold.numerator
            - sizes[owner_ids]
        )
        is_exhausted = (
            n_unshared[set_ids] + np.diff(cumulative_ends[bounds])
            <= max_missing[set_ids]
        )
        return Signatures(owner_ids, values.view(np.int64), max_match_size), np.unique(
            set_ids[is_exhausted]
        )

    candidate_ids = np.flatnonzero((n_unshared <= max_missing) & (sizes > 0))
    min_bits = get_group_bits(min_overlap[candidate_ids])
    n_variants = get_group_bits(sizes[candidate_ids]) - min_bits + 1
    combination_sigs, exhausted_ids = build_signatures(
        np.repeat(candidate_ids, n_variants),
        1 << flat.concat_ranges(min_bits, n_variants),
        arities,
    )
    # Similar sets can lack a shared combination only if both run out of tokens, so add single-token signatures for those.
    single_token_sigs, _ = build_signatures(
        exhausted_ids,
        np.full(len(exhausted_ids), _SINGLE_TOKENS),
        np.ones_like(arities),
    )
    return Signatures(
        *map(np.concatenate, zip(combination_sigs, single_token_sigs, strict=True))
    )


def _combinations(
    hashes: np.ndarray,
    rank_in_group: np.ndarray,
    last_idx: np.ndarray,
    arity: np.ndarray,
):
    """Hash every combination of a token at `last_idx` with `arity - 1` preceding tokens from the same group."""
    first_idx, values = last_idx, hashes[last_idx]
    for size in range(1, arity.max(initial=1)):
        n_choices = np.where(arity > size, rank_in_group[first_idx], 1)
        last_idx, first_idx, values, arity = (
            np.repeat(field, n_choices)
            for field in (last_idx, first_idx, values, arity)
        )
        is_incomplete = arity > size
        first_idx[is_incomplete] -= flat.concat_ranges(1, n_choices)[is_incomplete]
        values[is_incomplete] = (
            flat.mix64(values[is_incomplete]) + hashes[first_idx[is_incomplete]]
        )
    return last_idx, values
