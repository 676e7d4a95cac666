"""Vectorized word tokenization and sliding-window hashing."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from loadbay.llm import flat

_SPACE = ord(" ")
_HASH_BASE = 0xD1342543DE82EF95

# Byte translation tables that lowercase A-Z and map word delimiters to spaces.
SPLIT_AT_WHITE_SPACE = bytes(
    _SPACE if bytes([code]).isspace() else code for code in range(256)
).lower()
SPLIT_AT_PUNCTUATION = bytes(
    code if code > 127 or bytes([code]).isalnum() else _SPACE for code in range(256)
).lower()


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts. Word `i` is `data[starts[i]:ends[i]]`, and `offsets` delimits each text's words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> Words:
        raw, text_offsets = flat.from_texts(texts)
        # Pad the buffer so that any word can be read in 8-byte chunks.
        data = np.frombuffer(
            raw.tobytes().translate(translation_table) + bytes(8), np.uint8
        )
        in_word = data[: len(raw)] != _SPACE
        continues_word = np.zeros(len(raw) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def spelled(self, positions: np.ndarray) -> pa.Array:
        lengths = self.ends[positions] - self.starts[positions]
        return flat.to_binaries(
            self.data[flat.concat_ranges(self.starts[positions], lengths)],
            flat.lengths_to_offsets(lengths),
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each sliding window's first word index and width. A non-empty text under `width` words is one window."""
        window_counts = np.where(
            self.counts > 0, np.maximum(self.counts - width + 1, 1), 0
        )
        return flat.concat_ranges(self.offsets[:-1], window_counts), np.repeat(
            np.minimum(self.counts, width), window_counts
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            excess_bits = (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
            return flat.mix64(
                (chunks[positions] << excess_bits)
                + remaining.view(np.uint64) * flat.GOLDEN_GAMMA
            )

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        num_extra_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, num_extra_chunks)
        byte_offsets = 8 * flat.concat_ranges(1, num_extra_chunks)
        np.add.at(
            hashes,
            word_indices,
            hash_chunks(
                self.starts[word_indices] + byte_offsets,
                lengths[word_indices] - byte_offsets,
            ),
        )
        return hashes


class WindowHasher:
    """A polynomial rolling hash that uses prefix sums to hash any window of words in constant time."""

    def __init__(self, words: Words):
        hashes = words.hashes()
        self._prefixes = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.cumprod(np.full(len(hashes), _HASH_BASE, np.uint64)),
            out=self._prefixes[1:],
        )
        self._inverse_powers = np.cumprod(
            np.full(len(hashes), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )

    def __call__(self, firsts: np.ndarray, widths: np.ndarray | int) -> np.ndarray:
        return flat.mix64(
            (self._prefixes[firsts + widths] - self._prefixes[firsts])
            * self._inverse_powers[firsts]
        )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on whitespace and return their sorted, deduplicated shingle hashes with per-text offsets."""
    words = Words.of(texts, SPLIT_AT_WHITE_SPACE)
    window_starts, widths = words.windows(width)
    shingles = WindowHasher(words)(window_starts, widths).view(np.int64)
    offsets = np.searchsorted(window_starts, words.offsets)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets] = True
    return (
        shingles[is_first_occurrence[:-1]],
        flat.lengths_to_offsets(is_first_occurrence[:-1])[offsets],
    )
