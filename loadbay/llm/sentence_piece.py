"""Encode and decode text with a SentencePiece BPE model, matching the output of the SentencePiece library."""

from __future__ import annotations

import re
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2 as model_format

from loadbay.functions.columns import column, quote_name
from loadbay.llm import flat
from loadbay.llm.batches import sanitize_text, with_streamed_arrow_columns
from loadbay.llm.merge_rounds import MergeTable

SPACE_MARK = "▁"


def encode(
    documents: DataFrame, model: PieceModel, *, text: str = "text", output: str = "ids"
) -> DataFrame:
    """Add each text's token ids as `output`, without BOS or EOS ids. Null or empty text yields an empty array.

    An existing `output` column is replaced. Setting `output` to the text column avoids sending the text back from Python.
    Rows are encoded one slice at a time without a shuffle, and BPE merges are exact for words of any length.
    """
    output_schema = f"{quote_name(output)} array<int>"
    return with_streamed_arrow_columns(
        documents,
        sanitize_text(text),
        output_schema,
        lambda batch: [model.encode(batch)],
    )


def decode(
    df: DataFrame, model: PieceModel, *, ids: str = "ids", output: str = "decoded"
) -> DataFrame:
    """Decode each array of token ids into the `output` column, replacing it if it exists.

    A null or empty array decodes to an empty string. BOS and EOS ids are skipped, each invalid UTF-8 byte becomes
    U+FFFD, and null or out-of-vocabulary ids decode as the unknown piece.
    """
    id_lists = column(ids).try_cast("array<int>")
    return with_streamed_arrow_columns(
        df,
        id_lists,
        f"{quote_name(output)} string",
        lambda batch: [model.decode(batch)],
    )


def round_trip(
    documents: DataFrame, model: PieceModel, *, text: str = "text", output: str = "ids"
) -> DataFrame:
    """Encode each text and, in the same pass, replace it with the decoded text, which is what a model will see."""

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = model.encode(texts)
        return [model.decode(ids), ids]

    output_schema = f"{quote_name(text)} string, {quote_name(output)} array<int>"
    return with_streamed_arrow_columns(
        documents, sanitize_text(text), output_schema, encode_and_decode
    )


def read_model(path: str) -> PieceModel:
    """Load a model file on the driver. The model is serialized with the tasks, so executors don't need the file.

    Only BPE models with byte fallback, no text normalization and no pieces that span words are supported.
    """
    proto = model_format.ModelProto.FromString(Path(path).read_bytes())
    types = model_format.ModelProto.SentencePiece
    trainer_spec = proto.trainer_spec
    normalizer_spec = proto.normalizer_spec
    entries = list(enumerate(proto.pieces))
    ordinary = {
        entry.piece.replace(SPACE_MARK, " "): id_
        for id_, entry in entries
        if entry.type == types.NORMAL
    }
    unsupported = {
        "isn't BPE with byte fallback": trainer_spec.model_type != trainer_spec.BPE
        or not trainer_spec.byte_fallback,
        "normalises texts": normalizer_spec.precompiled_charsmap
        or normalizer_spec.remove_extra_whitespaces,
        "doesn't mark word starts": trainer_spec.treat_whitespace_as_suffix
        or not normalizer_spec.escape_whitespaces,
        "has pieces that span words": any(
            " " in piece.lstrip(" ") for piece in ordinary
        ),
        "has user-defined or unused pieces": {types.USER_DEFINED, types.UNUSED}
        & {entry.type for _, entry in entries},
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise ValueError(f"the model {path} {' and '.join(reasons)}")
    return PieceModel(
        ordinary=ordinary,
        scores=[entry.score for entry in proto.pieces],
        byte_ids={
            int(entry.piece[1:-1], 16): id_
            for id_, entry in entries
            if entry.type == types.BYTE
        },
        unknown=(trainer_spec.unk_id, trainer_spec.unk_surface),
        adds_space=normalizer_spec.add_dummy_prefix,
    )


class PieceModel:
    """An array-backed vocabulary for vectorized encoding and decoding of Arrow columns."""

    def __init__(
        self,
        ordinary: dict[str, int],
        scores: list[float],
        byte_ids: dict[int, int],
        unknown: tuple[int, str],
        adds_space: bool,
    ):
        """Build the lookup tables. Ids not in `ordinary`, `byte_ids` or `unknown` are control ids and decode to nothing."""
        ranks = np.unique(np.negative(scores), return_inverse=True)[1]
        self._merges = MergeTable(
            {
                (ordinary[piece[:split]], ordinary[piece[split:]]): (ranks[id_], id_)
                for piece, id_ in ordinary.items()
                for split in range(1, len(piece))
                if piece[:split] in ordinary and piece[split:] in ordinary
            }
        )
        code_point_to_id = {
            ord(piece): id_ for piece, id_ in ordinary.items() if len(piece) == 1
        }
        self._character_ids = np.full(max(code_point_to_id) + 2, -1, np.int32)
        self._character_ids[list(code_point_to_id)] = list(code_point_to_id.values())
        self._byte_ids = np.array([byte_ids[byte] for byte in range(256)], np.int32)
        self._unknown_id = unknown[0]
        self._adds_space = adds_space

        id_to_bytes = {id_: piece.encode() for piece, id_ in ordinary.items()} | {
            unknown[0]: unknown[1].encode()
        }
        id_to_bytes |= {id_: bytes([byte]) for byte, id_ in byte_ids.items()}
        all_ids = np.arange(len(scores))
        self._spellings = pa.array(
            [id_to_bytes.get(id_, b"") for id_ in all_ids], pa.large_binary()
        )
        self._is_control, self._is_byte = ~np.isin(all_ids, list(id_to_bytes)), np.isin(
            all_ids, self._byte_ids
        )
        self._starts_word = np.isin(
            all_ids, [id_ for piece, id_ in ordinary.items() if piece.startswith(" ")]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode non-null texts as lists of token ids, applying BPE merges once per distinct word."""
        words, word_offsets = self._split(texts)
        encoded_words = words.dictionary_encode()
        ids, id_offsets = self._spell_in_bytes(
            *self._merges.merge(*self._symbols(encoded_words.dictionary))
        )
        ids_per_word = flat.to_lists(ids, id_offsets).take(encoded_words.indices)
        return flat.to_lists(
            ids_per_word.values, ids_per_word.offsets.to_numpy()[word_offsets]
        )

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the words, with their leading spaces, and each text's word offsets. No piece crosses a word boundary."""
        texts = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
        if self._adds_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
            )
        data, offsets = flat.from_texts(texts)
        is_space = data == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return flat.to_binaries(data, boundaries), np.searchsorted(boundaries, offsets)

    def _symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Map each character to its id, or to the negative value `~code_point` if it is out of vocabulary."""
        data, offsets = flat.from_texts(words)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<i4")
        ids = self._character_ids.take(code_points, mode="clip")
        return (
            np.where(ids < 0, ~code_points, ids),
            flat.lengths_to_offsets((data & 0xC0) != 0x80)[offsets],
        )

    def _spell_in_bytes(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply byte fallback, replacing each out-of-vocabulary character with the ids of its UTF-8 bytes."""
        code_points = ~symbols[symbols < 0]
        lengths = np.ones(len(symbols), np.int64)
        lengths[symbols < 0] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, side="right"
        )
        ids = np.repeat(symbols, lengths)
        utf8 = code_points.astype("<i4").tobytes().decode("utf-32-le").encode()
        ids[ids < 0] = self._byte_ids[np.frombuffer(utf8, np.uint8)]
        return ids, flat.lengths_to_offsets(lengths)[offsets]

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._spellings)), ids, self._unknown_id)
        offsets = flat.lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        texts = self._join(ids, offsets)
        if not self._adds_space:
            return texts
        non_control_positions = np.append(
            np.flatnonzero(~self._is_control[ids]), len(ids)
        )
        first_positions = non_control_positions[
            np.searchsorted(non_control_positions, offsets[:-1])
        ]
        has_dummy_prefix = first_positions < offsets[1:]
        has_dummy_prefix[has_dummy_prefix] = self._starts_word[
            ids[first_positions[has_dummy_prefix]]
        ]
        return pc.if_else(
            has_dummy_prefix, pc.utf8_replace_slice(texts, 0, 1, ""), texts
        )

    def _join(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Concatenate pieces into strings, replacing invalid UTF-8 bytes. Ids from `encode` always yield valid UTF-8."""
        data, piece_offsets = flat.from_texts(self._spellings.take(ids))
        has_control_after_byte = (
            self._is_byte[ids[:-1]] & self._is_control[ids[1:]]
        ).any()
        if not has_control_after_byte:
            try:
                return flat.to_binaries(data, piece_offsets[offsets]).cast(
                    pa.large_string()
                )
            except pa.ArrowInvalid:
                pass
        return pa.array(
            [self._join_mending(row_ids) for row_ids in np.split(ids, offsets[1:-1])],
            pa.large_string(),
        )

    def _join_mending(self, ids: np.ndarray) -> str:
        pieces = zip(
            self._is_byte[ids].tolist(),
            self._spellings.take(ids).to_pylist(),
            strict=True,
        )
        runs = (
            b"".join(piece for _, piece in run)
            for _, run in groupby(pieces, key=lambda entry: entry[0])
        )
        return re.sub(
            "[\udc80-\udcff]",
            "�",
            "".join(run.decode(errors="surrogateescape") for run in runs),
        )
