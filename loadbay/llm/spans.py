"""Helpers for detecting and masking spans of text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.functions.columns import column
from loadbay.llm.batches import sanitize_text, with_arrow_columns


class Span(NamedTuple):
    """A match covering code points `[start, end)`. Any text before `value_start` is only a label for the value."""

    kind: str
    start: int
    end: int
    value_start: int
    confidence: float


SpanFinder = Callable[[pa.Array], list[Sequence[Span]]]

_SPANS_SCHEMA = "spans array<struct<kind: string, start: long, end: long, value_start: long, confidence: double>>"


def texts_matching(texts: pa.Array, pattern: str) -> Iterable[tuple[int, str]]:
    """Return `(index, text)` for texts containing the RE2 `pattern`. The scan is linear and far faster than Python's."""
    indices = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    return zip(indices.to_pylist(), texts.take(indices).to_pylist(), strict=True)


def with_spans(
    documents: DataFrame, text_col: str, find_spans: SpanFinder
) -> DataFrame:
    return with_arrow_columns(
        documents,
        [sanitize_text(text_col)],
        _SPANS_SCHEMA,
        lambda texts: [find_spans(texts)],
    )


def with_masked_text(
    documents: DataFrame,
    text_col: str,
    find_spans: SpanFinder,
    mask: str,
    length_col: str | None,
) -> DataFrame:
    """Replace each span's value with `mask` and update `length_col`, if given.

    `{kind}` in `mask` expands to the span's kind in uppercase. Only modified texts are sent back from Python.
    """

    def mask_batch(texts: pa.Array) -> list[list[str | None]]:
        return [
            [
                mask_spans(texts[row].as_py(), spans, mask) if spans else None
                for row, spans in enumerate(find_spans(texts))
            ]
        ]

    packed_df = documents.select(
        F.struct("*").alias("row"), column(text_col).alias("text")
    )
    masked_df = with_arrow_columns(
        packed_df, [sanitize_text("text")], "masked string", mask_batch
    )
    exprs = {name: F.col("row")[name] for name in documents.columns}
    exprs[text_col] = F.coalesce("masked", exprs[text_col])
    if length_col:
        exprs[length_col] = F.coalesce(
            F.length("masked").cast(documents.schema[length_col].dataType),
            exprs[length_col],
        )
    return masked_df.select(*(expr.alias(name) for name, expr in exprs.items()))


def mask_spans(text: str, spans: Iterable[Span], mask: str) -> str:
    """Replace each span's value with `mask`. Overlapping spans are merged and use the first span's mask."""
    pieces, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.value_start):
        if span.value_start >= cursor:
            pieces += [
                text[cursor : span.value_start],
                mask.replace("{kind}", span.kind.upper()),
            ]
        cursor = max(cursor, span.end)
    return "".join([*pieces, text[cursor:]])
