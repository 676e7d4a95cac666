"""Naive pure-Python reference implementations of the library's Spark operations."""

from __future__ import annotations

import csv
import io
import re
from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

NUMBER_PATTERN = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", re.ASCII)


def merge(
    target: list[tuple], source: list[tuple], key_width: int = 1
) -> list[tuple] | None:
    """Upsert `source` into `target` like SQL MERGE, using the first `key_width` columns as the key.

    Return None if a target row matches multiple source rows.
    """
    source_by_key = defaultdict(list)
    for row in source:
        if None not in row[:key_width]:
            source_by_key[row[:key_width]].append(row)
    matched_keys = {row[:key_width] for row in target} & source_by_key.keys()
    if any(len(source_by_key[key]) > 1 for key in matched_keys):
        return None
    updated = [
        source_by_key[row[:key_width]][0] if row[:key_width] in matched_keys else row
        for row in target
    ]
    return updated + [row for row in source if row[:key_width] not in matched_keys]


def parse_csv_records(content: bytes) -> list[list[str]]:
    return [
        record
        for record in csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
        if record
    ]


def parse_csv_rows(content: bytes) -> list[defaultdict]:
    """Parse CSV content into dicts keyed by header name; empty and missing fields are None."""
    header, *records = parse_csv_records(content) or [[]]
    column_names = [name.strip().lower() for name in header]
    row_items = (
        [(name, value or None) for name, value in zip(column_names, record)]
        for record in records
    )
    return [defaultdict(lambda: None, reversed(items)) for items in row_items]


def to_double(text: str | None) -> float | None:
    return (
        float(text)
        if text
        and (NUMBER_PATTERN.fullmatch(text) or text.strip() in ("NaN", "Infinity"))
        else None
    )


def to_money(text: str | None) -> Decimal | None:
    if not text or not NUMBER_PATTERN.fullmatch(text) or abs(float(text)) >= 1e10:
        return None
    return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)


def to_timestamp(text: str | None, *formats: str) -> datetime | None:
    for fmt in formats:
        try:
            if (parsed := datetime.strptime(text or "", fmt)).strftime(fmt) == text:
                return parsed
        except ValueError:
            continue
    return None


def to_date(text: str | None, layout: str = "%Y-%m-%d"):
    parsed = to_timestamp(text, layout)
    return parsed and parsed.date()
