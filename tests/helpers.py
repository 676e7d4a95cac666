"""Helpers for comparing results and building test input files."""

from __future__ import annotations

import base64
import hashlib
import hmac
import io
import math
import zipfile
from collections import Counter
from pathlib import Path

from pyspark.sql import DataFrame


def _normalize_value(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or list of rows to a multiset, treating NaN values as equal."""
    return Counter(
        map(_normalize_value, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_rows(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)[:5]
    missing = list(expected - actual)[:5]
    assert (
        not unexpected and not missing
    ), f"surplus rows {unexpected}, missing rows {missing}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def write_files(directory: Path, files: dict[str, str | bytes]) -> str:
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


def aes_cbc(spark, key: bytes, iv: bytes, content: bytes, *, encrypt: bool) -> bytes:
    """Encrypt or decrypt with the JVM's AES-CBC cipher, since Python's standard library has none."""
    crypto = spark._jvm.javax.crypto
    cipher = crypto.Cipher.getInstance("AES/CBC/PKCS5Padding")
    cipher.init(
        1 if encrypt else 2,
        crypto.spec.SecretKeySpec(key, "AES"),
        crypto.spec.IvParameterSpec(iv),
    )
    return bytes(cipher.doFinal(content))


def fernet_key(seed: str) -> str:
    """Derive a test-only Fernet key from `seed`."""
    return base64.urlsafe_b64encode(hashlib.sha256(seed.encode()).digest()).decode()


def fernet_encrypt(
    spark, plaintext: bytes, key: str, seconds: int = 1_772_937_000
) -> str:
    key_bytes = base64.urlsafe_b64decode(key)
    iv = bytes(range(16))
    payload = (
        b"\x80"
        + seconds.to_bytes(8)
        + iv
        + aes_cbc(spark, key_bytes[16:], iv, plaintext, encrypt=True)
    )
    return base64.urlsafe_b64encode(
        payload + hmac.digest(key_bytes[:16], payload, "sha256")
    ).decode()


def text_cell(address: str, text: str) -> str:
    return f'<c r="{address}" t="inlineStr"><is><t>{text}</t></is></c>'


def value_cell(address: str, value, attributes: str = "") -> str:
    return f'<c r="{address}" {attributes}><v>{value}</v></c>'


def build_workbook(
    sheets: dict[str, dict[int, list[str]]],
    shared_strings: str = "",
    properties: str = "",
) -> bytes:
    """Build an .xlsx file from {sheet: {row number: cells}}.

    Styles 1 and 2 are date formats. Worksheet files are numbered in reverse order.
    """
    main_ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = (
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    )
    sheet_paths = {
        name: f"worksheets/sheet{len(sheets) - index}.xml"
        for index, name in enumerate(sheets)
    }
    sheets_xml = "".join(f'<sheet name="{name}" r:id="{name}"/>' for name in sheets)
    rels_xml = "".join(
        f'<Relationship Id="{name}" Target="{path}"/>'
        for name, path in sheet_paths.items()
    )
    formats = '<numFmt numFmtId="164" formatCode="dd\\.mm\\.yyyy"/><numFmt numFmtId="165" formatCode=\'0 "days"\'/>'
    styles = "".join(f'<xf numFmtId="{format_id}"/>' for format_id in (0, 14, 164, 165))
    files = {
        "workbook.xml": f"<workbook {main_ns} {rels_ns}>{properties}<sheets>{sheets_xml}</sheets></workbook>",
        "_rels/workbook.xml.rels": f"<Relationships>{rels_xml}</Relationships>",
        "sharedStrings.xml": f"<sst {main_ns}>{shared_strings}</sst>",
        "styles.xml": f"<styleSheet {main_ns}><numFmts>{formats}</numFmts><cellXfs>{styles}</cellXfs></styleSheet>",
    }
    for name, rows in sheets.items():
        rows_xml = "".join(
            f'<row r="{row_number}">{"".join(cells)}</row>'
            for row_number, cells in rows.items()
        )
        files[sheet_paths[name]] = (
            f"<worksheet {main_ns}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in files.items():
            archive.writestr(f"xl/{name}", text)
    return buffer.getvalue()
