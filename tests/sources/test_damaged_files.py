"""Tests for intentionally empty or corrupt files, reordered headers and synthetic CSV dialects."""

import io
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loadbay import read_source
from loadbay.folders import materialize
from loadbay.jobs import order_files
from loadbay.sources import files
from loadbay.sources.rejects import get_read_errors, get_valid_rows
from tests.helpers import (
    assert_rows,
    fernet_key,
    fernet_encrypt,
    text_cell,
    value_cell,
    build_workbook,
    write_files,
)


@pytest.mark.parametrize(
    ("file_format", "options"),
    [
        ("excel", {}),
        ("delimited", {"compression": "gzip"}),
        ("checked_xml", {"rootTag": "a", "rowTag": "b"}),
    ],
)
def test_empty_and_oversized_files_are_reported(
    spark, tmp_path, monkeypatch, file_format, options
):
    monkeypatch.setattr(files, "MOST_WHOLE_FILE_BYTES", 5)
    folder = write_files(tmp_path, {"no bytes+": "", "large": "0123456789"})
    df = read_source(
        spark,
        {"format": file_format, "path": folder, "schema": "id int", "options": options},
    )
    assert_rows(
        get_read_errors(materialize(df)).select("path").distinct(),
        zip(["no bytes+", "large"]),
    )


def test_parquet_file_with_corrupt_row_group_yields_no_rows(spark, tmp_path):
    def build_parquet(ids) -> bytes:
        pq.write_table(
            pa.table({"id": pa.array(ids, pa.int64())}),
            buffer := io.BytesIO(),
            row_group_size=10,
        )
        return buffer.getvalue()

    valid_bytes = build_parquet(range(20))
    offset = (
        pq.read_metadata(io.BytesIO(valid_bytes))
        .row_group(1)
        .column(0)
        .dictionary_page_offset
    )
    contents = {
        "good": build_parquet([7]),
        "rowless": build_parquet([]),
        "cut": valid_bytes[:-9],
        "empty": b"",
    }
    folder = write_files(
        tmp_path,
        contents
        | {"damaged": valid_bytes[:offset] + b"\xff" * 20 + valid_bytes[offset + 20 :]},
    )
    df = read_source(
        spark, {"format": "checked_parquet", "path": folder, "schema": "id bigint"}
    )
    assert_rows(get_valid_rows(df), [(7,)])
    assert_rows(get_read_errors(df).select("path"), zip(["cut", "empty", "damaged"]))


@pytest.mark.parametrize(
    "job", [order_files.merge_order_files, order_files.stream_order_files]
)
def test_reordered_columns_are_matched_by_header_name(warehouse, tmp_path, job):
    folder = write_files(tmp_path, {"a.csv": "\ufeffaccount_no,order_id\nAC1,O1\n"})
    assert_rows(
        job(warehouse, folder).select("transaction_id", "account_no"), [("O1", "AC1")]
    )


def test_encrypted_csv_respects_dialect_options(spark, tmp_path):
    plaintext, key = (
        "# it's a remark\nday|note\n02.03.2026|'a|\\'b\\' \"\"\n# c\\\\'\n# the end",
        fernet_key("dialect"),
    )
    options = {
        "header": True,
        "multiLine": True,
        "sep": "|",
        "quote": "'",
        "escape": "\\",
        "comment": "#",
    }
    source = {
        "format": "csv",
        "schema": "day date, note string",
        "options": options | {"dateFormat": "dd.MM.yyyy"},
    }
    folder = write_files(
        tmp_path, {"a": fernet_encrypt(spark, plaintext.encode(), key)}
    )
    df = read_source(
        spark, source | {"path": folder, "encrypted": True, "encryption_key": key}
    )
    assert_rows(get_valid_rows(df), [(date(2026, 3, 2), "a|'b' \"\"\n# c\\")])


def test_excel_reader_respects_dtype_and_na_values(spark, tmp_path):
    sheet = {
        1: [text_cell("A1", "code"), text_cell("B1", "note")],
        2: [value_cell("A2", 7), text_cell("B2", "n/a")],
    }
    source = {
        "format": "excel",
        "options": {"dtype": {"code": "str"}, "na_values": ["n/a"]},
    }
    df = read_source(
        spark,
        source
        | {"path": write_files(tmp_path, {"a.xlsx": build_workbook({"only": sheet})})},
    )
    assert_rows(get_valid_rows(df), [("7", None)])


def test_large_csv_is_split_and_columns_are_matched_by_header(
    spark, tmp_path, monkeypatch, configure
):
    monkeypatch.setattr(files, "MOST_UNSPLIT_BYTES", 100)
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.sources.binaryFile.maxLength": "100",
        }
    )
    lines = "".join(f'"x,{i}",{i}\r\n' for i in range(200))
    folder = write_files(
        tmp_path,
        {"large.csv": f"\ufeff# remark\n\nB,A\r\n{lines}B,A", "small.csv": "a,b\n1,2"},
    )
    df = read_source(
        spark, {"format": "csv_by_header", "path": folder, "options": {"comment": "#"}}
    )
    assert_rows(df, [("1", "2"), ("A", "B"), *((str(i), f"x,{i}") for i in range(200))])
