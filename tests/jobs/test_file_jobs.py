"""Test the file ingestion jobs against reference results from Python parsers."""

import base64
import csv
import gzip
import hmac
import io
import json
import re
from contextlib import suppress
from datetime import date, datetime, timedelta
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

import pyarrow.parquet as pq

from loadbay.jobs import (
    file_loads,
    file_scans,
    inbox,
    inbox_sql,
    order_files,
    profiles,
    retail,
)
from tests import brute_force
from tests.brute_force import (
    parse_csv_records,
    parse_csv_rows,
    to_date,
    to_double,
    to_money,
    to_timestamp,
)
from tests.helpers import aes_cbc, assert_rows, write_files


def parse_order_records(files):
    return [
        row
        | {
            "path": path,
            "transaction_id": row["order_id"],
            "amount": to_double(row["amount"]),
        }
        | {"ingestion_date": to_date(row["ingestion_date"])}
        for path, content in files.items()
        for row in parse_csv_rows(content)
    ]


def project(records, column_names):
    return [tuple(record[name] for name in column_names) for record in records]


def reported_paths(warehouse, table_name):
    return {
        row.path for row in warehouse.table(table_name).read_as("path string").collect()
    }


def test_order_files_are_merged_into_orders_table(warehouse, data, tmp_path):
    files = data.files("orders")
    retail.get_or_create_orders_table(warehouse, data.folder)
    result = order_files.merge_order_files(warehouse, write_files(tmp_path, files))
    batch = project(parse_order_records(files), retail.ORDER_COLUMNS)
    assert_rows(result, brute_force.merge(data.rows("FROM order_book"), batch))
    assert warehouse.table("landing.order_files").read().count() == len(batch)


def test_rejected_merge_is_logged_and_keeps_raw_rows(warehouse, odd, tmp_path, caplog):
    retail.get_or_create_orders_table(warehouse, odd.folder)
    input_dir = write_files(
        tmp_path, {"a.csv": "order_id\nHOT\nother", "b.csv": "order_id\nHOT"}
    )
    odd.assert_matches(
        order_files.merge_order_files(warehouse, input_dir), "FROM order_book"
    )
    assert warehouse.table("landing.order_files").read().count() == 3
    assert "matched by several batch rows" in caplog.text


def test_order_files_are_streamed_incrementally(warehouse, data, tmp_path):
    files = list(data.files("orders").items())
    for batch in (files[:4], files[4:]):
        result = order_files.stream_order_files(
            warehouse, write_files(tmp_path, dict(batch))
        )
    assert_rows(result, project(parse_order_records(dict(files)), result.columns))


def test_only_pending_order_files_are_loaded(spark, data):
    pending_paths = {
        path
        for (path,) in data.rows(
            f"SELECT path FROM ({inbox_sql.FILE_LOAD_PLAN}) WHERE due"
        )
    }
    result = order_files.ingest_changed_files(spark, data.folder)
    records = [
        record
        for record in parse_order_records(data.files("orders"))
        if record["path"] in pending_paths
    ]
    assert_rows(result, project(records, result.columns))


def test_reseller_orders(spark, data, tmp_path):
    files = data.files("resellers")
    result = file_scans.read_reseller_orders(spark, write_files(tmp_path, files))
    records = [
        row | {"path": path}
        for path, content in files.items()
        for row in parse_csv_rows(content)
    ]
    assert_rows(result, project(records, result.columns))


def test_reseller_headers(spark, data):
    expected = []
    for path, content in data.files("resellers").items():
        header = (parse_csv_records(content) or [[]])[0]
        missing = [name for name in file_scans.RESELLER_COLUMNS if name not in header]
        extra = [name for name in header if name not in file_scans.RESELLER_COLUMNS]
        expected.append((path, missing, extra, not missing))
    assert_rows(inbox.check_file_headers(spark, data.folder), expected)


def test_audit_counts_short_long_and_duplicate_records(spark, data):
    expected = []
    for path, content in data.files("orders").items():
        header, *records = parse_csv_records(content) or [[]]
        width_diffs = [len(record) - len(header) for record in records]
        duplicate_count = len(records) - len(set(map(tuple, records)))
        expected.append(
            (
                path,
                len(records),
                sum(n < 0 for n in width_diffs),
                sum(n > 0 for n in width_diffs),
                duplicate_count,
            )
        )
    assert_rows(inbox.audit_csv_records(spark, data.folder), expected)


def test_inferred_csv_types(spark, data):
    type_checks = {
        "bigint": lambda text: re.fullmatch(r"[+-]?\d+", text)
        and -(2**63) <= int(text) < 2**63,
        "double": brute_force.NUMBER_PATTERN.fullmatch,
        "date": to_date,
        "timestamp": lambda text: to_timestamp(
            text, "%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S"
        ),
    }
    expected = []
    for path, content in data.files("orders").items():
        for name in (parse_csv_records(content) or [[]])[0]:
            values = [
                row[name].strip(" ")
                for row in parse_csv_rows(content)
                if row[name] is not None
            ]
            matching_types = (
                type_name
                for type_name, check in type_checks.items()
                if values and all(map(check, values))
            )
            expected.append((path, name, len(values), next(matching_types, "string")))
    assert_rows(profiles.infer_csv_types(spark, data.folder), expected)


def parse_refund(line):
    fields = [
        None if field in ("", "NULL") else field
        for field in next(csv.reader([line], delimiter=";"))
    ]
    if len(fields) == 5:
        refund_date = to_date(fields[2], "%d.%m.%Y")
        amount = to_money(fields[3] and fields[3].translate(str.maketrans(",.", ".,")))
        if (refund_date or not fields[2]) and (amount is not None or not fields[3]):
            return (*fields[:2], refund_date, amount, fields[4], None)
    return (*[None] * 5, line)


def test_refunds(warehouse, data, tmp_path):
    files = data.files("refunds")
    texts = {
        path: gzip.decompress(content).decode("latin-1")
        for path, content in files.items()
        if content[:1] == b"\x1f"
    }
    expected = [
        (path, *parse_refund(line))
        for path, text in texts.items()
        for line in re.split("\r?\n", text)
        if line
    ]
    assert_rows(
        file_scans.read_refunds(warehouse, write_files(tmp_path, files)), expected
    )
    assert (
        reported_paths(warehouse, file_scans.READ_ERRORS_TABLE)
        == files.keys() - texts.keys()
    )


def test_till_records(spark, data, tmp_path):
    files, expected = data.files("tills"), []
    for path, content in files.items():
        for line in re.split("\r?\n", content.decode()):
            *fields, cents = (
                line[start:end].strip(" ") or None
                for start, end in ((1, 4), (4, 16), (16, 36), (36, 45))
            )
            if line.startswith("D"):
                expected.append(
                    (
                        path,
                        *fields,
                        int(cents) if re.fullmatch(r"[+-]?\d+", cents or "") else None,
                    )
                )
    assert_rows(
        file_scans.read_till_records(spark, write_files(tmp_path, files)), expected
    )


def test_price_lists(spark, data, tmp_path):
    files = data.files("prices")
    # Add a deliberately truncated copy of each price list.
    input_dir = write_files(
        tmp_path,
        files | {f"{path}.cut": content[:-20] for path, content in files.items()},
    )
    result = file_scans.read_price_lists(spark, input_dir)
    records = [
        row | {"path": path}
        for path in files
        for row in pq.read_table(io.BytesIO(files[path])).to_pylist()
    ]
    assert_rows(result, [tuple(map(record.get, result.columns)) for record in records])


def flatten_basket(basket):
    shipping = basket.get("ship") or {}
    basket_fields = (
        basket.get("basket_id"),
        basket.get("account_no"),
        shipping.get("city"),
        shipping.get("postcode"),
    )
    lines = [
        (
            position,
            line.get("sku"),
            line["qty"] if type(line.get("qty")) is int else None,
            line.get("price"),
        )
        for position, line in enumerate(basket.get("lines") or [], start=1)
    ]
    return [(*basket_fields, *line) for line in lines or [(None,) * 4]]


def test_baskets(warehouse, data, tmp_path):
    files = data.files("baskets")
    expected = []
    malformed_records = []
    for path, content in files.items():
        for line in filter(None, content.decode().split("\n")):
            try:
                expected += [(path, *row) for row in flatten_basket(json.loads(line))]
            except ValueError:
                malformed_records.append((path, line))
    assert_rows(
        file_loads.load_baskets(warehouse, write_files(tmp_path, files)), expected
    )
    assert_rows(
        warehouse.table("landing.baskets_rejects").read_as(
            "path string, record string"
        ),
        malformed_records,
    )


def test_invoices(warehouse, data, tmp_path):
    files = data.files("invoices")
    expected = []
    truncated_paths = set()
    for path, content in files.items():
        try:
            for _, invoice in ElementTree.iterparse(io.BytesIO(content)):
                if invoice.tag == "invoice":
                    texts = (
                        invoice.findtext(name, "")
                        for name in ("order_id", "total", "memo")
                    )
                    order_id, total, memo = (text.strip() or None for text in texts)
                    quantities = [
                        int(line.findtext("qty")) for line in invoice.findall("line")
                    ]
                    invoice_fields = (path, invoice.get("id"), invoice.get("currency"))
                    expected.append(
                        (
                            *invoice_fields,
                            order_id,
                            to_money(total),
                            memo,
                            len(quantities),
                            sum(quantities),
                        )
                    )
        except ElementTree.ParseError:
            truncated_paths.add(path)
    assert_rows(
        file_loads.load_invoices(warehouse, write_files(tmp_path, files)), expected
    )
    assert reported_paths(warehouse, "landing.invoices_rejects") == truncated_paths


def find_sheet_by_header(content, header_row, column, header_name):
    """Find the sheet with `header_name` in the given header cell.

    Return the rows below the header as {row number: {column letter: value}}, or None if there is no such sheet.
    """
    with suppress(BadZipFile), ZipFile(io.BytesIO(content)) as archive:
        strings = [
            "".join(item.itertext())
            for item in ElementTree.fromstring(archive.read("xl/sharedStrings.xml"))
        ]
        parsers = {
            "s": lambda text: strings[int(text)],
            "b": lambda text: text == "1",
            "n": float,
        }
        for sheet_path in (
            path for path in archive.namelist() if path.startswith("xl/worksheets/")
        ):
            rows = {}
            for cell in ElementTree.fromstring(archive.read(sheet_path)).iterfind(
                ".//{*}c"
            ):
                if text := cell.findtext("{*}v") or cell.findtext("{*}is/{*}t"):
                    column_letter, row_number = cell.get("r")[0], int(cell.get("r")[1:])
                    rows.setdefault(row_number, {})[column_letter] = parsers.get(
                        cell.get("t", "n"), str
                    )(text)
            if rows.get(header_row, {}).get(column) == header_name:
                return {
                    row_number: cells
                    for row_number, cells in rows.items()
                    if row_number > header_row
                }
    return None


def test_budgets(warehouse, data, tmp_path):
    files, expected = data.files("budgets"), []
    sheets = {
        path: find_sheet_by_header(content, 1, "B", "period")
        for path, content in files.items()
    }
    for path, rows in sheets.items():
        for row_number, cells in (rows or {}).items():
            store, serial_date, category, amount, approved = map(cells.get, "ABCDE")
            period = serial_date and date(1899, 12, 30) + timedelta(serial_date)
            expected.append(
                (
                    path,
                    row_number,
                    store,
                    period,
                    category,
                    to_double(str(amount)),
                    approved,
                )
            )
    assert_rows(
        file_loads.load_budgets(warehouse, write_files(tmp_path, files)), expected
    )
    assert reported_paths(warehouse, "landing.budgets_rejects") == {
        path for path in sheets if sheets[path] is None
    }


def test_adjustments(spark, warehouse, data):
    sheets = {
        path: find_sheet_by_header(content, 3, "C", "reason")
        for path, content in data.files("budgets").items()
    }
    expected = [
        (
            path,
            row_number,
            cells.get("B"),
            cells.get("C"),
            cells["D"] if type(cells.get("D")) is float else None,
        )
        for path, rows in sheets.items()
        for row_number, cells in (rows or {}).items()
        if cells.keys() & set("BCD")
    ]
    assert_rows(file_scans.scan_excel_sheet(spark, data.folder, warehouse), expected)
    assert reported_paths(warehouse, file_scans.READ_ERRORS_TABLE) == {
        path for path in sheets if sheets[path] is None
    }


def fernet_decrypt(spark, token, key):
    """Return a Fernet token's timestamp and plaintext, or None if authentication fails."""
    with suppress(ValueError):
        token_bytes = base64.urlsafe_b64decode(token)
        key_bytes = base64.urlsafe_b64decode(key)
        if (
            hmac.digest(key_bytes[:16], token_bytes[:-32], "sha256")
            == token_bytes[-32:]
        ):
            encrypted_at = datetime(1970, 1, 1) + timedelta(
                seconds=int.from_bytes(token_bytes[1:9])
            )
            return encrypted_at, aes_cbc(
                spark,
                key_bytes[16:],
                token_bytes[9:25],
                token_bytes[25:-32],
                encrypt=False,
            )
    return None


def test_encrypted_payouts(spark, warehouse, data):
    expected_audit, payouts = [], []
    query = "SELECT path, key_name, token, encryption_key FROM sealed_files LEFT JOIN file_keys USING (key_name)"
    for path, key_name, token, key in data.rows(query):
        if not (decrypted := key and fernet_decrypt(spark, token, key)):
            expected_audit.append(
                (path, key_name, "invalid" if key else "no_key", None, None)
            )
            continue
        expected_audit.append((path, key_name, "ok", decrypted[0], len(decrypted[1])))
        for row in parse_csv_rows(decrypted[1]):
            payouts.append(
                row
                | {
                    "path": path,
                    "amount": to_money(row["amount"]),
                    "paid_on": to_date(row["paid_on"]),
                }
            )
    assert_rows(inbox.audit_encrypted_files(spark, data.folder), expected_audit)
    result = file_loads.ingest_encrypted_files(spark, data.folder, warehouse)
    assert_rows(result, project(payouts, result.columns))
    assert reported_paths(warehouse, "landing.payouts_rejects") == {
        row[0] for row in expected_audit if row[2] != "ok"
    }
