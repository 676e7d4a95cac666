"""Tests for file and custom sources. All malformed files are synthetic test data."""

import gzip
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from loadbay import Secrets, read_source, register_source
from loadbay.errors import SourceError
from loadbay.sources import compressed
from loadbay.sources.rejects import get_read_errors, get_valid_rows
from tests.helpers import assert_rows, write_files


@pytest.fixture
def read(spark, tmp_path):
    def read_files(files, file_format, schema=None, **options):
        input_dir = write_files(tmp_path / "in box+é", files)
        source = {
            "type": "file",
            "path": input_dir,
            "format": file_format,
            "schema": schema,
            "path_column": "path",
        }
        return read_source(
            spark, {**source, "options": {"recursiveFileLookup": True, **options}}
        )

    return read_files


@pytest.mark.parametrize(
    ("file_format", "options"),
    [
        ("csv", {"header": True, "inferSchema": True}),
        ("json", {}),
        ("xml", {"rowTag": "row"}),
        ("orc", {}),
        ("parquet", {}),
    ],
)
def test_reads_builtin_spark_formats(spark, frame, tmp_path, file_format, options):
    df = frame("id bigint, name string", (2**40, "é,b"), (2, None))
    df.write.format(file_format).options(**options).save(str(tmp_path / "data"))
    source = {
        "type": "file",
        "path": str(tmp_path / "data"),
        "format": file_format,
        "options": options,
    }
    assert_rows(read_source(spark, source), df)


@pytest.mark.parametrize(
    ("source", "complaint"),
    [
        ({"type": "file", "format": "orc"}, "lacks path"),
        ({"type": "file", "path": "/data"}, "lacks format"),
        (
            {"type": "file", "path": "/no/such/folder", "format": "parquet"},
            "PATH_NOT_FOUND",
        ),
        ({"type": "api", "format": "no_such_source"}, "no_such_source"),
    ],
)
def test_invalid_source_raises_source_error(spark, source, complaint):
    with pytest.raises(SourceError, match=complaint):
        read_source(spark, source)


def test_paths_are_relative_and_unescaped(read):
    relative_path = "sub dir/a (1)+50%41 é.txt"
    assert_rows(read({relative_path: "x"}, "text"), [(relative_path, "x")])


def test_csv_by_header_resolves_columns_per_file(read):
    files = {
        "a.csv": b'\xef\xbb\xbfID, Note ,id\r\n1,"two\r\nlines, ""quoted"" \\",9\r\n\r\n2\r\n',
        "b.csv": 'other,note,id\nx, padded ,3,surplus\nx,"",\n',
        "header only.csv": "id,note",
        "empty.csv": "",
    }
    note = 'two\r\nlines, "quoted" \\'
    expected = [
        ("a.csv", 1, note),
        ("a.csv", 2, None),
        ("b.csv", 3, " padded "),
        ("b.csv", None, None),
    ]
    assert_rows(
        read(files, "csv_by_header", "id int, note string", multiLine=True), expected
    )
    assert read(files, "csv_by_header", multiLine=True).columns == [
        "path",
        "ID",
        "other",
        "Note",
    ]


def test_csv_by_header_infers_types_and_rejects_unsupported_options(read):
    files = {"a.csv": "n,x,day,none\n1,2,2026-03-01\nNA,2.5,NA"}
    df = read(files, "csv_by_header", inferSchema=True, nullValue="NA").drop("path")
    assert df.dtypes == [
        ("n", "bigint"),
        ("x", "double"),
        ("day", "date"),
        ("none", "string"),
    ]
    assert_rows(df, [(1, 2.0, date(2026, 3, 1), None), (None, 2.5, None, None)])
    with pytest.raises(SourceError, match="no option lineSep"):
        read(files, "csv_by_header", lineSep=";")


def test_delimited_validates_lines_against_schema(read):
    valid_lines = ['"a;é";01.03.2026;-1,5', "NULL;;NULL"]
    invalid_lines = [
        "a;01.03.2026",
        "a;01.03.2026;1;x",
        "a;30.02.2026;1",
        "a;2026-03-01;1",
        "a;1.3.2026;1",
        "a;;1.50",
        "a;;1e20",
    ]
    gzip_bytes = gzip.compress(
        "\r\n".join([*valid_lines, "", *invalid_lines]).encode("latin-1")
    )
    df = read(
        {"unsuffixed": gzip_bytes, "cut.gz": gzip_bytes[:-9], "plain.gz": "a;;"},
        "delimited",
        "name string, day date, amount decimal(12,2)",
        compression="gzip",
        encoding="ISO-8859-1",
        sep=";",
        nullValue="NULL",
        dateFormat="dd.MM.yyyy",
        decimal=",",
    )
    assert_rows(
        get_valid_rows(df).drop("path"),
        [("a;é", date(2026, 3, 1), Decimal("-1.5")), (None, None, None)],
    )
    expected_errors = [
        ("cut.gz", None),
        ("plain.gz", None),
        *(("unsuffixed", line) for line in invalid_lines),
    ]
    assert_rows(get_read_errors(df).select("path", "record"), expected_errors)


def test_large_gzip_is_decompressed_in_chunks_without_splitting_lines(
    read, monkeypatch
):
    monkeypatch.setattr(compressed, "_CHUNK_BYTES", 1000)
    gzip_bytes = gzip.compress("\n".join(map(str, range(5000))).encode())
    assert_rows(
        read({"a.gz": gzip_bytes}, "delimited", "n int", compression="gzip").select(
            "n"
        ),
        zip(range(5000)),
    )


def test_fixed_width_positions_count_characters(read):
    df = read(
        {"a.txt": "H\r\nD📦é  -12\r\nD a\rb***\nD x\nD\nT 4"},
        "fixed_width",
        "label string, cents bigint",
        record_prefix="D",
        positions={"label": [2, 5], "cents": [6, 8]},
    )
    assert_rows(
        df.drop("path"), [("📦é", -12), ("a\rb", None), ("x", None), (None, None)]
    )


def test_malformed_json_lines_are_reported_as_read_errors(read):
    df = read(
        {"a.jsonl": b'\xef\xbb\xbf{"n":1}\r\n\n{"n":"two"}\n{"n":3\n[{"n":4}]'},
        "json_lines",
        "n int",
    )
    assert_rows(get_valid_rows(df), [("a.jsonl", 1), ("a.jsonl", None)])
    assert_rows(get_read_errors(df).select("record"), [('{"n":3',), ('[{"n":4}]',)])


def test_extended_json_strips_type_wrappers(read):
    lines = [
        '{"_id":{"$oid":"ab12"},"n":{"$numberLong":"9007199254740993"},"at":{"$date":"2026-03-08T03:30:00.5+01:00"}}',
        '{"_id":"plain","n":2,"at":{"$date":{"$numberLong":"-1000"}},"prices":[{"$numberDecimal":"0.10"},1.5]}',
        '{"_id":{"other":"x"},"n":{"$numberInt":"x"}}',
    ]
    schema = "_id string, n bigint, at timestamp_ntz, prices array<decimal(5,2)>"
    assert_rows(
        get_valid_rows(
            read({"a.json": "\n".join(lines)}, "extended_json", schema)
        ).drop("path"),
        [
            ("ab12", 9007199254740993, datetime(2026, 3, 8, 2, 30, 0, 500_000), None),
            (
                "plain",
                2,
                datetime(1969, 12, 31, 23, 59, 59),
                [Decimal("0.1"), Decimal("1.5")],
            ),
            (None, None, None, None),
        ],
    )


def test_truncated_xml_returns_complete_elements_and_reports_error(read):
    files = {
        "whole.xml": '<all><item id="1"/><item id="2"></item></all>\n',
        "none.xml": "<all/>",
        "inside.xml": '<all><item id="3"></item><item id="4"><na',
        "between.xml": '<all><item id="5"></item>',
    }
    df = read(files, "checked_xml", "_id int", rootTag="all", rowTag="item")
    assert_rows(get_valid_rows(df).select("_id"), zip([1, 2, 3, 5]))
    assert_rows(
        get_read_errors(df).filter("error LIKE '%cut short'").select("path"),
        zip(["inside.xml", "between.xml"]),
    )


def test_registered_reader_is_resolved_by_name_and_enforces_required_options(spark):
    register_source(
        "counter",
        lambda session, source: session.range(source["options"]["end"]),
        ["end"],
    )
    assert (
        read_source(
            spark, {"type": "api", "format": "counter", "options": {"end": 3}}
        ).count()
        == 3
    )
    with pytest.raises(SourceError, match="lacks end"):
        read_source(spark, {"type": "api", "format": "counter"})


def test_secrets_are_passed_to_reader_and_redacted_in_errors(spark):
    def failing_reader(session, source):
        raise PermissionError(
            f"{source['options']['user']} may not use {source['options']['apiKey']}"
        )

    register_source("refusing", failing_reader, ["apiKey"])
    secret_config = {
        "secret_provider": "vault",
        "secret_name": "shop",
        "secret_options": {"apiKey": "key"},
    }
    # Dummy API key, not a real credential.
    secrets = Secrets(vault=lambda name: {"key": "made-up-key"})
    with pytest.raises(SourceError, match=r"loader may not use \*\*\*"):
        read_source(
            spark,
            {
                "type": "api",
                "format": "refusing",
                "options": {"user": "loader"},
                **secret_config,
            },
            secrets,
        )


def test_reads_custom_python_data_source(spark):
    class PageReader(DataSourceReader):
        def __init__(self, pages):
            self.pages = pages

        def partitions(self):
            return [InputPartition(page) for page in range(self.pages)]

        def read(self, partition):
            yield (partition.value,)

    class Pages(DataSource):
        def schema(self):
            return "page int"

        def reader(self, schema):
            return PageReader(int(self.options["pages"]))

    spark.dataSource.register(Pages)
    assert_rows(
        read_source(spark, {"type": "api", "format": "Pages", "options": {"pages": 3}}),
        zip(range(3)),
    )
