"""Parse CSV files stored in a `content` column, using each file's own header."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from loadbay.functions.casts import parse_text
from loadbay.functions.csv_text import (
    decode_text,
    first_record,
    split_fields,
    split_lines,
    split_records,
)
from loadbay.operators.profiles import infer_text_types
from loadbay.sources.rejects import FILE, get_upstream_error, get_metadata_columns
from loadbay.sources.settings import (
    Source,
    parse_declared_schema,
    is_enabled,
    option,
    reject_unknown_options,
)

DIALECT_OPTIONS = "sep delimiter quote escape encoding nullValue decimal dateFormat timestampFormat".split()


def get_separator(source: Source) -> str:
    return option(source, "sep", option(source, "delimiter", ","))


def get_dialect_chars(source: Source) -> tuple[str, str, str | None]:
    """Return the separator, quote and escape characters."""
    return (
        get_separator(source),
        option(source, "quote", '"') or "\0",
        option(source, "escape") or None,
    )


def cast_with_dialect(
    text: Column, target_type: DataType | str, source: Source
) -> Column:
    """Cast `text` to `target_type` using the `decimal`, `dateFormat` and `timestampFormat` options."""
    if (
        isinstance(target_type, FractionalType)
        and (decimal_separator := option(source, "decimal", ".")) != "."
    ):
        return parse_text(
            F.translate(text, decimal_separator + ".", "." + decimal_separator),
            target_type,
        )
    if isinstance(target_type, DateType) and (pattern := option(source, "dateFormat")):
        parsed_date = F.try_to_date(text, pattern)
        return F.when(F.year(parsed_date).between(1, 9999), parsed_date)
    if isinstance(target_type, TimestampType) and (
        pattern := option(source, "timestampFormat")
    ):
        return F.try_to_timestamp(text, F.lit(pattern))
    return parse_text(text, target_type)


def _text(source: Source) -> Column:
    return decode_text(F.col("content"), option(source, "encoding", "UTF-8"))


def _split_header_and_records(files_df: DataFrame, source: Source) -> DataFrame:
    """Return one row per file with `header` and `records` arrays. Headerless files use schema names or _c0, _c1..."""
    text = _text(source)
    dialect_chars = get_dialect_chars(source)
    comment = option(source, "comment")
    records = (
        split_records(text, *dialect_chars, comment)
        if is_enabled(option(source, "multiLine"))
        else split_lines(text, comment)
    )
    records_df = files_df.select(*get_metadata_columns(files_df), records.alias("all"))
    first_fields = split_fields(F.get("all", 0), *dialect_chars)
    if is_enabled(option(source, "header")):
        return records_df.select(
            *get_metadata_columns(files_df),
            first_fields.alias("header"),
            F.slice("all", 2, F.size("all")).alias("records"),
        )
    schema = parse_declared_schema(source)
    names = (
        F.lit(schema.names)
        if schema
        else F.transform(first_fields, lambda _, index: F.concat(F.lit("_c"), index))
    )
    return records_df.select(
        *get_metadata_columns(files_df),
        names.alias("header"),
        F.col("all").alias("records"),
    )


def _normalize_name(name: Column) -> Column:
    return F.lower(F.trim(name))


def _schema_from_headers(headers_df: DataFrame) -> StructType:
    """Build an all-string schema from the union of all headers, ordered by each column's earliest position."""
    names_df = headers_df.select(F.posexplode("header").alias("position", "name"))
    min_positions_df = names_df.groupBy(_normalize_name(F.col("name"))).agg(
        F.min("position"), F.min(F.trim("name"))
    )
    ordered_columns = sorted(
        (position, name) for _, position, name in min_positions_df.collect() if name
    )
    return StructType([StructField(name, StringType()) for _, name in ordered_columns])


def _infer_types(records_df: DataFrame, string_columns: Sequence[Column]) -> list[str]:
    cells_df = records_df.select(
        F.posexplode(F.array(*string_columns)).alias("position", "text")
    )
    inferred_types = dict(
        infer_text_types(cells_df, "text", ["position"])
        .select("position", "inferred_type")
        .collect()
    )
    return [
        inferred_types.get(position, "string")
        for position in range(len(string_columns))
    ]


def parse_csv_files(files_df: DataFrame, source: Source) -> DataFrame:
    """Parse CSV files into one row per record, resolving columns by name against each file's header.

    Name matching ignores case and surrounding spaces; for duplicate names, the first is used. Empty and
    missing fields become null, and extra fields are ignored. Supports `DIALECT_OPTIONS`, `header`,
    `comment`, `multiLine` and `inferSchema`. Without a `schema`, a first pass collects the names from all headers.
    """
    reject_unknown_options(
        source, *DIALECT_OPTIONS, "header", "comment", "multiLine", "inferSchema"
    )
    split_files_df = _split_header_and_records(files_df, source)
    schema = parse_declared_schema(source) or _schema_from_headers(split_files_df)
    header = F.transform("header", _normalize_name)
    positions = F.transform(
        F.lit(schema.names),
        lambda name: F.array_position(header, _normalize_name(name)) - 1,
    )
    fields_df = (
        split_files_df.withColumn("positions", positions.cast("array<int>"))
        .withColumn("record", F.explode_outer("records"))
        .filter(F.col("record").isNotNull() | get_upstream_error(files_df).isNotNull())
        .withColumn("fields", split_fields(F.col("record"), *get_dialect_chars(source)))
    )
    string_columns = [
        F.expr(f"nullif(get(fields, positions[{index}]), '')")
        for index in range(len(schema))
    ]
    if null_value := option(source, "nullValue"):
        string_columns = [
            F.nullif(column, F.lit(null_value)) for column in string_columns
        ]
    types = [field.dataType for field in schema]
    if (
        string_columns
        and is_enabled(option(source, "inferSchema"))
        and not source.get("schema")
    ):
        types = _infer_types(fields_df, string_columns)
    typed_columns = (
        cast_with_dialect(column, target_type, source).alias(name)
        for column, target_type, name in zip(string_columns, types, schema.names)
    )
    return fields_df.select(*get_metadata_columns(files_df), *typed_columns)


def csv_values(files_df: DataFrame, **options: Any) -> DataFrame:
    """Unpivot CSV files with headers into one row per field: `path`, original `column_name` and `value` (null if empty).

    Header-only files produce one null value per column so that their columns still appear in the output.
    """
    source = {"options": {**options, "header": True}}
    split_files_df = _split_header_and_records(
        files_df.withColumnRenamed("path", FILE), source
    )
    records_df = split_files_df.select(
        FILE, "header", F.explode_outer("records").alias("record")
    )
    fields_df = records_df.select(
        FILE,
        "header",
        split_fields(F.col("record"), *get_dialect_chars(source)).alias("fields"),
    )
    cells_df = fields_df.select(
        FILE,
        "header",
        "fields",
        F.posexplode("header").alias("position", "column_name"),
    )
    return cells_df.filter(
        F.array_position("header", F.col("column_name")) == F.col("position") + 1
    ).select(
        F.col(FILE).alias("path"),
        "column_name",
        F.nullif(F.get("fields", "position"), F.lit("")).alias("value"),
    )


def count_record_defects(files_df: DataFrame, **options: Any) -> DataFrame:
    """Count total records, records with fewer or more fields than the header, and duplicates for each `path`."""
    source = {"options": {**options, "header": True}}
    field_counts = F.transform(
        "records",
        lambda record: F.size(split_fields(record, *get_dialect_chars(source))),
    )
    field_counts_df = _split_header_and_records(
        files_df.withColumnRenamed("path", FILE), source
    ).withColumn("widths", field_counts)
    return field_counts_df.selectExpr(
        f"{FILE} AS path",
        "size(records) AS records",
        "size(filter(widths, width -> width < size(header))) AS short_records",
        "size(filter(widths, width -> width > size(header))) AS overlong_records",
        "size(records) - size(array_distinct(records)) AS repeated_records",
    )


def header_drift(
    files_df: DataFrame, expected_columns: Sequence[str], **options: Any
) -> DataFrame:
    """Return the `missing` and `extra` header columns for each `path`, using exact name matching."""
    source = {"options": options}
    separator = get_separator(source)
    first_records_df = files_df.select(
        "path", first_record(_text(source), separator).alias("record")
    )
    headers_df = first_records_df.select(
        "path",
        F.coalesce(split_fields(F.col("record"), separator), F.array()).alias("header"),
    )
    expected_names = F.lit(list(expected_columns))
    return headers_df.select(
        "path",
        F.filter(expected_names, lambda name: ~F.array_contains("header", name)).alias(
            "missing"
        ),
        F.filter("header", lambda name: ~F.array_contains(expected_names, name)).alias(
            "extra"
        ),
    )
