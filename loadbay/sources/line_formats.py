"""Parsers for formats with one record per line. Each takes a DataFrame with `_file` and `line` columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from loadbay.functions.casts import NUMBER_PATTERN, parse_text, epoch_to_timestamp_ntz
from loadbay.functions.columns import all_of, column
from loadbay.functions.csv_text import split_fields
from loadbay.operators.json_text import (
    ScalarReader,
    scalar_or_its_text,
    with_json_object,
)
from loadbay.sources.csv_files import (
    DIALECT_OPTIONS,
    cast_with_dialect,
    get_dialect_chars,
)
from loadbay.sources.rejects import (
    ERROR,
    FILE,
    RECORD,
    get_upstream_error,
    get_metadata_columns,
)
from loadbay.sources.settings import (
    Source,
    parse_declared_schema,
    option,
    options,
    reject_unknown_options,
    require_settings,
)

# Extended JSON wrapper keys for string-encoded ids and numbers.
_VALUE_WRAPPERS = (
    "$oid",
    "$numberInt",
    "$numberLong",
    "$numberDouble",
    "$numberDecimal",
)


def parse_fixed_width(lines: DataFrame, source: Source) -> DataFrame:
    """Parse fixed-width lines into the `schema` columns using the `positions` option: {column: [start, end]}.

    Character positions are 1-based and inclusive. Fields are trimmed and become null if empty or
    unparseable. If the `record_prefix` option is set, lines without that prefix are skipped.
    """
    require_settings(source, "schema")
    require_settings(options(source), "positions")

    def parse_field(field: StructField) -> Column:
        start, end = option(source, "positions")[field.name]
        text = F.nullif(F.trim(F.substring("line", start, end - start + 1)), F.lit(""))
        return parse_text(
            text,
            field.dataType,
            NUMBER_PATTERN if isinstance(field.dataType, NumericType) else None,
        )

    is_record = F.col("line").startswith(option(source, "record_prefix", ""))
    fields = (
        parse_field(field).alias(field.name) for field in parse_declared_schema(source)
    )
    return lines.filter(is_record | get_upstream_error(lines).isNotNull()).select(
        *get_metadata_columns(lines), *fields
    )


def parse_delimited(lines: DataFrame, source: Source) -> DataFrame:
    """Parse headerless CSV lines, strictly enforcing the declared `schema`.

    Accepts the `DIALECT_OPTIONS`, including `decimal` for the decimal separator. A line with the wrong
    number of fields, or with a value that can't be cast to its column type, is a read error.
    """
    require_settings(source, "schema")
    reject_unknown_options(source, *DIALECT_OPTIONS, "compression")
    schema = parse_declared_schema(source)
    null_values = ["", option(source, "nullValue", "")]
    fields = F.transform(
        split_fields(F.col("line"), *get_dialect_chars(source)),
        lambda text: F.when(~text.isin(null_values), text),
    )
    raw_values = {
        field.name: F.get("_fields", index) for index, field in enumerate(schema)
    }
    typed_df = lines.select(
        *get_metadata_columns(lines),
        F.col("line").alias(RECORD),
        fields.alias("_fields"),
    ).withColumns(
        {
            field.name: cast_with_dialect(
                raw_values[field.name], field.dataType, source
            )
            for field in schema
        }
    )
    all_parsed = all_of(
        text.isNull() | column(name).isNotNull() for name, text in raw_values.items()
    )
    is_valid = F.col("_is_good")
    return typed_df.withColumn(
        "_is_good", (F.size("_fields") == len(schema)) & all_parsed
    ).select(
        FILE,
        *(F.when(is_valid, column(name)).alias(name) for name in schema.names),
        F.coalesce(
            get_upstream_error(lines),
            F.when(~is_valid, "the line doesn't fit the schema"),
        ).alias(ERROR),
        F.when(~is_valid, F.col(RECORD)).alias(RECORD),
    )


def parse_json_lines(
    lines: DataFrame, source: Source, read_scalar: ScalarReader = scalar_or_its_text
) -> DataFrame:
    """Parse JSON Lines with the declared `schema`. A line that isn't one complete object is a read error.

    Unlike with Spark's JSON reader, a type mismatch nulls only the affected value.
    """
    require_settings(source, "schema")
    is_malformed = F.col("_object").isNull()
    return with_json_object(
        lines, "_object", F.col("line"), parse_declared_schema(source), read_scalar
    ).select(
        FILE,
        "_object.*",
        F.coalesce(
            get_upstream_error(lines),
            F.when(is_malformed, "the line isn't one complete JSON object"),
        ).alias(ERROR),
        F.when(is_malformed, F.col("line")).alias(RECORD),
    )


def _extended_json_scalar(value: Column, target: DataType) -> Column:
    def unwrap(type_name: str, *wrappers: str) -> Column:
        return F.try_variant_get(
            value, "$" + "".join(f"['{wrapper}']" for wrapper in wrappers), type_name
        )

    if isinstance(target, DateType | TimestampType | TimestampNTZType):
        epoch_millis = unwrap("bigint", "$date", "$numberLong")
        epoch_timestamp = F.timestamp_micros(F.try_multiply(epoch_millis, F.lit(1000)))
        unwrapped = F.coalesce(
            epoch_timestamp, unwrap("string", "$date").try_cast("timestamp")
        )
        if not isinstance(target, TimestampType):
            unwrapped = epoch_to_timestamp_ntz(
                "MICROSECOND", F.unix_micros(unwrapped)
            ).cast(target)
    else:
        unwrapped = F.coalesce(
            *(unwrap("string", wrapper) for wrapper in _VALUE_WRAPPERS)
        ).try_cast(target)
    return F.coalesce(scalar_or_its_text(value, target), unwrapped)


def parse_extended_json(lines: DataFrame, source: Source) -> DataFrame:
    """Like `parse_json_lines`, but for MongoDB-style Extended JSON, which wraps types that JSON can't represent.

    Ids, 64-bit integers, decimals and timestamps, such as `{"$numberLong": "7"}`, are unwrapped and cast to
    the declared type. Columns without a time zone get their values in UTC.
    """
    return parse_json_lines(lines, source, _extended_json_scalar)
