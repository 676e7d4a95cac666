"""Schema validation, enforcement and evolution. None of these functions trigger a Spark job."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Literal, NamedTuple

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    MapType,
    NullType,
    StructField,
    StructType,
)

from loadbay.errors import SchemaDriftError, SchemaError
from loadbay.functions.columns import column

# Lossless widening conversions for each type.
_WIDER_TYPES = {
    "tinyint": {"smallint", "int", "bigint", "double"},
    "smallint": {"int", "bigint", "double"},
    "int": {"bigint", "double"},
    "float": {"double"},
    "date": {"timestamp_ntz"},
}


class ColumnCheck(NamedTuple):
    column_name: str
    expected_type: str
    found_type: str | None
    verdict: Literal["ok", "missing", "mismatch"]


def _same_type(first: DataType, second: DataType) -> bool:
    return first.simpleString() == second.simpleString()


def _matches_type_name(actual_type: DataType, expected: str) -> bool:
    """Return whether `actual_type` matches `expected`, a DDL string (`array<int>`) or repr (`IntegerType()`)."""

    def strip_nullability(type_repr: str) -> str:
        return type_repr.replace(" ", "").replace(",True)", ")").replace(",False)", ")")

    if "Type(" in expected:
        return strip_nullability(expected) == strip_nullability(repr(actual_type))
    try:
        return _same_type(actual_type, DataType.fromDDL(expected))
    except PySparkException:
        return False


def compare_schema(
    schema: StructType, expected: Mapping[str, str]
) -> list[ColumnCheck]:
    """Check each expected column against `schema`. Names are case-sensitive and types are not widened."""
    checks = []
    for name, expected_type in expected.items():
        if name in schema.names:
            actual_type = schema[name].dataType
            status = (
                "ok"
                if _matches_type_name(actual_type, str(expected_type))
                else "mismatch"
            )
            checks.append(
                ColumnCheck(name, expected_type, actual_type.simpleString(), status)
            )
        else:
            checks.append(ColumnCheck(name, expected_type, None, "missing"))
    return checks


def require_schema(schema: StructType, expected: Mapping[str, str]) -> None:
    """Raise `SchemaError` for the first expected column that is missing or has the wrong type."""
    for name, expected_type, actual_type, status in compare_schema(schema, expected):
        if status == "missing":
            raise SchemaError(f"column {name} is missing")
        if status == "mismatch":
            raise SchemaError(f"column {name} is {actual_type}, not {expected_type}")


def widens_to(source: DataType, target: DataType) -> bool:
    """Return whether the `target` type can represent every value of the `source` type without loss."""
    if _same_type(source, target) or isinstance(source, NullType):
        return True
    match source, target:
        case DecimalType(), DecimalType():
            return (
                target.scale >= source.scale
                and target.precision - target.scale >= source.precision - source.scale
            )
        case ArrayType(), ArrayType():
            return widens_to(source.elementType, target.elementType)
        case MapType(), MapType():
            return widens_to(source.keyType, target.keyType) and widens_to(
                source.valueType, target.valueType
            )
        case StructType(), StructType():
            return source.names == target.names and all(
                widens_to(a.dataType, b.dataType) for a, b in zip(source, target)
            )
    return target.simpleString() in _WIDER_TYPES.get(source.simpleString(), ())


def _fields_by_name(schema: StructType) -> dict[str, StructField]:
    return {field.name.lower(): field for field in schema.toNullable()}


def conform(
    df: DataFrame,
    schema: StructType,
    *,
    new_columns: Literal["refuse", "drop", "keep"] = "refuse",
    fill_missing: bool = True,
    widen: bool = False,
) -> DataFrame:
    """Align `df` with `schema`, matching column names case-insensitively, or raise `SchemaDriftError`.

    Missing columns are filled with null if `fill_missing` is set, and narrower types are upcast if `widen` is set.
    With `new_columns="keep"`, extra columns are appended after those in `schema`.
    """
    if df.schema == schema:
        return df
    source_fields = _fields_by_name(df.schema)
    select_exprs = []
    for key, field in _fields_by_name(schema).items():
        source_field = source_fields.pop(key, None)
        if source_field is None and not fill_missing:
            raise SchemaDriftError(f"the batch lacks column {field.name}")
        source_type = NullType() if source_field is None else source_field.dataType
        is_compatible = (
            widens_to if widen or isinstance(source_type, NullType) else _same_type
        )
        if not is_compatible(source_type, field.dataType):
            raise SchemaDriftError(
                f"column {field.name} is stored as {field.dataType.simpleString()}, not {source_type.simpleString()}"
            )
        value = F.lit(None) if source_field is None else column(source_field.name)
        select_exprs.append(
            (
                value if source_type == field.dataType else value.cast(field.dataType)
            ).alias(field.name)
        )
    extra_columns = [field.name for field in source_fields.values()]
    if extra_columns and new_columns == "refuse":
        raise SchemaDriftError(f"the table has no column {', '.join(extra_columns)}")
    return df.select(
        *select_exprs,
        *(column(name) for name in extra_columns if new_columns == "keep"),
    )


def union_evolving(target_df: DataFrame | None, batch_df: DataFrame) -> DataFrame:
    """Union both DataFrames with schema evolution, putting target columns first and filling missing ones with null.

    If a column's types differ, the wider type is used. Any other type change raises `SchemaDriftError`, whereas
    Spark's own union would silently cast strings to numbers. If `target_df` is None, return `batch_df` unchanged.
    """
    if target_df is None:
        return batch_df
    fields = _fields_by_name(target_df.schema)
    for key, field in _fields_by_name(batch_df.schema).items():
        existing_field = fields.setdefault(key, field)
        if widens_to(existing_field.dataType, field.dataType):
            fields[key] = StructField(existing_field.name, field.dataType)
    schema = StructType(list(fields.values()))
    return conform(target_df, schema, widen=True).unionByName(
        conform(batch_df, schema, widen=True)
    )
