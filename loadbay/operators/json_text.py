"""Strict JSON parsing using Spark's variant type.

`from_json` ignores trailing text after the first value, parses both `5` and `"5"` into a string column,
and may null out a whole array because of one mistyped element. A variant preserves each value's JSON
type, so here a type mismatch nulls only the affected value.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from loadbay.functions.columns import column, with_pushdown_barrier

# Converts a variant to a scalar type (not a struct, array or map).
ScalarReader = Callable[[Column, DataType], Column]

_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

# Randomized so that even adversarial input cannot contain this key.
_SENTINEL_KEY = f"end_{uuid.uuid4().hex[:12]}"

# Maps Spark type name prefixes to JSON types. Any other prefix is a JSON number.
_JSON_TYPES = {
    "STR": "string",
    "BIG": "integer",
    "BOO": "boolean",
    "OBJ": "object",
    "ARR": "array",
    "VOI": "null",
}


def _with_parsed_variants(df: DataFrame, text: Column, schema: DataType) -> DataFrame:
    """Parse `text` into `_outline`, which is null unless `text` is exactly one complete JSON value matching `schema`.

    For duplicate object keys, the last value wins. Spark exposes this only as a session config, so this
    function sets it on the session; it has no effect on JSON that Spark could already parse.
    """
    df.sparkSession.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")
    # The parser stops after one value. Finding the sentinel as the second element proves there was no trailing text.
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f',{{"{_SENTINEL_KEY}":0}}]'))
    )
    has_sentinel = F.try_variant_get(
        "_outline", f"$[1].{_SENTINEL_KEY}", "variant"
    ).isNotNull()
    value = F.try_variant_get(
        "_outline", "$[0]", StructType().add("_", schema).toDDL().removeprefix("_ ")
    )
    return df.withColumn("_outline", wrapped).withColumn(
        "_outline", with_pushdown_barrier(F.when(has_sentinel, value))
    )


def exact_scalar(value: Column, target: DataType) -> Column:
    """Cast a variant to `target`, returning null on a JSON type mismatch.

    Integral, other numeric and boolean targets require the corresponding JSON type; all others require a string.
    """
    actual_type = F.schema_of_variant(value)
    match target:
        case BooleanType():
            is_compatible = actual_type == "BOOLEAN"
        case IntegralType():
            is_compatible = actual_type == "BIGINT"
        case NumericType():
            is_compatible = ~actual_type.isin("STRING", "BOOLEAN")
        case _:
            is_compatible = actual_type == "STRING"
    return F.when(is_compatible, value.try_cast(target))


def scalar_or_its_text(value: Column, target: DataType) -> Column:
    """Like `exact_scalar`, but also coerce numbers and booleans when `target` is a string."""
    if isinstance(target, StringType):
        return F.when(~F.schema_of_variant(value).endswith(">"), value.try_cast(target))
    return exact_scalar(value, target)


def _variant_schema(target: DataType) -> DataType:
    """Return `target` with every scalar type replaced by a variant."""
    match target:
        case StructType():
            return StructType(
                [
                    StructField(field.name, _variant_schema(field.dataType))
                    for field in target
                ]
            )
        case ArrayType():
            return ArrayType(_variant_schema(target.elementType))
        case MapType():
            return MapType(StringType(), _variant_schema(target.valueType))
    return VariantType()


def _convert_variants(
    parsed: Column, target: DataType, read_scalar: ScalarReader
) -> Column:
    match target:
        case StructType():
            fields = {
                field.name: _convert_variants(
                    parsed[field.name], field.dataType, read_scalar
                )
                for field in target
            }
            return F.when(
                parsed.isNotNull(),
                F.struct(*(value.alias(name) for name, value in fields.items())),
            )
        case ArrayType():
            return F.transform(
                parsed,
                lambda item: _convert_variants(item, target.elementType, read_scalar),
            )
        case MapType():
            return F.transform_values(
                parsed,
                lambda _, value: _convert_variants(
                    value, target.valueType, read_scalar
                ),
            )
        case VariantType():
            return parsed
    return read_scalar(parsed, target)


def with_json_object(
    df: DataFrame,
    output_column: str,
    text: Column,
    schema: StructType | str,
    read_scalar: ScalarReader = exact_scalar,
) -> DataFrame:
    """Add `output_column`: `text` parsed as a `schema` struct, or null unless it is exactly one complete JSON object.

    Keys are case-sensitive. A field is null if it is missing, is JSON null or has the wrong type.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    parsed = _with_parsed_variants(df, text, _variant_schema(schema))
    return parsed.withColumn(
        output_column, _convert_variants(F.col("_outline"), schema, read_scalar)
    ).drop("_outline")


def json_fields(df: DataFrame, text_column: str) -> DataFrame:
    """Explode valid JSON objects in `text_column` into one row per top-level field, with `field_name` and `json_type`.

    The types are string, integer, number, boolean, object, array and null. A variant does not distinguish
    integers wider than 64 bits from other numbers, so those are checked against the raw JSON text.
    """
    text, value = column(text_column), F.col("_value")
    parsed = _with_parsed_variants(df, text, MapType(StringType(), VariantType()))
    fields = parsed.select("*", F.explode("_outline").alias("field_name", "_value"))
    type_prefix = F.substring(F.schema_of_variant(value), 1, 3)
    mapped_type = F.map_from_arrays(
        F.lit(list(_JSON_TYPES)), F.lit(list(_JSON_TYPES.values()))
    )[type_prefix]
    raw_entries = F.map_entries(F.from_json(text, "map<string,string>"))
    raw_entry = F.try_element_at(
        F.filter(raw_entries, lambda entry: entry["key"] == F.col("field_name")),
        F.lit(-1),
    )
    is_oversized_integer = (F.abs(value.try_cast("double")) >= 2.0**63) & raw_entry[
        "value"
    ].rlike(r"\A-?[0-9]++\z")
    json_type = F.coalesce(
        mapped_type, F.when(is_oversized_integer, "integer").otherwise("number")
    )
    return fields.withColumn("json_type", json_type).drop(
        "_outline", "_value", text_column
    )
