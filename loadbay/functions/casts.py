"""Safe casts that return null for unparseable values, regardless of the session's ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, FractionalType, IntegralType

INTEGER = r"[+-]?[0-9]++"
NUMBER_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
NON_FINITE_PATTERN = r"NaN|[+-]?Infinity"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
TIMESTAMP_PATTERN = rf"{DATE_PATTERN} {TIME_PATTERN}"
DATE_OR_TIMESTAMP_PATTERN = rf"{DATE_PATTERN}(?:[ T]{TIME_PATTERN})?"

# Smaller magnitudes round to zero in every decimal type, since the maximum scale is 38.
_SMALLEST_DECIMAL = 1e-40


def allow_padding(pattern: str, space: str = r"\s") -> str:
    """Extend `pattern` to allow any amount of leading and trailing `space`."""
    return f"{space}*+(?:{pattern}){space}*+"


def full_match(text: Column, pattern: str) -> Column:
    """Return whether `text` matches `pattern` in full."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_text(
    text: Column, target_type: DataType | str, pattern: str | None = None
) -> Column:
    """Parse `text` as `target_type`, returning null if it is malformed or out of range.

    Numbers must use decimal notation; Spark's built-in cast would also accept `1d` or `0x1p3`.
    If `pattern` is given, only text that fully matches it is parsed.
    """
    if isinstance(target_type, str):
        target_type = DataType.fromDDL(target_type)
    if isinstance(target_type, IntegralType):
        value = F.when(
            full_match(text, allow_padding(INTEGER)), text.try_cast(target_type)
        )
    elif isinstance(target_type, DecimalType):
        value = F.when(
            full_match(text, allow_padding(NUMBER_PATTERN)),
            _to_decimal(text, target_type),
        )
    elif isinstance(target_type, FractionalType):
        value = _to_floating_point(text, target_type)
    else:
        value = text.try_cast(target_type)
    return value if pattern is None else F.when(full_match(text, pattern), value)


def _to_decimal(text: Column, target_type: DecimalType) -> Column:
    # Short-circuit to zero: rescaling a number like 1e-999999999 digit by digit would stall the task.
    underflows = F.abs(text.try_cast("double")) < _SMALLEST_DECIMAL
    return F.when(underflows, F.lit(0).cast(target_type)).otherwise(
        text.try_cast(target_type)
    )


def _to_floating_point(text: Column, target_type: DataType) -> Column:
    value = text.try_cast(target_type)
    return F.when(
        full_match(text, allow_padding(NUMBER_PATTERN)), F.when(is_finite(value), value)
    ).when(full_match(text, allow_padding(NON_FINITE_PATTERN)), value)


def is_finite(number: Column) -> Column:
    """Return whether `number` is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(number) < float("inf")


def epoch_to_timestamp_ntz(unit: str, epoch_time: Column) -> Column:
    """Convert an epoch time in `unit`, such as 'SECOND', to TIMESTAMP_NTZ, ignoring the session time zone."""
    return F.timestamp_add(unit, epoch_time, F.expr("TIMESTAMP_NTZ '1970-01-01'"))
