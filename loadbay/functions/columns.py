"""Helpers for building safe column references and literals, and for combining predicates."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from datetime import date
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_name(name: str) -> str:
    """Quote `name` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_text(value: str | None) -> str:
    """Quote `value` as a SQL literal. Dollar signs are escaped because Spark substitutes `${...}` in statements."""
    if value is None:
        return "NULL"
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def column(name: str) -> Column:
    """Return the top-level column `name`, without treating dots as nested field access."""
    return F.col(quote_name(name))


def columns(names: Iterable[str]) -> list[Column]:
    return [column(name) for name in names]


def normalize_column_list(names: str | Iterable[str] | None) -> tuple[str, ...]:
    """Normalize a spec's column names (None, a single name or a list) to a tuple."""
    return (
        (names,) if isinstance(names, str) else tuple(str(name) for name in names or ())
    )


def literal(value: Any) -> Column:
    """Create a literal column like `F.lit`, but pass dates as SQL text.

    The JVM's legacy calendar shifts some dates and rejects early years.
    """
    return F.expr(f"DATE '{value}'") if type(value) is date else F.lit(value)


def null_safe_isin(name: str, values: Iterable[Any]) -> Column:
    """Return whether the column `name` is in `values`, where None matches null."""
    values = list(values)
    in_values = column(name).isin(
        [literal(value) for value in values if value is not None]
    )
    return in_values | column(name).isNull() if None in values else in_values


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def all_not_null(names: Iterable[str]) -> Column:
    return all_of(column(name).isNotNull() for name in names)


def matching_labels(conditions: Iterable[tuple[str, Column]]) -> Column:
    """Return an array of the labels whose condition is true, in input order."""
    empty = F.array().cast("array<string>")
    return F.concat(
        empty,
        *(
            F.when(condition, F.lit([label])).otherwise(empty)
            for label, condition in conditions
        ),
    )


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive `withColumn` expression in a generator so that predicate pushdown can't re-evaluate it."""
    return F.explode(F.array(value))
