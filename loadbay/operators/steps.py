"""The transformation steps of a spec: rename, cast, expr and running."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from loadbay.errors import TransformError, reported_as
from loadbay.functions.casts import full_match, parse_text
from loadbay.functions.columns import column
from loadbay.operators.json_text import with_json_object
from loadbay.operators.running import RunningAggregate, with_running_aggregate

Step = Mapping[str, Mapping[str, Any]]
CastTarget = str | Mapping[str, Any]

# SQL that depends on randomness, the current time, partitioning or row order, other tables, or code outside Spark.
_NONDETERMINISTIC_KEYWORDS = {
    *("rand", "randn", "random", "randstr", "shuffle", "uniform", "uuid"),
    *(
        "curdate",
        "current_date",
        "current_time",
        "current_timestamp",
        "localtimestamp",
        "now",
        "unix_timestamp",
    ),
    *("input_file_name", "monotonically_increasing_id", "over", "spark_partition_id"),
    *("from", "table"),
    *("java_method", "reflect", "try_reflect"),
}
_QUALIFIED_CALL = r"\.[\s`]*\w+[\s`]*\("


def rename_column(rows: DataFrame, name: str, new_name: str) -> DataFrame:
    """Rename a column, preserving its position. Matching is case-insensitive, and a missing column is ignored."""
    other_columns = {
        col_name.lower()
        for col_name in rows.columns
        if col_name.lower() != name.lower()
    }
    if len(other_columns) < len(rows.columns) and new_name.lower() in other_columns:
        raise TransformError(f"renaming {name} would give two columns named {new_name}")
    return rows.toDF(
        *(
            new_name if col_name.lower() == name.lower() else col_name
            for col_name in rows.columns
        )
    )


@dataclass(frozen=True)
class Cast:
    """Cast options, specified in a step as either a type name or a mapping of these fields.

    `pattern` is a regular expression that a string must fully match to be parsed. With `strict`, a value that
    can't be cast fails the job instead of becoming null.
    """

    type: str
    pattern: str | None = None
    strict: bool = False

    @classmethod
    def of(cls, target: CastTarget) -> Cast:
        return cls(target) if isinstance(target, str) else cls(**target)


def cast_column(rows: DataFrame, name: str, target: CastTarget) -> DataFrame:
    """Cast a column, preserving its position. Strings cast to a struct are parsed as JSON."""
    cast, source_col = Cast.of(target), column(name)
    target_type = DataType.fromDDL(cast.type)
    if not isinstance(rows.select(source_col).schema[0].dataType, StringType):
        converted = source_col.try_cast(target_type)
    elif isinstance(target_type, StructType):
        json_col = (
            F.when(full_match(source_col, cast.pattern), source_col)
            if cast.pattern
            else source_col
        )
        rows = with_json_object(rows, "_converted", json_col, target_type)
        converted = F.col("_converted")
    else:
        converted = parse_text(source_col, target_type, cast.pattern)
    if cast.strict:
        cast_error = F.raise_error(
            F.lit(f"a value of {name} can't be read as {cast.type}")
        )
        converted = F.when(source_col.isNotNull(), F.coalesce(converted, cast_error))
    return rows.withColumn(name, converted).drop("_converted")


def derive_column(rows: DataFrame, name: str, sql: str) -> DataFrame:
    """Add or replace a column using any Spark SQL expression, including windows, generators, subqueries and UDFs."""
    return rows.withColumn(name, F.expr(str(sql)))


def accumulate_column(
    rows: DataFrame, name: str, settings: Mapping[str, Any]
) -> DataFrame:
    """Add or replace a column using a `RunningAggregate`. Unlike a SQL window, it splits skewed keys across tasks."""
    return with_running_aggregate(rows, name, RunningAggregate(**settings))


_STEP_KINDS = {
    "rename": rename_column,
    "cast": cast_column,
    "expr": derive_column,
    "running": accumulate_column,
}


def apply_steps(rows: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Apply `steps` and their entries in order, each to the output of the previous one."""
    for step_number, step in enumerate(steps, start=1):
        if (
            not isinstance(step, Mapping)
            or len(step) != 1
            or not step.keys() <= _STEP_KINDS.keys()
        ):
            raise TransformError(
                f"step {step_number} must be exactly one of {', '.join(_STEP_KINDS)}, not {step}"
            )
        ((kind, entries),) = step.items()
        with reported_as(TransformError, f"step {step_number} ({kind}) failed"):
            for name, argument in entries.items():
                rows = _STEP_KINDS[kind](rows, str(name), argument)
    return rows


def get_step_expressions(steps: Sequence[Step]) -> list[str]:
    """Return the SQL expressions of `expr` steps and the SQL equivalents of `running` steps."""
    expressions = [str(sql) for step in steps for sql in step.get("expr", {}).values()]
    return expressions + [
        RunningAggregate(**settings).sql
        for step in steps
        for settings in step.get("running", {}).values()
    ]


def has_window(expressions: Sequence[str]) -> bool:
    """Return whether any of the SQL `expressions` may contain a window function."""
    return any(re.search(r"\bover\b", sql, re.IGNORECASE) for sql in expressions)


def is_deterministic(spark: SparkSession, expressions: Sequence[str]) -> bool:
    """Return whether the SQL `expressions` are known to produce the same values on every evaluation of the same rows."""
    sql = " ".join(expressions).lower()
    tokens = set(re.findall(r"\w+", sql))
    if tokens & _NONDETERMINISTIC_KEYWORDS or re.search(_QUALIFIED_CALL, sql):
        return False
    user_functions = spark.sql("SHOW USER FUNCTIONS").collect() if tokens else []
    return tokens.isdisjoint(
        name.lower().rpartition(".")[2] for (name,) in user_functions
    )
