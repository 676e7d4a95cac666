"""Running sum, count, min and max per key, with hot keys split across tasks to handle skew."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, TimestampNTZType, TimestampType

from loadbay.errors import TransformError
from loadbay.functions.columns import column, normalize_column_list, quote_name
from loadbay.operators.hot_keys import slice_hot_keys


def _null_safe_add(before: Column, own: Column) -> Column:
    return F.coalesce(before + own, before, own)


# Functions that combine the aggregate of the preceding slices with the running value in the current slice.
_COMBINERS = {
    "sum": _null_safe_add,
    "count": _null_safe_add,
    "min": F.least,
    "max": F.greatest,
}


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate `function` over the column `of`, partitioned by `by` and ordered by `order_by`.

    `order_by` is an integer, date or timestamp column, optionally preceded by a coarser column of any type, such as
    the batch date. A count without `of` counts rows.
    """

    function: str
    by: str
    order_by: str | Sequence[str]
    of: str | None = None

    def __post_init__(self) -> None:
        if self.function not in _COMBINERS:
            raise TransformError(
                f"a running function is one of {', '.join(_COMBINERS)}, not {self.function}"
            )
        if self.of is None and self.function != "count":
            raise TransformError(
                f"a running {self.function} needs the column that it is of"
            )
        if not isinstance(self.by, str) or len(
            normalize_column_list(self.order_by)
        ) not in (1, 2):
            raise TransformError(
                "a running aggregate goes by one column, and is ordered by one or two"
            )

    @property
    def sql(self) -> str:
        """The equivalent SQL window expression."""
        value = "*" if self.of is None else quote_name(self.of)
        order = ", ".join(map(quote_name, normalize_column_list(self.order_by)))
        return f"{self.function}({value}) OVER (PARTITION BY {quote_name(self.by)} ORDER BY {order})"


def with_running_aggregate(
    df: DataFrame, name: str, spec: RunningAggregate
) -> DataFrame:
    """Add or replace column `name` with a running aggregate. Eagerly scans the key and order columns for hot keys.

    As in SQL, null values are ignored, null keys form one group, nulls sort first, and tied rows get the
    same value. Sums of doubles, or of decimals with 28 digits or more, may differ from SQL's in their last digits.
    """
    result_type = df.selectExpr(spec.sql).schema[0].dataType
    *coarse_order, fine_order = normalize_column_list(spec.order_by)
    projected_df = df.select(
        F.struct("*").alias("row"),
        column(spec.by).alias("key"),
        (column(coarse_order[0]) if coarse_order else F.lit(0)).alias("load"),
        _as_integer(df, fine_order).alias("line"),
        (F.lit(1) if spec.of is None else column(spec.of)).alias("value"),
    )
    agg_sql = f"{spec.function}(value)"
    preceding_window = "PARTITION BY slice.key ORDER BY slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    prefix_sql = f"{'sum' if spec.function == 'count' else spec.function}(whole) OVER ({preceding_window})"
    sliced_df = slice_hot_keys(
        projected_df,
        "key",
        "load",
        "line",
        summary={"whole": agg_sql},
        context={"before": prefix_sql},
    )
    partial_df = sliced_df.withColumn(
        "own", F.expr(agg_sql).over(Window.partitionBy("slice").orderBy("load", "line"))
    )
    result = _COMBINERS[spec.function](
        F.col("before").cast(result_type), F.col("own")
    ).cast(result_type)
    return partial_df.select(
        F.col("row").withField(quote_name(name), result).alias("row")
    ).select("row.*")


def _as_integer(df: DataFrame, name: str) -> Column:
    """Convert the column `name` to an integer that preserves its sort order."""
    value = column(name)
    match df.select(value).schema[0].dataType:
        case IntegralType():
            return value
        case DateType():
            return F.unix_date(value)
        case TimestampType():
            return F.unix_micros(value)
        case TimestampNTZType():
            since_epoch = value - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
            return (since_epoch.cast("decimal(20,6)") * 1_000_000).cast("bigint")
    raise TransformError(
        f"{name} can't order a running aggregate, as it is no integer, date or timestamp"
    )
