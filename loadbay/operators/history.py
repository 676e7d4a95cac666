"""Query an append-only table as a version history of each key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadbay.functions.columns import column, columns, literal, all_not_null
from loadbay.operators.joins import lookup


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    keep_null_keys: bool = False,
) -> DataFrame:
    """Deduplicate to the latest row per key by `order_by`. Null-key rows are all kept if `keep_null_keys`, else dropped.

    Partial aggregation reduces a hot key to one row per task before the shuffle. Using an aggregate also lets
    key-only queries prune the other columns, and a downstream join on the keys needs no further shuffle.
    """
    value_columns = df.drop(*keys).columns
    latest_values = F.max_by(
        F.struct(*columns(value_columns)), F.struct(*columns(order_by))
    )
    latest = (
        df.filter(all_not_null(keys))
        .groupBy(*columns(keys))
        .agg(latest_values.alias("_last"))
    )
    latest = latest.select("*", "_last.*").select(*columns(df.columns))
    return (
        latest.unionByName(df.filter(~all_not_null(keys))) if keep_null_keys else latest
    )


@dataclass(frozen=True)
class History:
    """Versions of keyed rows, ordered by `load_column` and within a load by `line_column`."""

    rows: DataFrame
    keys: Sequence[str]
    load_column: str
    line_column: str

    @property
    def _load(self) -> Column:
        return column(self.load_column)

    def _latest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.keys, [self.load_column, self.line_column])

    def current(self) -> DataFrame:
        """Return the latest version of each key."""
        return self._latest(self.rows)

    def as_of(self, load: Any) -> DataFrame:
        """Return the latest version of each key up to and including `load`. Later partitions are pruned."""
        return self._latest(self.rows.filter(self._load <= literal(load)))

    def before(self, load: Any, wanted: DataFrame) -> DataFrame:
        """Return the latest version before `load` of each key in `wanted`."""
        earlier = self.rows.filter(self._load < literal(load))
        return self._latest(
            lookup(
                earlier,
                wanted.select(*columns(self.keys)).distinct(),
                self.keys,
                "left_semi",
            )
        )

    def changes_since(self, load: Any, tracked_columns: Sequence[str]) -> DataFrame:
        """Return keys 'added' or 'changed' in `tracked_columns` after `load`, with their `old_` and `new_` values."""
        values = F.struct(*columns(tracked_columns))
        sort_key = F.struct(self._load, column(self.line_column))
        versions = (
            self.rows.filter(all_not_null(self.keys))
            .groupBy(*columns(self.keys))
            .agg(
                F.max_by(values, F.when(self._load <= literal(load), sort_key)).alias(
                    "_old"
                ),
                F.max_by(values, sort_key).alias("_new"),
            )
        )
        return versions.filter(~F.col("_old").eqNullSafe(F.col("_new"))).select(
            *columns(self.keys),
            F.when(F.col("_old").isNull(), "added")
            .otherwise("changed")
            .alias("change"),
            *(
                F.col(f"_{side}")[name].alias(f"{side}_{name}")
                for side in ("old", "new")
                for name in tracked_columns
            ),
        )

    def periods(self, tracked_columns: Sequence[str]) -> DataFrame:
        """Build SCD Type 2 validity periods: one row per key and run of loads with unchanged `tracked_columns`.

        `valid_to` is exclusive and null for the current period. Each load is first deduplicated to its last line
        per key, so a window partition holds at most one row per load.
        """
        projected = self.rows.select(
            *columns([*self.keys, self.load_column, self.line_column, *tracked_columns])
        )
        per_load = latest_per_key(
            projected, [*self.keys, self.load_column], [self.line_column]
        )
        window = Window.partitionBy(*columns(self.keys)).orderBy(self._load)
        values = F.struct(*columns(tracked_columns))
        period_starts = per_load.withColumn(
            "_starts", ~values.eqNullSafe(F.lag(values).over(window))
        ).filter("_starts")
        return period_starts.select(
            *columns(self.keys),
            self._load.alias("valid_from"),
            F.lead(self._load).over(window).alias("valid_to"),
            *columns(tracked_columns),
        )
