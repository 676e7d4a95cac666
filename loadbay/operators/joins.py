"""Skew-tolerant many-to-one joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.functions.columns import all_of, column, columns, all_not_null

# A scan is considered large if it has more than this many partitions per core.
LARGE_SCAN_WAVES = 4
MOST_BROADCAST_BYTES = 128 * 1024 * 1024
_BYTES_PER_BROADCAST_ROW = 48


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join `rows`, which may be skewed, to a lookup `table` that is unique on `keys`.

    Spark broadcasts `table` if it is small enough. Otherwise AQE splits the skewed partitions of `rows`
    across tasks, but only if both sides come directly from a shuffle. An aggregate by `keys` would
    normally feed the join without another shuffle; the null-safe join condition forces one.
    """
    aliases = {key: f"_lookup_key_{index}" for index, key in enumerate(keys)}
    if not nulls_match:
        table = table.filter(all_not_null(keys))
    join_condition = all_of(
        column(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    return rows.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def prefilter_by_keys(
    scan: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter `scan` to the keys in `batch`, on a best-effort basis, to reduce a downstream shuffle.

    Applies a broadcast semi join if the scan is large and the batch's keys fit within the broadcast limit.
    Otherwise the scan is returned unchanged, so the result may include unmatched rows.
    """
    if (
        scan.rdd.getNumPartitions()
        <= LARGE_SCAN_WAVES * scan.sparkSession.sparkContext.defaultParallelism
    ):
        return scan
    batch_keys = batch.select(*columns(keys))
    size = (
        batch_keys.selectExpr(
            f"sum(octet_length(string(struct(*))) + {_BYTES_PER_BROADCAST_ROW})"
        ).first()[0]
        or 0
    )
    return (
        scan.join(F.broadcast(batch_keys), list(keys), "left_semi")
        if size <= MOST_BROADCAST_BYTES
        else scan
    )


def enrich(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
    prefer_greatest: str,
) -> DataFrame:
    """Left join `value_columns` from `table`, which may have duplicate keys, without adding or dropping rows.

    The values come from the match with the greatest `prefer_greatest`; the `matches` column counts all matches.
    """
    deduplicated = table.groupBy(*columns(keys)).agg(
        F.count("*").alias("matches"),
        F.max_by(F.struct(*columns(value_columns)), column(prefer_greatest)).alias(
            "_best"
        ),
    )
    return lookup(
        rows, deduplicated.select(*columns(keys), "matches", "_best.*"), keys
    ).fillna({"matches": 0})
