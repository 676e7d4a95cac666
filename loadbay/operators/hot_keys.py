"""Skew handling for window functions over keys that are too large for one task.

A window shuffles all rows of a key to one task. `slice_hot_keys` splits each hot key into consecutive
slices and joins each slice to aggregates of its neighbours, so that a window `PARTITION BY slice`
combined with that context gives the same result as a window over the whole key.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.functions.columns import column, null_safe_isin, quote_name

MIN_RANGES = 1000

# Above this task count, the frequent-items sketch would need more counters than Spark allows.
_MAX_SKETCHED_TASKS = 25_000


def _estimate_hot_keys_and_bounds(
    df: DataFrame, key: str, line_column: str
) -> tuple[list, list[float]]:
    """Estimate the keys larger than a quarter of a shuffle partition, and the quantile bounds of `line_column`.

    Both come from sketches computed in one pass without shuffling by key. They affect only load balance, never results.
    """
    num_partitions = min(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        _MAX_SKETCHED_TASKS,
    )
    max_hot_keys = 4 * num_partitions
    num_ranges = max(MIN_RANGES, num_partitions)
    percentiles_sql = ", ".join(f"{i / num_ranges}D" for i in range(1, num_ranges))
    row_count, top_keys, bounds = df.selectExpr(
        "count(*)",
        f"approx_top_k({quote_name(key)}, {max_hot_keys}, {max(10 * max_hot_keys, 1000)})",
        f"approx_percentile({quote_name(line_column)}, array({percentiles_sql}), {2 * num_ranges}) AS cuts",
    ).first()
    hot_keys = [
        item for item, count in top_keys or () if count * max_hot_keys > row_count
    ]
    return hot_keys, sorted(set(map(float, bounds))) if hot_keys and bounds else [0.0]


def slice_hot_keys(
    df: DataFrame,
    key: str,
    load_column: str,
    line_column: str,
    *,
    summary: Mapping[str, str],
    context: Mapping[str, str],
    nulls_stand_alone: bool = False,
) -> DataFrame:
    """Add `slice` and the `context` columns to rows ordered by `load_column`, then the integer `line_column`.

    `slice` is a struct of `key`, `load` and `part`. A non-skewed key has a single slice with null context.
    A hot key has one slice per load and line range. Each of those is aggregated with the expressions in
    `summary`, and `context` holds window expressions over the results, such as
    `lag(last_status) OVER (PARTITION BY slice.key ORDER BY slice)`.
    With `nulls_stand_alone`, each row with a null key is treated as a distinct, non-skewed key.
    """
    hot_keys, bounds = _estimate_hot_keys_and_bounds(df, key, line_column)
    is_hot = null_safe_isin(
        key, (value for value in hot_keys if value is not None or not nulls_stand_alone)
    )
    part = F.when(is_hot, F.col("_range").cast("bigint"))
    if nulls_stand_alone:
        part = part.when(column(key).isNull(), column(line_column))
    load = F.when(is_hot, column(load_column))
    sliced = (
        Bucketizer(
            splits=[-inf, *bounds, inf], inputCol=line_column, outputCol="_range"
        )
        .transform(df)
        .withColumn(
            "slice",
            F.struct(column(key).alias("key"), load.alias("load"), part.alias("part")),
        )
        .drop("_range")
    )

    summaries = (
        sliced.filter(is_hot)
        .groupBy("slice")
        .agg(*(F.expr(sql).alias(name) for name, sql in summary.items()))
    )
    contexts = summaries.select(
        "slice", *(F.expr(sql).alias(name) for name, sql in context.items())
    )
    # Join on `slice` itself so that downstream windows can reuse the join's shuffle.
    return sliced.join(contexts, "slice", "left")
