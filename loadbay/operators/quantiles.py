"""Approximate and exact percentiles per group, with support for heavily skewed groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadbay.folders import materialize
from loadbay.functions.columns import column
from loadbay.operators.joins import lookup


def estimate_percentiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    percentiles: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Return one estimate per group and percentile using mergeable sketches. Null values are ignored.

    `estimate` is an actual value from the group, with a rank error of at most `value_count / accuracy`.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    approx_df = (
        df.filter(column(value_col).isNotNull())
        .groupBy(column(group_col))
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx(column(value_col), fractions, accuracy).alias("_found"),
        )
    )
    estimates = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "_found")).alias(
        "percentile", "estimate"
    )
    return approx_df.select("*", estimates).select(
        column(group_col), "percentile", "value_count", "estimate"
    )


def exact_percentiles(
    df: DataFrame, group_col: str, value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return one row per group with a column for each named percentile (1 to 100). Null values are ignored.

    Uses the nearest-rank method: percentile p of n values is the value at rank ceil(n * p / 100). Distinct
    values are counted and range-partitioned. The partition totals identify which range contains each
    rank, and only those ranges are sorted.
    """
    counts_df = (
        df.filter(column(value_col).isNotNull())
        .groupBy(column(group_col).alias("_group"), column(value_col).alias("_value"))
        .agg(F.count("*").alias("_copies"))
    )
    # Range boundaries are sampled, so materialize the result to keep them consistent across both uses.
    ranged_df = materialize(
        counts_df.repartitionByRange("_group", "_value").withColumn(
            "_range", F.spark_partition_id()
        )
    )

    group_window = Window.partitionBy("_group")
    cumulative_size = F.sum("_size").over(group_window.orderBy("_range"))
    ranks = F.array(
        *(
            F.expr(f"(_total * {percentile} + 99) div 100")
            for percentile in percentiles.values()
        )
    )
    selected_ranges_df = (
        ranged_df.groupBy("_group", "_range")
        .agg(F.sum("_copies").alias("_size"))
        .withColumns(
            {
                "_before": cumulative_size - F.col("_size"),
                "_total": F.sum("_size").over(group_window),
            }
        )
        .withColumn("_places", F.transform(ranks, lambda rank: rank - F.col("_before")))
        .filter(
            F.exists(
                "_places", lambda local_rank: local_rank.between(1, F.col("_size"))
            )
        )
    )
    cumulative_count = F.sum("_copies").over(
        Window.partitionBy("_group", "_range").orderBy("_value")
    )
    candidates_df = lookup(
        ranged_df, selected_ranges_df, ["_group", "_range"], "inner", nulls_match=True
    )
    last_rank = F.col("_through")
    first_rank = F.col("_through") - F.col("_copies") + 1
    agg_exprs = (
        F.max(
            F.when(
                F.col("_places")[index].between(first_rank, last_rank), F.col("_value")
            )
        ).alias(name)
        for index, name in enumerate(percentiles)
    )
    return (
        candidates_df.withColumn("_through", cumulative_count)
        .groupBy(F.col("_group").alias(group_col))
        .agg(*agg_exprs)
    )
