"""Profile data without a trusted schema: distinct counts, partition layouts, cast failures and inferred types."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions import casts
from loadbay.functions.columns import column, columns
from loadbay.operators.steps import CastTarget, apply_steps

# 2**14 registers per HyperLogLog sketch give a standard error of 0.8%.
_SKETCH_BITS = 14


def profile_columns(
    df: DataFrame, column_names: Sequence[str], batch_column: str
) -> DataFrame:
    """Return row, null and approximate distinct counts per column and batch. Overall totals have a null batch.

    A single scan builds one sketch per column and batch, and these are merged to compute the totals.
    """

    def build_metrics(name: str) -> Column:
        value = column(name)
        # Hash the value to support every data type and to count empty strings, which the sketch would skip.
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), _SKETCH_BITS
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("filled"),
            sketch.alias("sketch"),
        )

    per_batch_df = df.groupBy(column(batch_column).alias("batch")).agg(
        F.count("*").alias("rows"),
        F.array(*map(build_metrics, column_names)).alias("measures"),
    )
    return (
        per_batch_df.select("batch", "rows", F.inline("measures"))
        .groupingSets(
            [["column_name", "batch"], ["column_name"]], "column_name", "batch"
        )
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.col("rows") - F.col("filled")).alias("null_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
        )
        .withColumnRenamed("batch", batch_column)
    )


def profile_layouts(
    df: DataFrame, layouts: Sequence[Sequence[str]], min_partition_rows: int
) -> DataFrame:
    """Count the `partitions` that each candidate list of partition columns would produce, in a single scan.

    `largest_rows` is the largest partition's row count, and `small_partitions` counts those below `min_partition_rows`.
    As in a partitioned table, nulls and empty strings share a partition.
    """

    def build_partition_key(layout: Sequence[str]) -> Column:
        values = (F.nullif(column(name).cast("string"), F.lit("")) for name in layout)
        return F.struct(
            F.lit(",".join(layout)).alias("layout"), F.array(*values).alias("partition")
        )

    sizes_df = (
        df.select(F.inline(F.array(*map(build_partition_key, layouts))))
        .groupBy("layout", "partition")
        .count()
    )
    return sizes_df.groupBy("layout").agg(
        F.count("*").alias("partitions"),
        F.max("count").alias("largest_rows"),
        F.count_if(F.col("count") < min_partition_rows).alias("small_partitions"),
    )


def profile_cast_failures(
    df: DataFrame, targets: Mapping[str, CastTarget], by: Sequence[str]
) -> DataFrame:
    """Count successful and failed casts per batch and column, and report the most frequent failing value.

    Only failing values are shuffled as distinct keys; all others are pre-aggregated into counts.
    """

    def build_cast_result(name: str) -> Column:
        original = F.col("_before")[name]
        failed_value = F.when(column(name).isNull(), original.cast("string"))
        return F.struct(
            F.lit(name).alias("column_name"),
            original.isNull().alias("_null"),
            failed_value.alias("_lost"),
        )

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("_values")).otherwise(0))

    cast_df = apply_steps(
        df.withColumn("_before", F.struct(*columns(targets))), [{"cast": targets}]
    )
    results_df = cast_df.select(
        *columns(by), F.inline(F.array(*map(build_cast_result, targets)))
    )
    counts_df = results_df.groupBy(*columns(results_df.columns)).agg(
        F.count("*").alias("_values")
    )
    is_failure = F.col("_lost").isNotNull()
    return counts_df.groupBy(*columns(by), "column_name").agg(
        count_where(F.col("_null")).alias("source_nulls"),
        count_where(~F.col("_null") & ~is_failure).alias("converted"),
        count_where(is_failure).alias("lost"),
        F.min_by(
            "_lost", F.when(is_failure, F.struct(-F.col("_values"), "_lost"))
        ).alias("top_lost"),
    )


def infer_text_types(df: DataFrame, value_column: str, by: Sequence[str]) -> DataFrame:
    """Infer each group's type: the first of bigint, double, date, timestamp and string to fit all non-null values."""
    text = F.trim(column(value_column))
    is_number = casts.full_match(text, casts.NUMBER_PATTERN)
    is_temporal = casts.parse_text(
        text, "timestamp_ntz", casts.DATE_OR_TIMESTAMP_PATTERN
    ).isNotNull()
    value_type = (
        F.when(
            is_number,
            F.when(casts.parse_text(text, "bigint").isNull(), "double").otherwise(
                "bigint"
            ),
        )
        .when(is_temporal, F.when(text.contains(":"), "timestamp").otherwise("date"))
        .when(text.isNotNull(), "string")
    )
    compatible_types = {
        "bigint": ["bigint"],
        "double": ["bigint", "double"],
        "date": ["date"],
        "timestamp": ["date", "timestamp"],
    }
    candidates = (
        F.when(F.bool_and(F.col("_type").isin(types)), name)
        for name, types in compatible_types.items()
    )
    return (
        df.withColumn("_type", value_type)
        .groupBy(*columns(by))
        .agg(
            F.count("_type").alias("value_count"),
            F.coalesce(*candidates, F.lit("string")).alias("inferred_type"),
        )
    )
