"""Dry-run and audit reports for merges, computed without modifying any table.

Both sides are aggregated before joining, so hot keys never cause a join explosion.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.folders import materialize
from loadbay.functions.columns import all_of, column, columns, all_not_null
from loadbay.operators.joins import lookup


def _total(value: Column | str, where: Column | None = None) -> Column:
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0))


def _with_stored_row_counts(
    df: DataFrame, target_df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    counts_df = target_df.groupBy(*columns(keys)).agg(
        F.count("*").alias("stored_rows"), *agg_exprs
    )
    return df.join(counts_df, list(keys), "left").fillna({"stored_rows": 0})


def preview_merges(
    target_df: DataFrame,
    batches_df: DataFrame,
    keys: Sequence[str],
    batch_column: str,
    compared: Sequence[str],
) -> DataFrame:
    """Count the inserts, updates, changes to `compared` columns and conflicts from merging each batch independently.

    The join on the key resolves nearly all rows. The rest are looked up by key and value. They are materialized
    first, so if there are few of them, only their matching target rows are shuffled for the lookup.
    """
    batch_keys_df = batches_df.groupBy(column(batch_column), *columns(keys)).agg(
        F.count("*").alias("_lines"),
        *(F.min(column(name)).alias(name) for name in compared),
    )
    partial_counts_df = materialize(
        _partial_counts_by_key(batch_keys_df, target_df, keys, batch_column, compared)
    )
    join_keys = [*keys, *compared]
    value_counts_df = target_df.groupBy(*columns(join_keys)).agg(
        F.count("*").alias("_equal_rows")
    )
    unresolved_df = partial_counts_df.filter(all_not_null(keys)).select(
        *columns(join_keys)
    )
    value_counts_df = lookup(
        value_counts_df, unresolved_df, join_keys, "left_semi", nulls_match=True
    )
    joined_df = lookup(partial_counts_df, value_counts_df, join_keys, nulls_match=True)
    preview_df = joined_df.groupBy(column(batch_column)).agg(
        _total("would_insert").alias("would_insert"),
        _total("would_update").alias("would_update"),
        (_total("would_update") - _total("_unchanged") - _total("_equal_rows")).alias(
            "would_change"
        ),
        _total("conflicts").alias("conflicts"),
    )
    return preview_df.withColumn("refused", F.col("conflicts") > 0)


def _partial_counts_by_key(
    batch_keys_df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    batch_column: str,
    compared: Sequence[str],
) -> DataFrame:
    """Return partial counts per batch, including the target rows already known to be `_unchanged`.

    A key's min and max cover all its target values if they are equal or if the key has only two target rows.
    Rows for other keys are left unresolved: they retain their key and `compared` values, which are null elsewhere.
    """
    compared_struct = F.struct(*columns(compared))
    bounds = F.min(compared_struct).alias("_least"), F.max(compared_struct).alias(
        "_greatest"
    )
    joined_df = _with_stored_row_counts(batch_keys_df, target_df, keys, *bounds)
    target_count = F.col("stored_rows")
    min_values = F.col("_least")
    max_values = F.col("_greatest")
    is_unique = F.col("_lines") == 1
    is_unresolved = is_unique & (target_count > 2) & (min_values != max_values)
    matches_min = all_of(column(name).eqNullSafe(min_values[name]) for name in compared)
    matches_max = all_of(column(name).eqNullSafe(max_values[name]) for name in compared)
    unchanged_count = F.when(matches_min & matches_max, target_count).when(
        matches_min | matches_max, 1
    )
    unresolved_cols = (
        F.when(is_unresolved, column(name)).alias(name) for name in (*keys, *compared)
    )
    return joined_df.groupBy(column(batch_column), *unresolved_cols).agg(
        _total("_lines", target_count == 0).alias("would_insert"),
        _total(target_count, is_unique).alias("would_update"),
        _total(unchanged_count, is_unique & ~is_unresolved).alias("_unchanged"),
        _total(target_count, ~is_unique).alias("conflicts"),
    )


def find_duplicate_keys(
    target_df: DataFrame,
    batches_df: DataFrame,
    keys: Sequence[str],
    batch_column: str,
    line_column: str,
) -> DataFrame:
    """Return the duplicate keys in each batch, treating nulls as equal, and whether they block the merge.

    `variants` counts a key's distinct rows, ignoring `line_column`, so 1 means exact duplicates.
    Duplicates are found from the key columns alone and materialized, so if there are few, only their rows are shuffled.
    """
    batch_key = [batch_column, *keys]
    counts_df = batches_df.groupBy(*columns(batch_key)).agg(
        F.count("*").alias("_lines")
    )
    duplicates_df = lookup(
        batches_df,
        materialize(counts_df.filter("_lines > 1")),
        batch_key,
        "left_semi",
        nulls_match=True,
    )
    variants_df = duplicates_df.groupBy(
        *columns(name for name in batches_df.columns if name != line_column)
    ).agg(F.count("*").alias("_lines"), F.min(column(line_column)).alias("_first"))
    summary_df = variants_df.groupBy(*columns(batch_key)).agg(
        F.sum("_lines").alias("line_count"),
        F.min("_first").alias(f"first_{line_column}"),
        F.count("*").alias("variants"),
    )
    blocks_merge = F.expr("stored_rows > 0 AS blocks_merge")
    return _with_stored_row_counts(summary_df, target_df, keys).select(
        *columns(summary_df.columns), "stored_rows", blocks_merge
    )


def successive_merge_counts(
    target_df: DataFrame, batches_df: DataFrame, keys: Sequence[str], batch_column: str
) -> DataFrame:
    """Count the inserts and updates per batch when batches without null or duplicate keys are merged in order."""
    batch_keys_df = batches_df.select(
        *columns(keys), column(batch_column).alias("_batch")
    )
    all_keys_df = batch_keys_df.unionByName(
        target_df.select(*columns(keys)), allowMissingColumns=True
    )
    # The collected set has at most one entry per batch, even for a hot key.
    per_key_df = all_keys_df.groupBy(*columns(keys)).agg(
        F.expr("sort_array(collect_set(_batch)) AS _batches"),
        F.expr("count_if(_batch IS NULL) AS _stored_rows"),
    )
    is_insert = F.expr("_stored_rows = 0 AND _turn = 0")
    return (
        per_key_df.select(
            "_stored_rows", F.posexplode("_batches").alias("_turn", batch_column)
        )
        .groupBy(column(batch_column))
        .agg(
            F.count_if(is_insert).alias("inserted_rows"),
            _total(F.greatest("_stored_rows", F.lit(1)), ~is_insert).alias(
                "updated_rows"
            ),
        )
    )


def partition_moves(
    target_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    partition_column: str,
) -> DataFrame:
    """Count each partition's existing, moved-out, moved-in and inserted rows when merging a batch with unique keys."""
    partition = column(partition_column)
    origins_df = target_df.groupBy(*columns(keys), partition.alias("_from")).agg(
        F.count("*").alias("_stored")
    )
    destinations_df = batch_df.select(
        *columns(keys), partition.alias("_to"), F.lit(1).alias("_offered")
    )
    joined_df = origins_df.join(destinations_df, list(keys), "full").fillna(
        {"_stored": 0, "_offered": 0}
    )
    changes_df = joined_df.withColumn(
        "_moved", F.expr("if(_from <=> _to, 0, _stored * _offered)")
    ).selectExpr(
        """stack(2, _from, _stored, _moved, 0L, 0L,
                    _to, 0L, 0L, _moved, if(_stored = 0, 1L, 0L))
           AS (_partition, rows_before, moved_out, moved_in, inserted_rows)"""
    )
    totals = (F.sum(name).alias(name) for name in changes_df.columns[1:])
    return changes_df.groupBy(F.col("_partition").alias(partition_column)).agg(*totals)
