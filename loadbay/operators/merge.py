"""Compute the result of a keyed upsert with SQL MERGE semantics.

Each matched target row is updated with all values from its batch row, so duplicate keys in the target are preserved.
Unmatched batch rows are inserted, including duplicates. Keys containing a null never match, and no rows are
deleted. If multiple rows in a batch match the same target row, the batch is rejected as a conflict.

Keys may be skewed on both sides, so the target is never joined to a batch that may contain duplicate keys. Instead,
one aggregation over the key columns finds the *shared* keys, which appear in more than one input (the target or any
batch), and both sides are joined to that result. This merges many batches at the cost of one.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadbay.errors import SchemaDriftError
from loadbay.folders import Materializer
from loadbay.functions.columns import columns, all_not_null
from loadbay.operators.distribution import TASK_NO, distribute_buckets, repeat_rows
from loadbay.operators.joins import lookup

# Batches are numbered from 1 in merge order, and the target table is number 0.
# Sets of batch numbers are stored as integer bitmasks, which limits the number of batches per pass.
BATCH_NO = "_batch_no"
BATCHES_PER_PASS = 32

# A key with more rows than this is a hot key and must not be processed by a single task.
MOST_ROWS_PER_KEY = 100_000


@dataclass(frozen=True)
class Upsert:
    """Configuration for merging a batch.

    If `newer_by` is set, only the latest row per key, ordered by those columns, is used. It replaces a target row only
    if the target's `newer_by` values are older or contain a null. `action_column` is set to 'kept', 'updated' or
    'inserted' on every row, so using it makes each merge rewrite the whole table.
    """

    keys: Sequence[str]
    newer_by: Sequence[str] = ()
    action_column: str | None = None

    def require_columns(self, batch_df: DataFrame) -> None:
        """Raise `SchemaDriftError` if `batch_df` is missing a merge key or `newer_by` column."""
        present = {name.lower() for name in batch_df.columns}
        if missing := [
            name for name in (*self.keys, *self.newer_by) if name.lower() not in present
        ]:
            raise SchemaDriftError(
                f"the batch has no column {', '.join(missing)} to merge by"
            )

    def with_action(self, df: DataFrame, action: Column | str) -> DataFrame:
        return (
            df.withColumn(self.action_column, F.lit(action))
            if self.action_column
            else df
        )


class MergeDecision(NamedTuple):
    """The accepted batch numbers and the maximum row count of any shared key after the merge."""

    accepted: list[int]
    most_copies: int


def find_shared_keys(
    target_df: DataFrame, batches_df: DataFrame, keys: Sequence[str], batch_count: int
) -> DataFrame:
    """Return each shared key with a bitmask of the inputs containing it (`_holders`) and its `_counts` per input."""
    keys_df = target_df.select(*columns(keys), F.lit(0).alias(BATCH_NO)).union(
        batches_df.select(*columns(keys), BATCH_NO)
    )
    counts_sql = ", ".join(
        f"count_if({BATCH_NO} = {batch_no})" for batch_no in range(batch_count + 1)
    )
    return (
        keys_df.filter(all_not_null(keys))
        .groupBy(*columns(keys))
        .agg(
            F.expr(f"bit_or(1L << {BATCH_NO}) AS _holders"),
            F.expr(f"array({counts_sql}) AS _counts"),
        )
        .filter("bit_count(_holders) > 1")
    )


def check_batch_conflicts(shared_keys_df: DataFrame, batch_count: int) -> MergeDecision:
    """Reject each batch with a duplicate key that also exists in the target or in an earlier accepted batch."""
    stats_sql = "struct(max(_counts[{0}]) AS copies, bit_or(_holders) FILTER (WHERE _counts[{0}] > 1) AS rivals)"
    batch_stats = shared_keys_df.selectExpr(
        *map(stats_sql.format, range(batch_count + 1))
    ).first()
    # `rivals` is a bitmask of the inputs that contain any key duplicated within the batch.
    accepted = [0]
    for batch_no in range(1, batch_count + 1):
        conflict_mask = batch_stats[batch_no].rivals or 0
        if not any(conflict_mask >> accepted_no & 1 for accepted_no in accepted):
            accepted.append(batch_no)
    return MergeDecision(
        accepted[1:], max(batch_stats[batch_no].copies or 0 for batch_no in accepted)
    )


def merge_batches(
    target_df: DataFrame,
    batches_df: DataFrame,
    shared_keys_df: DataFrame,
    decision: MergeDecision,
    upsert: Upsert,
    materializer: Materializer | None = None,
) -> DataFrame:
    """Return the result of merging the accepted batches into `target_df` in order.

    A shared key takes its values from the last batch containing it and its row count from the first input containing it.
    With a `materializer`, a single batch without an action column skips the shared-key join but may be read twice.
    """
    keys = list(upsert.keys)
    batch_nos_sql = ", ".join(map(str, [0, *decision.accepted]))
    key_plan_df = (
        shared_keys_df.withColumn(
            "_held_by",
            F.expr(f"filter(array({batch_nos_sql}), number -> _counts[number] > 0)"),
        )
        .filter("size(_held_by) > 1")
        .select(
            *columns(keys),
            F.expr("array_max(_held_by) AS _last_batch"),
            F.expr("_counts[array_min(_held_by)] AS _first_count"),
            F.expr("_counts[0] > 0 AS _was_stored"),
        )
    )
    unchanged_df = target_df.join(key_plan_df, keys, "left_anti")
    accepted_df = batches_df.filter(F.col(BATCH_NO).isin(decision.accepted))
    if materializer and len(decision.accepted) == 1 and not upsert.action_column:
        upserts_df = _expand_duplicate_matches(
            accepted_df, key_plan_df, keys, decision.most_copies, materializer
        )
    else:
        latest_df = accepted_df.join(key_plan_df, keys, "left").filter(
            f"_last_batch IS NULL OR _last_batch = {BATCH_NO}"
        )
        upserts_df = repeat_rows(
            latest_df, F.expr("coalesce(_first_count, 1)"), decision.most_copies
        )
        upserts_df = upsert.with_action(
            upserts_df, F.expr("if(_was_stored, 'updated', 'inserted')")
        )
    unchanged_df = upsert.with_action(
        unchanged_df.select(*columns(target_df.columns)), "kept"
    )
    return unchanged_df.union(upserts_df.select(*columns(unchanged_df.columns)))


def _expand_duplicate_matches(
    batch_df: DataFrame,
    key_plan_df: DataFrame,
    keys: list[str],
    max_copies: int,
    materializer: Materializer,
) -> DataFrame:
    """Return every row of a single batch, plus one copy for each matching target row beyond the first.

    Only keys duplicated in the target are joined. They are materialized first so that Spark knows their size when
    planning the join and can avoid shuffling the batch if there are few of them.
    """
    if max_copies <= 1:
        return batch_df
    duplicate_keys_df = materializer(
        key_plan_df.filter("_first_count > 1").select(*columns(keys), "_first_count")
    )
    copies_df = repeat_rows(
        batch_df.join(duplicate_keys_df, keys),
        F.col("_first_count") - 1,
        max_copies - 1,
    )
    return batch_df.unionByName(copies_df.drop("_first_count"))


def merge_if_newer(
    target_df: DataFrame, latest_df: DataFrame, upsert: Upsert
) -> DataFrame:
    """Upsert `latest_df`, which must have unique keys, updating rows only where it is newer by `upsert.newer_by`.

    If `latest_df` is small enough to broadcast, as a micro-batch usually is, `target_df` isn't shuffled.
    """
    keys = list(upsert.keys)
    source_row = F.col("_offered")
    should_replace = _should_replace(upsert)
    source_df = latest_df.select(
        *columns(keys), F.struct(*columns(target_df.columns)).alias("_offered")
    )
    merged_row = F.when(should_replace, source_row).otherwise(
        F.struct(*columns(target_df.columns))
    )
    joined_df = target_df.join(source_df, keys, "left").select(
        merged_row.alias("_row"), should_replace.alias("_updated")
    )
    existing_df = upsert.with_action(
        joined_df.select("_row.*", "_updated"),
        F.expr("if(_updated, 'updated', 'kept')"),
    )
    matched_df = lookup(
        target_df.select(*columns(keys)),
        latest_df.select(*columns(keys)),
        keys,
        "left_semi",
    ).distinct()
    return existing_df.drop("_updated").unionByName(
        upsert.with_action(latest_df.join(matched_df, keys, "left_anti"), "inserted")
    )


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key without nulls has more than `MOST_ROWS_PER_KEY` rows. Only the key columns are read."""
    key_counts_df = (
        df.filter(all_not_null(keys))
        .groupBy(*columns(keys))
        .agg(F.count("*").alias("_rows"))
    )
    return not key_counts_df.filter(F.col("_rows") > MOST_ROWS_PER_KEY).isEmpty()


def merge_by_partition(
    target_df: DataFrame,
    latest_df: DataFrame,
    upsert: Upsert,
    layout: Iterable[Column],
    hash_buckets: Sequence[int] = (),
) -> DataFrame:
    """Merge like `merge_if_newer`, without an action column, so that each task covers only a few table partitions.

    `layout` derives a row's partition from its key, so one shuffle both co-locates each key's rows and clusters
    them for writing. Each key goes to a single task, so this is unsuitable for a target with a hot key.

    Range partitioning needs an extra scan to balance partitions of unknown size across tasks. If the layout is a
    hash of the full key, pass the `hash_buckets` that contain the rows to skip that scan.
    """
    partition_cols = {f"_place_{index}": expr for index, expr in enumerate(layout)}
    is_source = F.col("_is_offer")
    current_row = F.struct(*columns(target_df.columns))
    has_key = all_not_null(upsert.keys)
    combined_df = target_df.withColumn("_is_offer", F.lit(False)).unionByName(
        latest_df.withColumn("_is_offer", F.lit(True))
    )
    combined_df = combined_df.withColumns(partition_cols)
    shuffle_cols = columns([*partition_cols, *upsert.keys])
    if hash_buckets:
        keyed_df = distribute_buckets(
            combined_df.filter(has_key), shuffle_cols[0], hash_buckets, upsert.keys
        )
        key_window = Window.partitionBy(*columns(upsert.keys), TASK_NO)
    else:
        keyed_df = combined_df.filter(has_key).repartitionByRange(*shuffle_cols)
        key_window = Window.partitionBy(*shuffle_cols)
    source_row = F.first(F.when(is_source, current_row), ignorenulls=True).over(
        key_window
    )
    merged_df = (
        keyed_df.withColumns(
            {"_offered": source_row, "_is_alone": F.count("*").over(key_window) == 1}
        )
        .filter(~is_source | F.col("_is_alone"))
        .select(
            F.when(_should_replace(upsert), F.col("_offered"))
            .otherwise(current_row)
            .alias("_row")
        )
    )
    null_keys_df = combined_df.filter(~has_key).hint(
        "rebalance", *columns(partition_cols)
    )
    return merged_df.select("_row.*").union(
        null_keys_df.select(*columns(target_df.columns))
    )


def _should_replace(upsert: Upsert) -> Column:
    """Build the condition under which the source row in `_offered` replaces the target row."""
    source_row = F.col("_offered")
    is_older = F.struct(*columns(upsert.newer_by)) < F.struct(
        *(source_row[name].alias(name) for name in upsert.newer_by)
    )
    return source_row.isNotNull() & (~all_not_null(upsert.newer_by) | is_older)
