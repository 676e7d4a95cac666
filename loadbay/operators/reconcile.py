"""Comparing a table with its copy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.functions.columns import columns, labels_where


def differences(
    source: DataFrame, target: DataFrame, primary_key: Sequence[str]
) -> DataFrame:
    """One row per key on which the tables disagree. The key must be unique and never null in each.

    `finding` is 'only_source', 'only_target' or 'different'. For the last, `changed_columns` names the
    columns that differ, in the source's order; null equals only null.
    """
    compared = [name for name in source.columns if name not in primary_key]

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(
            *columns(primary_key), F.struct(*columns(compared)).alias(name)
        )

    ours, theirs = F.col("_source"), F.col("_target")
    in_both = ours.isNotNull() & theirs.isNotNull()
    changed = labels_where(
        (name, in_both & ~ours[name].eqNullSafe(theirs[name])) for name in compared
    )
    finding = (
        F.when(in_both, "different")
        .when(theirs.isNull(), "only_source")
        .otherwise("only_target")
    )
    return (
        side(source, "_source")
        .join(side(target, "_target"), list(primary_key), "full")
        .filter(~ours.eqNullSafe(theirs))
        .select(
            *columns(primary_key),
            finding.alias("finding"),
            changed.alias("changed_columns"),
        )
    )
