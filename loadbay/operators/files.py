"""Detect duplicate files by content hash and monitor file arrivals. Each file is a row with `path` and `content`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadbay.folders import materialize
from loadbay.functions.columns import column, columns
from loadbay.operators.joins import lookup


def fingerprint(files: DataFrame) -> DataFrame:
    """Replace the `content` column with `hash` (hex-encoded SHA-256) and `size_bytes`."""
    content = F.col("content")
    fingerprint_columns = {
        "hash": F.sha2(content, 256),
        "size_bytes": F.octet_length(content).cast("bigint"),
    }
    return files.withColumns(fingerprint_columns).drop("content")


def daily_arrivals(
    files: DataFrame, sender_column: str, arrival_column: str, lookback_days: int = 7
) -> DataFrame:
    """Aggregate `files` and `size_bytes` by sender and arrival date, with the preceding gap as `silent_days`.

    `volume` is 'low' below half the baseline, 'high' above twice the baseline, and 'usual' otherwise. The baseline is
    the sender's mean size over its delivery days in the previous `lookback_days`; if there are none, `volume` is null.
    """
    daily_totals = files.groupBy(
        column(sender_column), column(arrival_column).cast("date").alias("arrived_on")
    ).agg(
        F.count("*").alias("files"),
        F.sum(F.octet_length("content")).alias("size_bytes"),
    )
    window = Window.partitionBy(column(sender_column)).orderBy(
        F.unix_date("arrived_on")
    )
    size = F.col("size_bytes")
    mean = F.avg("size_bytes").over(window.rangeBetween(-lookback_days, -1))
    return daily_totals.withColumns(
        {
            "silent_days": F.datediff("arrived_on", F.lag("arrived_on").over(window))
            - 1,
            "volume": F.when(size < mean / 2, "low")
            .when(size > mean * 2, "high")
            .when(mean.isNotNull(), "usual"),
        }
    )


def resent_files(
    files: DataFrame, group_by: Sequence[str], arrival_column: str
) -> DataFrame:
    """Return files that duplicate the content of an earlier file at another path, added as `original_path`.

    Files are compared only within the same `group_by` values, and empty files are ignored.
    Each file is read once, and only its fingerprint is shuffled.
    """
    fingerprints = materialize(fingerprint(files).filter(F.col("size_bytes") > 0))
    dedup_keys = [*group_by, "size_bytes", "hash"]
    first_path = F.min_by("path", F.struct(column(arrival_column), "path"))
    originals = (
        fingerprints.groupBy(*columns(dedup_keys))
        .agg(first_path.alias("original_path"), F.count("*").alias("_copies"))
        .filter(F.col("_copies") > 1)
        .drop("_copies")
    )
    return lookup(fingerprints, originals, dedup_keys, "inner").filter(
        F.col("path") != F.col("original_path")
    )
