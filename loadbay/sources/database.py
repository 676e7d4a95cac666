"""Read a relational table over JDBC in parallel."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from loadbay.sources.secrets import Secrets
from loadbay.sources.settings import Source, options, require_settings

DEFAULT_CONNECTIONS = 8
_BUCKETS_PER_QUERY = 1024


class _KeyRange(NamedTuple):
    low: int
    high: int
    rows: int


@dataclass(frozen=True)
class _DatabaseTable:
    spark: SparkSession
    url: str
    name: str
    properties: dict[str, str] = field(repr=False)

    def read(self, predicates: list[str] | None = None) -> DataFrame:
        return self.spark.read.jdbc(
            self.url, self.name, predicates=predicates, properties=self.properties
        )

    def quoted(self, identifier: str) -> str:
        quote = "`" if self.url.startswith(("jdbc:mysql:", "jdbc:mariadb:")) else '"'
        return quote + identifier.replace(quote, quote * 2) + quote

    def key_ranges(self, key: str, bucket_expr: str, predicate: str) -> list[_KeyRange]:
        """Return each bucket's key range and row count, pushing the aggregation down to the database."""
        subquery = (
            f"SELECT {key} AS k, {bucket_expr} AS b FROM {self.name} WHERE {predicate}"
        )
        query = f"(SELECT MIN(k) AS lo, MAX(k) AS hi, COUNT(*) AS n FROM ({subquery}) bucketed GROUP BY b) counted"
        bucket_stats_df = self.spark.read.jdbc(
            self.url, query, properties=self.properties
        )
        return sorted(_KeyRange(*map(int, row)) for row in bucket_stats_df.collect())


def _split_key_range(
    table: _DatabaseTable, key: str, key_range: _KeyRange, max_rows: int
) -> Iterator[_KeyRange]:
    """Recursively split `key_range` until each subrange has at most `max_rows` rows or a single key value."""
    if key_range.rows <= max_rows or key_range.low == key_range.high:
        yield key_range
        return
    bucket_width = (key_range.high - key_range.low) // _BUCKETS_PER_QUERY + 1
    bucket_expr = f"FLOOR(({key} - ({(key_range.low + key_range.high + 1) // 2})) / {bucket_width})"
    for subrange in table.key_ranges(
        key, bucket_expr, f"{key} BETWEEN {key_range.low} AND {key_range.high}"
    ):
        yield from _split_key_range(table, key, subrange, max_rows)


def _balanced_predicates(
    table: _DatabaseTable, split_column: str, num_connections: int
) -> list[str] | None:
    """Build partition predicates that cover every row exactly once, with roughly equal row counts.

    Spark's built-in JDBC partitioning uses equal-width ranges, which skews nearly all rows into one task
    when IDs have large gaps. Unlike hashing, range predicates still let the database use its index.
    """
    key = table.quoted(split_column)
    bounds: list[int] = []
    for full_range in table.key_ranges(key, "0", f"{key} IS NOT NULL"):
        cumulative_rows = 0
        for subrange in _split_key_range(
            table, key, full_range, max(1, full_range.rows // num_connections)
        ):
            if cumulative_rows * num_connections >= full_range.rows * (len(bounds) + 1):
                bounds.append(subrange.low)
            cumulative_rows += subrange.rows
    if not bounds:
        return None
    inner_predicates = [
        f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(bounds)
    ]
    return [
        f"({key} < {bounds[0]} OR {key} IS NULL)",
        *inner_predicates,
        f"{key} >= {bounds[-1]}",
    ]


def connection_url(source: Source) -> str:
    """Return the source's `url`, or build a JDBC URL from its `dialect`, `host` and `database`."""
    if source.get("url"):
        return source["url"]
    require_settings(source, "dialect", "host", "database")
    separator = ";databaseName=" if source["dialect"] == "sqlserver" else "/"
    return f"jdbc:{source['dialect']}://{source['host']}{separator}{source['database']}"


def connection_properties(source: Source, secrets: Secrets) -> dict[str, str]:
    """Build JDBC properties from the source's credentials, `ssl` setting (enabled by default) and `options`."""
    user, password = secrets.fetch(source, "username", "password")
    defaults = {
        "ssl": source.get("ssl", True),
        "preferTimestampNTZ": True,
        "fetchsize": 10_000,
    }
    properties = {**defaults, **options(source), "user": user, "password": password}
    return {
        name: str(value).lower() if isinstance(value, bool) else str(value)
        for name, value in properties.items()
    }


def read_database(spark: SparkSession, source: Source, secrets: Secrets) -> DataFrame:
    """Read the source's `table`, in parallel over multiple `connections` if an integer `split_column` is set."""
    require_settings(source, "table")
    table = _DatabaseTable(
        spark,
        connection_url(source),
        source["table"],
        connection_properties(source, secrets),
    )
    if not source.get("split_column"):
        return table.read()
    num_connections = int(source.get("connections", DEFAULT_CONNECTIONS))
    return table.read(
        _balanced_predicates(table, source["split_column"], num_connections)
    )
