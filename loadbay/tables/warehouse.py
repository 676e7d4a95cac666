"""Resolve the table names in specs to catalog tables and storage locations."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from loadbay.folders import ManagedDirectory
from loadbay.tables.connector_table import ConnectorTable
from loadbay.tables.parquet_table import KeyBuckets, ParquetTable


@dataclass(frozen=True)
class Warehouse:
    """The tables of one environment in the session's catalog.

    New databases are created under `location`, which defaults to Spark's warehouse directory. `prefix` is
    prepended to every database name, so the same specs can run side by side, e.g. in `dev_sales` and `sales`.
    `table_format` is the default format for raw and processed tables whose spec doesn't set one.
    """

    spark: SparkSession
    location: str | None = None
    prefix: str = ""
    table_format: str = "parquet"

    @classmethod
    def sandbox(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared directory to isolate a run from all other tables."""
        return cls(
            spark,
            ManagedDirectory.new(spark, "warehouse").path,
            f"sandbox_{uuid.uuid4().hex[:12]}_",
        )

    def table(
        self,
        name: str,
        partition_by: Sequence[str] = (),
        load_column: str | None = None,
        buckets: KeyBuckets | None = None,
    ) -> ParquetTable:
        """Return the Parquet table `name` or `database.name`; see `ParquetTable` for the other arguments."""
        qualified_name, location = self._place(name)
        return ParquetTable(
            self.spark, qualified_name, partition_by, load_column, location, buckets
        )

    def connector_table(
        self, name: str, table_format: str, partition_by: Sequence[str] = ()
    ) -> ConnectorTable:
        """Like `table`, but for formats other than Parquet."""
        qualified_name, location = self._place(name)
        return ConnectorTable(
            self.spark, qualified_name, table_format, partition_by, location
        )

    def _place(self, name: str) -> tuple[str, str | None]:
        database, _, table_name = name.rpartition(".")
        database = self.prefix + (database or self.spark.catalog.currentDatabase())
        return (
            f"{database}.{table_name}",
            self.location and f"{self.location}/{database}",
        )
