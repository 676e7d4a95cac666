"""A table whose format is managed by a Spark connector, such as Delta Lake or Iceberg.

Writes and merges are delegated to Spark, so the table format handles commits, concurrent writers and file retention.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from loadbay.errors import WriteError
from loadbay.functions.columns import quote_name
from loadbay.operators.merge import Upsert
from loadbay.tables.table import Table


def build_merge_statement(target_table: str, source_view: str, upsert: Upsert) -> str:
    """Build the MERGE statement that upserts `source_view` into `target_table`."""
    join_condition = " AND ".join(
        f"stored.{key} = batch.{key}" for key in map(quote_name, upsert.keys)
    )
    update_condition = ""
    if version_cols := [quote_name(name) for name in upsert.newer_by]:
        target, source = (
            ", ".join(f"{alias}.{name}" for name in version_cols)
            for alias in ("stored", "batch")
        )
        version_is_null = " OR ".join(f"stored.{name} IS NULL" for name in version_cols)
        update_condition = f" AND ({version_is_null} OR ({target}) < ({source}))"
    return (
        f"MERGE INTO {target_table} AS stored USING {source_view} AS batch ON {join_condition} "
        f"WHEN MATCHED{update_condition} THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *"
    )


class ConnectorTable(Table):
    def __init__(
        self,
        spark: SparkSession,
        name: str,
        table_format: str,
        partition_by: Sequence[str] = (),
        database_location: str | None = None,
    ) -> None:
        super().__init__(spark, name, database_location)
        self._format = table_format
        self._layout = tuple(partition_by)

    @property
    def partition_columns(self) -> tuple[str, ...]:
        return self._layout

    def replace(
        self,
        df: DataFrame,
        *,
        clustered_by: Collection[str] = (),
        properties: Mapping[str, str] | None = None,
    ) -> None:
        self._save(df, "overwrite", clustered_by)
        self._entry.set_properties(properties or {})

    def insert(self, df: DataFrame, clustered_by: Collection[str] = ()) -> None:
        self._save(df, "append", clustered_by)

    def merge(
        self, batch_df: DataFrame, upsert: Upsert, properties: Mapping[str, str]
    ) -> None:
        """Run MERGE INTO, which the table format must support, and then set the table's `properties`."""
        if upsert.action_column:
            raise WriteError("only Parquet tables take an action_column")
        self._entry.add_missing_columns(batch_df.schema)
        view = f"batch_{uuid.uuid4().hex}"
        batch_df.createTempView(view)
        try:
            batch_df.sparkSession.sql(
                build_merge_statement(self._entry.sql_name, view, upsert)
            )
        finally:
            batch_df.sparkSession.catalog.dropTempView(view)
        self._entry.set_properties(properties)

    def _save(self, df: DataFrame, mode: str, clustered_by: Collection[str]) -> None:
        self._entry.ensure_database(self._database_location)
        if self.exists():
            self._entry.add_missing_columns(df.schema)
        writer = self._writer(df, clustered_by)
        writer.saveAsTable(
            self._entry.sql_name, self._format, mode, list(self._layout) or None
        )
        self.spark.catalog.refreshTable(self._entry.sql_name)
