"""Spark SQL catalog operations for a single table."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from loadbay.folders import escape_glob
from loadbay.functions.columns import quote_name, quote_text

# The values of a table's partition columns, as strings.
Partition = tuple[str | None, ...]

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def parse_partition(path: str) -> Partition:
    """Parse the partition values from a Hive-style path such as `day=2026-03-01/store=007`."""
    values = (segment.partition("=")[2] for segment in path.split("/"))
    return tuple(
        None if value == NULL_PARTITION else unquote(value) for value in values
    )


def _properties_clause(properties: Mapping[str, str]) -> str:
    pairs = ", ".join(
        f"{quote_text(name)} = {quote_text(value)}"
        for name, value in properties.items()
    )
    return f"TBLPROPERTIES ({pairs})" if pairs else ""


@dataclass(frozen=True)
class CatalogEntry:
    spark: SparkSession
    database: str
    table: str

    @property
    def sql_name(self) -> str:
        return f"{quote_name(self.database)}.{quote_name(self.table)}"

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.sql_name)

    def details(self) -> dict[str, Any]:
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.sql_name} AS JSON").collect()[0][0]
        )

    def properties(self) -> dict[str, str]:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.sql_name}").collect())

    def partitions(self, spec: Mapping[str, str]) -> list[Partition]:
        clause = (
            self._partition_clause(list(spec), tuple(spec.values())) if spec else ""
        )
        paths = self.spark.sql(f"SHOW PARTITIONS {self.sql_name} {clause}").collect()
        return [parse_partition(path) for (path,) in paths]

    def path_of(self, layout: Sequence[str], partition: Partition) -> str:
        """Return the partition's path suffix under the table location, escaped the same way as by Spark's writers."""
        utils = (
            self.spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
        )
        return "".join(
            f"/{utils.getPartitionPathString(*pair)}"
            for pair in zip(layout, partition, strict=True)
        )

    def ensure_database(self, location: str | None) -> str:
        """Create the table's database at `location` if it doesn't exist, and return its actual location."""
        if not self.spark.catalog.databaseExists(self.database):
            clause = f"LOCATION {quote_text(location)}" if location else ""
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quote_name(self.database)} {clause}"
            )
        return unquote(self.spark.catalog.getDatabase(self.database).locationUri)

    def create(
        self,
        schema: StructType,
        layout: Sequence[str],
        path: str,
        properties: Mapping[str, str],
    ) -> None:
        partitioning = (
            f"PARTITIONED BY ({', '.join(map(quote_name, layout))})" if layout else ""
        )
        no_glob_option = (
            "OPTIONS ('__globPaths__' = 'false')" if escape_glob(path) != path else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self.sql_name} ({schema.toNullable().toDDL()}) USING parquet {no_glob_option} "
            f"{partitioning} LOCATION {quote_text(path)} {_properties_clause(properties)}"
        )

    def add_missing_columns(self, schema: StructType) -> None:
        existing_columns = {
            name.lower() for name in self.spark.table(self.sql_name).columns
        }
        if missing := [
            field
            for field in schema.toNullable()
            if field.name.lower() not in existing_columns
        ]:
            self._alter(f"ADD COLUMNS ({StructType(missing).toDDL()})")

    def set_properties(self, properties: Mapping[str, str]) -> None:
        if properties:
            self._alter(f"SET {_properties_clause(properties)}")

    def unset_properties(self, *names: str) -> None:
        self._alter(
            f"UNSET TBLPROPERTIES IF EXISTS ({', '.join(map(quote_text, names))})"
        )

    def forget(self) -> None:
        """Drop the table from the catalog. Tables made by `create` are external, so their files are retained."""
        self.spark.sql(f"DROP TABLE {self.sql_name}")

    def point_at(self, path: str) -> None:
        self._alter(f"SET LOCATION {quote_text(path)}")

    def add_partitions(
        self, layout: Sequence[str], paths: Mapping[Partition, str]
    ) -> None:
        if paths:
            clauses = (
                f"{self._partition_clause(layout, p)} LOCATION {quote_text(paths[p])}"
                for p in paths
            )
            self._alter("ADD IF NOT EXISTS " + " ".join(clauses))

    def recover_partitions(self) -> None:
        self._alter("RECOVER PARTITIONS")

    def drop_partitions(
        self, layout: Sequence[str], partitions: Collection[Partition]
    ) -> None:
        if partitions:
            self._alter(
                "DROP IF EXISTS "
                + ", ".join(self._partition_clause(layout, p) for p in partitions)
            )

    @staticmethod
    def _partition_clause(layout: Sequence[str], partition: Partition) -> str:
        values = (
            f"{quote_name(name)} = {quote_text(value)}"
            for name, value in zip(layout, partition, strict=True)
        )
        return f"PARTITION ({', '.join(values)})"

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.sql_name} {clause}")
