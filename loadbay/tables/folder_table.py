"""A path-based Parquet table with no catalog entry, updated in place so that other readers can keep using its path.

Output is fully staged in `<path>.rewrites` and then swapped in one partition at a time. A failure before the swap
leaves the table unchanged. After a failure during the swap, readers may miss a partition or see a mix of old and new
partitions until the next writer completes it. Only one application may write at a time.

Data files are never deleted: replaced files are retained in `<path>.rewrites`, where `list_unused_files` finds them.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadbay import folders
from loadbay.errors import WriteError
from loadbay.folders import ManagedDirectory
from loadbay.tables.catalog import Partition
from loadbay.tables.parquet_table import (
    ParquetTable,
    PartitionFilter,
    TableMetadata,
    infer_folder_schema,
)


class FolderTable(ParquetTable):
    """A Parquet directory at `path`, which need not exist yet. The `partition_by` columns are read as strings.

    Supports merge, overwrite and compaction. Appends are unsupported, as it has no table properties to store receipts.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        self.path = folders.qualify_path(spark, path)
        super().__init__(spark, self.path, partition_by)
        self._pending = f"{self.data_folder()}/pending"
        self._schema: StructType | None = None

    @property
    def _shape(self) -> TableMetadata:
        return self._declared

    def data_folder(self) -> str:
        return f"{self.path}.rewrites"

    def exists(self) -> bool:
        """Return whether the directory contains data. Raise `WriteError` if it isn't partitioned as declared."""
        depth = len(self.partition_columns)
        if not folders.path_exists(
            self.spark, self.path
        ) or not folders.get_directory_size(self.spark, self.path):
            return False
        paths = self._paths_in(self.path).values()
        layouts = {
            tuple(part.partition("=")[0] for part in path.split("/")[1:])
            for path in paths
        }
        if layouts != {self.partition_columns} or folders.list_partition_paths(
            self.spark, self.path, depth + 1
        ):
            raise WriteError(
                f"{self.path} isn't partitioned by exactly {list(self.partition_columns)}"
            )
        return True

    def read_with_buckets(self) -> DataFrame:
        """Read the path using the merged schema of all files. The schema is cached during a write."""
        if not self._is_writing or self._schema is None:
            self._schema = infer_folder_schema(
                self.spark, self.path, self.partition_columns, all_files=True
            )
        return self.spark.read.schema(self._schema).parquet(
            folders.escape_glob(self.path)
        )

    def partitions(self, spec: Mapping[str, str] | None = None) -> list[Partition]:
        spec_items = (spec or {}).items()
        return [
            p
            for p in self._paths_in(self.path)
            if spec_items <= set(zip(self.partition_columns, p))
        ]

    def properties(self) -> Mapping[str, str]:
        return {}

    def insert(self, df: DataFrame, clustered_by: Collection[str] = ()) -> None:
        raise WriteError(
            f"{self.path} can't remember its loads; append to a catalog table instead"
        )

    def add_missing_columns(self, schema: StructType) -> None:
        empty_df = self.spark.createDataFrame([], schema)
        with self.writing():
            if self._is_widened_by(empty_df):
                self.replace(empty_df, where=lambda partition: False)

    def replace(
        self,
        df: DataFrame,
        *,
        clustered_by: Collection[str] = (),
        properties: Mapping[str, str] | None = None,
        where: PartitionFilter = lambda partition: True,
        among: Collection[Partition] | None = None,
    ) -> None:
        """Overwrite partitions as in `ParquetTable.replace`.

        Adding a column rewrites the whole table, because readers may infer the schema from any single file.
        """
        if properties:
            raise WriteError(f"{self.path} has nowhere to note a receipt")
        with self.writing():
            if self.exists() and self._is_widened_by(df):
                retained_df = self.read_partitions(
                    [p for p in self.partitions() if not where(p)]
                )
                df, where = (
                    retained_df.unionByName(df, allowMissingColumns=True),
                    lambda partition: True,
                )
            staging_dir = self._write(df, clustered_by, where)
            # Stage an empty directory for each overwritten partition with no new rows, so that the swap drops it.
            existing_paths = self._paths_in(self.path)
            for empty_partition in filter(
                where, existing_paths.keys() - self._paths_in(staging_dir.path).keys()
            ):
                folders.create_directory(
                    self.spark, staging_dir.path + existing_paths[empty_partition]
                )
            folders.move(self.spark, staging_dir.path, f"{self._pending}/new")
            self._begin_writing()

    def _is_widened_by(self, df: DataFrame) -> bool:
        return bool(df.drop(*self.read().columns).columns)

    def _begin_writing(self) -> None:
        """Swap in any pending partitions. Each step is safe to retry."""
        self._schema, staging_path = None, f"{self._pending}/new"
        if folders.path_exists(self.spark, staging_path):
            existing_paths = (
                self._paths_in(self.path)
                if folders.path_exists(self.spark, self.path)
                else {}
            )
            for partition, path in self._paths_in(staging_path).items():
                if partition in existing_paths:
                    folders.move(
                        self.spark,
                        self.path + existing_paths[partition],
                        f"{self._pending}/old{path}",
                    )
                if folders.get_directory_size(self.spark, staging_path + path):
                    folders.move(self.spark, staging_path + path, self.path + path)
        if folders.path_exists(self.spark, self._pending):
            folders.move(
                self.spark,
                self._pending,
                ManagedDirectory.new(self.spark, "replaced", self.data_folder()).path,
            )
