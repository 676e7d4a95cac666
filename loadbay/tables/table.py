"""The format-independent table interface used by loads."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from loadbay.folders import qualify_path
from loadbay.frames import create_small_dataframe
from loadbay.functions.columns import columns
from loadbay.tables.catalog import CatalogEntry

# Repeated values of a hot key compress to almost nothing, so file size alone doesn't bound the cost of a read.
MAX_ROWS_PER_FILE = 20_000_000

_locks: dict[tuple[str, str], threading.RLock] = {}


def get_table_lock(table_name: str, purpose: str) -> threading.RLock:
    """Return the lock for `purpose`, shared by all objects that refer to the same table."""
    return _locks.setdefault((table_name.lower(), purpose), threading.RLock())


class Table(ABC):
    """A table named `database.table`, which may not exist yet. A missing database is created at `database_location`."""

    # The partition column that separates appended loads into their own directories, if the table has one.
    load_column: str | None = None

    def __init__(
        self, spark: SparkSession, name: str, database_location: str | None
    ) -> None:
        database, _, table_name = name.rpartition(".")
        self.spark = spark
        self.name = name
        self._entry = CatalogEntry(
            spark, database or spark.catalog.currentDatabase(), table_name
        )
        self._database_location = database_location
        self._write_lock = get_table_lock(name, "write")

    @property
    @abstractmethod
    def partition_columns(self) -> tuple[str, ...]:
        """The columns the table is partitioned by."""

    @abstractmethod
    def replace(
        self,
        df: DataFrame,
        *,
        clustered_by: Collection[str] = (),
        properties: Mapping[str, str] | None = None,
    ) -> None:
        """Overwrite the table with `df` and set its `properties`, creating the table if it doesn't exist.

        Rows are first rebalanced by partition, which avoids small files and splits large partitions over many
        tasks. `clustered_by` names partition columns that need no such shuffle, as each task has few of their values.
        """

    @abstractmethod
    def insert(self, df: DataFrame, clustered_by: Collection[str] = ()) -> None:
        """Append `df` to the table. Unlike `replace`, this is not idempotent."""

    def data_folder(self) -> str:
        """Return the directory under the database location that holds all files this library writes for the table."""
        database_path = self._entry.ensure_database(self._database_location)
        return qualify_path(
            self.spark, f"{database_path}/{self._entry.table.lower()}.data"
        )

    def exists(self) -> bool:
        return self._entry.exists()

    def read(self) -> DataFrame:
        return self.spark.table(self._entry.sql_name)

    def read_as(self, schema: str) -> DataFrame:
        """Read the columns named in `schema`, or return an empty DataFrame if the table doesn't exist."""
        if not self.exists():
            return create_small_dataframe(self.spark, [], schema)
        return self.read().select(*columns(StructType.fromDDL(schema).names))

    def properties(self) -> Mapping[str, str]:
        return self._entry.properties() if self.exists() else {}

    def set_properties(self, properties: Mapping[str, str]) -> None:
        self._entry.set_properties(properties)

    @contextmanager
    def writing(self) -> Iterator[None]:
        """Hold the write lock across a read-modify-write to prevent lost updates between an application's threads."""
        with self._write_lock:
            yield

    def rebalanced(self, df: DataFrame) -> DataFrame:
        """Rebalance `df` into evenly sized tasks that each write to only a few table partitions."""
        input_columns = {name.lower() for name in df.columns}
        return df.hint(
            "rebalance",
            *columns(
                name for name in self.partition_columns if name.lower() in input_columns
            ),
        )

    def _writer(self, df: DataFrame, clustered_by: Collection[str]) -> DataFrameWriter:
        if any(name not in clustered_by for name in self.partition_columns):
            df = self.rebalanced(df)
        return df.write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
