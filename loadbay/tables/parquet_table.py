"""A Parquet table in the Spark catalog whose location contains only its current data.

Output is first written to a staging directory, so a failed write changes nothing and a table can be overwritten by a
query that reads it. An unpartitioned table's location is then set to that directory, while a partitioned table has the
staged partitions moved in. The next writer retries an interrupted swap. Only one application may write at a time.

Replaced files are deleted if this process wrote them. All others are retained outside the table location.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from loadbay import folders
from loadbay.errors import WriteError
from loadbay.folders import ManagedDirectory
from loadbay.functions.columns import columns, quote_name, quote_text
from loadbay.tables.catalog import Partition, parse_partition
from loadbay.tables.table import Table, get_table_lock

PartitionFilter = Callable[[Partition], bool]

KEY_BUCKET = "loadbay_key_bucket"
TARGET_FILE_BYTES = 256 * 1024 * 1024

_ADOPTED_PROPERTY = "loadbay.adopted"
_BUCKETS_PROPERTY = "loadbay.buckets"
_UNFINISHED_SWITCH_PROPERTY = "loadbay.unfinishedSwitch"

# The data directories written by this process, and the previous location of each unpartitioned table.
_written_by_this_process: set[str] = set()
_previous_folders: dict[str, str] = {}


class KeyBuckets(NamedTuple):
    """Hash partitioning on `keys`, so that a merge on those keys reads and rewrites only the buckets in its batch."""

    keys: Sequence[str]
    count: int

    @property
    def sql(self) -> str:
        return f"CAST(pmod(xxhash64({', '.join(map(quote_name, self.keys))}), {self.count}) AS INT)"


class TableMetadata(NamedTuple):
    layout: tuple[str, ...]
    buckets: KeyBuckets | None
    location: str | None = None
    is_adopted: bool = False


def _encode_property(value: object) -> str:
    """Serialize `value` as hex-encoded JSON, because Spark redacts properties with words like "token" or "url"."""
    return json.dumps(value).encode().hex()


def _decode_property(encoded: str):
    return json.loads(bytes.fromhex(encoded))


class ParquetTable(Table):
    """A catalog Parquet table. `partition_by`, `buckets` and `load_column` set its partitioning on the first write."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        partition_by: Sequence[str] = (),
        load_column: str | None = None,
        database_location: str | None = None,
        buckets: KeyBuckets | None = None,
    ) -> None:
        super().__init__(spark, name, database_location)
        self.load_column = load_column
        layout = filter(None, [*partition_by, buckets and KEY_BUCKET, load_column])
        self._declared = TableMetadata(tuple(dict.fromkeys(layout)), buckets)
        self._known_shape: TableMetadata | None = None
        self._switch_lock = get_table_lock(name, "switch")
        self._is_writing = False

    @property
    def _shape(self) -> TableMetadata:
        """The existing table's metadata, or the declared metadata if the table doesn't exist yet."""
        if self._known_shape is None and self.exists():
            details = self._entry.details()
            if (
                details.get("provider", "").lower() != "parquet"
                or "bucket_columns" in details
            ):
                raise WriteError(f"{self.name} isn't a plain Parquet table")
            properties = details.get("table_properties", {})
            layout = tuple(details.get("partition_columns", ()))
            buckets = (
                KeyBuckets(*_decode_property(properties[_BUCKETS_PROPERTY]))
                if KEY_BUCKET in layout
                else None
            )
            self._known_shape = TableMetadata(
                layout, buckets, details["location"], _ADOPTED_PROPERTY in properties
            )
        return self._known_shape or self._declared

    @property
    def partition_columns(self) -> tuple[str, ...]:
        return self._shape.layout

    @property
    def deciding_columns(self) -> set[str]:
        """The columns that determine a row's partition, including any bucket keys."""
        layout, buckets, *_ = self._shape
        return set(layout) - {KEY_BUCKET} | set(buckets.keys if buckets else ())

    def layout_from(self, keys: Sequence[str]) -> dict[str, Column]:
        """Map each partition column of the next write to its expression. Return `{}` unless `keys` determine them all.

        Also return `{}` for a partitioned adopted table, whose first write carries over rows that aren't in its input.
        """
        metadata = self._shape
        if metadata.is_adopted and metadata.layout:
            return {}
        layout, buckets, *_ = (
            self._shape_after_adoption(metadata) if metadata.is_adopted else metadata
        )
        partition_keys = set(layout) - {KEY_BUCKET} | set(
            buckets.keys if buckets else ()
        )
        if not set(map(str.lower, partition_keys)) <= set(map(str.lower, keys)):
            return {}
        return {
            name: F.expr(buckets.sql if name == KEY_BUCKET else quote_name(name))
            for name in layout
        }

    def even_buckets(
        self, keys: Sequence[str], among: Collection[Partition] | None = None
    ) -> list[int]:
        """Return the bucket IDs of the next write, optionally restricted to the partitions in `among`.

        Return `[]` unless the table is partitioned solely by a hash of all `keys`, which spreads keys roughly evenly.
        """
        metadata = self._shape
        layout, buckets, *_ = (
            self._shape_after_adoption(metadata) if metadata.is_adopted else metadata
        )
        if layout != (KEY_BUCKET,) or set(map(str.lower, buckets.keys)) != set(
            map(str.lower, keys)
        ):
            return []
        return [
            bucket_id
            for bucket_id in range(buckets.count)
            if among is None or (str(bucket_id),) in among
        ]

    def read(self) -> DataFrame:
        return self.read_with_buckets().drop(KEY_BUCKET)

    def read_with_buckets(self) -> DataFrame:
        with self._switch_lock:
            return super().read()

    def partitions(self, spec: Mapping[str, str] | None = None) -> list[Partition]:
        """List partitions, optionally filtered by `spec`. An unpartitioned table has the single partition `()`."""
        return self._entry.partitions(spec or {}) if self.partition_columns else [()]

    def partition_of_row(self) -> Column:
        """Return an array column of each row's partition values. Nulls and empty strings share a partition."""
        layout, buckets, *_ = self._shape
        return partition_array(
            buckets.sql if name == KEY_BUCKET else quote_name(name) for name in layout
        )

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        """Read `partitions`, using typed predicates that the metastore can evaluate for partition pruning."""
        df = self.read_with_buckets().filter(F.lit(bool(partitions)))
        names = [quote_name(name) for name in self.partition_columns]
        for name, values in zip(names, map(set, zip(*partitions))):
            type_name = df.select(name).dtypes[0][1]
            in_list = (
                ", ".join(
                    f"CAST({quote_text(value)} AS {type_name})"
                    for value in values - {None}
                )
                or "NULL"
            )
            df = df.filter(
                f"{name} IN ({in_list})" + f" OR {name} IS NULL" * (None in values)
            )
        if len(names) > 1 and len(partitions) > 1:
            literals = (
                F.expr(f"array({', '.join(map(quote_text, partition))})")
                for partition in partitions
            )
            df = df.filter(partition_array(names).isin(*literals))
        return df.drop(KEY_BUCKET)

    @contextmanager
    def writing(self) -> Iterator[None]:
        with super().writing():
            is_nested, self._is_writing = self._is_writing, True
            try:
                if not is_nested:
                    self._begin_writing()
                yield
            finally:
                self._is_writing = is_nested

    def adopt(self, path: str, partition_by: Sequence[str] = ()) -> None:
        """Register the Parquet data at `path` as this table if it doesn't exist, with `partition_by` typed as strings.

        That data is never modified: the first write migrates the table to its own directory and declared partitioning.
        """
        with self.writing():
            if not self.exists():
                self._entry.ensure_database(self._database_location)
                schema = infer_folder_schema(self.spark, path, partition_by)
                self._entry.create(
                    schema, partition_by, path, {_ADOPTED_PROPERTY: "true"}
                )
                if partition_by:
                    self._entry.recover_partitions()

    def add_missing_columns(self, schema: StructType) -> None:
        """Add any columns in `schema` that the table is missing. They are null for existing rows."""
        with self.writing():
            self._entry.add_missing_columns(schema)

    def replace(
        self,
        df: DataFrame,
        *,
        clustered_by: Collection[str] = (),
        properties: Mapping[str, str] | None = None,
        where: PartitionFilter = lambda partition: True,
        among: Collection[Partition] | None = None,
    ) -> None:
        """Overwrite the partitions matching `where` (all by default) with `df`. Every row must belong to one of them.

        Passing `among` avoids listing all partitions; it must include every existing partition that matches `where`.
        Missing columns are added to the table. `properties` are set if and only if the data is committed.
        """
        with self.writing():
            metadata, properties = self._shape, dict(properties or {})
            try:
                if metadata.is_adopted:
                    retained_df = self.read_partitions(
                        [p for p in self.partitions() if not where(p)]
                    )
                    df, where = (
                        retained_df.unionByName(df, allowMissingColumns=True),
                        lambda partition: True,
                    )
                    self._known_shape = self._shape_after_adoption(metadata)
                staging_dir = self._write(
                    df := self._with_bucket(df), clustered_by, where
                )
                with self._switch_lock:
                    if (
                        metadata.location is None
                        or metadata.is_adopted
                        and self.partition_columns
                    ):
                        self._create(df.schema, staging_dir, properties)
                    else:
                        to_replace = set(
                            filter(where, self.partitions() if among is None else among)
                        )
                        self._publish(df.schema, staging_dir, to_replace, properties)
            finally:
                self._known_shape = None

    def insert(self, df: DataFrame, clustered_by: Collection[str] = ()) -> None:
        with self.writing():
            if not self.exists():
                self.replace(df, clustered_by=clustered_by)
            elif self._shape.is_adopted:
                self.replace(self.read().unionByName(df, allowMissingColumns=True))
            else:
                self._entry.add_missing_columns(df.schema)
                aligned_df = self._with_bucket(df).select(
                    *columns(self.read_with_buckets().columns)
                )
                self._writer(aligned_df, clustered_by).insertInto(self._entry.sql_name)
                self.spark.catalog.refreshTable(self._entry.sql_name)

    def _shape_after_adoption(self, metadata: TableMetadata) -> TableMetadata:
        """Apply the declared partitioning to `metadata`, adding buckets if they would exceed the target file size."""
        layout, buckets, *_ = self._declared
        if buckets:
            min_buckets = (
                folders.get_directory_size(self.spark, metadata.location)
                // TARGET_FILE_BYTES
            )
            buckets = KeyBuckets(buckets.keys, max(buckets.count, min_buckets))
        return metadata._replace(layout=layout or metadata.layout, buckets=buckets)

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        buckets = self._shape.buckets
        return df.withColumn(KEY_BUCKET, F.expr(buckets.sql)) if buckets else df

    def _write(
        self, df: DataFrame, clustered_by: Collection[str], where: PartitionFilter
    ) -> ManagedDirectory:
        staging_dir = ManagedDirectory.new(
            self.spark, f"{datetime.now(UTC):%Y%m%dT%H%M%S}", self.data_folder()
        )
        try:
            self._writer(df, clustered_by).partitionBy(*self.partition_columns).parquet(
                staging_dir.path
            )
            if unexpected := [
                partition
                for partition in self._paths_in(staging_dir.path)
                if not where(partition)
            ]:
                raise WriteError(
                    f"rows for {self.name} fall in the partition {unexpected[0]}, which is to stay"
                )
        except Exception:
            staging_dir.remove()
            raise
        return staging_dir

    def _paths_in(self, root: str) -> dict[Partition, str]:
        """Map each partition under `root` to its path suffix."""
        if not (depth := len(self.partition_columns)):
            return {(): ""}
        return {
            parse_partition(path): f"/{path}"
            for path in folders.list_partition_paths(self.spark, root, depth)
        }

    def _create(
        self, schema: StructType, data_dir: ManagedDirectory, properties: dict[str, str]
    ) -> None:
        (layout, buckets, _, was_adopted), paths = self._shape, self._paths_in(
            data_dir.path
        )
        if buckets:
            properties[_BUCKETS_PROPERTY] = _encode_property(buckets)
        if layout:
            properties[_UNFINISHED_SWITCH_PROPERTY] = _encode_property(
                [data_dir.path, []]
            )
        if was_adopted:
            self._entry.forget()
        self._entry.create(schema, layout, data_dir.path, properties)
        _written_by_this_process.update(data_dir.path + path for path in paths.values())
        if layout:
            self._entry.add_partitions(
                layout,
                {partition: data_dir.path + path for partition, path in paths.items()},
            )
            self._entry.unset_properties(_UNFINISHED_SWITCH_PROPERTY)

    def _publish(
        self,
        schema: StructType,
        staging_dir: ManagedDirectory,
        to_replace: set[Partition],
        properties: dict,
    ) -> None:
        staged_paths = self._paths_in(staging_dir.path)
        self._entry.add_missing_columns(schema)
        recovery_marker = _encode_property(
            [staging_dir.path, list(to_replace - staged_paths.keys())]
        )
        self._entry.set_properties(
            properties | {_UNFINISHED_SWITCH_PROPERTY: recovery_marker}
        )
        self._switch(staging_dir.path, staged_paths, to_replace)
        location = self._shape.location if self.partition_columns else staging_dir.path
        _written_by_this_process.update(
            location + path for path in staged_paths.values()
        )
        self._entry.unset_properties(_UNFINISHED_SWITCH_PROPERTY, _ADOPTED_PROPERTY)
        if self.partition_columns:
            staging_dir.remove()

    def _begin_writing(self) -> None:
        self._known_shape = None
        if not self.exists():
            return
        # The session's cache may be stale if another application has written to the table.
        self.spark.catalog.refreshTable(self._entry.sql_name)
        if recovery_marker := self._entry.properties().get(_UNFINISHED_SWITCH_PROPERTY):
            staging_path, to_drop = _decode_property(recovery_marker)
            with self._switch_lock:
                if staging_path != self._shape.location:
                    pending_paths = self._paths_in(staging_path)
                    self._switch(
                        staging_path,
                        pending_paths,
                        set(map(tuple, to_drop)) | pending_paths.keys(),
                    )
                if self.partition_columns:
                    self._entry.recover_partitions()
            self._entry.unset_properties(_UNFINISHED_SWITCH_PROPERTY, _ADOPTED_PROPERTY)
            self._known_shape = None

    def _switch(
        self,
        staging_path: str,
        staged_paths: Mapping[Partition, str],
        to_replace: set[Partition],
    ) -> None:
        layout, _, location, _ = self._shape
        if not layout:
            self._entry.point_at(staging_path)
            # Retain the location just replaced for one more write, as running queries may still be reading it.
            self._remove_if_own(_previous_folders.get(self.name.lower(), ""))
            _previous_folders[self.name.lower()] = location
            return
        for path in {
            *staged_paths.values(),
            *(self._entry.path_of(layout, p) for p in to_replace - staged_paths.keys()),
        }:
            if not self._remove_if_own(location + path) and folders.path_exists(
                self.spark, location + path
            ):
                folders.move(
                    self.spark, location + path, f"{staging_path}-replaced{path}"
                )
        self._entry.drop_partitions(layout, to_replace)
        for path in staged_paths.values():
            folders.move(self.spark, staging_path + path, location + path)
        self._entry.add_partitions(
            layout,
            {partition: location + path for partition, path in staged_paths.items()},
        )

    def _remove_if_own(self, path: str) -> bool:
        if is_owned := path in _written_by_this_process:
            ManagedDirectory(self.spark, path).remove()
            _written_by_this_process.discard(path)
        return is_owned


def infer_folder_schema(
    spark: SparkSession, path: str, layout: Sequence[str], *, all_files: bool = False
) -> StructType:
    """Infer the Parquet schema under `path` and append the `layout` partition columns as strings.

    The schema comes from a single file, or is merged across all files if `all_files` is set.
    """
    data_schema = (
        spark.read.parquet(folders.escape_glob(path), mergeSchema=all_files or None)
        .drop(*layout)
        .schema
    )
    return StructType(
        [*data_schema, *(StructField(name, StringType()) for name in layout)]
    )


def partition_array(values_sql: Iterable[str]) -> Column:
    """Build an array column of partition values in the string form used for directory names, with empty as null."""
    string_exprs = (f"nullif(CAST({value} AS STRING), '')" for value in values_sql)
    return F.expr(f"CAST(array({', '.join(string_exprs)}) AS ARRAY<STRING>)")
