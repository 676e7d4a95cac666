"""Hadoop file system helpers and temporary storage in the shared checkpoint directory."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loadbay.errors import SpecError

# A function that evaluates a DataFrame once and returns a persisted copy, such as `materialize`.
Materializer = Callable[[DataFrame], DataFrame]


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute path, without scheme or host."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`, including its scheme, in the format the catalog uses."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_directory_size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def create_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, destination: str) -> None:
    """Move a directory to `destination`, which must not already exist."""
    (fs, source), (_, target) = _get_fs_and_path(spark, path), _get_fs_and_path(
        spark, destination
    )
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise OSError(f"{path} can't be moved to {destination}")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in `path` so that readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_partition_paths(spark: SparkSession, base_dir: str, depth: int) -> list[str]:
    """List the relative partition paths under `base_dir`, such as `day=2026-03-01/store=007`."""
    fs, pattern = _get_fs_and_path(spark, escape_glob(base_dir) + "/*=*" * depth)
    matched_paths = (status.getPath().toString() for status in fs.globStatus(pattern))
    return ["/".join(path.split("/")[-depth:]) for path in matched_paths]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, as configured by `spark.checkpoint.dir`.

    Only a local session may run without one configured; it falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise SpecError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="loadbay-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


@dataclass(frozen=True)
class ManagedDirectory:
    """A directory created and owned by this run. Only managed directories are ever deleted."""

    spark: SparkSession
    path: str

    @classmethod
    def new(
        cls, spark: SparkSession, label: str, parent: str | None = None
    ) -> ManagedDirectory:
        """Return a uniquely named directory under `parent`, which defaults to the checkpoint directory."""
        return cls(
            spark,
            f"{parent or get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex[:16]}",
        )

    def store(self, rows: DataFrame) -> DataFrame:
        """Write `rows` to this directory as Parquet and return a DataFrame that reads them back."""
        rows.write.parquet(self.path)
        return self.spark.read.schema(rows.schema).parquet(escape_glob(self.path))

    def remove(self) -> None:
        fs, hadoop_path = _get_fs_and_path(self.spark, self.path)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the checkpoint directory and read them back, to truncate lineage and survive executor loss."""
    return ManagedDirectory.new(rows.sparkSession, "rows").store(rows)


@contextmanager
def staged(rows: DataFrame, spark: SparkSession | None = None) -> Iterator[DataFrame]:
    """Yield a materialized copy of `rows` and delete it on exit. `spark` is the session that reads the copy."""
    staging_dir = ManagedDirectory.new(spark or rows.sparkSession, "staged")
    try:
        yield staging_dir.store(rows)
    finally:
        staging_dir.remove()
