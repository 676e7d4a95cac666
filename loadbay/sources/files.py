"""File sources built on Spark's native readers: any format, line by line, or as whole files."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType

from loadbay.folders import absolute_path, escape_glob, materialize
from loadbay.frames import union_all
from loadbay.functions.csv_text import decode_text, is_blank, split_lines
from loadbay.operators.joins import lookup
from loadbay.sources.rejects import (
    ERROR,
    FILE,
    get_upstream_error,
    get_metadata_columns,
)
from loadbay.sources.settings import (
    LISTING_OPTIONS,
    Source,
    parse_declared_schema,
    is_enabled,
    option,
    options,
    require_settings,
)

MOST_WHOLE_FILE_BYTES = 2**31 - 1
MOST_UNSPLIT_BYTES = 64 * 1024 * 1024

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_MAX_FOOTER_BYTES = 1024 * 1024
_OPEN_COST_BYTES = 32 * 1024

# Number of active contexts using each session config set by this module.
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_settings_lock = threading.Lock()


@contextmanager
def many_files_per_task(spark: SparkSession) -> Iterator[None]:
    """Temporarily tune the session for listing and reading many small files, preserving user-set configs.

    By default, Spark runs one listing task per explicit path and reads at most 32 files per task, so
    task scheduling overhead far outweighs the actual work.
    """
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism,
        "spark.sql.files.openCostInBytes": _OPEN_COST_BYTES,
    }
    with _settings_lock:
        managed_keys = [
            key
            for key in settings
            if _setting_ref_counts[spark, key] or not spark.conf.get(key, None)
        ]
        for key in managed_keys:
            spark.conf.set(key, settings[key])
            _setting_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            for key in managed_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)


def _strip_base_path(spark: SparkSession, uri: Column, base_path: str) -> Column:
    prefix = absolute_path(spark, base_path).rstrip("/") + "/"
    path = _decode_uri(F.regexp_replace(uri, "^[^/]*:(//[^/]*)?", ""))
    return F.regexp_replace(
        path, "^" + "".join(rf"\x{{{ord(char):x}}}" for char in prefix), ""
    )


def _decode_uri(uri: Column) -> Column:
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def relative_path(spark: SparkSession, base_path: str) -> Column:
    """Return each row's file path relative to `base_path`, or the absolute path for files outside it."""
    return _strip_base_path(spark, F.col("_metadata.file_path"), base_path)


def _base_path(source: Source) -> str:
    return source.get("base_path", source["path"])


def _load(reader: DataFrameReader | DataStreamReader, source: Source) -> DataFrame:
    """Load the source's path, or just `only_files` if set, preserving their partition columns."""
    if not (selected_files := source.get("only_files")):
        return reader.load(source.get("path"))
    if (
        any("=" in path for path in selected_files)
        and escape_glob(source["path"]) == source["path"]
    ):
        reader = reader.option("basePath", source["path"])
    # Build the array in the JVM, since passing a Python list costs one Py4J call per path.
    paths = reader._spark._jvm.java.util.regex.Pattern.compile("\0").split(
        escape_glob("\0".join(selected_files))
    )
    return DataFrame(reader._jreader.load(paths), reader._spark)


def _with_file_path(df: DataFrame, source: Source, name: str = FILE) -> DataFrame:
    return df.select(
        relative_path(df.sparkSession, _base_path(source)).alias(name), "*"
    )


def _rebalance_if_enabled(df: DataFrame, source: Source) -> DataFrame:
    """If `rebalance` is enabled, even out partitions from small or skewed files before parsing and writing."""
    return df.hint("rebalance") if is_enabled(source.get("rebalance")) else df


def _open(
    spark: SparkSession, source: Source, spark_format: str, **reader_options: str
) -> DataFrame:
    listing_options = {
        name: value
        for name, value in options(source).items()
        if name.lower() in LISTING_OPTIONS
    }
    reader = (
        spark.readStream if source.get("type") == "stream" else spark.read
    ).format(spark_format)
    if spark_format == "binaryFile":
        reader = reader.schema(_BINARY_FILE_SCHEMA)
    return _load(reader.options(**listing_options, **reader_options), source)


def _scan(
    spark: SparkSession, source: Source, spark_format: str, **reader_options: str
) -> DataFrame:
    return _with_file_path(_open(spark, source, spark_format, **reader_options), source)


def read_with_spark(spark: SparkSession, source: Source) -> DataFrame:
    """Read the source with the built-in or third-party Spark data source named by its `format`."""
    reader = spark.readStream if source.get("type") == "stream" else spark.read
    reader = reader.format(source["format"]).options(**options(source))
    if schema := parse_declared_schema(source):
        reader = reader.schema(schema)
    df = _load(reader, source)
    path_column = source.get("path_column")
    return _rebalance_if_enabled(
        _with_file_path(df, source, path_column) if path_column else df, source
    )


def list_files(spark: SparkSession, source: Source) -> DataFrame:
    """List the source's files with their `full_path`, `length` and `modified_at`, without opening them.

    Spark scans skip empty files, so those come from the file index and have a null `modified_at`.
    """
    scan_df = _open(spark, source, "binaryFile")
    input_files = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    # Use an RDD so the paths are processed on executors and don't bloat every query plan that references them.
    uri_rdd = spark._jsc.sc().parallelize(
        input_files, spark.sparkContext.defaultParallelism, input_files.elemTag()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uri_rdd, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    uri = F.col("value")
    paths_df = DataFrame(uri_dataset.toDF(), spark).select(
        _strip_base_path(spark, uri, _base_path(source)).alias(FILE),
        _decode_uri(uri).alias("full_path"),
    )
    stats_df = _with_file_path(scan_df, source).select(
        FILE, "length", F.col("modificationTime").alias("modified_at")
    )
    return paths_df.join(stats_df, FILE, "left").fillna({"length": 0})


def _with_read_errors(df: DataFrame, files_df: DataFrame, error: Column) -> DataFrame:
    """Append a read error row to `df` for each file in `files_df` where `error` is not null."""
    return df.unionByName(
        files_df.select(FILE, error.alias(ERROR)).dropna(), allowMissingColumns=True
    )


def read_whole_files(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per file with its `content`. Spark skips empty files and fails on files over 2 GiB."""
    return _rebalance_if_enabled(
        _scan(spark, source, "binaryFile").select(FILE, "content"), source
    )


def read_checked_files(
    spark: SparkSession, source: Source, *, may_be_empty: bool = False
) -> DataFrame:
    """Like `read_whole_files`, but batch reads flag oversized files, and empty ones unless `may_be_empty`, as errors."""
    if source.get("type") == "stream":
        return read_whole_files(spark, source)
    within_limit = F.col("length") <= MOST_WHOLE_FILE_BYTES
    error = F.when(~within_limit, "the file is too large to be read in one piece")
    error = (
        error if may_be_empty else error.when(F.col("length") == 0, "the file is empty")
    )
    readable_df = _rebalance_if_enabled(
        _scan(spark, source, "binaryFile").filter(within_limit).select(FILE, "content"),
        source,
    )
    return _with_read_errors(readable_df, list_files(spark, source), error)


def read_chunks_with_header(spark: SparkSession, source: Source) -> DataFrame:
    """Read line-delimited files of any size as `content` chunks that each start with the file's header.

    A small file is a single chunk. A large file is split across tasks, with the header prepended to each record.
    """
    files_df = _scan(spark, source, "binaryFile")
    small_df = _rebalance_if_enabled(
        files_df.filter(F.col("length") <= MOST_UNSPLIT_BYTES).select(FILE, "content"),
        source,
    )
    is_large = F.col("_metadata.file_size") > MOST_UNSPLIT_BYTES
    if files_df.filter(is_large).isEmpty():
        return small_df
    text = decode_text(F.col("value"))
    comment = option(source, "comment")
    is_record = ~is_blank(text) & ~(
        text.startswith(comment) if comment else F.lit(False)
    )
    lines_df = _scan(spark, source, "text", lineSep="\n").filter(is_large & is_record)
    position = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id().alias("number")
    )
    numbered_df = materialize(lines_df.select(FILE, "value", position.alias("place")))
    headers_df = materialize(
        numbered_df.groupBy(FILE).agg(F.min(F.struct("place", "value")).alias("header"))
    )
    records_df = lookup(numbered_df, headers_df, [FILE]).filter("place != header.place")
    return small_df.union(
        records_df.select(
            FILE, F.concat_ws("\n", "header.value", "value", F.lit("")).cast("binary")
        )
    )


def read_checked_parquet(spark: SparkSession, source: Source) -> DataFrame:
    """Read Parquet files with the declared `schema`. A corrupt file yields a read error and none of its rows.

    Spark's reader only skips the remainder of a corrupt file, so the number of rows read is reconciled with
    the row count in the footer. A count that selects no data columns reads only the footer.
    """
    require_settings(source, "schema")
    lenient_options = {**options(source), "ignoreCorruptFiles": True}
    scan_df = read_with_spark(
        spark,
        {
            **source,
            "format": "parquet",
            "options": lenient_options,
            "path_column": FILE,
        },
    )
    records_df = materialize(scan_df)
    # A valid file with no rows is barely larger than its footer.
    small_files_df = _scan(spark, source, "binaryFile").filter(
        F.col("length") <= _MAX_FOOTER_BYTES
    )
    count_deltas = [
        scan_df.select(FILE, F.lit(1).alias("unread")),
        records_df.select(FILE, F.lit(-1).alias("unread")),
        small_files_df.filter(F.endswith("content", F.lit(b"PAR1"))).select(
            FILE, F.lit(0).alias("unread")
        ),
        list_files(spark, source).select(FILE, F.lit(None).alias("unread")),
    ]
    unread_counts_df = (
        union_all(count_deltas).groupBy(FILE).agg(F.sum("unread").alias("unread"))
    )
    corrupt_df = materialize(
        unread_counts_df.filter("unread IS DISTINCT FROM 0").select(FILE)
    )
    return _with_read_errors(
        records_df.join(corrupt_df, FILE, "left_anti"),
        corrupt_df,
        F.lit("the file isn't intact Parquet"),
    )


def read_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per non-blank `line`. Lines end in LF or CRLF, and large files are split across tasks."""
    text = decode_text(
        F.col("value").cast("binary"), option(source, "encoding", "UTF-8")
    )
    lines_df = _scan(spark, source, "text", lineSep="\n").filter(
        ~is_blank(F.col("value"))
    )
    return _rebalance_if_enabled(lines_df, source).select(
        FILE, F.regexp_replace(text, r"\r\z", "").alias("line")
    )


def split_into_lines(files_df: DataFrame, source: Source) -> DataFrame:
    """Like `read_lines`, but for files already loaded into a `content` column."""
    text = decode_text(F.col("content"), option(source, "encoding", "UTF-8"))
    lines_df = files_df.select(
        *get_metadata_columns(files_df),
        F.explode_outer(split_lines(text)).alias("line"),
    )
    return lines_df.filter(
        F.col("line").isNotNull() | get_upstream_error(files_df).isNotNull()
    )


def read_checked_xml(spark: SparkSession, source: Source) -> DataFrame:
    """Read XML with Spark's reader, adding a read error for each file that never closes its `rootTag`.

    On its own, the reader returns the complete `rowTag` elements of a truncated file and doesn't detect
    truncation between two elements.
    """
    require_settings(source, "schema")
    require_settings(options(source), "rootTag", "rowTag")
    root_tag = option(source, "rootTag")
    row_tag = option(source, "rowTag")
    reader = (
        spark.read.format("xml")
        .options(**options(source))
        .option("columnNameOfCorruptRecord", ERROR)
    )
    records_df = _with_file_path(
        _load(
            reader.schema(parse_declared_schema(source).add(ERROR, StringType())),
            source,
        ),
        source,
    )
    records_df = records_df.withColumn(
        ERROR, F.when(F.col(ERROR).isNotNull(), f"an element {row_tag} is malformed")
    )

    closes_root = F.col("value").rlike(
        rf"</\Q{root_tag}\E\s*>|<\Q{root_tag}\E(\s[^>]*)?/>"
    )
    fragments_df = _scan(spark, source, "text", lineSep=f"</{row_tag}>")
    complete_df = fragments_df.filter(closes_root).select(FILE)
    truncated_df = list_files(spark, source).join(complete_df, FILE, "left_anti")
    return _with_read_errors(
        _rebalance_if_enabled(records_df, source),
        truncated_df,
        F.lit("the file is cut short"),
    )
