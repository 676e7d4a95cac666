"""Reader registry that dispatches on a source's `type` and `format`."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.errors import SourceError, reported_as
from loadbay.sources import line_formats
from loadbay.sources.compressed import gunzip_text
from loadbay.sources.csv_files import parse_csv_files
from loadbay.sources.database import read_database
from loadbay.sources.encrypted import decrypt_with_key
from loadbay.sources.excel import parse_workbooks
from loadbay.sources.files import (
    split_into_lines,
    read_checked_files,
    read_checked_parquet,
    read_checked_xml,
    read_chunks_with_header,
    read_lines,
    read_whole_files,
    read_with_spark,
)
from loadbay.sources.rejects import ERROR, FILE, RECORD
from loadbay.sources.secrets import Secrets
from loadbay.sources.settings import (
    Source,
    is_enabled,
    option,
    options,
    require_settings,
)

Reader = Callable[[SparkSession, Source], DataFrame]

_LINE_PARSERS = {
    "delimited": line_formats.parse_delimited,
    "fixed_width": line_formats.parse_fixed_width,
    "json_lines": line_formats.parse_json_lines,
    "extended_json": line_formats.parse_extended_json,
}
_WHOLE_FILE_FORMATS = {"excel", "csv_by_header"}

_named_readers: dict[str, tuple[Reader, Sequence[str]]] = {
    "checked_parquet": (read_checked_parquet, ()),
    "checked_xml": (read_checked_xml, ()),
}


def register_source(
    name: str, reader: Reader, required_options: Sequence[str] = ()
) -> None:
    """Register `reader` for use in specs as `format: <name>`. Sources missing a required option are rejected.

    Python or JVM data sources that Spark can already resolve by name don't need to be registered here.
    """
    _named_readers[name] = (reader, required_options)


def _with_path_column(df: DataFrame, source: Source) -> DataFrame:
    if conflicts := [
        name for name in (FILE, ERROR, RECORD) if df.columns.count(name) > 1
    ]:
        raise SourceError(
            f"the format {source['format']} needs the column name {conflicts[0]} for itself"
        )
    if source.get("path_column"):
        df = df.select(F.col(FILE).alias(source["path_column"]), "*")
    return df if ERROR in df.columns else df.drop(FILE)


def _parse_contents(files_df: DataFrame, source: Source) -> DataFrame:
    match source["format"]:
        case "excel":
            return parse_workbooks(files_df, source)
        case "csv":
            return parse_csv_files(files_df, source)
        case "csv_by_header":
            return parse_csv_files(
                files_df, {**source, "options": {**options(source), "header": True}}
            )
        case "json":
            return line_formats.parse_json_lines(
                split_into_lines(files_df, source), source
            )
        case format_name if format_name in _LINE_PARSERS:
            return _LINE_PARSERS[format_name](
                split_into_lines(files_df, source), source
            )
    raise SourceError(
        f"format {source['format']} can only be read from plain files in a folder"
    )


def parse_files(files_df: DataFrame, source: Source) -> DataFrame:
    """Like `read_source`, but for files stored in a table with `path` and `content` columns."""
    require_settings(source, "format")
    return _with_path_column(
        _parse_contents(files_df.withColumnRenamed("path", FILE), source), source
    )


def _read_folder(spark: SparkSession, source: Source, secrets: Secrets) -> DataFrame:
    format_name = source["format"]
    if is_enabled(source.get("encrypted")):
        key = source.get("encryption_key") or secrets.fetch(source, "encryption_key")[0]
        return _parse_contents(
            decrypt_with_key(read_checked_files(spark, source), key), source
        )
    if format_name == "excel":
        return _parse_contents(read_checked_files(spark, source), source)
    if (
        format_name == "csv_by_header"
        and source.get("type") != "stream"
        and not is_enabled(option(source, "multiLine"))
    ):
        return _parse_contents(read_chunks_with_header(spark, source), source)
    if format_name == "csv_by_header" and source.get("on_read_error") == "set_aside":
        return _parse_contents(
            read_checked_files(spark, source, may_be_empty=True), source
        )
    if format_name == "csv_by_header":
        return _parse_contents(read_whole_files(spark, source), source)
    if option(source, "compression") == "gzip":
        return _parse_contents(gunzip_text(read_checked_files(spark, source)), source)
    return _LINE_PARSERS[format_name](read_lines(spark, source), source)


def _with_secret_options(source: Source, secrets: Secrets) -> Source:
    if not (secret_options := source.get("secret_options")):
        return source
    values = secrets.fetch(source, *secret_options.values())
    return {
        **source,
        "options": options(source) | dict(zip(secret_options, values, strict=True)),
    }


def read_source(
    spark: SparkSession, source: Source, secrets: Secrets | None = None
) -> DataFrame:
    """Read a spec's source, returning a streaming DataFrame if its `type` is stream.

    `path_column` names a column for each row's file path, relative to `base_path` (default: `path`).
    `secret_options` populates reader options from the source's secret, as {option: secret field}.
    Readers that detect corrupt input emit error rows, which are handled by `loadbay.sources.rejects`.
    """
    secrets = secrets or Secrets()
    source_type = source.get("type", "file")
    with (
        secrets.kept_out_of_errors(),
        reported_as(SourceError, "the source can't be read"),
    ):
        source = _with_secret_options(source, secrets)
        if source_type == "database" and source.get("format", "jdbc") == "jdbc":
            return read_database(spark, source, secrets)
        require_settings(
            source, *(("path", "format") if source_type == "file" else ("format",))
        )
        if source["format"] in _named_readers and not is_enabled(
            source.get("encrypted")
        ):
            reader, required_options = _named_readers[source["format"]]
            require_settings(options(source), *required_options)
            df = reader(spark, source)
            return _with_path_column(df, source) if source.get("path_column") else df
        if is_enabled(source.get("encrypted")) or source["format"] in (
            *_WHOLE_FILE_FORMATS,
            *_LINE_PARSERS,
        ):
            return _with_path_column(_read_folder(spark, source, secrets), source)
        return read_with_spark(spark, source)
