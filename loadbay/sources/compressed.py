"""Decompress gzip files on the executors, emitting data only from intact files.

Spark's readers also support gzip, but a corrupt file either fails the job or is silently skipped
after some of its rows have been emitted. Here a corrupt file produces one read error and no data rows.
"""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from loadbay.sources.rejects import ERROR, FILE, get_upstream_error
from loadbay.sources.shipping import register_module_by_value

register_module_by_value(__name__)

_CHUNK_BYTES = 4 * 1024 * 1024
_CHUNK_SCHEMA = pa.schema(
    {FILE: pa.string(), "content": pa.binary(), ERROR: pa.string()}
)


def _decompress_chunks(compressed: bytes) -> Iterator[bytes]:
    with gzip.open(io.BytesIO(compressed)) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            yield chunk + stream.readline()


def _decompress_file(path: str, compressed: bytes) -> Iterator[dict]:
    try:
        # The checksum is in the gzip trailer, so validate the whole file before emitting any chunks.
        for _ in _decompress_chunks(compressed):
            pass
    except (OSError, EOFError, zlib.error):
        yield {FILE: path, ERROR: "the file isn't intact gzip"}
    else:
        yield from (
            {FILE: path, "content": chunk} for chunk in _decompress_chunks(compressed)
        )


def _decompress_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered_rows, buffered_bytes = [], 0
    for batch in batches:
        for file_row in zip(*batch.columns):
            path, compressed, error = (value.as_py() for value in file_row)
            for row in (
                [{FILE: path, ERROR: error}]
                if error
                else _decompress_file(path, compressed)
            ):
                buffered_rows.append(row)
                buffered_bytes += len(row.get("content", b""))
                if buffered_bytes >= _CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(buffered_rows, _CHUNK_SCHEMA)
                    buffered_rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffered_rows, _CHUNK_SCHEMA)


def gunzip_text(files_df: DataFrame) -> DataFrame:
    """Decompress each file's `content` into chunks of a few megabytes, split on line boundaries."""
    compressed_df = files_df.select(
        FILE, "content", get_upstream_error(files_df).alias(ERROR)
    )
    return compressed_df.mapInArrow(
        _decompress_files, f"{FILE} string, content binary, {ERROR} string"
    )
