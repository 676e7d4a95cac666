"""Run a streaming query as a series of loads, one per micro-batch."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from loadbay.errors import LoadError
from loadbay.folders import get_checkpoint_dir
from loadbay.tables import Table, maintenance, writes

BatchHandler = Callable[[DataFrame, int], None]

_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def get_default_checkpoint(table: Table) -> str:
    """Return the default checkpoint location for the stream writing to `table`, stable across application restarts.

    It is under `spark.checkpoint.dir` if that is set, and otherwise in the table's data directory.
    """
    if table.spark.conf.get("spark.checkpoint.dir", None):
        return f"{get_checkpoint_dir(table.spark)}/streams/{table.name.lower()}"
    return f"{table.data_folder()}/_checkpoint"


def consolidate_earlier_batches(load_id: int, *tables: Table) -> None:
    """Periodically compact the batches this stream appended before `load_id`, which Spark will never replay."""
    stream_id, batch_id = divmod(load_id, 1 << 32)
    if batch_id and batch_id % maintenance.LOADS_PER_FOLD == 0:
        for table in tables:
            if table.exists() and writes.is_partitioned_by_load(table):
                maintenance.consolidate_loads_if_needed(
                    table, lambda other_id: stream_id << 32 <= other_id < load_id
                )


def _derive_load_id(batch_df: DataFrame, batch_id: int) -> int:
    """Build a load id from 31 bits of the streaming query id (high bits) and the batch id (low 32 bits).

    Spark persists the query id in the checkpoint, so a replayed batch gets the same load id. Batches from
    another stream, or from one whose checkpoint was lost, can't overwrite earlier loads.
    """
    query_id = uuid.UUID(
        batch_df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    )
    return (query_id.int % 2**31) << 32 | batch_id


@contextmanager
def _limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Cap listing parallelism if unset, since Spark's default of one task per file costs more than reading a small file."""
    if spark.conf.get(_LISTING_PARALLELISM_CONF, None):
        yield
        return
    spark.conf.set(_LISTING_PARALLELISM_CONF, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_LISTING_PARALLELISM_CONF)


def process_batches(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Call `handler(batch_df, load_id)` for each micro-batch not yet committed in `checkpoint`.

    Returns once all available data is processed, or keeps running if given a trigger `interval` such as '1 minute'.
    On restart after a failure, the last batch is replayed with the same rows and load id.
    """
    failures: list[LoadError] = []

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            handler(batch_df, _derive_load_id(batch_df, batch_id))
        except LoadError as error:
            failures.append(error)
            raise

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(handle_batch).option(
        "checkpointLocation", checkpoint
    )
    with _limit_listing_parallelism(stream_df.sparkSession):
        query = writer.trigger(**trigger).start()
        try:
            query.awaitTermination()
        except StreamingQueryException:
            if failures:
                raise failures[0] from None
            raise
        finally:
            query.stop()
