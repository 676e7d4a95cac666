"""Scratch storage that lets the intermediate results of a multi-step job survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.folders import Materializer, staged

MAX_BROADCAST_IDS = 2_000_000


@contextmanager
def scratch() -> Iterator[Materializer]:
    """Yield a function that writes a DataFrame to the shared folder and reads it back. Files are deleted on exit."""
    with ExitStack() as stack:
        yield lambda df: stack.enter_context(staged(df))


def broadcast_if_small(ids_df: DataFrame) -> DataFrame:
    """Broadcast a narrow, materialized ID table if its row count is within the limit; otherwise let the join shuffle."""
    return F.broadcast(ids_df) if ids_df.count() <= MAX_BROADCAST_IDS else ids_df
