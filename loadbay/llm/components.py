"""Compute connected components at scale using graph contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.folders import Materializer, materialize
from loadbay.operators.joins import lookup

EDGES_PER_TASK = 500_000


def connected_components(
    edges_df: DataFrame,
    materializer: Materializer = materialize,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Return `(id, component)` for each non-isolated node in `edges_df(a, b)`, labelled by its component's minimum id.

    Each round draws a new random order and merges every node into its first-ranked neighbour, shrinking any graph by a
    constant factor. High-degree nodes add no extra cost because that neighbour is found by partial aggregation. Once
    at most `edges_per_task` edges remain, a single task resolves them.
    """
    edges_df = materializer(edges_df.filter("a != b").select("a", "b"))
    leaders_by_round: list[DataFrame] = []
    while edges_df.count() > edges_per_task:
        leaders_by_round.append(
            leaders_df := materializer(
                _elect_leaders(edges_df, seed=len(leaders_by_round))
            )
        )
        contracted_df = _relabel(
            _relabel(edges_df, "a", leaders_df), "b", leaders_df
        ).filter("a != b")
        edges_df = materializer(
            contracted_df.select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            ).distinct()
        )
    labels_df = materializer(
        edges_df.coalesce(1).mapInArrow(
            _compute_local_components, "id long, component long"
        )
    )
    if not leaders_by_round:
        return labels_df
    for leaders_df in reversed(leaders_by_round):
        labels_df = materializer(_relabel(leaders_df, "component", labels_df))
    min_ids_df = labels_df.groupBy("component").agg(F.min("id")).toDF("id", "component")
    return materializer(_relabel(labels_df, "component", min_ids_df))


def _elect_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    lowest_hash_endpoint = F.least(
        *(
            F.struct(
                F.xxhash64(endpoint, F.lit(seed)).alias("lot"),
                F.col(endpoint).alias("end"),
            )
            for endpoint in "ab"
        )
    )
    candidates_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("id"), lowest_hash_endpoint.alias("offer")
    )
    return candidates_df.groupBy("id").agg(
        F.min_by("offer.end", "offer.lot").alias("component")
    )


def _relabel(df: DataFrame, col_name: str, labels_df: DataFrame) -> DataFrame:
    """Replace each value in `col_name` with its label, leaving unmatched values unchanged."""
    labelled_df = lookup(df, labels_df.toDF(col_name, "label"), [col_name])
    return labelled_df.withColumn(col_name, F.coalesce("label", col_name)).drop("label")


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [np.stack([batch["a"], batch["b"]]) for batch in batches]
    if not edge_arrays:
        return
    node_ids, endpoints = np.unique(
        np.concatenate(edge_arrays, axis=1), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(node_ids))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch({"id": node_ids, "component": node_ids[roots]})
