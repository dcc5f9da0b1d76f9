"""Connected components by iterative local contraction."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from tallymill import settings
from tallymill.operators.joins import lookup_join
from tallymill.operators.staging import Sized, stage

EDGE_SCHEMA = "left bigint, right bigint"

_ENDPOINT_COLUMNS = ("left", "right")


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges to a union-find forest in which each index points directly to the smallest index in its component."""
    while True:
        disjoint = roots[left] != roots[right]
        if not disjoint.any():
            return roots
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents


def label_connected_components(edges: Sized, seed: int = 0) -> Sized:
    """Return each edge endpoint as `node`, with its component's representative node as `label`.

    Each node is assigned to whichever of itself and its neighbours has the lowest hash. This is an aggregation, so
    high-degree nodes cause no skew, and it shrinks even a path graph by a constant factor. Edges between the
    resulting clusters are contracted recursively until the remaining edge count is small enough for a single task.
    """
    hashed = (
        struct(xxhash64(c, lit(seed)).alias("lot"), col(c).alias("node"))
        for c in _ENDPOINT_COLUMNS
    )
    candidates = edges.frame.select(
        explode(array(*_ENDPOINT_COLUMNS)).alias("node"), least(*hashed).alias("offer")
    )
    clusters = stage(
        candidates.groupBy("node").agg(min_by("offer.node", "offer.lot").alias("label"))
    )

    remaining = stage(_contract_edges(edges, clusters))
    if not remaining.n_rows:
        return clusters
    if remaining.n_rows > settings.hot_key_rows(edges.frame.sparkSession):
        merged = label_connected_components(remaining, seed + 1)
    else:
        merged = stage(
            remaining.frame.coalesce(1).mapInArrow(
                _label_in_memory, "node bigint, label bigint"
            )
        )
    label_mapping = merged.select(
        col("node").alias("label"), col("label").alias("merged")
    )
    joined = lookup_join(clusters, label_mapping, ["label"], "left")
    return stage(joined.select("node", coalesce("merged", "label").alias("label")))


def _contract_edges(edges: Sized, clusters: Sized) -> DataFrame:
    for endpoint in _ENDPOINT_COLUMNS:
        joined = lookup_join(
            edges, clusters.select(col("node").alias(endpoint), "label"), [endpoint]
        )
        edges = Sized(
            joined.withColumn(endpoint, col("label")).drop("label"),
            edges.n_rows,
            edges.n_bytes,
        )
    ordered = edges.frame.select(
        least(*_ENDPOINT_COLUMNS).alias("left"),
        greatest(*_ENDPOINT_COLUMNS).alias("right"),
    )
    return ordered.where(col("left") != col("right")).distinct()


def _label_in_memory(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        np.concatenate([edges[c].to_numpy() for c in _ENDPOINT_COLUMNS]),
        return_inverse=True,
    )
    roots = union_components(np.arange(len(nodes)), *endpoints.reshape(2, -1))
    yield pa.record_batch({"node": nodes, "label": nodes[roots]})
