"""Near-duplicate document detection using SimHash fingerprints and pivot-based filtering.

Each fingerprint is described by its distances to a fixed set of reference fingerprints, the *pivots*. By the triangle
inequality, the largest difference in pivot distances is a lower bound on the distance between two fingerprints. A pair
is pruned as soon as one difference exceeds the limit, and exact Hamming distance is computed only for the rest.

Pivot distances concentrate around 32, so they make poor partition keys. Block tables partition without missing pairs.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct

from tallymill.llm.batches import make_arrow_udf, iter_index_pairs
from tallymill.llm.block_tables import RUN_ROWS, build_block_tables, rebatch_by_run
from tallymill.llm.components import (
    EDGE_SCHEMA,
    label_connected_components,
    union_components,
)
from tallymill.llm.frames import (
    join_results,
    doc_id,
    text_hash,
    unique_column_name,
    utf8,
)
from tallymill.llm.simhash import BITS, shingle_hashes, compute_simhash
from tallymill.operators.joins import lookup_join
from tallymill.operators.staging import stage

# Each pivot prunes more than half of the remaining unrelated pairs.
_PIVOTS = np.random.default_rng(0).integers(2**BITS, size=24, dtype=np.uint64)


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    run_rows: int = RUN_ROWS,
) -> DataFrame:
    """Return one row per document with `doc_id`, `fingerprint`, `component_id` and `component_size`.

    Documents are connected if their fingerprints differ in at most `max_distance` bits. Each connected component is
    identified by its smallest id. SimHash ties produce a zero bit, so null, empty and blank texts have fingerprint 0
    and are clustered normally. Duplicate rows are all returned and counted. Rows with a null id are clustered too,
    but are ignored when choosing the component id. All shingles are used, regardless of text length. Other columns
    are ignored. Empty input returns no rows.
    """
    members = _assign_components(docs, shingle_words, max_distance, run_rows)
    return members.select(
        "doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    run_rows: int = RUN_ROWS,
) -> DataFrame:
    """Keep only the row with the smallest id in each `cluster_near_duplicates` component, preserving all columns.

    Null ids sort last. Ties on id are broken by text hash; among rows with the same id and text, any one is kept.
    """
    members = _assign_components(docs, shingle_words, max_distance, run_rows).where(
        col("component_size") > 1
    )
    is_first = col("doc_id").eqNullSafe(col("first.doc_id")) & (
        col("text_hash") == col("first.text_hash")
    )
    versions = members.groupBy(struct("doc_id", "text_hash").alias("key"))
    # Count the rows per id and text that rank first in their component. Only counts other than 1 need deduplication.
    dedup_keys = stage(
        versions.agg(count_if(is_first).alias("value")).where(col("value") != 1)
    )

    key = struct(doc_id(), text_hash())
    count_col = unique_column_name(docs, "_n_first")
    joined = join_results(docs, key, dedup_keys, count_col)
    unique_docs = joined.where(col(count_col).isNull()).drop(count_col)
    if dedup_keys.frame.where(col("value") > 1).isEmpty():
        return unique_docs
    duplicates = (
        joined.where(col(count_col) > 1)
        .drop(count_col)
        .select(key.alias("key"), struct("*").alias("row"))
    )
    return unique_docs.union(duplicates.dropDuplicates(["key"]).select("row.*"))


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, run_rows: int
) -> DataFrame:
    """Return each document with its component's size and `first` member. Equal fingerprints share one graph node."""
    simhash_udf = make_arrow_udf(
        lambda text: compute_simhash(shingle_hashes(text, shingle_words)), "bigint"
    )
    hashed = stage(
        docs.select(doc_id(), text_hash(), simhash_udf(utf8()).alias("fingerprint"))
    )
    tables = build_block_tables(
        stage(hashed.frame.select("fingerprint").distinct()), max_distance, run_rows
    )
    labels = label_connected_components(
        stage(
            tables.mapInArrow(partial(_find_spanning_edges, max_distance), EDGE_SCHEMA)
        )
    )

    joined = lookup_join(
        hashed,
        labels.select(col("node").alias("fingerprint"), "label"),
        ["fingerprint"],
        "left",
    )
    labelled = stage(joined.withColumn("label", coalesce("label", "fingerprint")))
    rank = struct(col("doc_id").isNull().alias("is_nameless"), "doc_id", "text_hash")
    components = labelled.frame.groupBy("label").agg(
        F.min(rank).alias("first"), count("*").alias("component_size")
    )
    members = lookup_join(
        labelled, stage(components.where(col("component_size") > 1)), ["label"], "left"
    )
    return members.withColumns(
        {
            "first": coalesce("first", rank),
            "component_size": coalesce("component_size", lit(1)),
        }
    )


def find_candidate_pairs(
    fingerprints: np.ndarray, run_ids: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs within each run whose pivot distances all differ by at most `max_distance`.

    Sorting by distance to the first pivot limits each row to a window of candidates, which the other pivots prune.
    """
    first_dists, *other_dists = np.bitwise_count(
        _PIVOTS[:, np.newaxis] ^ fingerprints
    ).astype(np.int8)
    keys = run_ids * 2 * BITS + first_dists
    order = np.argsort(keys)
    for left, right in iter_index_pairs(
        np.searchsorted(keys[order], keys[order] + max_distance, side="right")
    ):
        left, right = order[left], order[right]
        for pivot_dists in other_dists:
            in_range = np.abs(pivot_dists[left] - pivot_dists[right]) <= max_distance
            left, right = left[in_range], right[in_range]
        yield left, right


def _find_spanning_edges(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest with the same connectivity as the verified pairs: at most one edge per input row."""
    for batch, run_ids in rebatch_by_run(batches):
        nodes = batch["fingerprint"].to_numpy()
        fingerprints = nodes.view(np.uint64)
        roots = np.arange(len(nodes))
        for left, right in find_candidate_pairs(fingerprints, run_ids, max_distance):
            verified = (
                np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                <= max_distance
            )
            roots = union_components(roots, left[verified], right[verified])
        yield pa.record_batch({"left": nodes[roots], "right": nodes}).filter(
            nodes[roots] != nodes
        )
