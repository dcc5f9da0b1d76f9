"""Approximate nearest neighbour search by inner product, using a distributed kd-tree over stable random projections.

The top levels of the tree are fitted on a bounded sample and partition the projected space into *cells*. Each vector is
stored with its cell, and each task builds the subtree for its own cell. A query searches its home cell first, then only
the cells that the chi-square test in `projections` cannot prune.

Pruning efficiency depends on the data. If the nearest neighbours are barely closer than all other vectors, the test
correctly leaves most vectors to be scored exactly.
"""

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    arrays_zip,
    arrow_udf,
    asc,
    broadcast,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    hypot,
    inline,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallymill import settings
from tallymill.functions.parsing import is_finite
from tallymill.llm.kd_tree import SpacePartition, KdTree
from tallymill.llm.projections import Projection, Shard
from tallymill.operators.ranking import top_per_key
from tallymill.operators.skew import repartition_fixed
from tallymill.operators.staging import store
from tallymill.sources import filesystem
from tallymill.sources.literals import empty_frame

_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_CANDIDATE_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "ids": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float64()),
    }
)
_ELEMENTS_PER_SHARD = 2**22
# Vectors are replicated once per query block, so blocks are as large as possible while keeping tasks to a few minutes.
_ELEMENTS_PER_BLOCK = 2**20
_SAMPLES_PER_CELL = 100


@dataclass(frozen=True)
class VectorIndex:
    """Index holding the valid vectors with their cells, the number of `slices` per cell, and the top-level tree."""

    vectors: DataFrame
    cells: DataFrame
    projection: Projection
    top: SpacePartition

    @classmethod
    def build(
        cls,
        df: DataFrame,
        n_axes: int = 12,
        confidence: float = 0.98,
        sample_rows: int = 50_000,
        seed: int = 0,
    ) -> "VectorIndex | None":
        """Index every valid `embedding` by `vec_id`, or return None if there are none.

        Only the cell boundaries are fitted on a sample, selected by hash: 100 vectors per cell, capped at
        `sample_rows`. Oversized cells, such as one holding a heavily duplicated vector, are split into slices.
        """
        valid_df = store(_clean_vectors(df))
        norm = aggregate("vector", lit(0.0), lambda acc, value: hypot(acc, value))
        dim_stats = valid_df.groupBy(size("vector").alias("dimension")).agg(
            count("*").alias("n"), F.max(norm)
        )
        if (most_common := dim_stats.orderBy(desc("n"), "dimension").first()) is None:
            return None
        dimension, n_vectors, radius = most_common
        valid_df = valid_df.where(size("vector") == dimension)
        projection = Projection.draw(dimension, radius, n_axes, confidence, seed)

        shard_rows = max(1, _ELEMENTS_PER_SHARD // (dimension + n_axes))
        n_cells = max(
            settings.get_parallelism(df.sparkSession), math.ceil(n_vectors / shard_rows)
        )
        projected = valid_df.mapInArrow(
            partial(_project, projection), "vec_id bigint, vector array<double>"
        )
        sample = (
            projected.orderBy(xxhash64("vec_id"))
            .limit(min(sample_rows, _SAMPLES_PER_CELL * n_cells))
            .collect()
        )
        top = KdTree(
            np.array([row.vector for row in sample]), (n_cells - 1).bit_length()
        ).boxes()

        def assign_cells(vectors: pa.Array) -> pa.Array:
            return pa.array(top.leaf_of(projection.of_vectors(_to_matrix(vectors))))

        vectors = store(
            valid_df.withColumn("cell", arrow_udf(assign_cells, "int")("vector"))
        )
        cells = store(
            vectors.groupBy("cell").agg(ceil(count("*") / shard_rows).alias("slices"))
        )
        return cls(vectors, cells, projection, top)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "VectorIndex":
        """Load an index written by `save`. Searches read only the cell partitions that their queries probe."""
        metadata = json.loads(filesystem.read_text(spark, f"{path}/index.json"))
        projection = Projection(
            np.array(metadata["matrix"]), metadata["radius"], metadata["quantile"]
        )
        vectors, cells = (
            spark.read.parquet(f"{path}/{name}") for name in ("vectors", "cells")
        )
        return cls(
            vectors,
            cells,
            projection,
            SpacePartition(projection.n_coordinates, metadata["cuts"]),
        )

    def save(self, path: str) -> None:
        """Write the index to a new or empty directory, partitioned by cell. A partial write cannot be loaded."""
        spark = self.vectors.sparkSession
        projection = self.projection
        if filesystem.list_paths(spark, path):
            raise FileExistsError(f"{path} is not empty; choose another path.")
        sliced = self.vectors.join(broadcast(self.cells), "cell").withColumn(
            "slice", _hash_bucket("slices", "vec_id")
        )
        repartitioned = repartition_fixed(sliced, ["cell", "slice"]).select(
            *self.vectors.columns
        )
        repartitioned.write.parquet(f"{path}/vectors", partitionBy="cell")
        self.cells.write.parquet(f"{path}/cells")
        metadata_json = json.dumps(
            {**asdict(projection), "cuts": self.top.cuts}, default=np.ndarray.tolist
        )
        filesystem.write_text(spark, f"{path}/index.json", metadata_json)

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the approximate top `k` neighbours of each valid query. See `nearest_neighbours` for details."""
        projection, top = self.projection, self.top

        def find_home_cells(vectors: pa.Array) -> pa.Array:
            return pa.array(
                top.leaf_of(
                    np.array(list(map(projection.of_query, _to_matrix(vectors))))
                )
            )

        def find_probe_cells(vectors: pa.Array, min_scores: pa.Array) -> pa.Array:
            pairs = zip(_to_matrix(vectors), min_scores.to_pylist())
            masks = (
                top.gaps(projection.of_query(query)) <= projection.reach(query, score)
                for query, score in pairs
            )
            return pa.array(
                [np.flatnonzero(mask).astype(np.int32) for mask in masks],
                pa.list_(pa.int32()),
            )

        valid_df = (
            _clean_vectors(queries)
            .where(size("vector") == projection.dimension)
            .toDF("query_id", "vector")
        )
        assigned = store(
            valid_df.withColumn("home", arrow_udf(find_home_cells, "int")("vector"))
        )
        home_hits = store(
            self._probe(
                assigned.withColumns({"floor": lit(-math.inf), "cells": array("home")}),
                k,
            )
        )

        min_scores = (
            _select_top_k(home_hits, k)
            .where(col("rank") == k)
            .select("query_id", col("score").alias("floor"))
        )
        bounded = assigned.join(min_scores, "query_id", "left").fillna(
            {"floor": -math.inf}
        )
        other_cells = array_remove(
            arrow_udf(find_probe_cells, "array<int>")("vector", "floor"), col("home")
        )
        return _select_top_k(
            home_hits.union(
                self._probe(store(bounded.withColumn("cells", other_cells)), k)
            ),
            k,
        )

    def _probe(self, queries: DataFrame, k: int) -> DataFrame:
        """Search each query's `cells`. A tile pairs one slice of a cell with one block of the queries probing it."""
        visits = queries.select(
            "query_id", "vector", "floor", explode("cells").alias("cell")
        )
        grid = broadcast(self._grid(visits))
        vectors = self.vectors.join(grid, "cell").withColumn(
            "block", _explode_buckets("blocks")
        )
        vectors = _group_by_tile(
            vectors.withColumn("slice", _hash_bucket("slices", "vec_id")),
            "vec_id",
            "vector",
        )
        visits = visits.join(grid, "cell").withColumn(
            "slice", _explode_buckets("slices")
        )
        visits = _group_by_tile(
            visits.withColumn("block", _hash_bucket("blocks", "query_id")),
            "query_id",
            "vector",
            "floor",
        )
        search_tile = partial(_search_tile, self.projection, k)
        return vectors.cogroup(visits).applyInArrow(
            search_tile, from_arrow_schema(_CANDIDATE_SCHEMA)
        )

    def _grid(self, visits: DataFrame) -> DataFrame:
        """Compute `slices`, `blocks` and `first_tile` per probed cell. The sample size bounds the number of cells."""
        block_rows = max(1, _ELEMENTS_PER_BLOCK // sum(self.projection.matrix.shape))
        block_counts = visits.groupBy("cell").agg(
            ceil(count("*") / block_rows).alias("blocks")
        )
        n_tiles = col("slices") * col("blocks")
        first_tile = F.sum(n_tiles).over(Window.orderBy("cell")) - n_tiles
        grid = store(
            block_counts.join(broadcast(self.cells), "cell").withColumn(
                "first_tile", first_tile
            )
        )
        # This filter is always true, but Spark needs one to apply dynamic partition pruning to the unprobed cells.
        return grid.where(col("blocks") > 0)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, confidence: float = 0.98
) -> DataFrame:
    """Return the approximate top `k` vectors by inner product for each query, or all vectors if there are fewer.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Returns `query_id`, a 1-based `rank`, `vec_id`
    and the exact double-precision `score`. Ties go to the smaller id, and a query never matches its own id. Each true
    neighbour is found with a probability of at least `confidence`.

    Rows are dropped if the id is null, or if the vector is null, empty or all zeros, contains a null or non-finite
    value, or does not have the most common dimension. Rows are deduplicated by id, keeping the lexicographically
    greatest vector. Empty input returns an empty DataFrame.
    """
    index = VectorIndex.build(vectors, confidence=confidence)
    return (
        index.search(queries, k)
        if index
        else empty_frame(vectors.sparkSession, _RESULT_SCHEMA)
    )


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(
        col("vec_id").cast("bigint"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_valid = forall("vector", is_finite) & exists("vector", lambda value: value != 0)
    return (
        typed.where(col("vec_id").isNotNull() & is_valid)
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )


def _explode_buckets(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def _hash_bucket(count_col: str, key_col: str) -> Column:
    return pmod(xxhash64(key_col), col(count_col))


def _group_by_tile(df: DataFrame, *columns: str) -> GroupedData:
    """Group by tile, assigning tiles to tasks round-robin. Tiles are large, so hash partitioning would cause skew."""
    tile = (
        (col("first_tile") + col("slice") * col("blocks") + col("block"))
        .cast("int")
        .alias("tile")
    )
    n_partitions = settings.get_shuffle_partitions(df.sparkSession)
    return (
        df.select(tile, *columns).repartitionById(n_partitions, "tile").groupBy("tile")
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    pairs = candidates.select("query_id", inline(arrays_zip("ids", "scores"))).toDF(
        "query_id", "vec_id", "score"
    )
    top_k = top_per_key(pairs, ["query_id"], [desc("score"), asc("vec_id")], k)
    return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _project(
    projection: Projection, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points = projection.of_vectors(_to_matrix(batch["vector"]))
        yield pa.record_batch(
            {"vec_id": batch["vec_id"], "vector": pa.array(list(points))}
        )


def _search_tile(
    projection: Projection, k: int, vectors: pa.Table, visits: pa.Table
) -> pa.Table:
    if not len(vectors) or not len(visits):
        return _CANDIDATE_SCHEMA.empty_table()
    vectors = vectors.sort_by("vec_id")
    shard = Shard(
        vectors["vec_id"].to_numpy(),
        _to_matrix(vectors["vector"].combine_chunks()),
        projection,
    )
    queries = _to_matrix(visits["vector"].combine_chunks())
    ids, scores = zip(
        *shard.search_all(
            queries, visits["query_id"].to_pylist(), k, visits["floor"].to_pylist()
        )
    )
    return pa.table(
        [visits["query_id"], list(ids), list(scores)], schema=_CANDIDATE_SCHEMA
    )
