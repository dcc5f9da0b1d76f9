"""Hop distances and shortest paths.

Ties between paths of equal length are broken by choosing the lexicographically smallest predecessor at each step, so
results are deterministic regardless of input order or partitioning.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_size,
    col,
    count,
    explode,
    lit,
    posexplode,
    xxhash64,
)

from tallymill.functions.statistics import exact_sum
from tallymill.operators.search import Search, breadth_first_search, trace_paths
from tallymill.operators.staging import Sized, measure, stage
from tallymill.plans.graph.records import parse_neighbour_lists
from tallymill.plans.graph.snapshots import SearchSnapshots, distance_table
from tallymill.sources.literals import literal_frame

MAX_HOPS = 6
UNREACHABLE = -1


def _stage_neighbour_lists(adjacency: DataFrame) -> DataFrame:
    return parse_neighbour_lists(stage(adjacency).frame)


def _run_checkpointed_search(
    adjacency: DataFrame,
    start: str,
    max_hops: int,
    checkpoint_dir: str,
    target: Sized | None,
) -> Search:
    observation = Observation()
    neighbour_lists = _stage_neighbour_lists(
        adjacency.observe(
            observation, exact_sum(xxhash64(*adjacency.columns)).alias("checksum")
        )
    )
    snapshots = SearchSnapshots(
        adjacency.sparkSession, checkpoint_dir, start, str(observation.get["checksum"])
    )
    return breadth_first_search(
        neighbour_lists, snapshots.resume(max_hops), max_hops, target, snapshots.save
    )


def hop_distances(
    adjacency: DataFrame, start: str, checkpoint_dir: str, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Return `node`, `source` and `distance` for all nodes within `max_hops` of `start`, checkpointing each hop."""
    return distance_table(
        _run_checkpointed_search(adjacency, start, max_hops, checkpoint_dir, None)
    )


def shortest_path(
    adjacency: DataFrame,
    start: str,
    end: str,
    checkpoint_dir: str,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """Return a shortest path as ordered (`step`, `node`) rows, or no rows if none exists within `max_hops`.

    The search is checkpointed to `checkpoint_dir` after each hop and stops as soon as it reaches `end`.
    """
    target = literal_frame(
        adjacency.sparkSession, [(start, end)], "origin string, node string"
    )
    paths = trace_paths(
        _run_checkpointed_search(
            adjacency, start, max_hops, checkpoint_dir, measure(target)
        )
    )
    return paths.select(posexplode("path").alias("step", "node")).orderBy("step")


def shortest_paths(
    adjacency: DataFrame, pairs: DataFrame, max_hops: int | None = MAX_HOPS
) -> DataFrame:
    """Return `distance` and `path` for each (`start_node`, `end_node`) pair; both are null if no path is found.

    Runs one multi-source BFS, so each hop scans the edges once regardless of the number of pairs.
    """
    targets = stage(
        pairs.select(
            col("start_node").alias("origin"), col("end_node").alias("node")
        ).distinct()
    )
    initial_state = Search.starting_at(targets.frame.select("origin").distinct())
    search = breadth_first_search(
        _stage_neighbour_lists(adjacency), initial_state, max_hops, targets
    )
    return targets.frame.join(trace_paths(search), ["origin", "node"], "left").select(
        col("origin").alias("start_node"),
        col("node").alias("end_node"),
        (array_size("path") - 1).cast("bigint").alias("distance"),
        array_join("path", " ").alias("path"),
    )


def reach_profile(adjacency: DataFrame, start: str) -> DataFrame:
    """Count the nodes (`n_nodes`) at each `distance` from `start`, using -1 for unreachable nodes."""
    neighbour_lists = _stage_neighbour_lists(adjacency)
    origin = literal_frame(adjacency.sparkSession, [(start,)], "origin string")
    visited = breadth_first_search(neighbour_lists, Search.starting_at(origin)).known
    all_nodes = neighbour_lists.select(
        explode(array_append("neighbours", col("src"))).alias("node")
    )
    candidates = all_nodes.withColumn("distance", lit(UNREACHABLE)).unionByName(
        visited.select("node", "distance")
    )
    node_distances = candidates.groupBy("node").agg(F.max("distance").alias("distance"))
    return (
        node_distances.groupBy("distance")
        .agg(count("*").alias("n_nodes"))
        .orderBy("distance")
    )
