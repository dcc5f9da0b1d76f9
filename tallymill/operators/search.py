"""Breadth-first search over a directed graph, run from multiple origins at once.

The graph is a table of adjacency lists: a `src` node and an array of its `neighbours`. A node may have any number of
rows. The search state is a table of visited nodes: `origin` (the start node), `node`, `source` (the predecessor with
the smallest name in the previous level; null for the origin) and `distance`. Each hop materializes only the newly
visited nodes, and only row counts are returned to the driver.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    count_if,
    element_at,
    explode_outer,
    lit,
    octet_length,
    zeroifnull,
)

from tallymill.operators.joins import lookup_join, merge_join, should_prefilter_lookup
from tallymill.operators.skew import SALT, HotKeys, find_hot_keys, repartition_fixed
from tallymill.operators.staging import Sized, stage, stage_split, store
from tallymill.sources.scratch import new_scratch_path

_VISIT_KEYS = ["origin", "node"]
_JOINS_PER_PLAN = 8
_NODE_OVERHEAD_BYTES = 16


@dataclass(frozen=True)
class Search:
    """Search state: the visited nodes (`known`) after `hops` hops."""

    known: DataFrame
    hops: int = 0

    @classmethod
    def starting_at(cls, origins: DataFrame) -> "Search":
        """Create the initial search state from an `origin` column of distinct start nodes."""
        null_source = lit(None).cast(origins.schema["origin"].dataType)
        columns = {
            "node": col("origin"),
            "source": null_source,
            "distance": lit(0).cast("bigint"),
        }
        return cls(origins.select("origin").withColumns(columns))


def explode_edges(df: DataFrame) -> DataFrame:
    """Explode adjacency lists into one row per edge, with the neighbour in `dst`."""
    # With a plain explode, Spark would check every array for emptiness before applying a selective join.
    return (
        df.withColumn("dst", explode_outer("neighbours"))
        .drop("neighbours")
        .where(col("dst").isNotNull())
    )


class _AdjacencyIndex:
    """Graph representation optimized for repeated joins against a frontier.

    Small frontiers are broadcast, so even a hub's adjacency lists stay spread across tasks and only matching lists
    are exploded. On the first large frontier, all edges are partitioned by source, with hubs salted, and persisted so
    that later hops only shuffle the frontier. Lost partitions are recomputed from the adjacency lists.
    """

    def __init__(self, adjacency_df: DataFrame):
        self._lists = adjacency_df
        self._hubs: HotKeys | None = None
        self._by_source: DataFrame | None = None

    def leaving(self, frontier: Sized) -> DataFrame:
        """Return the frontier's outgoing edges with their `origin`, `src` and `dst`."""
        sources = frontier.select("origin", col("node").alias("src"))
        if sources.fits_broadcast:
            return explode_edges(self._lists.join(sources.hinted(), "src"))
        if self._by_source is None:
            self._partition_links()
        if self._hubs is None:
            return merge_join(self._by_source, sources.frame, ["src"])
        return merge_join(
            self._by_source, self._hubs.replicate(sources.frame), ["src", SALT]
        )

    def _partition_links(self) -> None:
        edges, keys = explode_edges(self._lists), ["src"]
        self._hubs = find_hot_keys(edges, keys)
        if self._hubs is not None:
            edges = self._hubs.scatter(edges)
            keys = ["src", SALT]
        self._by_source = (
            repartition_fixed(edges, keys)
            .sortWithinPartitions(*keys)
            .persist(StorageLevel.MEMORY_AND_DISK)
        )

    def release(self) -> None:
        """Unpersist the partitioned edges, if they were cached."""
        if self._by_source is not None:
            self._by_source.unpersist()


def breadth_first_search(
    adjacency_df: DataFrame,
    search: Search,
    max_hops: int | None = None,
    goals: Sized | None = None,
    after_hop: Callable[[Search], None] | None = None,
) -> Search:
    """Continue `search` over the materialized `adjacency_df` until the frontier is empty or `max_hops` is reached.

    If `goals` (distinct `origin` and `node` pairs of measured size) is given, each origin stops once all of its goals
    are visited. Visited goals are flagged in `is_goal`. `after_hop` is called with the search state after every hop.
    """
    spark = adjacency_df.sparkSession
    hops = search.hops
    levels_path = new_scratch_path(spark, "search")
    index = _AdjacencyIndex(adjacency_df)
    visited, n_reached = _store_level(search.known, goals, f"{levels_path}/{hops}")
    frontier = visited.where(col("distance") == hops)
    try:
        while (
            frontier.n_rows
            and (max_hops is None or hops < max_hops)
            and (not goals or n_reached < goals.n_rows)
        ):
            if n_reached:
                frontier = _prune_frontier(frontier, visited, goals)
            hops += 1
            next_level = _expand_frontier(index, frontier, visited, hops)
            frontier, n_new_goals = _store_level(
                next_level, goals, f"{levels_path}/{hops}"
            )
            all_levels = spark.read.schema(visited.frame.schema).parquet(
                levels_path, recursiveFileLookup=True
            )
            visited = Sized(
                all_levels,
                visited.n_rows + frontier.n_rows,
                visited.n_bytes + frontier.n_bytes,
            )
            n_reached += n_new_goals
            if after_hop:
                after_hop(Search(visited.frame, hops))
    finally:
        index.release()
    return Search(visited.frame, hops)


def _store_level(nodes: DataFrame, goals: Sized | None, path: str) -> tuple[Sized, int]:
    """Materialize `nodes` at `path` and return them with the number of goals they contain."""
    if goals is None:
        return stage(nodes.withColumn("is_goal", lit(False)), path), 0
    flagged_df = nodes.join(
        goals.select(*_VISIT_KEYS, lit(True).alias("is_goal")).hinted(),
        _VISIT_KEYS,
        "left",
    )
    goal_nodes, other_nodes = stage_split(
        flagged_df.fillna({"is_goal": False}), "is_goal", path
    )
    return (
        other_nodes.union(goal_nodes) if goal_nodes.n_rows else other_nodes
    ), goal_nodes.n_rows


def _prune_frontier(frontier: Sized, visited: Sized, goals: Sized) -> Sized:
    """Filter the frontier to origins that still have unvisited goals."""
    all_goals = goals.frame.select("origin", lit(1).alias("open"))
    reached_goals = visited.frame.where(col("is_goal")).select(
        "origin", lit(-1).alias("open")
    )
    origins = (
        all_goals.union(reached_goals)
        .groupBy("origin")
        .agg(F.sum("open").alias("open"))
        .where(col("open") > 0)
    )
    active_frontier = lookup_join(
        frontier, goals.summary(origins), ["origin"], "left_semi"
    )
    return Sized(active_frontier, frontier.n_rows, frontier.n_bytes)


def _expand_frontier(
    index: _AdjacencyIndex, frontier: Sized, visited: Sized, distance: int
) -> DataFrame:
    neighbours = (
        index.leaving(frontier)
        .groupBy("origin", col("dst").alias("node"))
        .agg(F.min("src").alias("source"))
    )
    # Late hops find few candidates; staging them to measure their size avoids shuffling the large visited set.
    candidates = (
        stage(neighbours) if should_prefilter_lookup(visited, frontier) else neighbours
    )
    unvisited = lookup_join(
        candidates, visited.select(*_VISIT_KEYS), _VISIT_KEYS, "left_anti", unique=True
    )
    return unvisited.withColumn("distance", lit(distance).cast("bigint"))


def trace_paths(search: Search) -> DataFrame:
    """Reconstruct the `path` to each reached goal (`origin`, `node`) as an array of nodes starting at the origin.

    All paths are backtracked together with one join per level, each starting at its goal's level. There is at most one
    path per goal, so a small set of paths is broadcast to avoid shuffling the visited nodes.
    """
    visited = search.known
    n_goals, max_node_bytes = visited.agg(
        count_if("is_goal"), zeroifnull(F.max(octet_length("node")))
    ).first()
    max_total_bytes = (
        n_goals * (search.hops + 4) * (max_node_bytes + _NODE_OVERHEAD_BYTES)
    )

    def init_paths(distance: int) -> DataFrame:
        goals = visited.where(col("is_goal") & (col("distance") == distance))
        return goals.select(
            "origin", col("source").alias("node"), array("node").alias("path")
        )

    paths = init_paths(search.hops)
    for distance in reversed(range(search.hops)):
        level = visited.where(col("distance") == distance)
        joined_df = level.join(
            Sized(paths, n_goals, max_total_bytes).hinted(), _VISIT_KEYS
        )
        paths = init_paths(distance).union(
            joined_df.select("origin", "source", array_prepend("path", col("node")))
        )
        if (search.hops - distance) % _JOINS_PER_PLAN == 0:
            paths = store(paths)
    return paths.select("origin", element_at("path", -1).alias("node"), "path")
