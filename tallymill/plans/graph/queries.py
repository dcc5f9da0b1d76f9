"""Graph queries over the `link_lines` table.

See `jobs` for the equivalent entry points that read input files and write results.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.graph import records, routes
from tallymill.sources.literals import literal_frame
from tallymill.sources.scratch import new_scratch_path
from tallymill.sources.sinks import write_table
from tallymill.sources.tables import read_table


def _load_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.parse_adjacency(read_table(spark, data_dir, "link_lines"))


def graph_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of distinct directed edges."""
    return write_table(
        records.build_edge_list(_load_adjacency(spark, data_dir)),
        new_scratch_path(spark, "links"),
    )


def graph_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid lines excluded from the graph, with their source file and rejection reason."""
    return records.invalid_lines(read_table(spark, data_dir, "link_lines"))


def graph_hop_distances(
    spark: SparkSession,
    data_dir: str,
    start: str = "1",
    max_hops: int = routes.MAX_HOPS,
) -> DataFrame:
    """Return the predecessor and distance of every node within `max_hops` of `start`."""
    return routes.hop_distances(
        _load_adjacency(spark, data_dir),
        start,
        new_scratch_path(spark, "hops"),
        max_hops,
    )


def graph_shortest_path(
    spark: SparkSession,
    data_dir: str,
    start: str = "1",
    destination: str = "4",
    max_hops: int = routes.MAX_HOPS,
) -> DataFrame:
    """Return the nodes on a shortest path from `start` to `destination`."""
    return routes.shortest_path(
        _load_adjacency(spark, data_dir),
        start,
        destination,
        new_scratch_path(spark, "hops"),
        max_hops,
    )


def graph_many_shortest_paths(
    spark: SparkSession,
    data_dir: str,
    starts: Sequence[str] = ("1", "3", "6"),
    destinations: Sequence[str] = ("1", "2", "4", "5", "7"),
    max_hops: int = routes.MAX_HOPS,
) -> DataFrame:
    """Return the distance and a shortest path for every combination of `starts` and `destinations`."""
    node_pairs = literal_frame(
        spark, product(starts, destinations), "start_node string, end_node string"
    )
    return routes.shortest_paths(_load_adjacency(spark, data_dir), node_pairs, max_hops)


def graph_reach_profile(
    spark: SparkSession, data_dir: str, start: str = "1"
) -> DataFrame:
    """Return the node count at each distance from `start`, with no hop limit."""
    return routes.reach_profile(_load_adjacency(spark, data_dir), start)
