"""Compute node depths in a parent-pointer forest by pointer jumping, in O(log(max depth)) iterations.

Each node points to an ancestor (`anchor`) at a distance of `steps`. Every iteration replaces that anchor with the
anchor's own anchor, doubling the distance covered. A node is resolved once it reaches a root, a missing parent, or a
*fork*: a node with multiple parents. Fork depths are computed separately on a graph containing only the forks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, least, lit, struct, when

from tallymill.operators.joins import lookup_join
from tallymill.operators.staging import Sized, stage, stage_split


def compute_depths(edges: DataFrame) -> DataFrame:
    """Return `node` and `depth` for an edge list with columns `node`, `parent` (nullable) and `is_top`.

    Root nodes (`is_top`) have depth 1. Any other node has the minimum depth of its parents plus one, or null if it has
    no path to a root. Duplicate rows and cycles are allowed.
    """
    edges = stage(edges).frame
    pointers = _jump_to_anchors(_initial_pointers(edges))
    forks = pointers.frame.where(col("anchor") == col("node")).select("node")
    if forks.isEmpty():
        return pointers.frame.select("node", col("steps").alias("depth"))

    fork_edges = (
        lookup_join(edges, stage(forks), ["node"], "left_semi")
        .select("node", "parent")
        .distinct()
    )
    fork_depths = _fork_depths(stage(fork_edges), pointers).select(
        col("node").alias("anchor"), "depth"
    )
    anchored_df = lookup_join(
        pointers.frame.where(col("anchor").isNotNull()), fork_depths, ["anchor"], "left"
    )
    unanchored_df = pointers.frame.where(col("anchor").isNull()).select(
        "node", col("steps").alias("depth")
    )
    return unanchored_df.unionByName(
        anchored_df.select("node", (col("depth") + col("steps")).alias("depth"))
    )


def _initial_pointers(edges: DataFrame) -> DataFrame:
    """Build one pointer per node. If `anchor` is null, `steps` is the final depth. A fork is its own anchor."""
    nodes = edges.groupBy("node").agg(
        bool_or("is_top").alias("is_top"),
        F.min("parent").alias("parent"),
        F.max("parent").alias("last_parent"),
    )
    is_non_root = ~coalesce("is_top", lit(False))
    is_fork = is_non_root & (col("parent") != col("last_parent"))
    has_single_parent = is_non_root & (col("parent") == col("last_parent"))
    return nodes.select(
        "node",
        when(is_fork, col("node"))
        .when(has_single_parent, col("parent"))
        .alias("anchor"),
        when(is_fork, 0)
        .when(has_single_parent | ~is_non_root, 1)
        .cast("bigint")
        .alias("steps"),
        coalesce(has_single_parent, lit(False)).alias("climbing"),
    )


def _jump_to_anchors(first: DataFrame) -> Sized:
    unresolved, resolved = stage_split(first, "climbing")
    while unresolved.n_rows:
        anchor_pointer = struct("anchor", "steps", "climbing").alias("above")
        lookup = resolved.union(unresolved).select(
            col("node").alias("anchor"), anchor_pointer
        )
        next_pointers = lookup_join(unresolved, lookup, ["anchor"], "left").select(
            "node",
            col("above.anchor").alias("anchor"),
            (col("steps") + col("above.steps")).alias("steps"),
            coalesce("above.climbing", lit(False)).alias("climbing"),
        )
        unresolved, newly_resolved = stage_split(next_pointers, "climbing")
        if not newly_resolved.n_rows:
            break
        resolved = resolved.union(newly_resolved)
    # An acyclic chain resolves at least one node per iteration, so remaining nodes are in a cycle or descend from one.
    unreachable = unresolved.select(
        "node", lit(None).alias("anchor"), lit(None).alias("steps")
    )
    return resolved.select("node", "anchor", "steps").union(unreachable)


def _fork_depths(fork_edges: Sized, pointers: Sized) -> Sized:
    """Compute the depths of reachable forks by relaxing the weighted edges between forks until convergence."""
    parents = pointers.select(col("node").alias("parent"), "anchor", "steps")
    edges = lookup_join(fork_edges, parents, ["parent"]).where(col("steps").isNotNull())
    edges = stage(
        edges.groupBy("node", "anchor").agg((F.min("steps") + 1).alias("steps"))
    )
    depths = updated = stage(
        edges.frame.where(col("anchor").isNull()).select(
            "node", col("steps").alias("depth")
        )
    )
    while updated.n_rows:
        active_edges = lookup_join(
            edges, updated.select(col("node").alias("anchor"), "depth"), ["anchor"]
        )
        candidates = active_edges.select(
            "node", (col("depth") + col("steps")).alias("offer")
        )
        current = F.min("depth")
        candidate = F.min("offer")
        relaxed_df = (
            depths.frame.unionByName(candidates, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                least(current, candidate).alias("depth"),
                coalesce(candidate < current, current.isNull()).alias("improved"),
            )
        )
        updated, unchanged = stage_split(relaxed_df, "improved")
        depths = updated.union(unchanged).select("node", "depth")
    return depths
