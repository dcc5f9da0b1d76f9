"""Test breadth-first search and tree depths on random graphs against a pure Python reference."""

import random

from tallymill.operators import depth
from tallymill.operators.search import Search, breadth_first_search, trace_paths
from tallymill.operators.staging import measure, stage
from tests.support import assert_rows, configured, frame, rows_moved

EDGE_SCHEMA = "node string, parent string, is_top boolean"


def _shortest_paths_from(origin, edges):
    """Return a shortest path to each reachable node, breaking ties by smallest predecessor."""
    paths, frontier = {origin: [origin]}, [origin]
    while frontier:
        candidates = sorted(
            ((dst, src) for src, dst in edges if src in frontier and dst not in paths),
            reverse=True,
        )
        frontier = dict(candidates)
        paths.update(
            {
                node: [*paths[predecessor], node]
                for node, predecessor in frontier.items()
            }
        )
    return paths


def _run_bfs(spark, edges, origins, **options):
    adjacency_df = frame(
        spark,
        [(src, [dst, dst]) for src, dst in edges],
        "src string, neighbours array<string>",
    )
    staged_df = stage(adjacency_df.repartition(3)).frame
    return breadth_first_search(
        staged_df,
        Search.starting_at(frame(spark, zip(origins), "origin string")),
        **options,
    )


def _random_edges():
    rng = random.Random(7)
    return [
        (str(rng.choice([2, *rng.choices(range(30), k=2)])), str(rng.randrange(30)))
        for _ in range(130)
    ]


def test_bfs_from_multiple_origins_matches_reference(spark, either_size):
    edges = _random_edges()
    origins = ["1", "2", "absent"]
    expected = [
        (origin, node, path[-2] if node != origin else None, len(path) - 1)
        for origin in origins
        for node, path in _shortest_paths_from(origin, edges).items()
    ]
    assert_rows(_run_bfs(spark, edges, origins).known.drop("is_goal"), expected)


def test_bfs_stops_at_last_goal_per_origin_and_traces_long_paths(spark):
    edges = [(str(node), str(node + 1)) for node in range(12)]
    goals = [("0", "9"), ("0", "2"), ("3", "4"), ("5", "5")]
    search = _run_bfs(
        spark,
        edges,
        "035",
        goals=measure(frame(spark, goals, "origin string, node string")),
    )
    assert_rows(
        search.known.groupBy("origin").max("distance"), [("0", 9), ("3", 1), ("5", 0)]
    )
    assert_rows(
        trace_paths(search),
        [
            (origin, goal, _shortest_paths_from(origin, edges)[goal])
            for origin, goal in goals
        ],
    )


def test_tracing_few_paths_does_not_shuffle_bfs_levels(spark):
    edges = [
        edge
        for node in range(500)
        for edge in (("start", f"a{node}"), (f"a{node}", f"b{node}"))
    ]
    goals = measure(frame(spark, [("start", "b7")], "origin string, node string"))
    search = _run_bfs(spark, edges, ["start"], goals=goals)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}), rows_moved(
        spark
    ) as metrics:
        assert [row.path for row in trace_paths(search).collect()] == [
            ["start", "a7", "b7"]
        ]
    assert metrics["read"] >= 500 and metrics["shuffled"] < 20


def test_depths_with_multiple_parents_cycles_and_missing_parents(spark, either_size):
    rng, edges = random.Random(8), []
    for node in range(80):
        for _ in range(rng.choice([1, 1, 1, 1, 2])):
            parent = rng.choice([0, node - 1, node - 1, node - 2, rng.randrange(90)])
            edges.append(
                (str(node), None, True)
                if node % 20 == 0
                else (str(node), str(parent), False)
            )
    edges += [
        ("x", "y", False),
        ("y", "z", False),
        ("z", "x", False),
        ("below", "z", False),
        ("bare", None, None),
    ]
    paths = _shortest_paths_from(
        "top", [("top" if is_root else parent, node) for node, parent, is_root in edges]
    )
    expected = {
        (node, len(paths[node]) - 1 if node in paths else None) for node, _, _ in edges
    }
    assert_rows(
        depth.compute_depths(frame(spark, edges, EDGE_SCHEMA).repartition(2)), expected
    )


def test_depths_of_1000_node_chain_converge_within_12_iterations(spark, monkeypatch):
    calls, stage_split = [], depth.stage_split
    monkeypatch.setattr(
        depth,
        "stage_split",
        lambda df, flag: calls.append(flag) or stage_split(df, flag),
    )
    edges = [
        ("1", None, True),
        *((str(node + 1), str(node), False) for node in range(1, 1000)),
    ]
    assert_rows(
        depth.compute_depths(frame(spark, edges, EDGE_SCHEMA)),
        [(str(node), node) for node in range(1, 1001)],
    )
    assert len(calls) <= 12
