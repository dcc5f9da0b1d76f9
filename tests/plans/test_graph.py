"""Tests for edge lists, hop distances and shortest paths. All input lines, including malformed ones, are synthetic."""

import pytest

from tallymill.plans.graph import queries, sql
from tallymill.plans.graph.snapshots import SearchSnapshots
from tests.support import (
    assert_query,
    assert_rows,
    make_file_rows,
    read_output_lines,
    list_part_files,
    write_files,
)

INVALID_LINES = {
    "": "no_colon",
    "1 7": "no_colon",
    "1: 7: 7": "several_colons",
    " : 7": "no_name",
    "1 3: 7": "several_names",
}
# Node 4 is two hops from 1 through both 9 and 10, and node 7 is seven hops away.
VALID_LINES = [
    "1: 9 1",
    " 1\t:10\t 9 ",
    "9: 4",
    "10: 4 1",
    "4: a 5",
    "a: b",
    "b: c",
    "c: d",
    "d: 7",
    "5:",
    "6: 1",
    "island:",
]
LINES = make_file_rows("links.txt", *VALID_LINES, *INVALID_LINES)
PATHS_WITHIN_THREE_HOPS = [
    ("1", "-", 0),
    ("9", "1", 1),
    ("10", "1", 1),
    ("4", "10", 2),
    ("5", "4", 3),
    ("a", "4", 3),
]
PATHS_WITHIN_SIX_HOPS = [
    *PATHS_WITHIN_THREE_HOPS,
    ("b", "a", 4),
    ("c", "b", 5),
    ("d", "c", 6),
]


def to_sorted_csv_lines(rows):
    return sorted(",".join(map(str, row)) for row in rows)


@pytest.fixture
def data_dir(tables):
    return tables(link_lines=LINES)


@pytest.fixture
def source(tmp_path):
    return write_files(tmp_path / "in", LINES)


def test_edge_list_merges_lines_per_node_and_keeps_self_loops(spark, tables):
    data_dir = tables(
        link_lines=make_file_rows("links.txt", *VALID_LINES[:2], "5:", *INVALID_LINES)
    )
    expected = [("1", "9", 2), ("1", "1", 1), ("1", "10", 1)]
    assert_query(spark, queries.graph_edge_list, sql.DISTINCT_LINKS, data_dir, expected)


def test_quarantine_lists_invalid_lines_with_reason(spark, data_dir):
    expected = [("links.txt", line, reason) for line, reason in INVALID_LINES.items()]
    assert_query(spark, queries.graph_quarantine, sql.INVALID_LINES, data_dir, expected)


def test_hop_distances_stop_at_six_hops_and_use_smallest_predecessor(spark, data_dir):
    assert_query(
        spark,
        queries.graph_hop_distances,
        sql.HOP_DISTANCES,
        data_dir,
        PATHS_WITHIN_SIX_HOPS,
    )


def test_shortest_path_breaks_ties_by_smallest_predecessor_name(spark, data_dir):
    expected = [(0, "1"), (1, "10"), (2, "4")]
    assert_query(
        spark,
        queries.graph_shortest_path,
        sql.SHORTEST_PATH,
        data_dir,
        expected,
        ordered=True,
    )


def test_path_to_self_has_zero_hops_even_for_missing_node(spark, data_dir):
    assert_rows(
        queries.graph_shortest_path(spark, data_dir, "absent", "absent"),
        [(0, "absent")],
    )


def test_shortest_paths_include_unreachable_pairs(spark, data_dir):
    expected_paths = ["1", "1 10 4", "1 10 4 5", "6 1", "6 1 10 4", "6 1 10 4 5"]
    paths_by_pair = {
        (path[0], path[-1]): (path.count(" "), path) for path in expected_paths
    }
    expected = [
        (start, end, *paths_by_pair.get((start, end), (None, None)))
        for start in "136"
        for end in "12457"
    ]
    assert_query(
        spark, queries.graph_many_shortest_paths, sql.SHORTEST_PATHS, data_dir, expected
    )


def test_reach_profile_has_no_hop_limit_and_counts_unreachable_nodes(spark, data_dir):
    expected = [(-1, 2), *enumerate([1, 2, 1, 2, 1, 1, 1, 1])]
    assert_query(
        spark,
        queries.graph_reach_profile,
        sql.REACH_PROFILE,
        data_dir,
        expected,
        ordered=True,
    )


def test_shortest_path_job_writes_each_hop_and_stops_at_destination(
    run, source, tmp_path
):
    run("graph", "shortest-path", source, tmp_path / "out", 1, 4)
    assert sorted(path.name for path in (tmp_path / "out").iterdir()) == [
        "iter-0",
        "iter-1",
        "path",
    ]
    assert sorted(
        read_output_lines(tmp_path / "out" / "iter-0")
    ) == to_sorted_csv_lines(PATHS_WITHIN_THREE_HOPS[:3])
    assert len(list_part_files(tmp_path / "out" / "path")) == 1
    assert read_output_lines(tmp_path / "out" / "path") == ["1", "10", "4"]

    run("graph", "shortest-path", source, tmp_path / "out", 1, 5)
    assert read_output_lines(tmp_path / "out" / "path") == ["1", "10", "4", "5"]


@pytest.mark.parametrize(
    "question",
    [(1, 9), (6, 1), (1, 4, "--max-hops", 1), (1, "island", "--max-hops", 2)],
)
def test_rejects_query_that_would_leave_stale_output(run, source, tmp_path, question):
    run("graph", "shortest-path", source, tmp_path / "out", 1, 4)
    with pytest.raises(FileExistsError):
        run("graph", "shortest-path", source, tmp_path / "out", *question)
    assert read_output_lines(tmp_path / "out" / "path") == ["1", "10", "4"]


def test_unreachable_destination_is_reported_and_writes_no_path(run, source, tmp_path):
    assert "no path" in run(
        "graph", "shortest-path", source, tmp_path / "out", 1, 4, "--max-hops", 1
    )
    assert not (tmp_path / "out" / "path").exists()


def test_interrupted_search_resumes_after_last_completed_hop(
    run, source, tmp_path, monkeypatch
):
    original_save = SearchSnapshots.save
    attempted_hops = []

    def fail_once_on_third_hop(snapshots, search):
        attempted_hops.append(search.hops)
        if attempted_hops == [1, 2, 3]:
            raise OSError("stopped")
        original_save(snapshots, search)

    monkeypatch.setattr(SearchSnapshots, "save", fail_once_on_third_hop)
    command = ("graph", "hop-distances", source, tmp_path / "out", 1, "--max-hops", 3)
    with pytest.raises(OSError):
        run(*command)
    run(*command)
    assert attempted_hops == [1, 2, 3, 3]
    assert sorted(
        read_output_lines(tmp_path / "out" / "iter-2")
    ) == to_sorted_csv_lines(PATHS_WITHIN_THREE_HOPS)


def test_resumed_search_preserves_special_characters_in_node_names(run, tmp_path):
    source = write_files(
        tmp_path / "in",
        make_file_rows("links.txt", '-: "a,b\\', '"a,b\\: #é', "#é: end"),
    )
    run("graph", "hop-distances", source, tmp_path / "out", "-", "--max-hops", 2)
    run("graph", "shortest-path", source, tmp_path / "out", "-", "end")
    assert read_output_lines(tmp_path / "out" / "path") == [
        "-",
        '"""a,b\\"',
        '"#é"',
        "end",
    ]


def test_rejects_snapshots_from_different_graph(run, source, tmp_path):
    run("graph", "hop-distances", source, tmp_path / "out", 1, "--max-hops", 1)
    write_files(source, make_file_rows("more.txt", "1: 4"))
    with pytest.raises(FileExistsError):
        run("graph", "shortest-path", source, tmp_path / "out", 1, 4)
    run("graph", "shortest-path", source, tmp_path / "new", 1, 4)
    assert read_output_lines(tmp_path / "new" / "path") == ["1", "4"]


def test_reach_profile_output_is_sorted_by_distance(run, source, tmp_path):
    run("graph", "reach-profile", source, tmp_path / "out", "c")
    assert read_output_lines(tmp_path / "out") == [
        "distance,n_nodes",
        "-1,9",
        "0,1",
        "1,1",
        "2,1",
    ]


def test_shortest_paths_job_reads_node_pairs_from_csv(run, source, tmp_path):
    pairs_dir = write_files(
        tmp_path / "pairs", make_file_rows("pairs.csv", "c,7", "c,7", "5,1")
    )
    run("graph", "shortest-paths", source, pairs_dir, tmp_path / "out")
    assert set(read_output_lines(tmp_path / "out")) == {
        "start_node,end_node,distance,path",
        "c,7,2,c d 7",
        "5,1,,",
    }
