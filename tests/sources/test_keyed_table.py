"""Tests that keyed table loads are atomic and access only the affected partitions."""

import pytest
from pyspark.sql.functions import col

from tallymill.sources import filesystem
from tallymill.sources.keyed_table import KeyedTable
from tests.support import assert_rows, frame

SCHEMA = "key string, value int"
INITIAL_ROWS = [("a1", 1), ("a2", 2), ("b1", 3)]


@pytest.fixture
def table(spark, tmp_path):
    """Return a table partitioned by the first letter of the key, with special characters in its path."""
    keyed_table = KeyedTable(
        spark, str(tmp_path / "my table-1"), SCHEMA, ["key"], col("key").substr(1, 1)
    )
    assert not keyed_table.exists() and keyed_table.read().isEmpty()
    keyed_table.merge(frame(spark, INITIAL_ROWS, SCHEMA))
    return keyed_table


@pytest.mark.parametrize("arranged", [False, True])
def test_merge_upserts_rows_and_rewrites_only_affected_partitions(
    spark, table, arranged
):
    unaffected_files = table.read("b").inputFiles()
    table.merge(frame(spark, [("a1", 0), ("c1", 4)], SCHEMA), arranged)
    assert_rows(table.read(), [("a1", 0), ("a2", 2), ("b1", 3), ("c1", 4)])
    assert table.read("b").inputFiles() == unaffected_files
    assert [folder.split("/")[-2:] for folder in table.obsolete_folders()] == [
        ["load-000001", "_part=a"]
    ]


def test_merge_failure_before_commit_marker_leaves_table_unchanged(
    spark, table, monkeypatch
):
    def raise_os_error(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(filesystem, "touch", raise_os_error)
        table.merge(frame(spark, [("a1", 8), ("c1", 8)], SCHEMA))
    assert_rows(table.read(), INITIAL_ROWS)
    table.merge(frame(spark, [("a1", 9)], SCHEMA))
    assert_rows(table.read(), [("a1", 9), *INITIAL_ROWS[1:]])


def test_read_snapshot_is_isolated_from_later_merge(spark, table):
    snapshot_df = table.read()
    table.merge(frame(spark, [("a1", 9)], SCHEMA))
    assert_rows(snapshot_df, INITIAL_ROWS)


def test_empty_load_leaves_rows_unchanged(spark, table):
    table.merge(frame(spark, [], SCHEMA))
    table.append(frame(spark, [], SCHEMA))
    assert_rows(table.read(), INITIAL_ROWS)


def test_unseen_returns_new_keys_and_prunes_partitions(spark, table):
    unseen_df = table.unseen(frame(spark, [("a1", 9), ("a3", 9), ("c1", 9)], SCHEMA))
    assert_rows(unseen_df, [("a3", 9), ("c1", 9)])
    assert all("_part=a" in path for path in unseen_df.inputFiles())


def test_append_with_label_is_idempotent_after_compaction(spark, table):
    for _ in range(2):
        table.append(frame(spark, [("a3", 4)], SCHEMA), "batch-0")
        table.compact()
    assert_rows(table.read(), [*INITIAL_ROWS, ("a3", 4)])
    assert len(table.read("a").inputFiles()) == 1


def test_updates_merge_on_read_and_compact_to_plain_parquet(spark, table):
    table.update(frame(spark, [("a1", 7), ("a1", 5), ("a2", 0), ("c1", 4)], SCHEMA))
    expected = [("a1", 7), ("a2", 2), ("b1", 3), ("c1", 4)]
    assert_rows(table.read(), expected)
    table.compact()
    assert_rows(
        spark.read.parquet(*table.folders(), recursiveFileLookup=True), expected
    )


def test_append_and_read_do_not_list_previous_loads(spark, table, monkeypatch):
    original_glob, listed_paths = filesystem.glob, []
    monkeypatch.setattr(
        filesystem,
        "glob",
        lambda *args: listed_paths.append(args[1]) or original_glob(*args),
    )
    table.append(frame(spark, [("c1", 4)], SCHEMA))
    assert table.read().count() == 4
    assert listed_paths == [f"{table.path}/load-000002"]


def test_finds_last_sequence_number_for_any_path_count(spark, tmp_path):
    for count in range(20):
        assert (
            filesystem.find_last_sequence_number(spark, lambda n: f"{tmp_path}/{n}")
            == count
        )
        (tmp_path / str(count + 1)).touch()
