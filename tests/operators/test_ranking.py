"""Test per-key ranking, upserts, batching, duplicate expansion and sorting."""

import pytest
from pyspark.sql.functions import col, desc

from tallymill.operators.batches import split_into_batches
from tallymill.operators.copies import count_copies, expand_copies
from tallymill.operators.ranking import (
    max_row_per_key,
    sort_with_salt,
    max_rows_with_ties,
    top_per_key,
)
from tallymill.operators.upsert import upsert
from tests.support import (
    assert_rows,
    configured,
    frame,
    max_partition_fraction,
    collect_rows,
)

SCHEMA = "key string, value int, name string"
ROWS = [
    ("a", 2, "x"),
    ("a", 2, "y"),
    ("a", 2, "y"),
    ("a", 1, "z"),
    ("a", None, "n"),
    ("b", -5, None),
    (None, 1, "k"),
]


@pytest.fixture(params=[1, 7])
def rows(spark, request):
    return frame(spark, ROWS, SCHEMA).repartition(request.param)


def test_max_row_per_key_is_independent_of_partitioning(rows):
    assert_rows(
        max_row_per_key(rows, ["key"], ["value"]),
        [("a", 2, "y"), ("b", -5, None), (None, 1, "k")],
    )


def test_max_rows_with_ties_keeps_all_tied_rows(rows):
    assert_rows(
        max_rows_with_ties(rows, ["key"], "value"), [*ROWS[:3], ("b", -5, None)]
    )


@pytest.mark.parametrize("optimizer_limit", [1000, -1])
def test_top_per_key_ranks_rows_with_or_without_window_group_limit(
    spark, rows, optimizer_limit
):
    with configured(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": optimizer_limit}
    ):
        top_df = top_per_key(rows.where("key = 'a'"), ["key"], [desc("name")], 2)
        assert_rows(top_df, [("a", 1, "z", 1), ("a", 2, "y", 2)])


def test_upsert_overwrites_unless_existing_row_has_precedence(spark):
    existing_df = frame(
        spark, [("kept", 1, "old"), ("tie", 1, "old"), ("ahead", 2, "old")], SCHEMA
    )
    updates_df = frame(
        spark, [("added", 1, "new"), ("tie", 1, "new"), ("ahead", 1, "new")], SCHEMA
    )
    common_rows = [("kept", 1, "old"), ("added", 1, "new"), ("tie", 1, "new")]
    assert_rows(
        upsert(existing_df, updates_df, ["key"]), [*common_rows, ("ahead", 1, "new")]
    )
    assert_rows(
        upsert(existing_df, updates_df, ["key"], ["value"]),
        [*common_rows, ("ahead", 2, "old")],
    )


def test_batches_contain_each_row_once_and_never_split_a_key(spark):
    names_df = frame(spark, [(name,) for name in "dabbcad"], "name string")
    for n_batches, expected in {
        1: ["aabbcdd"],
        2: ["aabb", "cdd"],
        9: ["aa", "bb", "c", "dd"],
    }.items():
        batches = split_into_batches(names_df, col("name"), n_batches)
        assert [
            "".join(sorted(name for (name,) in collect_rows(batch)))
            for batch in batches
        ] == expected


def test_salted_sort_spreads_ties_across_partitions(spark, skewed):
    sorted_df = sort_with_salt(skewed, "key")
    assert collect_rows(sorted_df) == sorted(collect_rows(skewed))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert max_partition_fraction(sorted_df) < 0.15


def test_expand_copies_spreads_duplicates_across_partitions(skewed):
    expanded_df = expand_copies(count_copies(skewed), number_as="copy")
    assert_rows(expanded_df.drop("copy"), skewed)
    assert sorted(
        copy for (copy,) in collect_rows(expanded_df.where("key = 0").select("copy"))
    ) == list(range(10_000))
    assert max_partition_fraction(expanded_df) < 0.15
