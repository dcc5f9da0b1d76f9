"""Test that every join strategy matches a plain join and that hot keys are spread across partitions."""

import random

import pytest

from tallymill import settings
from tallymill.operators.joins import lookup_join, salted_join
from tallymill.operators.skew import find_hot_keys
from tallymill.operators.staging import measure
from tests.support import (
    assert_rows,
    configured,
    frame,
    max_partition_fraction,
    get_physical_plan,
)

_RNG = random.Random(5)
FACTS = [
    (_RNG.choice([0, 0, 0, 9, 9, None, _RNG.randrange(9)]), n % 3) for n in range(60)
]
LOOKUP = [(0, "a"), (0, "b"), (1, "c"), (None, "d"), (2**40, "e" * 10_000)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("broadcast_bytes", "hot_key_rows"),
    [(10**6, 2), (5000, 2), (0, 100), (0, 2)],
    ids=["small lookup", "few rows", "both large", "hot keys"],
)
def test_lookup_join_matches_plain_join(spark, how, broadcast_bytes, hot_key_rows):
    facts_df = frame(spark, FACTS, "key int, n int").repartition(5)
    lookup_df = frame(spark, LOOKUP, "key bigint, name string")
    with configured(
        spark,
        {
            settings.BROADCAST_BYTES_CONF: broadcast_bytes,
            settings.HOT_KEY_ROWS_CONF: hot_key_rows,
        },
    ):
        assert_rows(
            lookup_join(measure(facts_df), measure(lookup_df), ["key"], how),
            facts_df.join(lookup_df, "key", how),
        )


def test_lookup_is_broadcast_only_within_threshold(spark):
    facts_df = spark.range(100)
    lookup = measure(spark.range(10))
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(facts_df, lookup, ["id"])
    )
    with configured(spark, {settings.BROADCAST_BYTES_CONF: lookup.n_bytes - 1}):
        assert "Broadcast" not in get_physical_plan(
            lookup_join(facts_df, lookup, ["id"])
        )


def test_salted_join_handles_hot_keys_on_either_or_both_sides(spark, as_if_large):
    left_df = frame(
        spark,
        [(key, n) for n, key in enumerate([*"llllllbbbbbrc", None, None, None])],
        "key string, x int",
    )
    right_df = frame(
        spark,
        [(key, 0) for key in [*"lbbbbbbbrrrrrcz", None, None, None]],
        "key string, y int",
    )
    assert_rows(
        salted_join(left_df.repartition(4), right_df.repartition(3), ["key"]),
        left_df.join(right_df, "key"),
    )


@pytest.mark.parametrize("join", [lookup_join, salted_join])
def test_hot_key_is_spread_across_partitions(spark, skewed, join):
    joined_df = join(skewed, measure(spark.range(30_000).toDF("key")), ["key"])
    assert joined_df.count() == 30_000
    assert max_partition_fraction(joined_df) < 0.15


def test_find_hot_keys_detects_only_frequent_keys(skewed):
    hot_df, remaining_df = find_hot_keys(skewed, ["key"]).split(skewed)
    assert_rows(hot_df.groupBy("key").count(), [(0, 10_000)])
    assert find_hot_keys(remaining_df, ["key"]) is None
