"""Test running sums, and the medians and percentiles built on them, against a pure Python reference."""

import math
import random
import statistics
from itertools import accumulate

import pytest
from pyspark.sql.functions import avg, col, rand

from tallymill.operators.quantiles import count_mean_median, exact_percentiles
from tallymill.operators.running import find_threshold_crossing, running_sums
from tests.support import assert_rows, frame, max_partition_fraction

_RNG = random.Random(6)
GROUPS = {
    key: [_RNG.randint(-4, 9) for _ in range(size)]
    for key, size in [("a", 60), (None, 25), ("b", 2), ("c", 1)]
}


@pytest.fixture
def rows(spark, either_size):
    records = [
        (key, step, value)
        for key, values in GROUPS.items()
        for step, value in enumerate(values)
    ]
    return frame(spark, records, "key string, step int, value int").repartition(4)


def test_running_sums_and_totals(rows):
    result = running_sums(
        rows,
        ["key"],
        ["step"],
        {"so_far": col("value")},
        totals={"total": col("value")},
    )
    expected = [
        (key, step, running_sum, sum(values))
        for key, values in GROUPS.items()
        for step, running_sum in enumerate(accumulate(values))
    ]
    assert_rows(result.drop("value"), expected)


def test_finds_first_threshold_crossing(rows):
    expected = []
    for key, values in GROUPS.items():
        crossings = (
            (step + 1, step, total)
            for step, total in enumerate(accumulate(values))
            if total >= 30
        )
        expected.append((key, *next(crossings, (None, None, None))))
    assert_rows(find_threshold_crossing(rows, ["key"], ["step"], "value", 30), expected)


def test_median(rows):
    expected = [
        (key, len(group), statistics.fmean(group), statistics.median(group))
        for key, group in GROUPS.items()
    ]
    assert_rows(count_mean_median(rows, ["key"], "value"), expected)


def test_exact_percentiles(rows):
    expected = [
        (key, len(group), sorted(group)[math.ceil(len(group) * 9 / 10) - 1])
        for key, group in GROUPS.items()
    ]
    assert_rows(exact_percentiles(rows, ["key"], "value", {"p90": 0.9}), expected)


def test_sum_of_uniform_samples_reaches_one_in_e_steps_on_average(spark):
    samples_df = spark.range(0, 240_000, 1, 4).select(
        (col("id") % 20_000).alias("trial"), "id", rand(1).alias("draw")
    )
    crossings_df = find_threshold_crossing(samples_df, ["trial"], ["id"], "draw", 1.0)
    assert crossings_df.agg(avg("position")).first()[0] == pytest.approx(
        math.e, abs=0.02
    )


def test_running_sums_spread_identical_hot_key_rows_across_partitions(skewed):
    result = running_sums(skewed, ["key"], ["value"], {"so_far": col("value")})
    assert_rows(
        result.where("key = 0").select("so_far"), [(n,) for n in range(1, 10_001)]
    )
    assert max_partition_fraction(result.where("key = 0")) < 0.15
