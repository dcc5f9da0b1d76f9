"""Tests for the linear regression, correlation and prediction error aggregates."""

import random
import statistics

import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql.functions import col, when

from tallymill.functions.statistics import fit_line, pearson, r_squared, rmse
from tests.support import assert_rows, frame

_RNG = random.Random(4)
POINTS = [(x, 2 * x + _RNG.gauss(0, 20)) for x in range(100)]


@pytest.fixture
def points(spark):
    return frame(spark, POINTS, "x double, y double").repartition(3)


def test_fit_line_and_pearson_match_standard_library(points):
    expected = (
        100,
        *statistics.linear_regression(*zip(*POINTS)),
        statistics.correlation(*zip(*POINTS)),
    )
    assert_rows(
        points.agg(*fit_line(points.x, points.y), pearson(points.x, points.y)),
        [expected],
    )


def test_weighted_metrics_match_spark_evaluator_on_duplicated_rows(points):
    evaluators = [
        RegressionEvaluator(labelCol="y", predictionCol="x", metricName=name)
        for name in ("rmse", "r2")
    ]
    expected = [
        evaluator.evaluate(points.union(points.where("x < 30")))
        for evaluator in evaluators
    ]
    metric_args = col("y"), col("x"), when(col("x") < 30, 2).otherwise(1)
    assert_rows(points.agg(rmse(*metric_args), r_squared(*metric_args)), [expected])


def test_pearson_does_not_overflow_on_large_integers(spark):
    assert_rows(
        spark.range(4).agg(pearson(col("id") * 2**61, col("id") * -(2**60))), [(-1.0,)]
    )
