"""Least-squares regression of y on x. Rows are not deduplicated; coefficients are null without two distinct x values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    pmod,
    regr_sxx,
    regr_sxy,
    timestamp_micros,
    timestamp_seconds,
    try_divide,
    unix_micros,
    unix_seconds,
    when,
)

from tallymill.functions.statistics import fit_line, pearson
from tallymill.operators.running import global_running_sums
from tallymill.operators.staging import stage

PERIOD_SECONDS = 600


def _period_start(seconds: int) -> Column:
    micros = unix_micros("msg_time")
    return timestamp_micros(micros - pmod(micros, lit(seconds * 1_000_000))).alias(
        "period_start"
    )


def overall_line(points: DataFrame) -> DataFrame:
    """Fit all points and return one row with `n`, `slope` and `intercept`. Streaming state is constant in size."""
    return points.agg(*fit_line(col("x"), col("y")))


def fit_per_partition(points: DataFrame) -> DataFrame:
    """Compute the regression line and Pearson correlation `r` for each topic partition."""
    x, y = col("x"), col("y")
    return points.groupBy("topic_partition").agg(
        *fit_line(x, y), pearson(x, y).alias("r")
    )


def lines_per_period(points: DataFrame, seconds: int = PERIOD_SECONDS) -> DataFrame:
    """Fit a regression line for each UTC-aligned period of `msg_time`. Supports batch and streaming input."""
    return points.groupBy(_period_start(seconds)).agg(*fit_line(col("x"), col("y")))


def fit_cumulative(points: DataFrame, seconds: int = PERIOD_SECONDS) -> DataFrame:
    """Fit a cumulative regression line over all points up to the end of each non-empty period.

    Points are pre-aggregated into per-period moments before computing running sums. Moments are centered on a reference
    point from the first period, which every sum includes, to avoid catastrophic cancellation for values far from zero.
    """
    period_stats = points.groupBy(_period_start(seconds)).agg(
        count("*").alias("size"),
        F.min("x").alias("least_x"),
        F.max("x").alias("greatest_x"),
        avg("x").alias("mean_x"),
        avg("y").alias("mean_y"),
        regr_sxx("y", "x").alias("xx"),
        regr_sxy("y", "x").alias("xy"),
    )
    staged = stage(period_stats)
    x0, y0 = staged.frame.orderBy("period_start").select(
        "least_x", "mean_y"
    ).first() or (0.0, 0.0)
    size = col("size")
    dx = col("mean_x") - x0
    dy = col("mean_y") - y0
    moments = {
        "n": size,
        "sum_x": size * dx,
        "sum_y": size * dy,
        "sum_xx": col("xx") + size * dx * dx,
        "sum_xy": col("xy") + size * dx * dy,
        "periods_with_other_x": (
            (col("least_x") != x0) | (col("greatest_x") != x0)
        ).cast("int"),
    }
    n, sum_x, sum_y, sum_xx, sum_xy, periods_with_other_x = map(col, moments)
    slope = when(
        periods_with_other_x > 0,
        try_divide(sum_xy - sum_x * sum_y / n, sum_xx - sum_x * sum_x / n),
    )
    return global_running_sums(staged, ["period_start"], moments).select(
        timestamp_seconds(unix_seconds("period_start") + seconds).alias("period_end"),
        n,
        slope.alias("slope"),
        (y0 + sum_y / n - slope * (x0 + sum_x / n)).alias("intercept"),
    )
