"""Persistence baseline: how well the previous day's tmax predicts the current day's.

These statistics cover every example without materialising any. Readings are first aggregated to a count, mean and
variance per station-day. The aggregates of two consecutive days then represent all of their pairs, within which the
previous tmax `x` and current tmax `y` have zero covariance, so a day with many readings costs no more than any other.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    first,
    lag,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from tallymill.functions.statistics import weighted_mean
from tallymill.plans.tmax.readings import SERIES_DAY_KEY, filter_complete


def _join_consecutive_days(readings: DataFrame) -> DataFrame:
    """Return `folder`, `station`, the statistics `x` and `y` of two consecutive days, and their number of `pairs`."""
    tmax = col("tmax").cast("double")
    aggregations = {
        "n": count,
        "mean": avg,
        "variance": var_pop,
        "least": F.min,
        "greatest": F.max,
    }
    summary = struct(
        *(agg_fn(tmax).alias(name) for name, agg_fn in aggregations.items())
    )
    daily_stats = (
        filter_complete(readings).groupBy(*SERIES_DAY_KEY).agg(summary.alias("y"))
    )

    # Each window partition has one row per folder and date, regardless of the station's number of readings.
    window = Window.partitionBy("station").orderBy("folder", "obs_date")
    same_folder = lag("folder").over(window) == col("folder")
    is_next_day = datediff("obs_date", lag("obs_date").over(window)) == 1
    paired = daily_stats.withColumn(
        "x", when(same_folder & is_next_day, lag("y").over(window))
    ).dropna(subset="x")
    return paired.withColumn("pairs", col("x.n") * col("y.n"))


def _has_variance(stats_col: str) -> Column:
    return F.min(f"{stats_col}.least") < F.max(f"{stats_col}.greatest")


def _pair_weighted_mean(value: Column) -> Column:
    return weighted_mean(value, col("pairs"))


def compute_baseline_metrics(readings: DataFrame) -> DataFrame:
    """Return `n`, `rmse` and `r2` per folder for the persistence baseline, which a model should at least match."""
    x, y = col("x"), col("y")
    mse = _pair_weighted_mean(
        (y["mean"] - x["mean"]) ** 2 + x["variance"] + y["variance"]
    )
    # Temperatures lie within a few standard deviations of zero, so these uncentred sums are numerically stable.
    variance = (
        _pair_weighted_mean(y["mean"] ** 2 + y["variance"])
        - _pair_weighted_mean(y["mean"]) ** 2
    )
    r2 = when(_has_variance("y"), 1 - try_divide(mse, variance))
    by_folder = _join_consecutive_days(readings).groupBy("folder")
    return by_folder.agg(
        F.sum("pairs").alias("n"), sqrt(mse).alias("rmse"), r2.alias("r2")
    )


def fit_per_station(readings: DataFrame) -> DataFrame:
    """Fit a least-squares regression of tmax on the previous day's tmax per station, with their correlation `r`."""
    window = Window.partitionBy("station")
    pairs = col("pairs")
    station_means = {
        f"{axis}_centre": F.sum(col(f"{axis}.mean") * pairs).over(window)
        / F.sum(pairs).over(window)
        for axis in "xy"
    }
    dx, dy = (col(f"{axis}.mean") - col(f"{axis}_centre") for axis in "xy")
    var_x = _pair_weighted_mean(dx * dx + col("x.variance"))
    var_y = _pair_weighted_mean(dy * dy + col("y.variance"))
    cov_xy = _pair_weighted_mean(dx * dy)
    slope = when(_has_variance("x"), try_divide(cov_xy, var_x))
    by_station = (
        _join_consecutive_days(readings).withColumns(station_means).groupBy("station")
    )
    return by_station.agg(
        F.sum(pairs).alias("n"),
        slope.alias("slope"),
        (first("y_centre") - slope * first("x_centre")).alias("intercept"),
        when(
            _has_variance("x") & _has_variance("y"),
            try_divide(cov_xy, sqrt(var_x * var_y)),
        ).alias("r"),
    )
