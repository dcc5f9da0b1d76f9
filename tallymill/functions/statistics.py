"""Aggregates for means, linear regression, correlation and forecast errors.

All of them are mergeable, so they support partial aggregation before a shuffle and work as streaming state. They use
Spark's central moments rather than raw power sums, which suffer overflow and catastrophic cancellation on large values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    covar_pop,
    regr_intercept,
    regr_slope,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)


def exact_sum(value: Column) -> Column:
    """Sum 64-bit integers as decimals to avoid overflow."""
    return F.sum(value.cast("decimal(28,0)"))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide in double precision, returning null for a zero denominator. Decimal division would lose digits."""
    return try_divide(numerator.cast("double"), denominator)


def has_multiple_values(value: Column) -> Column:
    """Return whether the group has at least two distinct values. A constant's computed variance can be slightly nonzero."""
    return F.min(value) < F.max(value)


def fit_line(x: Column, y: Column) -> list[Column]:
    """Return `n`, `slope` and `intercept` of the least-squares fit of y on x. Coefficients are null if x is constant."""
    return [
        count("*").alias("n"),
        when(has_multiple_values(x), regr_slope(y, x)).alias("slope"),
        when(has_multiple_values(x), regr_intercept(y, x)).alias("intercept"),
    ]


def pearson(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation, or null if either input is constant, where built-in `corr` fails in ANSI mode."""
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)),
    )


def weighted_mean(value: Column, weight: Column) -> Column:
    """Compute the mean of `value`, using `weight` as a frequency weight."""
    return safe_divide(F.sum(value.cast("double") * weight), F.sum(weight))


def rmse(actual: Column, predicted: Column, weight: Column) -> Column:
    """Compute the weighted root mean squared error."""
    error = actual.cast("double") - predicted.cast("double")
    return sqrt(weighted_mean(error * error, weight))


def r_squared(actual: Column, predicted: Column, weight: Column) -> Column:
    """Compute the weighted R-squared (1 - MSE / population variance), or null if `actual` is constant.

    Spark has no weighted central moments, so this aggregate uses power sums. That is accurate for values whose mean is
    within a few thousand standard deviations of zero, such as temperatures.
    """
    value = actual.cast("double")
    variance = weighted_mean(value * value, weight) - weighted_mean(value, weight) ** 2
    return when(
        has_multiple_values(value),
        1 - try_divide(rmse(actual, predicted, weight) ** 2, variance),
    )
