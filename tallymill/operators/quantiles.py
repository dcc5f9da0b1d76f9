"""Medians and percentiles.

Spark's exact `median` buffers all values of a group in a single task's memory. This module counts each distinct value
first, then finds the target ranks from the cumulative counts.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    percentile_approx,
    struct,
    when,
)

from tallymill.functions.statistics import safe_divide
from tallymill.operators.joins import lookup_join
from tallymill.operators.running import running_sums
from tallymill.operators.staging import stage, stage_split

_LARGEST_EXACT_DOUBLE = 2**53


def _ranked_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's distinct values with their `_count`, cumulative count (`_rank`) and group `_size`.

    Nulls are not counted, but groups containing only nulls still appear in the result.
    """
    counts = stage(df.groupBy(*keys, value_col).agg(count(value_col).alias("_count")))
    return running_sums(
        counts,
        keys,
        [value_col],
        {"_rank": col("_count")},
        totals={"_size": col("_count")},
    )


def _first_value(value_col: str, condition: Column) -> Column:
    return F.min(when(condition, col(value_col)))


def count_mean_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the count `n`, `average` and exact interpolated `median` of the non-null values for each key."""
    doubled_rank = 2 * col("_rank")
    size = col("_size")
    lower = _first_value(value_col, doubled_rank >= size)
    upper = _first_value(value_col, doubled_rank > size)
    grouped = _ranked_values(df, keys, value_col).groupBy(*keys)
    return grouped.agg(
        F.sum("_count").alias("n"),
        safe_divide(F.sum(col(value_col) * col("_count")), F.sum("_count")).alias(
            "average"
        ),
        ((lower + upper).cast("double") / 2).alias("median"),
    )


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the count `n` and the exact nearest-rank value of each named quantile for each key."""
    percentiles = [
        _first_value(
            value_col, col("_rank") >= col("_size") * lit(Decimal(str(quantile)))
        ).alias(name)
        for name, quantile in quantiles.items()
    ]
    return (
        _ranked_values(df, keys, value_col)
        .groupBy(*keys)
        .agg(F.sum("_count").alias("n"), *percentiles)
    )


def sketched_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Approximate `exact_percentiles` for an integer column in a single pass using mergeable sketches.

    Each result is an actual value from the group, within `rank_error * n` ranks of the exact result. The sketch stores
    doubles, so the rare groups containing integers wider than 53 bits fall back to the exact computation.
    """
    estimates = percentile_approx(
        value_col, list(quantiles.values()), int(1 / rank_error)
    )
    exceeds_double_precision = ~col(value_col).between(
        -_LARGEST_EXACT_DOUBLE, _LARGEST_EXACT_DOUBLE
    )
    summary_df = df.groupBy(*keys).agg(
        count(value_col).alias("n"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        (count_if(exceeds_double_precision) > 0).alias("_wide"),
    )
    fallback_groups, approx_groups = stage_split(summary_df, "_wide")
    approx_df = approx_groups.frame.drop("_wide")
    if not fallback_groups.n_rows:
        return approx_df
    group_key = struct(*keys).alias("_group")
    fallback_df = lookup_join(
        df.select("*", group_key),
        fallback_groups.select(group_key),
        ["_group"],
        "left_semi",
    )
    return approx_df.unionByName(
        exact_percentiles(fallback_df, keys, value_col, quantiles)
    )
