"""Approximate aggregations using fixed-size mergeable sketches, for when exact counts are too expensive."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
)

from tallymill import settings

# A frequent-items sketch tracking m items has a count error below 3.5 / m of the total row count.
_FREQUENT_ITEMS_ERROR = 3.5
# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14
_MAX_SKETCHES_IN_FINAL_MERGE = 1000


def frequent_values(
    df: DataFrame, value_col: str, min_share: float, error: float
) -> DataFrame:
    """Find the heavy hitters that account for at least `min_share` of the rows, with estimated counts in `n_estimate`.

    Estimates are accurate to within `error` times the row count. There are no false negatives, and no value with a
    share below `min_share - 2 * error` is returned. Only sketches are shuffled, and they are merged in two stages so
    that no task receives a sketch from every input partition.
    """
    if not 0 < 2 * error < min_share:
        raise ValueError("The error must be positive and below half of the share.")
    max_items_tracked = lit(math.ceil(_FREQUENT_ITEMS_ERROR / error))
    top_k = lit(math.ceil(1 / (min_share - 2 * error)))
    merge_group = spark_partition_id() % min(
        settings.get_parallelism(df.sparkSession), _MAX_SKETCHES_IN_FINAL_MERGE
    )
    partial_df = df.groupBy(merge_group.alias("_tier")).agg(
        call_function(
            "approx_top_k_accumulate", col(value_col), max_items_tracked
        ).alias("sketch"),
        count(value_col).alias("total"),
    )
    # Spark cannot merge zero sketches. Grouping by a constant skips the merge on empty input.
    merged_df = partial_df.groupBy(lit(True).alias("_all")).agg(
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
        F.sum("total").alias("total"),
    )
    estimates_df = merged_df.select(
        "total", inline(call_function("approx_top_k_estimate", col("sketch"), top_k))
    )
    frequent_df = estimates_df.where(col("count") >= (min_share - error) * col("total"))
    return frequent_df.select(
        col("item").alias(value_col), col("count").alias("n_estimate")
    )


def distinct_over_time(df: DataFrame, day_col: str, value_col: str) -> DataFrame:
    """Return each day's exact `n_rows` and approximate distinct counts (`distinct_that_day`, `distinct_so_far`).

    The cumulative union processes one sketch of a few kilobytes per calendar day, regardless of the row count.
    """
    daily = df.groupBy(day_col).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg(value_col, _HLL_BITS).alias("that_day"),
    )
    cumulative_window = Window.orderBy(day_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.withColumn(
        "so_far", hll_union_agg("that_day").over(cumulative_window)
    ).select(
        day_col,
        "n_rows",
        _distinct_estimate(col("that_day")).alias("distinct_that_day"),
        _distinct_estimate(col("so_far")).alias("distinct_so_far"),
    )


def _distinct_estimate(sketch: Column) -> Column:
    """Estimate the distinct count, merging the sketch with itself to make the result independent of input order."""
    return hll_sketch_estimate(hll_union(sketch, sketch))
