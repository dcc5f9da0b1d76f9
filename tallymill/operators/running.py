"""Skew-tolerant running sums, row numbering and threshold detection."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from tallymill.operators.joins import lookup_join
from tallymill.operators.skew import find_hot_keys
from tallymill.operators.staging import Sized, as_dataframe, stage

Order = Sequence[Column | str]
Sums = Mapping[str, Column]


def running_sums(
    rows: DataFrame | Sized,
    keys: Sequence[str],
    order_by: Order,
    sums: Sums,
    totals: Sums | None = None,
) -> DataFrame:
    """Add a per-key running sum (including the current row) for each of `sums`, and a total for each of `totals`.

    Ties in `order_by` are accumulated row by row in arbitrary order. Regular keys use a single window. Hot keys are
    range partitioned and summed in parallel, with each range offset by the total of the preceding ranges.
    """
    df, totals = as_dataframe(rows), totals or {}
    total_cols = {
        name: F.sum(expr).over(Window.partitionBy(*keys))
        for name, expr in totals.items()
    }
    hot_keys = find_hot_keys(rows, keys)
    if hot_keys is None:
        return _running_sums_by_window(df, keys, order_by, sums).withColumns(total_cols)
    hot_df, regular_df = hot_keys.split(df)
    regular_sums = _running_sums_by_window(
        regular_df, keys, order_by, sums
    ).withColumns(total_cols)
    hot_sums = _running_sums_by_range(
        hot_df, hot_keys.total_slices(), keys, order_by, sums, totals
    )
    return regular_sums.union(
        hot_sums.select(*(col(f.name).cast(f.dataType) for f in regular_sums.schema))
    )


def _running_sums_by_window(
    df: DataFrame, keys: Sequence[str], order_by: Order, sums: Sums
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumns(
        {name: F.sum(expr).over(window) for name, expr in sums.items()}
    )


def _running_sums_by_range(
    df: DataFrame,
    n_ranges: int,
    keys: Sequence[str],
    order_by: Order,
    sums: Sums,
    totals: Sums,
) -> DataFrame:
    # Use the input partition ID as the last sort key so that tied rows can be split across ranges. Range bounds are
    # sampled, so materialize the result before reading it twice.
    ranges_df = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        n_ranges, *keys, *order_by, "_origin"
    )
    staged_df = stage(
        ranges_df.drop("_origin").withColumn("_number", spark_partition_id())
    ).frame
    # Wrap the keys in a struct to make the join below null-safe.
    keyed_df = staged_df.withColumn("_key", struct(*keys))

    exprs = {**sums, **totals}
    range_totals = keyed_df.groupBy("_key", "_number").agg(
        *(F.sum(expr).alias(name) for name, expr in exprs.items())
    )
    key_window = Window.partitionBy("_key")
    preceding_window = key_window.orderBy("_number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = range_totals.select(
        "_key",
        "_number",
        *(F.sum(name).over(preceding_window).alias(f"_before_{name}") for name in sums),
        *(F.sum(name).over(key_window).alias(name) for name in totals),
    )

    partitioned_df = lookup_join(
        keyed_df, stage(offsets_df), ["_key", "_number"]
    ).repartitionById(n_ranges, "_number")
    local_sums = _running_sums_by_window(
        partitioned_df, ["_number", *keys], order_by, sums
    )
    return local_sums.withColumns(
        {
            name: coalesce(
                col(f"_before_{name}") + col(name), col(name), f"_before_{name}"
            )
            for name in sums
        }
    )


def global_running_sums(rows: Sized, order_by: Order, sums: Sums) -> DataFrame:
    """Compute `running_sums` over the whole table using a constant key, which is hot if the table is large."""
    return running_sums(
        rows.select("*", lit(0).alias("_all")), ["_all"], order_by, sums
    ).drop("_all")


def number_rows(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Add a zero-based global row number in the given order, without sorting a large table in a single task."""
    return global_running_sums(stage(df), order_by, {output_col: lit(1)}).withColumn(
        output_col, col(output_col) - 1
    )


def find_threshold_crossing(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    threshold: Decimal | float,
) -> DataFrame:
    """Find the first row per key at which the running sum of `value_col` reaches `threshold`.

    Returns the keys, the row's one-based `position`, its `order_by` columns and the `running_total`. Non-key columns
    are null if the threshold is never reached. Values may be negative; a crossing counts even if the sum later drops.
    """
    running_df = running_sums(
        df, keys, order_by, {"position": lit(1), "running_total": col(value_col)}
    )
    crossing_position = when(col("running_total") >= lit(threshold), col("position"))
    output_cols = ("position", *order_by, "running_total")
    return running_df.groupBy(*keys).agg(
        *(min_by(name, crossing_position).alias(name) for name in output_cols)
    )
