"""Top-N selection per group and global sorting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, struct

from tallymill.operators.joins import lookup_join
from tallymill.operators.staging import Sized, as_dataframe, stage


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key by `order_by`, breaking ties on the remaining columns. Nulls sort lowest.

    Partial aggregation means each task shuffles only one row per key. The result does not depend on input order.
    """
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    max_df = df.groupBy(*keys).agg(F.max(struct(*sort_cols)).alias("_winner"))
    return max_df.select(*keys, "_winner.*").select(*df.columns)


def max_rows_with_ties(
    rows: DataFrame | Sized, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return all rows with the maximum numeric `value_col` for their key, excluding null keys and values.

    Scans the input twice and joins the maxima back to it, because a rank window would send a key's ties to one task.
    """
    df = as_dataframe(rows)
    max_df = df.groupBy(*keys).agg(F.max(value_col).alias(value_col))
    maxima = rows.summary(max_df) if isinstance(rows, Sized) else stage(max_df)
    return lookup_join(rows, maxima, [*keys, value_col], "left_semi").select(
        *df.columns
    )


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first `n` rows per key by `order_by`, with a one-based row number in `place`.

    The limit is applied to each input partition before the shuffle so that no task receives an entire hot key. Spark's
    optimizer does this for small limits; larger limits are pushed down manually.
    """

    def take_top_n(input_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn("place", row_number).where(col("place") <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_n(
            df.withColumn("_slice", spark_partition_id()), [*keys, "_slice"]
        ).drop("_slice")
    return take_top_n(df, keys)


def sort_with_salt(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort globally, breaking ties by input partition ID so that tied rows are not all sent to one task."""
    return df.orderBy(*order_by, spark_partition_id())
