"""Collapse duplicate rows into a single row with a count, and expand them again.

No shuffle key can spread identical rows across partitions. Counting them before the shuffle reduces each group to one
row, which is only expanded at the end, if needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, least, lit, sequence

from tallymill import settings
from tallymill.operators.skew import repartition_fixed

COPIES = "copies"
_RUN_START = "_run_start"


def count_copies(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence counts in `copies`."""
    return df.groupBy(*df.columns).agg(count("*").alias(COPIES))


def expand_copies(df: DataFrame, number_as: str | None = None) -> DataFrame:
    """Repeat each row `copies` times, optionally adding a zero-based copy index in the column `number_as`.

    Large counts are first split into bounded runs so that multiple tasks can expand them in parallel.
    """
    run_size = settings.hot_key_rows(df.sparkSession)
    copies = col(COPIES)
    runs = df.where(copies > 0).withColumn(
        _RUN_START, explode(sequence(lit(0), copies - 1, lit(run_size)))
    )
    copy_id = explode(
        sequence(_RUN_START, least(col(_RUN_START) + run_size, copies) - 1)
    )
    return (
        repartition_fixed(runs, runs.columns)
        .withColumn(number_as or "_copy", copy_id)
        .drop(COPIES, _RUN_START, "_copy")
    )
