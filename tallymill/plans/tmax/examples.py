"""Model examples: complete readings joined with the previous calendar day's tmax.

Each reading matches every complete reading of the previous day with the same station and folder. Duplicates therefore
fan out, and the day after a gap produces no example.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_add, dayofyear

from tallymill.operators.copies import COPIES, count_copies
from tallymill.operators.joins import salted_join
from tallymill.operators.staging import Sized, stage
from tallymill.plans.tmax.readings import (
    LOCATION_COLUMNS,
    SERIES_DAY_KEY,
    filter_complete,
)

_READING_COLUMNS = (*SERIES_DAY_KEY, *LOCATION_COLUMNS, "tmax")


def _join_previous_day(
    readings: DataFrame | Sized, *extra_lag_cols: Column
) -> DataFrame:
    next_day = date_add("obs_date", 1).alias("obs_date")
    lag_tmax = col("tmax").alias("yesterday_tmax")
    today = readings.select("*", dayofyear("obs_date").alias("day_of_year"))
    return salted_join(
        today,
        readings.select("folder", "station", next_day, lag_tmax, *extra_lag_cols),
        SERIES_DAY_KEY,
    )


def build_examples(readings: DataFrame) -> DataFrame:
    """Build examples with the current day's reading columns, `day_of_year` and `yesterday_tmax`."""
    return _join_previous_day(filter_complete(readings).select(*_READING_COLUMNS))


def build_weighted_examples(readings: DataFrame) -> DataFrame:
    """Build the same examples with a `copies` weight, so duplicates multiply weights instead of rows."""
    weighted_readings = stage(
        count_copies(filter_complete(readings).select(*_READING_COLUMNS))
    )
    paired = _join_previous_day(weighted_readings, col(COPIES).alias("copies_before"))
    return paired.withColumn(COPIES, col(COPIES) * col("copies_before")).drop(
        "copies_before"
    )
