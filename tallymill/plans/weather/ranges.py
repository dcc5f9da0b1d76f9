"""Daily temperature ranges (high minus low) per station.

Duplicates and corrections can give a station several highs and lows per day; every high is paired with every low.
Ranges are compared as integer tenths of a degree and only converted to degrees at the end.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, when

from tallymill.operators.copies import COPIES, count_copies, expand_copies
from tallymill.operators.joins import salted_join
from tallymill.operators.ranking import sort_with_salt, max_rows_with_ties
from tallymill.operators.staging import stage
from tallymill.plans.weather.records import (
    TENTHS_PER_DEGREE,
    parse_records,
    filter_unflagged,
)

STATION_DAY_KEY = ["station", "obs_date"]


def parse_extremes(lines: DataFrame) -> DataFrame:
    """Parse unflagged highs and lows into `station`, `obs_date`, `is_high` and `tenths`, dropping incomplete rows."""
    records = filter_unflagged(parse_records(lines, "TMAX", "TMIN")).dropna(
        subset=[*STATION_DAY_KEY, "obs_value"]
    )
    is_high = col("observation") == "TMAX"
    return records.select(
        *STATION_DAY_KEY,
        is_high.alias("is_high"),
        col("obs_value").cast("bigint").alias("tenths")
    )


def _high() -> Column:
    return when(col("is_high"), col("tenths"))


def _low() -> Column:
    return when(~col("is_high"), col("tenths"))


def paired_ranges(extremes: DataFrame) -> DataFrame:
    """Join highs to lows on station and date, returning `tmax`, `tmin` and `temp_range` for each pair."""
    staged = stage(extremes)
    highs = staged.where(col("is_high")).select(
        *STATION_DAY_KEY, col("tenths").alias("high")
    )
    lows = staged.where(~col("is_high")).select(
        *STATION_DAY_KEY, col("tenths").alias("low")
    )
    tenths = {
        "tmax": col("high"),
        "tmin": col("low"),
        "temp_range": col("high") - col("low"),
    }
    pairs = salted_join(highs, lows, STATION_DAY_KEY)
    return pairs.select(
        *STATION_DAY_KEY,
        *((value / TENTHS_PER_DEGREE).alias(name) for name, value in tenths.items())
    )


def widest_ranges(extremes: DataFrame) -> DataFrame:
    """Return the pairs with the widest range per date, including ties, sorted by date and station.

    Only a station's maximum high and minimum low can produce the widest range, so no join is needed: multiplying
    their occurrence counts gives the number of tied pairs.
    """
    widest_per_station = (
        count_copies(extremes)
        .groupBy(*STATION_DAY_KEY)
        .agg(
            (F.max(_high()) - F.min(_low())).alias("tenths"),
            (max_by(COPIES, _high()) * min_by(COPIES, _low())).alias(COPIES),
        )
    )
    widest_per_date = expand_copies(
        max_rows_with_ties(stage(widest_per_station), ["obs_date"], "tenths")
    )
    temp_range = (col("tenths") / TENTHS_PER_DEGREE).alias("temp_range")
    return sort_with_salt(
        widest_per_date.select("obs_date", "station", temp_range), "obs_date", "station"
    )


def current_ranges(extremes: DataFrame) -> DataFrame:
    """Return the maximum high minus the minimum low for each station and date that has both. Supports streaming.

    The aggregation keeps two values of state per key, whereas a stream-stream join would retain every record.
    """
    temp_range = (F.max(_high()) - F.min(_low())) / TENTHS_PER_DEGREE
    return (
        extremes.groupBy(*STATION_DAY_KEY)
        .agg(temp_range.alias("temp_range"))
        .where(col("temp_range").isNotNull())
    )
