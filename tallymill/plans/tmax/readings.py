"""Readings: a station's location and maximum temperature on one day.

`folder` identifies the dataset a reading belongs to, such as 'train' or 'test'. A reading is *complete* if none of
its columns is null, NaN or infinite.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tallymill.functions.holdout import assign_split
from tallymill.functions.parsing import compact_date, is_finite
from tallymill.operators.joins import lookup_join
from tallymill.operators.ranking import max_row_per_key
from tallymill.operators.staging import stage
from tallymill.plans.weather.records import TENTHS_PER_DEGREE, filter_unflagged
from tallymill.sources.tables import READING_SCHEMA
from tallymill.streaming.sources import file_stream_reader

STATION_DAY_KEY = ("station", "obs_date")
SERIES_DAY_KEY = ("folder", *STATION_DAY_KEY)
LOCATION_COLUMNS = ("latitude", "longitude", "elevation")


def read_readings(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Read headerless six-column CSV files and tag the readings with `folder`."""
    readings = spark.read.csv(
        path, READING_SCHEMA, escape='"', recursiveFileLookup=True
    )
    return readings.withColumn("folder", lit(folder))


def stream_readings(spark: SparkSession, path: str) -> DataFrame:
    """Stream readings from CSV files as they arrive under `path`."""
    return file_stream_reader(spark).csv(
        path, READING_SCHEMA, escape='"', recursiveFileLookup=True
    )


def filter_by_folder(df: DataFrame, folder: str) -> DataFrame:
    """Return the readings or examples that belong to `folder`."""
    return df.where(col("folder") == folder)


def _all_finite(*columns: str) -> Column:
    return reduce(and_, (is_finite(col(name)) for name in columns))


def filter_complete(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null station and date and a finite location and tmax."""
    return readings.dropna(subset=STATION_DAY_KEY).where(
        _all_finite(*LOCATION_COLUMNS, "tmax")
    )


def latest_per_station(readings: DataFrame) -> DataFrame:
    """Return the latest complete reading for each station, breaking ties by highest `tmax`."""
    return max_row_per_key(
        filter_complete(readings).select(*STATION_DAY_KEY, *LOCATION_COLUMNS, "tmax"),
        ["station"],
        ["obs_date", "tmax"],
    )


def deterministic_split(readings: DataFrame) -> DataFrame:
    """Return each station-day with its reading count `n` and the train/validation `subset` for all its readings."""
    station_days = (
        readings.dropna(subset=STATION_DAY_KEY)
        .groupBy(*STATION_DAY_KEY)
        .agg(count("*").alias("n"))
    )
    return station_days.withColumn("subset", assign_split(*STATION_DAY_KEY))


def from_observations(records: DataFrame, known_readings: DataFrame) -> DataFrame:
    """Build readings from valid, unflagged TMAX records, using each station's latest location in `known_readings`."""
    locations = (
        known_readings.select(*STATION_DAY_KEY, *LOCATION_COLUMNS)
        .dropna()
        .where(_all_finite(*LOCATION_COLUMNS))
    )
    latest_locations = stage(
        max_row_per_key(locations, ["station"], ["obs_date", *LOCATION_COLUMNS]).drop(
            "obs_date"
        )
    )
    tmax_records = filter_unflagged(records).where(col("observation") == "TMAX")
    typed = tmax_records.select(
        "station",
        compact_date(col("obs_date")).alias("obs_date"),
        (col("obs_value") / TENTHS_PER_DEGREE).cast("float").alias("tmax"),
    )
    return lookup_join(typed.dropna(), latest_locations, ["station"]).select(
        *STATION_DAY_KEY, *LOCATION_COLUMNS, "tmax"
    )
