"""Cleaned observation extracts and a data quality report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tallymill.functions.statistics import safe_divide
from tallymill.plans.weather.records import TENTHS_PER_DEGREE, filter_unflagged
from tallymill.sources.sinks import write_json


def daily_highs(records: DataFrame, country: str = "CA") -> DataFrame:
    """Return `station`, `obs_date` and `tmax` (in degrees) for one country's highs that passed the quality check."""
    is_country_tmax = (col("observation") == "TMAX") & col("station").startswith(
        country
    )
    tmax = col("obs_value") / TENTHS_PER_DEGREE
    return (
        filter_unflagged(records)
        .where(is_country_tmax)
        .select("station", "obs_date", tmax.alias("tmax"))
    )


def write_daily_highs(highs: DataFrame, path: str) -> None:
    """Write station, date and tmax as gzipped JSON lines."""
    write_json(highs.withColumnRenamed("obs_date", "date"), path, compression="gzip")


def read_daily_highs(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_daily_highs`."""
    return spark.read.json(
        path, "station string, date string, tmax double"
    ).withColumnRenamed("date", "obs_date")


def quality_report(records: DataFrame) -> DataFrame:
    """Count flagged, missing and good values and average the good ones, per country and observation type."""
    is_flagged = col("qflag").isNotNull()
    unflagged_value = when(~is_flagged, col("obs_value"))
    country = col("station").substr(1, 2).alias("country")
    grouped = records.dropna(subset=["station", "observation"]).groupBy(
        country, "observation"
    )
    return grouped.agg(
        count("*").alias("n_records"),
        count_if(is_flagged).alias("n_flagged"),
        (count_if(~is_flagged) - count(unflagged_value)).alias("n_missing"),
        count(unflagged_value).alias("n_good"),
        safe_divide(F.sum(unflagged_value), count(unflagged_value)).alias("mean_value"),
    )
