"""Weather queries over the `observation_lines` table.

See `jobs` for the equivalent entry points that read input files and write results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.operators.batches import split_into_batches
from tallymill.plans.weather import corrections, extracts, ranges
from tallymill.plans.weather.records import validate_observations, parse_records
from tallymill.sources import quarantine
from tallymill.sources.scratch import new_scratch_path
from tallymill.sources.tables import read_table
from tallymill.streaming.changelog import Changelog
from tallymill.streaming.sources import stream_table


def _load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observation_lines")


def weather_observation_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest observations, quarantining invalid lines, and return the typed table of valid rows."""
    return quarantine.ingest(
        validate_observations(_load_lines(spark, data_dir)),
        new_scratch_path(spark, "observations"),
    )


def weather_observation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that fail validation, with their source file and rejection reason."""
    return quarantine.select_rejected(
        validate_observations(_load_lines(spark, data_dir))
    )


def weather_observation_upsert(
    spark: SparkSession, data_dir: str, n_batches: int = 2
) -> DataFrame:
    """Upsert the weekly files in batches and return the current observations."""
    table = corrections.observations_table(
        spark, new_scratch_path(spark, "current-observations")
    )
    for batch in split_into_batches(
        _load_lines(spark, data_dir), col("file_name"), n_batches
    ):
        corrections.upsert_observations(batch, table)
    return table.read()


def weather_tmax_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the Canadian daily highs that passed the quality check, in degrees Celsius."""
    path = new_scratch_path(spark, "daily-highs")
    extracts.write_daily_highs(
        extracts.daily_highs(parse_records(_load_lines(spark, data_dir), "TMAX")), path
    )
    return extracts.read_daily_highs(spark, path)


def weather_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many observations the quality filter removes, by country and observation type."""
    return extracts.quality_report(parse_records(_load_lines(spark, data_dir)))


def weather_station_daily_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily high, low and range of every station."""
    return ranges.paired_ranges(ranges.parse_extremes(_load_lines(spark, data_dir)))


def weather_widest_daily_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations with the widest temperature range for each day."""
    return ranges.widest_ranges(ranges.parse_extremes(_load_lines(spark, data_dir)))


def weather_daily_range_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all observations and return each station's final daily range."""
    extremes = ranges.parse_extremes(stream_table(spark, data_dir, "observation_lines"))
    changelog = Changelog(
        spark, new_scratch_path(spark, "daily-ranges"), ranges.STATION_DAY_KEY
    )
    return changelog.maintain(extremes, ranges.current_ranges).current()
