"""Jobs that process directories of plain or gzipped observation files."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from tallymill.functions.text import base_name
from tallymill.plans.weather import corrections, extracts, ranges
from tallymill.plans.weather.records import validate_observations, parse_records
from tallymill.sources import quarantine, sinks
from tallymill.sources.keyed_table import resolve_table_location
from tallymill.sources.lines import read_lines
from tallymill.streaming.changelog import Changelog
from tallymill.streaming.sources import stream_lines


def ingest(spark: SparkSession, source: str, output: str) -> None:
    """Write valid observations to a typed table and quarantine invalid lines with their rejection reasons."""
    quarantine.ingest(validate_observations(read_lines(spark, source)), output)


def daily_highs(
    spark: SparkSession, source: str, output: str, country: str = "CA"
) -> None:
    """Write station, date and tmax of one country's highs that passed the quality check, as gzipped JSON lines."""
    extracts.write_daily_highs(
        extracts.daily_highs(parse_records(read_lines(spark, source), "TMAX"), country),
        output,
    )


def quality_report(spark: SparkSession, source: str, output: str) -> None:
    """Write data quality counts by country and observation type, as CSV with a header."""
    report = extracts.quality_report(parse_records(read_lines(spark, source)))
    sinks.write_csv(report.orderBy("country", "observation"), output, header=True)


def station_ranges(
    spark: SparkSession, source: str, output: str, form: str = "parquet"
) -> None:
    """Write the daily high, low and range of every station."""
    sinks.write_as(
        ranges.paired_ranges(ranges.parse_extremes(read_lines(spark, source))),
        output,
        form,
    )


def widest_ranges(spark: SparkSession, source: str, output: str) -> None:
    """Write date, station and range of the stations with each day's widest range, as sorted CSV with a header."""
    widest = ranges.widest_ranges(ranges.parse_extremes(read_lines(spark, source)))
    sinks.write_csv(widest.toDF("date", "station", "range"), output, header=True)


def apply_delivery(spark: SparkSession, source: str, table: str) -> None:
    """Upsert a batch of files into the current observations table, with last-write-wins semantics."""
    lines = read_lines(spark, source).withColumn(
        "file_name", base_name(col("file_name"))
    )
    corrections.upsert_observations(
        lines,
        corrections.observations_table(spark, resolve_table_location(spark, table)),
    )


def range_stream(
    spark: SparkSession, source: str, output: str, seconds: float = 0
) -> None:
    """Update each station's daily range from a stream of highs and lows, and publish the changed rows."""
    extremes = ranges.parse_extremes(stream_lines(spark, source))
    Changelog(spark, output, ranges.STATION_DAY_KEY).maintain(
        extremes, ranges.current_ranges, seconds
    )


JOBS = (
    ingest,
    daily_highs,
    quality_report,
    station_ranges,
    widest_ranges,
    apply_delivery,
    range_stream,
)
