"""Page view queries over the `pageview_lines` table.

See `jobs` for the equivalent entry points that read input files and write results.
"""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.pageviews import popular, records
from tallymill.sources import quarantine
from tallymill.sources.scratch import new_scratch_path
from tallymill.sources.tables import read_table
from tallymill.streaming.changelog import Changelog
from tallymill.streaming.sources import stream_table


def _load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pageview_lines")


def _parse_hourly_views(
    lines: DataFrame, language: str | None = records.ENGLISH
) -> DataFrame:
    return records.parse_hourly(
        records.filter_by_folder(lines, records.HOURLY_FOLDER), language
    )


def _parse_timed_views(lines: DataFrame) -> DataFrame:
    return records.parse_timed(
        records.filter_by_folder(lines, records.TIMED_FOLDER), records.ENGLISH
    )


def pageview_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both line formats, quarantine invalid lines and return the stored typed table."""
    return quarantine.ingest(
        records.validate_pageviews(_load_lines(spark, data_dir)),
        new_scratch_path(spark, "pageviews"),
    )


def pageview_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that fail validation, with their file name and rejection reason."""
    return quarantine.select_rejected(
        records.validate_pageviews(_load_lines(spark, data_dir))
    )


def pageview_hourly_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum view count of any English article per slot in the timed lines."""
    return popular.max_views(_parse_timed_views(_load_lines(spark, data_dir)), "slot")


def pageview_hourly_top_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most viewed English article per slot in the timed lines, sorted by slot."""
    return popular.top_page(
        _parse_timed_views(_load_lines(spark, data_dir)), "slot"
    ).orderBy("slot")


def pageview_hourly_top_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most viewed English articles per hour in the hourly files, including ties."""
    return popular.top_pages_with_ties(
        _parse_hourly_views(_load_lines(spark, data_dir))
    )


def pageview_daily_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed articles per day and language in the hourly files."""
    return popular.daily_top_pages(
        _parse_hourly_views(_load_lines(spark, data_dir), language=None)
    )


def pageview_hourly_top_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available hourly files and return the most viewed English article per hour."""
    views = _parse_hourly_views(stream_table(spark, data_dir, "pageview_lines"))
    return (
        Changelog(spark, new_scratch_path(spark, "top-pages"), ["hour_key"])
        .maintain(views, popular.top_page)
        .current()
    )
