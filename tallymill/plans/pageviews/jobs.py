"""Jobs that process directories of plain or gzipped page view files."""

from pyspark.sql import SparkSession

from tallymill.plans.pageviews import popular
from tallymill.plans.pageviews.records import (
    ENGLISH,
    validate_pageviews,
    parse_hourly,
    parse_timed,
)
from tallymill.sources import quarantine, sinks
from tallymill.sources.lines import read_lines
from tallymill.streaming.changelog import Changelog
from tallymill.streaming.sources import stream_lines


def ingest(spark: SparkSession, source: str, output: str) -> None:
    """Ingest the `hourly` and `timed` subdirectories into one typed table and quarantine invalid lines next to it."""
    quarantine.ingest(validate_pageviews(read_lines(spark, source)), output)


def hourly_max(
    spark: SparkSession, source: str, output: str, language: str = ENGLISH
) -> None:
    """Read timed lines and write the maximum article view count per hour as 'slot<TAB>views'."""
    sinks.write_tab_separated(
        popular.max_views(parse_timed(read_lines(spark, source), language), "slot"),
        output,
    )


def top_page(
    spark: SparkSession, source: str, output: str, language: str = ENGLISH
) -> None:
    """Read timed lines and write the most viewed article per hour as 'slot<TAB>(views, title)', sorted by slot."""
    top_pages = popular.top_page(
        parse_timed(read_lines(spark, source), language), "slot"
    )
    sinks.write_text(top_pages.orderBy("slot"), output, "%s\t(%d, %s)")


def top_ties(
    spark: SparkSession, source: str, output: str, language: str = ENGLISH
) -> None:
    """Read hourly files and write the most viewed articles per hour, including ties, as sorted, gzipped JSON Lines."""
    top_pages = popular.top_pages_with_ties(
        parse_hourly(read_lines(spark, source), language)
    )
    sinks.write_json(
        top_pages.withColumnRenamed("hour_key", "hour"), output, compression="gzip"
    )


def daily_top(
    spark: SparkSession, source: str, output: str, count: int = 10, form: str = "json"
) -> None:
    """Read hourly files and write the most viewed articles per day and language."""
    sinks.write_as(
        popular.daily_top_pages(parse_hourly(read_lines(spark, source)), count),
        output,
        form,
    )


def top_stream(
    spark: SparkSession,
    source: str,
    output: str,
    language: str = ENGLISH,
    seconds: float = 0,
) -> None:
    """Stream hourly files and publish updates to each hour's most viewed article to a changelog."""
    views = parse_hourly(stream_lines(spark, source), language)
    Changelog(spark, output, ["hour_key"]).maintain(views, popular.top_page, seconds)


JOBS = (ingest, hourly_max, top_page, top_ties, daily_top, top_stream)
