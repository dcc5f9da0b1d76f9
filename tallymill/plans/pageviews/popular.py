"""Article rankings by views. The main page and special pages are excluded: they are not articles and would dominate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc_nulls_first, try_sum

from tallymill.operators.ranking import (
    max_row_per_key,
    sort_with_salt,
    max_rows_with_ties,
    top_per_key,
)
from tallymill.operators.staging import store


def filter_articles(views: DataFrame) -> DataFrame:
    """Filter out the main page and special pages."""
    title = col("title")
    return views.where((title != "Main_Page") & ~title.startswith("Special:"))


def max_views(views: DataFrame, hour: str) -> DataFrame:
    """Return the maximum view count of any single article row, grouped by the column named by `hour`."""
    return filter_articles(views).groupBy(hour).agg(F.max("views").alias("max_views"))


def top_page(views: DataFrame, hour: str = "hour_key") -> DataFrame:
    """Return the most viewed article per hour, breaking ties by title descending. Supports streaming input."""
    return max_row_per_key(
        filter_articles(views).select(hour, "views", "title"),
        [hour],
        ["views", "title"],
    )


def top_pages_with_ties(views: DataFrame) -> DataFrame:
    """Return all article rows tied for the most views in each hour, sorted by hour and title."""
    candidates = filter_articles(views).select("hour_key", "title", "views")
    # A global sort scans its input twice, first for sampling. Materialise the few top rows to avoid rescanning the text.
    return sort_with_salt(
        store(max_rows_with_ties(candidates, ["hour_key"], "views")),
        "hour_key",
        "title",
    )


def daily_top_pages(views: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` articles by total views per day and language, breaking ties by title ascending.

    If a total overflows 64 bits, the article ranks first with null views instead of failing the report.
    """
    day = col("hour_key").substr(1, len("YYYYMMDD")).alias("day_key")
    totals = (
        filter_articles(views)
        .groupBy(day, "language", "title")
        .agg(try_sum("views").alias("views"))
    )
    top_pages = top_per_key(
        totals,
        ["day_key", "language"],
        [desc_nulls_first("views"), asc("title")],
        top_n,
    )
    return top_pages.select("day_key", "language", "place", "title", "views")
