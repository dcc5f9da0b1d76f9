"""Comment jobs that read directories of plain or gzipped JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.functions.text import base_name
from tallymill.plans.comments import discussion, records, scores, sides, stores
from tallymill.sources import quarantine, sinks
from tallymill.sources.keyed_table import resolve_table_location
from tallymill.sources.lines import read_lines
from tallymill.streaming.changelog import Changelog
from tallymill.streaming.sources import stream_lines


def _load_comments(spark: SparkSession, source: str, *fields: str) -> DataFrame:
    return records.parse_comments(read_lines(spark, source), fields)


def ingest(spark: SparkSession, source: str, output: str) -> None:
    """Ingest comments into a typed table of all 21 fields and quarantine invalid lines alongside it."""
    quarantine.ingest(records.validate_full_comments(read_lines(spark, source)), output)


def set_aside(spark: SparkSession, source: str, output: str) -> None:
    """Write invalid lines to a quarantine directory with their source file and rejection reason."""
    sinks.write_table(
        quarantine.select_rejected(
            records.validate_comments(read_lines(spark, source))
        ),
        output,
    )


def averages(spark: SparkSession, source: str, output: str, form: str = "csv") -> None:
    """Write each subreddit's mean score."""
    sinks.write_as(
        scores.subreddit_averages(_load_comments(spark, source)).drop("n"), output, form
    )


def percentiles(
    spark: SparkSession, source: str, output: str, form: str = "csv"
) -> None:
    """Write each subreddit's approximate median, 90th and 99th percentile scores."""
    sinks.write_as(
        scores.subreddit_percentiles(_load_comments(spark, source)), output, form
    )


def split_by_sign(
    spark: SparkSession, source: str, output: str, containing: str = "e"
) -> None:
    """Write subreddit, score and author for matching subreddits to positive and negative directories by score sign."""
    sides.write_sign_partitions(
        sides.split_by_sign(_load_comments(spark, source, "author"), containing), output
    )


def relative_scores(
    spark: SparkSession, source: str, output: str, form: str = "json"
) -> None:
    """Write each comment's author and score relative to its subreddit's mean, highest relative score first."""
    scored_comments = scores.relative_scores(_load_comments(spark, source, "author"))
    sinks.write_as(scored_comments.select("relative_score", "author"), output, form)


def best_comments(
    spark: SparkSession, source: str, output: str, form: str = "json"
) -> None:
    """Write the comments with the highest relative score in each subreddit, including ties."""
    sinks.write_as(
        scores.best_comments(_load_comments(spark, source, "id", "author")),
        output,
        form,
    )


def rate_authors(
    spark: SparkSession, source: str, output: str, form: str = "json"
) -> None:
    """Write per-author statistics of comment scores relative to subreddit means."""
    sinks.write_as(
        scores.author_ratings(_load_comments(spark, source, "author")), output, form
    )


def top_words(
    spark: SparkSession, source: str, output: str, count: int = 10, form: str = "csv"
) -> None:
    """Write the most frequent words in each subreddit."""
    sinks.write_as(
        discussion.top_words(_load_comments(spark, source, "body"), count), output, form
    )


def thread_depths(
    spark: SparkSession, source: str, output: str, form: str = "parquet"
) -> None:
    """Write the depth of each comment in its reply tree."""
    sinks.write_as(
        discussion.thread_depths(records.parse_replies(read_lines(spark, source))),
        output,
        form,
    )


def merge_latest(spark: SparkSession, source: str, table: str) -> None:
    """Upsert a batch into the comments table by id, keeping the most recently crawled version of each comment."""
    target_table = stores.latest_comments_table(
        spark, resolve_table_location(spark, table)
    )
    stores.merge_latest_comments(read_lines(spark, source), target_table)


def update_averages(spark: SparkSession, source: str, table: str) -> None:
    """Incrementally update each subreddit's stored comment count and score sum from unprocessed files."""
    lines = read_lines(spark, source).withColumn(
        "file_name", base_name(col("file_name"))
    )
    stores.merge_new_files(
        lines, stores.running_totals_table(spark, resolve_table_location(spark, table))
    )


def average_stream(
    spark: SparkSession, source: str, output: str, seconds: float = 0
) -> None:
    """Maintain each subreddit's mean score over a file stream and publish changed rows after each micro-batch."""
    comments = records.parse_comments(stream_lines(spark, source))
    Changelog(spark, output, ["subreddit"]).maintain(
        comments, scores.subreddit_averages, seconds
    )


JOBS = (
    ingest,
    set_aside,
    averages,
    percentiles,
    split_by_sign,
    relative_scores,
    best_comments,
    rate_authors,
    top_words,
    thread_depths,
    merge_latest,
    update_averages,
    average_stream,
)
