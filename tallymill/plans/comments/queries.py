"""Comment queries over the `comment_lines` table.

See `jobs` for the equivalent entry points that read input files and write results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.operators.batches import split_into_batches
from tallymill.plans.comments import discussion, records, scores, sides, stores
from tallymill.sources import quarantine
from tallymill.sources.scratch import new_scratch_path
from tallymill.sources.sinks import write_table
from tallymill.sources.tables import read_table
from tallymill.streaming.changelog import Changelog
from tallymill.streaming.sources import stream_table


def _load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "comment_lines", spread=True)


def _load_comments(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return records.parse_comments(_load_lines(spark, data_dir), fields)


def comment_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest comments, quarantine invalid lines and return the stored typed table of all 21 fields."""
    return quarantine.ingest(
        records.validate_full_comments(_load_lines(spark, data_dir)),
        new_scratch_path(spark, "comments"),
    )


def comment_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines and return them with their source file and rejection reason."""
    rejected = quarantine.select_rejected(
        records.validate_comments(_load_lines(spark, data_dir))
    )
    return write_table(rejected, new_scratch_path(spark, "comment-quarantine"))


def comment_split_by_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write comments from subreddits whose name contains 'e', partitioned by score sign, and read them back."""
    path = new_scratch_path(spark, "comment-sides")
    sides.write_sign_partitions(
        sides.split_by_sign(_load_comments(spark, data_dir, "author")), path
    )
    return sides.read_sign_partitions(spark, path)


def comment_relative_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's score relative to its subreddit's mean, in descending order."""
    return scores.relative_scores(_load_comments(spark, data_dir, "author"))


def comment_thread_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the depth of each comment in its reply tree."""
    return discussion.thread_depths(records.parse_replies(_load_lines(spark, data_dir)))


def comment_upsert_latest(
    spark: SparkSession, data_dir: str, n_batches: int = 2
) -> DataFrame:
    """Upsert the files in batches and return the most recently crawled version of each comment."""
    table = stores.latest_comments_table(
        spark, new_scratch_path(spark, "latest-comments")
    )
    for batch in split_into_batches(
        _load_lines(spark, data_dir), col("file_name"), n_batches
    ):
        stores.merge_latest_comments(batch, table)
    return table.read()


def author_relative_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-author statistics of comment scores relative to subreddit means."""
    return scores.author_ratings(_load_comments(spark, data_dir, "author"))


def subreddit_average_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subreddit's mean score."""
    return scores.subreddit_averages(_load_comments(spark, data_dir)).drop("n")


def subreddit_average_incremental(
    spark: SparkSession, data_dir: str, n_batches: int = 2
) -> DataFrame:
    """Load monthly deliveries incrementally and return each subreddit's running totals and mean as of each month."""
    table = stores.running_totals_table(
        spark, new_scratch_path(spark, "subreddit-totals")
    )
    for batch in split_into_batches(
        _load_lines(spark, data_dir), stores.delivery_month(col("file_name")), n_batches
    ):
        stores.merge_new_files(batch, table)
    return stores.averages_by_delivery(table)


def subreddit_average_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available comments and return each subreddit's final count and mean score."""
    comments = records.parse_comments(
        stream_table(spark, data_dir, "comment_lines", spread=True)
    )
    changelog = Changelog(
        spark, new_scratch_path(spark, "subreddit-averages"), ["subreddit"]
    )
    return changelog.maintain(comments, scores.subreddit_averages).current()


def subreddit_best_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comments with the highest relative score in each subreddit, including ties."""
    return scores.best_comments(_load_comments(spark, data_dir, "id", "author"))


def subreddit_score_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subreddit's approximate median, 90th and 99th percentile scores."""
    return scores.subreddit_percentiles(_load_comments(spark, data_dir))


def subreddit_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words in each subreddit."""
    return discussion.top_words(_load_comments(spark, data_dir, "body"))
