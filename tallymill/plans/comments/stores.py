"""Tables that are updated incrementally as new comment files arrive."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, left, length, lit, pmod, when, xxhash64

from tallymill.functions.statistics import exact_sum, safe_divide
from tallymill.plans.comments.records import parse_comments
from tallymill.sources.keyed_table import KeyedTable

_CRAWL_ORDER_COLUMNS = ("retrieved_on", "score", "subreddit", "author")
_SUBREDDITS = "subreddits"
_FILES = "files"


def latest_comments_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table holding the most recently crawled version of each comment, keyed by id.

    Ids are sequential, so ids that differ only in their last five characters are close in time. They hash to the same
    one of 256 partitions, so only the few recently updated partitions need to be deduplicated on read.
    """
    id_prefix = left("id", length("id") - 5)
    schema = (
        "id string, subreddit string, author string, score bigint, retrieved_on bigint"
    )
    return KeyedTable(
        spark,
        path,
        schema,
        ["id"],
        pmod(xxhash64(id_prefix), lit(256)),
        _CRAWL_ORDER_COLUMNS,
    )


def merge_latest_comments(lines: DataFrame, table: KeyedTable) -> None:
    """Upsert a batch of comments. Only the batch's rows are written, and an older version never replaces a newer one."""
    comments = parse_comments(lines, ["id", "author", "retrieved_on"]).drop("file_name")
    table.update(comments.where(col("id").isNotNull()))


def running_totals_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of comment counts and score sums that each run added to a delivery month.

    Totals are stored at two grains: per subreddit, keyed by the first file it appeared in, and per file, with a null
    subreddit.
    """
    schema = "delivery string, subreddit string, file_name string, n bigint, score_sum decimal(38,0)"
    partition_expr = when(col("subreddit").isNull(), _FILES).otherwise(_SUBREDDITS)
    return KeyedTable(spark, path, schema, ["file_name", "subreddit"], partition_expr)


def delivery_month(file_name: Column) -> Column:
    """The YYYY-MM in a name such as `comments-2021-03-000.json.gz`."""
    return file_name.substr(10, 7)


def merge_new_files(lines: DataFrame, table: KeyedTable) -> None:
    """Append totals for unprocessed files. Files must be complete, but may arrive late or out of order.

    Processed files are skipped by name before they are read. The totals and the record of processed files are
    committed atomically, so an interrupted run neither loses nor double-counts a file.
    """
    processed_files = [
        name for (name,) in table.read(_FILES).select("file_name").collect()
    ]
    comments = parse_comments(lines.where(~col("file_name").isin(processed_files)))
    keyed_comments = comments.withColumns(
        {"delivery": delivery_month(col("file_name")), "file": col("file_name")}
    )
    grouped = keyed_comments.groupingSets(
        [("delivery", "subreddit"), ("delivery", "file")],
        "delivery",
        "subreddit",
        "file",
    )
    agg_exprs = count("*").alias("n"), exact_sum(col("score")).alias("score_sum")
    table.append(
        grouped.agg(F.min("file_name").alias("file_name"), *agg_exprs), arranged=True
    )


def averages_by_delivery(table: KeyedTable) -> DataFrame:
    """Return each subreddit's cumulative `n`, `score_sum` and `average` through each `delivery` it appears in."""
    metric_cols = ("n", "score_sum")
    monthly_totals = (
        table.read(_SUBREDDITS)
        .groupBy("delivery", "subreddit")
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
    )
    cumulative_window = Window.partitionBy("subreddit").orderBy("delivery")
    running_totals = monthly_totals.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in metric_cols}
    )
    average = safe_divide(col("score_sum"), col("n"))
    return running_totals.withColumns(
        {"score_sum": col("score_sum").try_cast("bigint"), "average": average}
    )
