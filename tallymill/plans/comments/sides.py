"""Partition comments from matching subreddits into positive and negative directories by score sign."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tallymill.operators.staging import stage
from tallymill.sources.sinks import write_json

SCORE_SIGNS = ("positive", "negative")


def split_by_sign(comments: DataFrame, substring: str = "e") -> DataFrame:
    """Filter to subreddits whose name contains `substring` and add the score sign as `side`. Zero counts as negative."""
    sign = when(col("score") > 0, "positive").otherwise("negative")
    filtered = comments.where(col("subreddit").contains(substring))
    return filtered.select("subreddit", "score", "author", sign.alias("side"))


def write_sign_partitions(comments: DataFrame, path: str) -> None:
    """Write JSON Lines to `path/positive` and `path/negative`, scanning the raw input only once."""
    staged = stage(comments).frame
    for sign in SCORE_SIGNS:
        write_json(staged.where(col("side") == sign).drop("side"), f"{path}/{sign}")


def read_sign_partitions(spark: SparkSession, path: str) -> DataFrame:
    """Read and union both partitions, adding the partition name as `side`."""
    reader = spark.read.schema("subreddit string, score bigint, author string")
    return reduce(
        DataFrame.union,
        (
            reader.json(f"{path}/{sign}").withColumn("side", lit(sign))
            for sign in SCORE_SIGNS
        ),
    )
