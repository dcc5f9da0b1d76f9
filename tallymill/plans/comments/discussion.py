"""Word frequency and thread depth analysis for comments."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, desc, lit, substr, when

from tallymill.operators.depth import compute_depths
from tallymill.operators.ranking import top_per_key
from tallymill.plans.words.counts import count_words

# Prefixes that identify whether a parent_id refers to a comment or a post.
_COMMENT_PREFIX = "t1_"
_POST_PREFIX = "t3_"


def top_words(comments: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` most frequent words in `body` per subreddit, breaking ties by word in ascending order."""
    word_counts = count_words(comments, "body", per=["subreddit"])
    ranked = top_per_key(word_counts, ["subreddit"], [desc("n"), asc("word")], top_n)
    return ranked.select("subreddit", "place", "word", "n")


def thread_depths(replies: DataFrame) -> DataFrame:
    """Return the `depth` of each `id`: 1 for a top-level comment, or null if no parent chain reaches a post."""
    parent_id = col("parent_id")
    parent = when(
        parent_id.startswith(_COMMENT_PREFIX),
        substr(parent_id, lit(len(_COMMENT_PREFIX) + 1)),
    )
    edges = replies.select(
        col("id").alias("node"),
        parent.alias("parent"),
        parent_id.startswith(_POST_PREFIX).alias("is_top"),
    )
    return compute_depths(edges).select(
        col("node").alias("id"), col("depth").cast("int")
    )
