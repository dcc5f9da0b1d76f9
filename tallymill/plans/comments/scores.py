"""Score statistics for subreddits, comments and authors.

A comment's *relative score* is its score divided by its subreddit's mean score. The ratio is only meaningful for a
positive mean, so relative score reports exclude subreddits whose mean is zero or negative.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from tallymill.functions.statistics import exact_sum, safe_divide
from tallymill.operators.joins import lookup_join
from tallymill.operators.quantiles import sketched_percentiles
from tallymill.operators.ranking import sort_with_salt
from tallymill.operators.staging import Sized, stage


def subreddit_averages(comments: DataFrame) -> DataFrame:
    """Return the comment count `n` and `average` score per `subreddit`. Also supports streaming DataFrames."""
    n = count("*")
    return comments.groupBy("subreddit").agg(
        n.alias("n"), safe_divide(exact_sum(col("score")), n).alias("average")
    )


def subreddit_percentiles(comments: DataFrame) -> DataFrame:
    """Return approximate `p50`, `p90` and `p99` scores per subreddit. Unlike the mean, these are robust to outliers."""
    return sketched_percentiles(
        comments, ["subreddit"], "score", {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )


def _join_positive_averages(
    staged: Sized, averages: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join the staged rows to the positive `averages` aggregated from them."""
    return lookup_join(
        staged, staged.summary(averages.where(col("average") > 0)), join_keys
    )


def _with_relative_score(joined: DataFrame) -> DataFrame:
    return joined.withColumn("relative_score", col("score") / col("average"))


def relative_scores(comments: DataFrame) -> DataFrame:
    """Return each comment's `subreddit`, `author` and `relative_score`, sorted by descending relative score.

    The comments are read twice, for the aggregation and for the join. Staging the three required columns means the
    much larger JSON input is parsed only once.
    """
    staged = stage(comments.select("subreddit", "author", "score"))
    joined = _join_positive_averages(
        staged, subreddit_averages(staged.frame).drop("n"), ["subreddit"]
    )
    scored_comments = _with_relative_score(joined).select(
        "subreddit", "author", "relative_score"
    )
    return sort_with_salt(scored_comments, desc("relative_score"))


def best_comments(comments: DataFrame) -> DataFrame:
    """Return the highest-scoring comments in each subreddit, including ties, with their `relative_score`."""
    staged = stage(comments.select("subreddit", "id", "author", "score"))
    subreddit_stats = staged.frame.groupBy("subreddit").agg(
        F.max("score").alias("score"),
        safe_divide(exact_sum(col("score")), count("*")).alias("average"),
    )
    joined = _join_positive_averages(staged, subreddit_stats, ["subreddit", "score"])
    return _with_relative_score(joined).select(
        "subreddit", "id", "author", "score", "relative_score"
    )


def author_ratings(comments: DataFrame) -> DataFrame:
    """Return `n_comments`, `n_subreddits` and the `mean_relative` and `best_relative` scores for each author.

    Comments are pre-aggregated by subreddit and author, so individual comments are never shuffled or joined.
    """
    totals = stage(
        comments.groupBy("subreddit", "author").agg(
            count("*").alias("n"),
            exact_sum(col("score")).alias("total"),
            F.max("score").alias("best"),
        )
    )
    averages = totals.frame.groupBy("subreddit").agg(
        safe_divide(F.sum("total"), F.sum("n")).alias("average")
    )
    joined = _join_positive_averages(totals, averages, ["subreddit"]).where(
        col("author").isNotNull()
    )
    return joined.groupBy("author").agg(
        F.sum("n").alias("n_comments"),
        count("*").alias("n_subreddits"),
        safe_divide(F.sum(safe_divide(col("total"), col("average"))), F.sum("n")).alias(
            "mean_relative"
        ),
        F.max(col("best") / col("average")).alias("best_relative"),
    )
