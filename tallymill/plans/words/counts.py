"""Token and word counts.

A *token* is a whitespace-delimited string with no normalization. A *word* is delimited by ASCII whitespace or
ASCII punctuation and lowercased, so "Don't stop!" yields the words don, t and stop.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, lower

from tallymill.functions.text import TOKEN_SEPARATORS, WORD_SEPARATORS, split_on_chars
from tallymill.operators.sketches import frequent_values


def _occurrences(
    texts: DataFrame, text: str, separators: str, keep: Sequence[str] = ()
) -> DataFrame:
    return texts.select(
        *keep, explode(split_on_chars(col(text), separators)).alias("word")
    ).where(col("word") != "")


def explode_words(
    texts: DataFrame, text: str = "text", keep: Sequence[str] = ()
) -> DataFrame:
    """Explode the text into one row per `word` occurrence, retaining the `keep` columns.

    Words are lowercased after splitting, since a letter's lowercase form can depend on whether it ends a word.
    """
    return _occurrences(texts, text, WORD_SEPARATORS, keep).withColumn(
        "word", lower("word")
    )


def count_tokens(texts: DataFrame, text: str = "text") -> DataFrame:
    """Return each distinct token as `word`, with its count `n`."""
    return (
        _occurrences(texts, text, TOKEN_SEPARATORS)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )


def count_words(
    texts: DataFrame, text: str = "text", per: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct `word` with its count `n`, optionally grouped by the `per` columns. Supports streaming."""
    return (
        explode_words(texts, text, per).groupBy(*per, "word").agg(count("*").alias("n"))
    )


def frequent_words(
    texts: DataFrame, text: str = "text", min_support: float = 0.001
) -> DataFrame:
    """Return words with a relative frequency of at least `min_support`, estimated to within `min_support / 5`."""
    return frequent_values(
        explode_words(texts, text), "word", min_support, error=min_support / 5
    )
