"""Text queries over the `documents` table.

See `jobs` for the equivalent entry points that read input files and write results.
"""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.words import counts
from tallymill.plans.words.rebalance import read_balanced, write_balanced
from tallymill.sources.scratch import new_scratch_path
from tallymill.sources.tables import read_table
from tallymill.streaming.changelog import Changelog
from tallymill.streaming.sources import stream_table


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", spread=True)


def word_count_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count whitespace-delimited tokens, preserving case and punctuation."""
    return counts.count_tokens(_load_documents(spark, data_dir))


def word_count_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words regardless of case and punctuation, sorted by word."""
    return counts.count_words(_load_documents(spark, data_dir)).orderBy("word")


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per word occurrence, with its document ID."""
    return counts.explode_words(_load_documents(spark, data_dir), keep=["doc_id"])


def word_frequent_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that account for at least 0.1% of all occurrences, with approximate counts."""
    return counts.frequent_words(_load_documents(spark, data_dir))


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all documents and return the final word counts."""
    documents = stream_table(spark, data_dir, "documents", spread=True)
    changelog = Changelog(spark, new_scratch_path(spark, "word-counts"), ["word"])
    return changelog.maintain(documents, counts.count_words).current()


def text_file_rebalance(
    spark: SparkSession, data_dir: str, n_files: int = 16
) -> DataFrame:
    """Rewrite the unevenly sized comment files as files of near-equal size and return their lines."""
    path = new_scratch_path(spark, "balanced")
    write_balanced(read_table(spark, data_dir, "comment_lines"), path, n_files)
    return read_balanced(spark, path)
