"""Jobs that process directories of plain or gzipped text files."""

from pyspark.sql import SparkSession

from tallymill.plans.words import counts
from tallymill.plans.words.rebalance import write_balanced
from tallymill.sources import sinks
from tallymill.sources.lines import read_lines
from tallymill.streaming.changelog import Changelog
from tallymill.streaming.sources import stream_lines


def count_tokens(spark: SparkSession, source: str, output: str, files: int = 0) -> None:
    """Count raw tokens and write 'word<TAB>count' lines, optionally repartitioned into a given number of files."""
    token_counts = counts.count_tokens(read_lines(spark, source), "line")
    sinks.write_tab_separated(
        token_counts.repartition(files, "word") if files else token_counts, output
    )


def count_words(spark: SparkSession, source: str, output: str) -> None:
    """Count words regardless of case and punctuation and write 'word count' lines sorted by word."""
    sinks.write_text(
        counts.count_words(read_lines(spark, source), "line").orderBy("word"),
        output,
        "%s %d",
    )


def emit_words(spark: SparkSession, source: str, output: str) -> None:
    """Write one 'word<TAB>1' line per occurrence, unaggregated and unsorted, as input for downstream jobs."""
    sinks.write_tab_separated(
        counts.explode_words(read_lines(spark, source), "line").selectExpr(
            "word", "1 AS n"
        ),
        output,
    )


def frequent_words(
    spark: SparkSession, source: str, output: str, share: float = 0.001
) -> None:
    """Write 'word<TAB>estimate' lines for words that meet a relative frequency threshold, most frequent first."""
    estimates = counts.frequent_words(read_lines(spark, source), "line", share)
    sinks.write_tab_separated(
        estimates.orderBy(estimates.n_estimate.desc(), "word"), output
    )


def count_stream(
    spark: SparkSession, source: str, output: str, seconds: float = 0
) -> None:
    """Maintain running word counts over a file stream and publish the changed counts after each micro-batch."""
    Changelog(spark, output, ["word"]).maintain(
        stream_lines(spark, source),
        lambda lines: counts.count_words(lines, "line"),
        seconds,
    )


def rebalance(
    spark: SparkSession,
    source: str,
    output: str,
    files: int = 16,
    compression: str = "none",
) -> None:
    """Rewrite a directory of unevenly sized text files as files of near-equal size."""
    write_balanced(read_lines(spark, source, spread=False), output, files, compression)


JOBS = (count_tokens, count_words, emit_words, frequent_words, count_stream, rebalance)
