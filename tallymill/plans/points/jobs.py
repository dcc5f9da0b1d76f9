"""Jobs that process point messages. Streams read from kafka://host:port/topic or a directory of Parquet captures."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.points import fits, streams
from tallymill.plans.points.records import parse_points
from tallymill.sources import sinks
from tallymill.sources.keyed_table import resolve_table_location
from tallymill.streaming.sources import stream_messages


def follow_line(
    spark: SparkSession, source: str, output: str, seconds: float = 600
) -> None:
    """Maintain a running least-squares regression over a stream, publishing and printing it after each micro-batch."""
    streams.stream_regression(
        stream_messages(spark, source), output, seconds, echo=True
    )


def follow_periods(
    spark: SparkSession, source: str, output: str, seconds: float = 600
) -> None:
    """Maintain a regression per ten-minute window of a stream to monitor drift, and publish the updated windows."""
    streams.stream_windowed_regression(stream_messages(spark, source), output, seconds)


def store(spark: SparkSession, source: str, table: str, seconds: float = 600) -> None:
    """Store each point from a stream exactly once and quarantine invalid messages."""
    streams.store_messages(
        stream_messages(spark, source), resolve_table_location(spark, table), seconds
    )


def replay(spark: SparkSession, capture: str, batches: int = 6) -> DataFrame:
    """Replay a Parquet capture in event-time order and report the running regression after each micro-batch."""
    return streams.replay_regression(spark.read.parquet(capture), batches)


def partition_lines(
    spark: SparkSession, capture: str, output: str, form: str = "csv"
) -> None:
    """Write the regression line and correlation per topic partition of a Parquet capture, to compare producers."""
    sinks.write_as(
        fits.fit_per_partition(parse_points(spark.read.parquet(capture))), output, form
    )


def convergence(
    spark: SparkSession, capture: str, output: str, form: str = "csv"
) -> None:
    """Write the cumulative regression over a Parquet capture at ten-minute intervals to show its convergence."""
    sinks.write_as(
        fits.fit_cumulative(parse_points(spark.read.parquet(capture))), output, form
    )


JOBS = (follow_line, follow_periods, store, replay, partition_lines, convergence)
