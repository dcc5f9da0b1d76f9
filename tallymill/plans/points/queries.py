"""Point queries over the `xy_messages` table.

See `jobs` for the equivalent entry points that read input files and write results.
"""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.points import fits, streams
from tallymill.plans.points.records import parse_points
from tallymill.sources.scratch import new_scratch_path
from tallymill.sources.tables import read_table
from tallymill.streaming.sources import stream_table

_TABLE = "xy_messages"


def xy_line_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the least-squares regression line and correlation for each topic partition."""
    return fits.fit_per_partition(parse_points(read_table(spark, data_dir, _TABLE)))


def xy_fit_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative regression line at ten-minute intervals."""
    return fits.fit_cumulative(parse_points(read_table(spark, data_dir, _TABLE)))


def xy_stream_line_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available messages and return the final regression line."""
    return streams.stream_regression(
        stream_table(spark, data_dir, _TABLE), new_scratch_path(spark, "line")
    ).current()


def xy_stream_windowed_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available messages and return the regression line for each ten-minute window."""
    return streams.stream_windowed_regression(
        stream_table(spark, data_dir, _TABLE), new_scratch_path(spark, "periods")
    ).current()


def xy_stream_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available messages into a table exactly once and return the stored points."""
    table = streams.store_messages(
        stream_table(spark, data_dir, _TABLE), new_scratch_path(spark, "points")
    )
    return streams.read_stored_points(table)


def xy_stream_fit_history(
    spark: SparkSession, data_dir: str, n_batches: int = 6
) -> DataFrame:
    """Replay all messages and return the running regression after each micro-batch, including the initial empty one."""
    return streams.replay_regression(read_table(spark, data_dir, _TABLE), n_batches)
