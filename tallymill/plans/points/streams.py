"""Streaming queries over point messages. Each query checkpoints to its output directory and resumes from there."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit, pmod, shiftright, when

from tallymill.plans.points import fits
from tallymill.plans.points.records import validate_messages, parse_points
from tallymill.sources.keyed_table import KeyedTable
from tallymill.sources.scratch import new_scratch_path
from tallymill.sources.tables import MESSAGE_SCHEMA
from tallymill.streaming.changelog import Changelog
from tallymill.streaming.replay import replay_as_stream
from tallymill.streaming.runner import run

_MESSAGE_KEY = ("topic_partition", "msg_offset")
_POINTS_PREFIX = "points-"
_REJECTED_PREFIX = "rejected-"


def stream_regression(
    messages: DataFrame,
    output_dir: str,
    duration_seconds: float = 0,
    echo: bool = False,
) -> Changelog:
    """Publish the regression over all points since the stream started, after each micro-batch."""
    changelog = Changelog(messages.sparkSession, output_dir)
    return changelog.maintain(
        parse_points(messages), fits.overall_line, duration_seconds, echo=echo
    )


def stream_windowed_regression(
    messages: DataFrame, output_dir: str, duration_seconds: float = 0
) -> Changelog:
    """Publish the regression for each ten-minute window updated by a micro-batch. Late data is never dropped."""
    changelog = Changelog(messages.sparkSession, output_dir, ["period_start"])
    return changelog.maintain(
        parse_points(messages), fits.lines_per_period, duration_seconds
    )


def replay_regression(messages: DataFrame, n_batches: int) -> DataFrame:
    """Replay captured messages in event-time order and return the running regression after each `batch`."""
    changelog = stream_regression(
        replay_as_stream(messages, "msg_time", n_batches),
        new_scratch_path(messages.sparkSession, "line"),
    )
    return (
        changelog.history().select("batch", "n", "slope", "intercept").orderBy("batch")
    )


def messages_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table with one row per message: `x` and `y` if it is valid, or the raw `payload` if it is rejected.

    The table is partitioned by validation status, topic partition and ranges of about four million offsets. Partition
    names wrap around after 256 topic partitions and 4,096 offset ranges.
    """
    status_prefix = when(col("x").isNotNull(), _POINTS_PREFIX).otherwise(
        _REJECTED_PREFIX
    )
    bucket_ids = pmod("topic_partition", lit(256)), pmod(
        shiftright("msg_offset", 22), lit(4096)
    )
    partition_expr = concat(status_prefix, concat_ws("-", *bucket_ids))
    return KeyedTable(
        spark,
        path,
        f"{MESSAGE_SCHEMA}, x double, y double",
        _MESSAGE_KEY,
        partition_expr,
    )


def read_stored_points(table: KeyedTable) -> DataFrame:
    """Read the stored points, one row per valid message."""
    return table.read(_POINTS_PREFIX).drop("payload")


def read_rejected_messages(table: KeyedTable) -> DataFrame:
    """Read the quarantined messages, deduplicated but otherwise unchanged."""
    return table.read(_REJECTED_PREFIX).drop("x", "y")


def store_batch(messages: DataFrame, path: str) -> None:
    """Append only messages that are not yet stored, making the write idempotent under redelivery and batch replay.

    A message can be redelivered at any time, so stateful deduplication would need unbounded state. The table already
    holds every key, and each batch only needs to check nearby offsets.
    """
    table = messages_table(messages.sparkSession, path)
    is_point = col("is_point")
    keep_conditions = {"x": is_point, "y": is_point, "payload": ~is_point}
    validated = validate_messages(messages).withColumns(
        {
            name: when(condition, col(name))
            for name, condition in keep_conditions.items()
        }
    )
    table.append(table.unseen(validated.drop("is_point").distinct()))


def store_messages(
    messages: DataFrame, path: str, duration_seconds: float = 0
) -> KeyedTable:
    """Store each point from a stream exactly once in the table at `path` and quarantine invalid messages."""
    writer = messages.writeStream.foreachBatch(
        lambda batch_df, _: store_batch(batch_df, path)
    )
    run(messages.sparkSession, writer, path, duration_seconds)
    return messages_table(messages.sparkSession, path)
