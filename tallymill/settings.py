"""Thresholds for choosing physical execution strategies. They affect performance, never results."""

import re

from pyspark.sql import SparkSession

BROADCAST_BYTES_CONF = "spark.tallymill.broadcastBytes"
HOT_KEY_ROWS_CONF = "spark.tallymill.hotKeyRows"


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured, uncompressed size in bytes of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(64 * 2**20)))


def hot_key_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task handles before the key is split."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, "100000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for explicit shuffles: the session setting, but at least one per core."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), get_parallelism(spark)
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def is_local_master(master: str) -> bool:
    """Return whether a master URL selects single-process local mode."""
    return re.fullmatch(r"local(\[.*\])?", master) is not None
