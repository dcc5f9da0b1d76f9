"""Replay captured data as a stream in timestamp order."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    floor,
    lit,
    pmod,
    unix_micros,
    xxhash64,
    zeroifnull,
)

from tallymill.sources import filesystem
from tallymill.sources.scratch import new_scratch_path

_ROWS_PER_FILE = 1_000_000


def replay_as_stream(df: DataFrame, time_column: str, n_batches: int) -> DataFrame:
    """Stream all rows in at most `n_batches` equal-width time buckets, earliest first, including null timestamps.

    Buckets are written in one pass, each to the same number of files. The file source reads the oldest files first, so
    modification times are set in bucket order. A bucket with fewer rows than files shares a micro-batch with the next.
    """
    spark = df.sparkSession
    ts = unix_micros(time_column)
    min_ts, max_ts, n_rows = df.agg(
        zeroifnull(F.min(ts)), zeroifnull(F.max(ts)), count("*")
    ).first()
    files_per_batch = max(1, math.ceil(n_rows / n_batches / _ROWS_PER_FILE))
    time_bucket = zeroifnull(
        floor((ts - min_ts) / ((max_ts - min_ts) // n_batches + 1))
    )
    partition_id = time_bucket * files_per_batch + pmod(
        xxhash64(*df.columns), lit(files_per_batch)
    )

    staging_dir = new_scratch_path(spark, "inbox")
    df.repartitionById(
        n_batches * files_per_batch, partition_id.cast("int")
    ).write.parquet(staging_dir)
    for mtime_seconds, path in enumerate(
        filesystem.glob(spark, staging_dir, "part-*"), start=1
    ):
        filesystem.set_modification_time(spark, path, mtime_seconds)
    return (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(staging_dir)
    )
