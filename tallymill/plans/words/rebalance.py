"""Rebalancing of text into files of near-equal size, to avoid straggler tasks in downstream jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    split,
    split_part,
    when,
)

from tallymill.sources.sinks import safe_overwrite_writer

# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_ROWS_PER_TASK_ID = 2**33


def write_balanced(
    lines: DataFrame, path: str, n_files: int, compression: str = "none"
) -> None:
    """Distribute lines round-robin across `n_files` text files, overwriting existing output.

    Each task assigns its lines longest first, offset by its partition ID, so its output per file differs by at most
    one line's length. Unlike hash partitioning, this also avoids skew from heavily duplicated lines.
    """
    line = col("line")
    split_lines = when(
        line.contains("\n") | line.contains("\r"), split(line, r"\r\n|\r|\n")
    )
    exploded = lines.select(explode(split_lines.otherwise(array(line))).alias("line"))
    # A total ordering keeps the assignment deterministic across task retries.
    sorted_lines = exploded.sortWithinPartitions(octet_length(line).desc(), line)
    position = monotonically_increasing_id() % _ROWS_PER_TASK_ID + spark_partition_id()
    balanced = sorted_lines.withColumn(
        "file_no", (position % n_files).cast("int")
    ).repartitionById(n_files, "file_no")
    safe_overwrite_writer(balanced.select(line), path).option(
        "maxRecordsPerFile", 0
    ).text(path, compression)


def read_balanced(spark: SparkSession, path: str) -> DataFrame:
    """Read each `line` written by `write_balanced`, with the `file_no` of its file."""
    file_no = split_part(col("_metadata.file_name"), lit("-"), lit(2)).cast("int")
    return spark.read.text(path).select(
        col("value").alias("line"), file_no.alias("file_no")
    )
