"""Log ingestion into a table keyed by host and id, with rejected lines quarantined in separate partitions.

Each id is a hash of the line and its file name, plus a sequence number that distinguishes duplicate lines. Random ids
would change on a rerun or task retry and store each request twice. Valid and rejected lines are written in a single
pass and commit, so their counts always add up to the input line count.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_from_unix_date,
    explode,
    floor,
    lit,
    md5,
    regexp_extract,
    sequence,
    unix_seconds,
    when,
    xxhash64,
)

from tallymill.functions.text import base_name
from tallymill.operators.copies import COPIES, count_copies, expand_copies
from tallymill.operators.skew import find_nested_hot_keys
from tallymill.operators.staging import store
from tallymill.plans.access_logs.records import SECONDS_PER_DAY, validate_requests
from tallymill.sources.keyed_table import KeyedTable, resolve_table_location
from tallymill.streaming.runner import foreach_batch_writer, run

_REQUEST_COLUMNS = ("host", "id", "request_time", "path", "bytes")
_REJECT_COLUMNS = ("file_name", "line", "reason")
_SCHEMA = (
    "host string, id string, request_time timestamp, path string, bytes int, "
    "file_name string, line string, reason string"
)
_REQUESTS_PREFIX = "requests-"
_REJECTED_PREFIX = "rejected-"


def log_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the log table. Requests are partitioned by day, and rejected lines by the month in their file name."""
    request_date = date_from_unix_date(
        floor(unix_seconds("request_time") / SECONDS_PER_DAY).cast("int")
    )
    file_month = regexp_extract(
        base_name(col("file_name")), r"(19|20)\d\d-?(0[1-9]|1[0-2])", 0
    )
    request_partition = concat(lit(_REQUESTS_PREFIX), request_date.cast("string"))
    rejected_partition = concat(lit(_REJECTED_PREFIX), file_month)
    partition_expr = when(col("reason").isNull(), request_partition).otherwise(
        rejected_partition
    )
    return KeyedTable(spark, path, _SCHEMA, ["host", "id"], partition_expr)


def read_stored_requests(table: KeyedTable) -> DataFrame:
    """Read `host`, `id`, `request_time`, `path` and `bytes` for all loaded requests."""
    return table.read(_REQUESTS_PREFIX).select(*_REQUEST_COLUMNS)


def read_stored_rejects(table: KeyedTable) -> DataFrame:
    """Read the quarantined lines with their file name and rejection reason."""
    return table.read(_REJECTED_PREFIX).select(*_REJECT_COLUMNS)


def add_source_label(lines: DataFrame, label: str) -> DataFrame:
    """Prefix `file_name` with `label`, if given. File names are relative to their source, so sources can collide."""
    return (
        lines.withColumn("file_name", concat(lit(f"{label}/"), "file_name"))
        if label
        else lines
    )


def _number_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Add a `copy` column that numbers duplicate lines within each file.

    A single shuffle co-locates duplicates and keeps each file, usually one day of logs, in few partitions. Large files
    are salted with a hash of the line. Heavily repeated lines cannot be split by hashing and are aggregated separately.
    """
    hot_files, hot_lines = find_nested_hot_keys(
        lines, ["file_name"], ["file_name", "line"]
    )
    hot_lines_df, remaining_df = hot_lines.split(lines) if hot_lines else (None, lines)
    salted_df = (
        hot_files.scatter(remaining_df, lot=xxhash64("line"))
        if hot_files
        else remaining_df
    )
    counts_df = count_copies(salted_df.repartition(*salted_df.drop("line").columns))
    numbered_df = counts_df.select(
        "file_name", "line", explode(sequence(lit(0), col(COPIES) - 1)).alias("copy")
    )
    return (
        numbered_df.unionByName(
            expand_copies(count_copies(hot_lines_df), number_as="copy")
        )
        if hot_lines
        else numbered_df
    )


def _to_table_rows(lines: DataFrame, batch_name: str = "") -> DataFrame:
    is_valid = col("reason").isNull()
    line_hash = md5(concat_ws("\n", lit(batch_name), "file_name", "line"))
    records_df = validate_requests(_number_duplicate_lines(lines)).select(
        concat_ws("-", line_hash, "copy").alias("id"),
        *(
            when(is_valid, col(name)).alias(name)
            for name in ("host", "request_time", "path", "bytes")
        ),
        *(when(~is_valid, col(name)).alias(name) for name in _REJECT_COLUMNS),
    )
    return records_df.select(*_REQUEST_COLUMNS, *_REJECT_COLUMNS)


def load(lines: DataFrame, path: str) -> KeyedTable:
    """Idempotently merge complete log files into the table at `path`, preserving earlier loads."""
    table = log_table(lines.sparkSession, path)
    table.merge(_to_table_rows(lines), arranged=True)
    return table


def load_batch(lines: DataFrame, batch_id: int, path: str) -> None:
    """Append a micro-batch. Hashing the batch id into the row ids makes them unique without reading the table."""
    batch_name = f"batch-{batch_id}"
    log_table(lines.sparkSession, path).append(
        _to_table_rows(lines, batch_name), batch_name, arranged=True
    )


def load_new_files(lines: DataFrame, path: str) -> None:
    """Append complete files using the same ids as `load`. Existing rows are skipped, not rewritten."""
    table = log_table(lines.sparkSession, path)
    table.append(table.unseen(store(_to_table_rows(lines))))


def load_stream(
    lines: DataFrame, path: str, seconds: float = 0, whole_files: bool = False
) -> KeyedTable:
    """Stream lines into the table at `path` with exactly-once semantics across restarts.

    Set `whole_files` if every micro-batch consists of complete files. The stream can then be safely combined with
    batch loads of the same files.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if whole_files:
            load_new_files(batch_df, path)
        else:
            load_batch(batch_df, batch_id, path)

    run(lines.sparkSession, foreach_batch_writer(lines, write_batch), path, seconds)
    return log_table(lines.sparkSession, path)


def read_requests(spark: SparkSession, table: str) -> DataFrame:
    """Read the requests loaded into `table`, falling back to a catalog table backed by any connector."""
    keyed_table = log_table(spark, resolve_table_location(spark, table))
    if keyed_table.exists():
        return read_stored_requests(keyed_table)
    if "/" not in table and spark.catalog.tableExists(table):
        return spark.table(table)
    raise FileNotFoundError(f"No logs have been loaded into {keyed_table.path}.")
