"""Test helpers for building small inputs and comparing results."""

import gzip
import io
import math
import uuid
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.sources.tables import SCHEMAS

_FILES_PER_TABLE = 3


def _to_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark, rows, schema):
    """Create a DataFrame from tuples and a DDL schema."""
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def write_tables(data_dir, **tables):
    """Write each table as several Parquet files, so that rows with the same key are read by different tasks."""
    for name, rows in tables.items():
        (data_dir / f"{name}.parquet").mkdir()
        for file_index in range(_FILES_PER_TABLE):
            part = _to_arrow_table(rows[file_index::_FILES_PER_TABLE], SCHEMAS[name])
            pq.write_table(
                part, data_dir / f"{name}.parquet" / f"part-{file_index}.parquet"
            )
    return str(data_dir)


def write_parquet(path, rows, schema):
    """Write tuples to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def make_file_rows(file_name, *lines):
    """Build `(file_name, line)` rows for a table of raw lines."""
    return [(file_name, line) for line in lines]


def write_files(directory, rows):
    """Write `(file_name, line)` rows as text files, gzipping those ending in `.gz`, and return the directory."""
    lines_by_path = {}
    for file_name, line in rows:
        lines_by_path.setdefault(directory / file_name, []).append(f"{line}\n")
    for path, lines in lines_by_path.items():
        path.parent.mkdir(parents=True, exist_ok=True)
        content = "".join(lines).encode()
        path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    return directory


def list_part_files(output_dir):
    """Return the part files in an output directory, sorted by name."""
    return sorted(Path(output_dir).glob("part-*"))


def read_output_lines(output_dir):
    """Read all lines of plain or gzipped text output, in part file order."""
    contents = (
        gzip.decompress(p.read_bytes()) if p.suffix == ".gz" else p.read_bytes()
        for p in list_part_files(output_dir)
    )
    return [line.decode() for content in contents for line in content.splitlines()]


def collect_rows(result):
    """Collect a DataFrame or Arrow table as tuples. Timestamps are in UTC regardless of the system time zone."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def run_duckdb_query(data_dir, statement):
    """Run DuckDB SQL against the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def _sort_key(row):
    return [
        repr(
            float(f"{round(value, 7):.8g}") + 0.0
            if isinstance(value, float)
            else str(value)
        )
        for value in row
    ]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(actual, expected, ordered=False):
    """Assert that both inputs contain the same rows, including duplicates, with a float tolerance of 1e-9."""
    actual = collect_rows(actual)
    expected = collect_rows(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    unmatched_rows = actual[len(expected) :] or expected[len(actual) :]
    assert (
        not unmatched_rows
    ), f"got {len(actual)} rows, expected {len(expected)}; the first unmatched one is {unmatched_rows[0]}"


def assert_query(spark, query, reference_sql, data_dir, expected, ordered=False):
    """Assert that a Spark query and its DuckDB reference SQL both return the expected rows."""
    assert_rows(query(spark, data_dir), expected, ordered)
    assert_rows(run_duckdb_query(data_dir, reference_sql), expected)


@contextmanager
def configured(spark, options):
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextmanager
def rows_moved(spark):
    """Yield a Counter populated on exit with the block's `read` and `shuffled` row counts and `shuffled_bytes`."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    totals = Counter()
    sc.setJobGroup(job_group, "")
    try:
        yield totals
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # In long sessions Spark quickly evicts skipped stages from the status store; they read and shuffled no rows.
    for stage_id in filter(tracker.getStageInfo, stage_ids):
        metrics = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        totals.update(
            read=metrics.inputRecords(), shuffled=metrics.shuffleWriteRecords()
        )
        totals.update(shuffled_bytes=metrics.shuffleWriteBytes())


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )
