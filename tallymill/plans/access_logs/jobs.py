"""Jobs that process directories of plain or gzipped log files and report on the loaded table."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.access_logs import loading, records, traffic
from tallymill.plans.access_logs.running_correlation import stream_correlation
from tallymill.sources import quarantine, sinks
from tallymill.sources.keyed_table import resolve_table_location
from tallymill.sources.lines import read_lines
from tallymill.streaming.sources import stream_lines


def load(spark: SparkSession, source: str, table: str, label: str = "") -> None:
    """Idempotently load log files into the table keyed by host and id. Label sources that share file names."""
    loading.load(
        loading.add_source_label(read_lines(spark, source, spread=False), label),
        resolve_table_location(spark, table),
    )


def load_stream(
    spark: SparkSession, source: str, table: str, seconds: float = 0, label: str = ""
) -> None:
    """Stream log files into the table, storing each request exactly once even if its file was already batch loaded."""
    lines = loading.add_source_label(stream_lines(spark, source), label)
    loading.load_stream(
        lines, resolve_table_location(spark, table), seconds, whole_files=True
    )


def set_aside(spark: SparkSession, source: str, output: str) -> None:
    """Write invalid log lines to a quarantine directory with their file name and rejection reason."""
    sinks.write_table(
        quarantine.select_rejected(
            records.validate_requests(read_lines(spark, source))
        ),
        output,
    )


def parse_utc(
    spark: SparkSession, source: str, output: str, form: str = "parquet"
) -> None:
    """Write parsed requests with local and UTC timestamps."""
    sinks.write_as(records.timed_requests(read_lines(spark, source)), output, form)


def correlate(spark: SparkSession, source: str) -> DataFrame:
    """Compute r and r squared between per-host request counts and total bytes from raw log files."""
    return traffic.host_correlation(records.parse_transfers(read_lines(spark, source)))


def correlate_table(spark: SparkSession, table: str) -> DataFrame:
    """Compute r and r squared between per-host request counts and total bytes from the loaded table."""
    return traffic.host_correlation(loading.read_requests(spark, table))


def correlate_stream(
    spark: SparkSession, source: str, output: str, seconds: float = 0
) -> None:
    """Publish and print the correlation across hosts after each micro-batch of log files."""
    requests = records.parse_requests(stream_lines(spark, source))
    stream_correlation(requests, output, seconds, echo=True)


def total_bytes(spark: SparkSession, table: str) -> DataFrame:
    """Return the request count and total bytes for the loaded table."""
    return traffic.total_traffic(loading.read_requests(spark, table))


def bytes_per_host(
    spark: SparkSession, table: str, output: str, form: str = "csv"
) -> None:
    """Write the request count and total bytes for each host in the loaded table."""
    sinks.write_as(
        traffic.traffic_per_host(loading.read_requests(spark, table)), output, form
    )


def top_paths(
    spark: SparkSession, source: str, output: str, count: int = 10, form: str = "csv"
) -> None:
    """Write each day's most requested paths with their total bytes and distinct host counts."""
    sinks.write_as(
        traffic.daily_top_paths(
            records.parse_requests(read_lines(spark, source)), count
        ),
        output,
        form,
    )


def daily_hosts(
    spark: SparkSession, source: str, output: str, form: str = "csv"
) -> None:
    """Write approximate daily and cumulative distinct host counts."""
    sinks.write_as(
        traffic.daily_hosts(records.parse_requests(read_lines(spark, source))),
        output,
        form,
    )


JOBS = (
    load,
    load_stream,
    set_aside,
    parse_utc,
    correlate,
    correlate_table,
    correlate_stream,
    total_bytes,
    bytes_per_host,
    top_paths,
    daily_hosts,
)
