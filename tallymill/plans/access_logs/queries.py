"""Access log queries over the `access_log_lines` table.

Queries on the loaded table read the `table` passed to `access_log_load`. If it is omitted, they run the load first.

See `jobs` for the equivalent entry points that read input files and write results.
"""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.access_logs import loading, records, traffic
from tallymill.plans.access_logs.running_correlation import stream_correlation
from tallymill.sources import quarantine
from tallymill.sources.keyed_table import resolve_table_location
from tallymill.sources.scratch import new_scratch_path
from tallymill.sources.sinks import write_table
from tallymill.sources.tables import read_table
from tallymill.streaming.sources import stream_table


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_log_lines")


def _get_requests(spark: SparkSession, data_dir: str, table: str | None) -> DataFrame:
    return (
        loading.read_requests(spark, table)
        if table
        else access_log_load(spark, data_dir)
    )


def access_log_load(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Load all lines, quarantining invalid ones, and return the requests keyed by host and id."""
    path = (
        resolve_table_location(spark, table)
        if table
        else new_scratch_path(spark, "requests")
    )
    return loading.read_stored_requests(
        loading.load(_read_lines(spark, data_dir), path)
    )


def access_log_load_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all available lines as a stream and return the stored requests."""
    lines = stream_table(spark, data_dir, "access_log_lines")
    return loading.read_stored_requests(
        loading.load_stream(lines, new_scratch_path(spark, "requests"))
    )


def access_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines and return them with their file name and rejection reason."""
    rejected_df = quarantine.select_rejected(
        records.validate_requests(_read_lines(spark, data_dir))
    )
    return write_table(rejected_df, new_scratch_path(spark, "log-quarantine"))


def access_log_parse_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parsed requests with local and UTC timestamps."""
    return records.timed_requests(_read_lines(spark, data_dir))


def access_log_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between per-host request counts and total bytes from the raw lines."""
    return traffic.host_correlation(
        records.parse_transfers(_read_lines(spark, data_dir))
    )


def access_log_table_correlation(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Compute the correlation between per-host request counts and total bytes from the loaded table."""
    return traffic.host_correlation(_get_requests(spark, data_dir, table))


def access_log_correlation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available lines and return the final correlation between per-host request counts and total bytes."""
    requests = records.parse_requests(stream_table(spark, data_dir, "access_log_lines"))
    return stream_correlation(
        requests, new_scratch_path(spark, "host-correlation")
    ).current()


def access_log_total_bytes(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Return the request count and total bytes for the loaded table."""
    return traffic.total_traffic(_get_requests(spark, data_dir, table))


def access_log_bytes_per_host(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Return the request count and total bytes for each host in the loaded table."""
    return traffic.traffic_per_host(_get_requests(spark, data_dir, table))


def access_log_daily_top_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten most requested paths with their total bytes and distinct host counts."""
    return traffic.daily_top_paths(records.parse_requests(_read_lines(spark, data_dir)))


def access_log_distinct_hosts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily and cumulative distinct host counts."""
    return traffic.daily_hosts(records.parse_requests(_read_lines(spark, data_dir)))
