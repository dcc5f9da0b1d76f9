"""Traffic aggregations over requests parsed from raw logs or read from the loaded table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, count, count_distinct, desc, lit

from tallymill.functions.statistics import pearson
from tallymill.operators.ranking import top_per_key
from tallymill.operators.sketches import distinct_over_time


def _traffic_aggregates() -> list[Column]:
    return [
        count("*").alias("n_requests"),
        coalesce(F.sum("bytes"), lit(0)).alias("total_bytes"),
    ]


def total_traffic(requests: DataFrame) -> DataFrame:
    """Aggregate all requests into a single row of `n_requests` and `total_bytes`."""
    return requests.agg(*_traffic_aggregates())


def traffic_per_host(requests: DataFrame) -> DataFrame:
    """Compute `n_requests` and `total_bytes` per host, excluding requests with null `bytes`."""
    return (
        requests.where(col("bytes").isNotNull())
        .groupBy("host")
        .agg(*_traffic_aggregates())
    )


def host_correlation(requests: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of per-host request counts and bytes as one row of `n_hosts`, `r` and `r2`."""
    r = pearson(col("n_requests"), col("total_bytes"))
    return traffic_per_host(requests).agg(
        count("*").alias("n_hosts"), r.alias("r"), (r * r).alias("r2")
    )


def daily_top_paths(requests: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's most requested paths with total bytes and distinct host counts, breaking ties by path."""
    path_stats_df = requests.groupBy("log_date", "path").agg(
        *_traffic_aggregates(), count_distinct("host").alias("n_hosts")
    )
    top_paths_df = top_per_key(
        path_stats_df, ["log_date"], [desc("n_requests"), asc("path")], top_n
    )
    return top_paths_df.select(
        "log_date", "place", "path", "n_requests", "total_bytes", "n_hosts"
    )


def daily_hosts(requests: DataFrame) -> DataFrame:
    """Return each day's exact `n_requests` with approximate daily and cumulative distinct host counts."""
    estimates = distinct_over_time(requests, "log_date", "host")
    return estimates.toDF("log_date", "n_requests", "hosts_that_day", "hosts_so_far")
