"""Incremental correlation between per-host request counts and total bytes.

The correlation is derived from six sums over all hosts. Each micro-batch subtracts its hosts' previous contributions
and adds the new ones, so its cost scales with the number of changed hosts. The sums are exact integers, so no rounding
error accumulates in a long-running stream.
"""

import json
import math
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tallymill.operators.joins import lookup_join
from tallymill.operators.staging import stage, store
from tallymill.plans.access_logs.traffic import traffic_per_host
from tallymill.sources import filesystem
from tallymill.sources.keyed_table import KeyedTable
from tallymill.sources.literals import literal_frame
from tallymill.streaming.changelog import Changelog
from tallymill.streaming.runner import foreach_batch_writer, run

_TOTAL_COLUMNS = ("n_requests", "total_bytes")
_NUM_PARTITIONS = 16
_BATCHES_PER_COMPACTION = 32


def stream_correlation(
    requests: DataFrame, output_dir: str, seconds: float = 0, echo: bool = False
) -> Changelog:
    """Publish `n_hosts`, `r` and `r2` to `output_dir` after each micro-batch of requests."""
    spark = requests.sparkSession
    changelog = Changelog(spark, output_dir)
    if changelog.is_empty():
        changelog.publish(_correlation_from_sums(spark, Counter()), 0, echo)
    writer = foreach_batch_writer(
        requests,
        lambda batch_df, batch_id: apply_batch(
            batch_df, batch_id + 1, output_dir, echo
        ),
    )
    run(spark, writer, output_dir, seconds)
    return changelog


def hosts_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the state table of per-host totals. Totals only grow, so the row with the most requests is the latest."""
    schema = "host string, n_requests bigint, total_bytes bigint"
    partition_expr = pmod(xxhash64("host"), lit(_NUM_PARTITIONS))
    return KeyedTable(
        spark, f"{output_dir}/_hosts", schema, ["host"], partition_expr, ["n_requests"]
    )


def apply_batch(
    requests: DataFrame, batch_number: int, output_dir: str, echo: bool = False
) -> None:
    """Publish the updated correlation, then upsert the host totals. A replayed batch only performs missing steps."""
    spark = requests.sparkSession
    changelog = Changelog(spark, output_dir)
    state_table = hosts_table(spark, output_dir)
    batch_totals = stage(traffic_per_host(requests))
    previous_totals = stage(
        state_table.rows_for(batch_totals).toDF(
            "host", "old_n_requests", "old_total_bytes"
        )
    )
    joined_df = lookup_join(batch_totals, previous_totals, ["host"], "left").fillna(0)
    updated_df = store(
        joined_df.withColumns(
            {name: col(name) + col(f"old_{name}") for name in _TOTAL_COLUMNS}
        )
    )

    if not changelog.has(batch_number):
        new_terms, old_terms = (
            _correlation_terms(*(col(f"{prefix}{name}") for name in _TOTAL_COLUMNS))
            for prefix in ("", "old_")
        )
        deltas = (
            updated_df.agg(
                *(
                    F.sum(new_terms[name] - old_terms[name]).alias(name)
                    for name in new_terms
                )
            )
            .first()
            .asDict()
        )
        sums = Counter(
            json.loads(
                filesystem.read_text(spark, _sums_path(output_dir, batch_number - 1))
            )
            if batch_number > 1
            else {}
        )
        sums.update({name: int(delta or 0) for name, delta in deltas.items()})
        filesystem.write_text(
            spark, _sums_path(output_dir, batch_number), json.dumps(sums)
        )
        changelog.publish(_correlation_from_sums(spark, sums), batch_number, echo)
    state_table.update(
        updated_df.select("host", *_TOTAL_COLUMNS), f"batch-{batch_number}"
    )
    if batch_number % _BATCHES_PER_COMPACTION == 0:
        state_table.compact()


def _sums_path(output_dir: str, batch_number: int) -> str:
    return f"{output_dir}/_sums/{batch_number}.json"


def _correlation_terms(n_requests: Column, total_bytes: Column) -> dict[str, Column]:
    x = n_requests.cast("decimal(19,0)")
    y = total_bytes.cast("decimal(19,0)")
    return {
        "n": (x > 0).cast("int"),
        "x": x,
        "y": y,
        "xx": x * x,
        "xy": x * y,
        "yy": y * y,
    }


def _correlation_from_sums(spark: SparkSession, sums: Counter) -> DataFrame:
    xx, xy, yy = (
        sums["n"] * sums[a + b] - sums[a] * sums[b] for a, b in ("xx", "xy", "yy")
    )
    r = xy / math.sqrt(xx * yy) if xx and yy else None
    return literal_frame(
        spark, [(sums["n"], r, r and r * r)], "n_hosts bigint, r double, r2 double"
    )
