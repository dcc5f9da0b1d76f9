"""Helpers for fitting Spark ML models."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill import settings
from tallymill.sources.scratch import checkpoint

Variant = TypeVar("Variant")
Model = TypeVar("Model")

_MIN_ROWS_PER_TASK = 16_000
_MAX_ROWS_PER_TASK = 1_000_000


def repartition_for_training(
    df: DataFrame, n_rows: int, weight: str | None = None
) -> DataFrame:
    """Hash-partition and sort distinct rows deterministically, with partitions sized for iterative training.

    Even seeded fits depend on partitioning and row order. This makes them independent of input file splits and
    shuffle fetch order. The result is checkpointed because each fit would otherwise repeat its shuffles twice, and
    so that recovering from executor loss only requires rereading the lost partitions.

    Rows that differ only in the `weight` column are merged in the same shuffle by summing their weights.
    """
    target_parallelism = min(
        settings.get_parallelism(df.sparkSession), n_rows // _MIN_ROWS_PER_TASK
    )
    n_partitions = max(1, target_parallelism, math.ceil(n_rows / _MAX_ROWS_PER_TASK))
    key_columns = [name for name in df.columns if name != weight]
    partitioned_df = df.repartition(n_partitions, *key_columns)
    if weight:
        partitioned_df = partitioned_df.groupBy(*key_columns).agg(
            F.sum(weight).alias(weight)
        )
    return checkpoint(partitioned_df.sortWithinPartitions(*key_columns))


def fit_in_parallel(
    spark: SparkSession, fit: Callable[[Variant], Model], variants: Iterable[Variant]
) -> dict[Variant, Model]:
    """Fit a few model variants concurrently to use the idle time between each fit's short Spark jobs."""
    variants = list(variants)
    with ThreadPoolExecutor(len(variants)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit), variant)
            for variant in variants
        ]
        return {variant: future.result() for variant, future in zip(variants, futures)}
