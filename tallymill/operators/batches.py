"""Split an ingestion backlog into batches for sequential loading."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

_BOUNDS_SAMPLE_SIZE = 1000


def split_into_batches(
    df: DataFrame, batch_key: Column, max_batches: int
) -> list[DataFrame]:
    """Split `df` into at most `max_batches` disjoint batches, ordered by the non-null `batch_key`.

    Each batch covers a key range, so rows with the same key stay together and scans can skip unrelated files. Range
    bounds come from a deterministic sample of the keys and only affect how balanced the batches are.
    """
    sample_df = (
        df.select(batch_key.alias("name"))
        .distinct()
        .orderBy(xxhash64("name"))
        .limit(_BOUNDS_SAMPLE_SIZE)
    )
    sampled_keys = sorted(value for (value,) in sample_df.collect())
    split_indices = sorted(
        {len(sampled_keys) * index // max_batches for index in range(max_batches)} - {0}
    )
    batches = []
    for lower, upper in pairwise(
        [None, *(sampled_keys[index] for index in split_indices), None]
    ):
        batch_df = df if lower is None else df.where(batch_key >= lower)
        batches.append(batch_df if upper is None else batch_df.where(batch_key < upper))
    return batches
