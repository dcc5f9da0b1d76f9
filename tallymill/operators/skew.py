"""Detect and salt hot keys that have too many rows for a single task."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    sqrt,
    when,
    xxhash64,
)

from tallymill import settings
from tallymill.operators.staging import Sized, as_dataframe, stage, stage_split

SALT = "_salt"

_HASH = "_key_hash"
_SLICES = "_slices"
_SLICES_PER_PARTITION = 4
# Tiles (pairs of salt buckets) are hash partitioned, so it takes many per partition to balance the load.
_TILES_PER_PARTITION = 32
# Expected sample count for a key at the hot key threshold, enough to estimate its size to within about 10%.
_SAMPLES_AT_THRESHOLD = 100
# Caps the hot key table at a few megabytes. Any key beyond the cap has at most about 1/100,000 of the rows and is
# treated as a regular key.
_MAX_HOT_KEYS = 100_000


@dataclass(frozen=True)
class HotKeys:
    """Hot key values and the number of salt buckets (slices) for each. Null is treated like any other value.

    Keys are identified by hash. Misclassifying a key as hot only affects partitioning, never the result.
    """

    key_types: Mapping[str, str]
    table: DataFrame

    def total_slices(self) -> int:
        """Return the number of tasks needed for all hot keys combined, capped at `_max_slices`."""
        return min(
            self.table.agg(F.sum(_SLICES)).first()[0],
            _max_slices(self.table.sparkSession),
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows with hot keys and all remaining rows."""
        annotated_df = self._with_slices(df)
        is_hot = col(_SLICES) > 1
        return annotated_df.where(is_hot).drop(_SLICES), annotated_df.where(
            ~is_hot
        ).drop(_SLICES)

    def scatter(
        self, df: DataFrame, salt_col: str = SALT, lot: Column | None = None
    ) -> DataFrame:
        """Add `salt_col` to spread each hot key across its salt buckets, computed as `lot` modulo the bucket count.

        `lot` defaults to the input partition ID. Unlike a row hash, this can separate identical rows, and unlike a
        random number, it is deterministic across task retries.
        """
        salt = pmod(spark_partition_id() if lot is None else lot, col(_SLICES))
        return self._with_slices(df).withColumn(salt_col, salt).drop(_SLICES)

    def scatter_evenly(self, df: DataFrame, salt_col: str = SALT) -> DataFrame:
        """Like `scatter`, but assign salts round-robin, for operations that fan out beyond an input partition's size.

        Hot key rows are first sorted by content within each partition so that task retries assign the same salts.
        """
        row_hash = when(col(_SLICES) > 1, xxhash64(*df.columns))
        sorted_df = self._with_slices(df).sortWithinPartitions(
            row_hash.asc_nulls_last(), *df.columns
        )
        round_robin_index = monotonically_increasing_id() + spark_partition_id()
        return sorted_df.withColumn(
            salt_col, (round_robin_index % col(_SLICES)).cast("int")
        ).drop(_SLICES)

    def replicate(self, df: DataFrame, salt_col: str = SALT) -> DataFrame:
        """Replicate each row once for every salt value that `scatter` can assign to its key."""
        salts = explode(sequence(lit(0), col(_SLICES) - 1))
        return self._with_slices(df).withColumn(salt_col, salts).drop(_SLICES)

    def _with_slices(self, df: DataFrame) -> DataFrame:
        joined_df = df.join(
            broadcast(self.table), _key_hash(self.key_types) == col(_HASH), "left"
        )
        return joined_df.withColumn(_SLICES, coalesce(_SLICES, lit(1))).drop(_HASH)


def repartition_fixed(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repartition by `columns` into a fixed number of partitions.

    Adaptive query execution coalesces partitions by compressed size. Hot key rows are often identical and compress to
    almost nothing, so Spark would otherwise merge their salt buckets back together.
    """
    return df.repartition(settings.get_shuffle_partitions(df.sparkSession), *columns)


def find_hot_keys(rows: DataFrame | Sized, keys: Sequence[str]) -> HotKeys | None:
    """Return the keys whose row count exceeds the hot key threshold, if any. Skip the scan for known small tables."""
    if _is_small(rows):
        return None
    return _build_hot_keys(
        rows, keys, stage(_find_hot_hashes(as_dataframe(rows), [keys]))
    )


def find_nested_hot_keys(
    df: DataFrame, outer_keys: Sequence[str], inner_keys: Sequence[str]
) -> tuple[HotKeys | None, HotKeys | None]:
    """Find hot keys for both `outer_keys` and the finer-grained `inner_keys` in a single pass."""
    hashes_df = _find_hot_hashes(df, [outer_keys, inner_keys]).withColumn(
        "is_outer", col("_key_number") == 0
    )
    outer_hashes, inner_hashes = stage_split(hashes_df, "is_outer")
    return _build_hot_keys(df, outer_keys, outer_hashes), _build_hot_keys(
        df, inner_keys, inner_hashes
    )


def find_hot_join_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[HotKeys, HotKeys] | None:
    """Return each side's salt bucket counts for join keys whose output exceeds the hot key threshold, if any.

    The left and right buckets form a grid of roughly square tiles. A hot join key has at least sqrt(threshold) rows on
    one side, so sampling can detect it.
    """
    spark = left.sparkSession
    threshold = settings.hot_key_rows(spark)
    key_types = {name: dict(left.dtypes)[name] for name in keys}
    fraction = min(1.0, math.sqrt(_SAMPLES_AT_THRESHOLD / threshold))
    samples = [
        df.select(*keys)
        .dropna()
        .sample(fraction, seed)
        .select(_key_hash(key_types), lit(seed == 0).alias("is_left"))
        for seed, df in enumerate((left, right))
    ]
    is_left = col("is_left")
    estimated_counts = (
        greatest(count_if(on_side), lit(0.5)) / fraction
        for on_side in (is_left, ~is_left)
    )
    counts_df = (
        DataFrame.union(*samples)
        .groupBy(_HASH)
        .agg(*estimated_counts)
        .toDF(_HASH, "n_left", "n_right")
    )
    n_pairs = col("n_left") * col("n_right")
    hot_df = (
        counts_df.where(n_pairs > threshold)
        .orderBy(n_pairs.desc())
        .limit(_MAX_HOT_KEYS)
    )

    tiles = least(
        ceil(2 * n_pairs / threshold),
        lit(_TILES_PER_PARTITION * settings.get_shuffle_partitions(spark)),
    )
    left_slices = least(ceil(sqrt(tiles * col("n_left") / col("n_right"))), tiles)
    grid = stage(
        hot_df.withColumns(
            {
                "down": left_slices.cast("int"),
                "across": ceil(tiles / left_slices).cast("int"),
            }
        )
    )
    if not grid.n_rows:
        return None
    return tuple(
        HotKeys(key_types, grid.frame.select(_HASH, col(axis).alias(_SLICES)))
        for axis in ("down", "across")
    )


def _key_hash(key_types: Mapping[str, str]) -> Column:
    """Hash the keys, casting first so both join sides agree: equal numbers of different types hash differently."""
    return xxhash64(
        *(col(name).try_cast(data_type) for name, data_type in key_types.items())
    ).alias(_HASH)


def _max_slices(spark: SparkSession) -> int:
    return _SLICES_PER_PARTITION * settings.get_shuffle_partitions(spark)


def _is_small(rows: DataFrame | Sized) -> bool:
    return isinstance(rows, Sized) and rows.n_rows <= settings.hot_key_rows(
        rows.frame.sparkSession
    )


def _find_hot_hashes(df: DataFrame, key_sets: Sequence[Sequence[str]]) -> DataFrame:
    """Find hot key hashes, estimating row counts from a small sample of the key columns to minimize the shuffle."""
    spark = df.sparkSession
    threshold = settings.hot_key_rows(spark)
    fraction = min(1.0, _SAMPLES_AT_THRESHOLD / threshold)
    sample_df = df.select(
        *dict.fromkeys(name for keys in key_sets for name in keys)
    ).sample(fraction, seed=0)
    hashes = posexplode(array(*(xxhash64(*keys) for keys in key_sets))).alias(
        "_key_number", _HASH
    )
    grouped = sample_df.select(hashes).groupBy("_key_number", _HASH)
    counts_df = grouped.agg((count("*") / fraction).alias("_rows"))
    hot_df = (
        counts_df.where(col("_rows") > threshold)
        .orderBy(desc("_rows"))
        .limit(_MAX_HOT_KEYS)
    )
    n_slices = least(ceil(col("_rows") / threshold), lit(_max_slices(spark)))
    return hot_df.select("_key_number", _HASH, n_slices.cast("int").alias(_SLICES))


def _build_hot_keys(
    rows: DataFrame | Sized, keys: Sequence[str], hot_hashes: Sized
) -> HotKeys | None:
    if not hot_hashes.n_rows:
        return None
    dtypes = dict(as_dataframe(rows).dtypes)
    return HotKeys(
        {name: dtypes[name] for name in keys}, hot_hashes.frame.select(_HASH, _SLICES)
    )
