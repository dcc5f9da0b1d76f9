"""Equi-joins that keep task sizes bounded when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallymill.operators.skew import (
    SALT,
    find_hot_keys,
    find_hot_join_keys,
    repartition_fixed,
)
from tallymill.operators.staging import Sized, as_dataframe

# Broadcast tables are built serially, so prefer broadcasting the side that is smaller by this factor.
_MIN_SIZE_RATIO = 8
_SMALL_TABLE_BYTES = 16 * 2**20


def lookup_join(
    rows: DataFrame | Sized,
    lookup: Sized,
    keys: Sequence[str],
    how: str = "inner",
    unique: bool = False,
) -> DataFrame:
    """Join possibly skewed `rows` to a `lookup` with few rows per key. Supports inner, left, semi and anti joins.

    The join strategy depends on measured sizes. A small lookup is broadcast. If `rows` is small, a larger lookup is
    first filtered to the matching keys. A shuffle join is only used when both sides are large, with the hot keys of
    `rows` salted. Set `unique` to skip hot key detection when the join keys of `rows` are known to be unique.
    """
    keys, df = list(keys), as_dataframe(rows)
    if (
        isinstance(rows, Sized)
        and rows.fits_broadcast
        and should_prefilter_lookup(lookup, rows)
    ):
        return df.join(
            lookup.frame.join(rows.select(*keys).hinted(), keys, "left_semi"), keys, how
        )
    if lookup.fits_broadcast:
        return df.join(lookup.hinted(), keys, how)
    hot_keys = None if unique else find_hot_keys(rows, keys)
    if hot_keys is None:
        return merge_join(df, lookup.frame, keys, how)
    return _salted_join(
        hot_keys.scatter(df), hot_keys.replicate(lookup.frame), keys, [SALT], how
    )


def should_prefilter_lookup(lookup: Sized, rows: Sized) -> bool:
    """Return whether filtering `lookup` to the keys of `rows` is cheaper than broadcasting all of it."""
    return not lookup.fits_broadcast or lookup.n_bytes > max(
        _SMALL_TABLE_BYTES, _MIN_SIZE_RATIO * rows.n_bytes
    )


def salted_join(
    left: DataFrame | Sized, right: DataFrame | Sized, keys: Sequence[str]
) -> DataFrame:
    """Inner join two large tables that may both be skewed on the join key.

    Hot keys are identified by their join output size. Both sides of a hot key are salted and replicated so that each
    pair of salt buckets is joined independently. Falls back to a sort-merge join if there are no hot keys.
    """
    left = as_dataframe(left)
    right = as_dataframe(right)
    if (hot_keys := find_hot_join_keys(left, right, keys)) is None:
        return merge_join(left, right, keys)
    left_hot_keys, right_hot_keys = hot_keys
    left = right_hot_keys.replicate(
        left_hot_keys.scatter_evenly(left, "_left_salt"), "_right_salt"
    )
    right = left_hot_keys.replicate(
        right_hot_keys.scatter_evenly(right, "_right_salt"), "_left_salt"
    )
    return _salted_join(left, right, keys, ["_left_salt", "_right_salt"], "inner")


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salts: Sequence[str],
    how: str,
) -> DataFrame:
    join_keys = [*keys, *salts]
    return merge_join(
        repartition_fixed(left, join_keys),
        repartition_fixed(right, join_keys),
        join_keys,
        how,
    ).drop(*salts)


def merge_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join. Otherwise Spark relies on compressed file sizes and may broadcast millions of rows."""
    return left.join(right.hint("merge"), list(keys), how)
