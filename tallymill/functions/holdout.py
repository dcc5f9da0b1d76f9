"""Deterministic 75/25 train/validation splits.

Rows are assigned by a hash of their key. A seeded random split depends on the partitioning, so it can change between
runs and on task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, pmod, when, xxhash64

TRAIN = "train"
VALIDATION = "validation"

_NUM_BUCKETS = 4


def _hash_bucket(key_cols: tuple[str, ...]) -> Column:
    return pmod(xxhash64(*key_cols), lit(_NUM_BUCKETS))


def is_held_out(*key_cols: str) -> Column:
    """Return true for a pseudorandom 25% of the keys."""
    return _hash_bucket(key_cols) == _NUM_BUCKETS - 1


def assign_split(*key_cols: str) -> Column:
    """Return 'validation' for held-out keys and 'train' otherwise."""
    return when(is_held_out(*key_cols), VALIDATION).otherwise(TRAIN)


def count_held_out_copies(n_copies: Column, *key_cols: str) -> Column:
    """Count a key's held-out copies. Every fourth is held out, from a hashed offset, so large groups are split too."""
    return floor((n_copies + _hash_bucket(key_cols)) / _NUM_BUCKETS)
