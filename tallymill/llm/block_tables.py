"""Permuted block tables that co-locate every pair of fingerprints within a Hamming radius in the same partition.

If the bits are split into `radius + 1` blocks, two fingerprints within the radius must match on at least one block.
Each block has a table of the fingerprints rotated so that this block is the prefix. Rows of a table that share a prefix
form a *run*, and only fingerprints in the same run need to be compared.

Oversized runs, caused by a very large corpus or many near-duplicates, are split recursively on the remaining bits.
This keeps runs within `run_rows` without missing any pair.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
)

from tallymill.llm.simhash import BITS
from tallymill.operators.joins import lookup_join
from tallymill.operators.staging import Sized, stage, store

RUN_ROWS = 2048

# A table id is an octal number: a leading 1, followed by the index of the block rotated to the front at each level.
_MAX_BLOCKS = 8
_RUN_KEYS = ["table", "prefix"]


def build_block_tables(
    fingerprints: Sized, radius: int, run_rows: int = RUN_ROWS
) -> DataFrame:
    """Replicate rows of distinct `fingerprint`s once per `table` they belong to, partitioned and sorted by run."""
    if not 0 <= radius < _MAX_BLOCKS:
        raise ValueError(f"The radius must be between 0 and {_MAX_BLOCKS - 1} bits.")
    df = fingerprints.frame.withColumns(
        {"table": lit(1).cast("bigint"), "permuted": col("fingerprint")}
    )
    completed_dfs, free_bits = [], BITS
    while True:
        df = _explode_block_rotations(df, free_bits, radius + 1)
        free_bits -= free_bits // (radius + 1)
        if min(fingerprints.n_rows, 2**free_bits) <= max(run_rows, 2**radius):
            break
        oversized_runs = stage(
            df.groupBy(*_RUN_KEYS)
            .count()
            .where(col("count") > run_rows)
            .select(*_RUN_KEYS)
        )
        if not oversized_runs.n_rows:
            break
        completed_dfs.append(lookup_join(df, oversized_runs, _RUN_KEYS, "left_anti"))
        df = store(lookup_join(df, oversized_runs, _RUN_KEYS, "left_semi"))
    return (
        reduce(DataFrame.unionByName, completed_dfs, df)
        .drop("permuted")
        .repartition(*_RUN_KEYS)
        .sortWithinPartitions(*_RUN_KEYS)
    )


def _explode_block_rotations(df: DataFrame, free_bits: int, n_blocks: int) -> DataFrame:
    width = free_bits // n_blocks
    permuted = col("permuted")
    mask = shiftrightunsigned(lit(-1).cast("bigint"), BITS - free_bits)
    suffix = permuted.bitwiseAND(mask)

    def rotate_suffix(shift: int) -> Column:
        rotated = shiftleft(suffix, shift).bitwiseOR(
            shiftrightunsigned(suffix, free_bits - shift)
        )
        return permuted.bitwiseXOR(suffix).bitwiseOR(rotated.bitwiseAND(mask))

    rotations = posexplode(
        array(*(rotate_suffix(block * width) for block in range(n_blocks)))
    )
    updated_cols = {
        "table": col("table") * _MAX_BLOCKS + col("block"),
        "permuted": col("rotation"),
        "prefix": shiftrightunsigned("rotation", free_bits - width),
    }
    return (
        df.select("*", rotations.alias("block", "rotation"))
        .withColumns(updated_cols)
        .drop("block", "rotation")
    )


def rebatch_by_run(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign a partition's batches to run boundaries, yielding each batch with the ascending run ids of its rows."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        table_ids, prefixes = (rows[name].to_numpy() for name in _RUN_KEYS)
        run_ids = np.cumsum(
            np.r_[
                False,
                (table_ids[1:] != table_ids[:-1]) | (prefixes[1:] != prefixes[:-1]),
            ]
        )
        last_run_start = int(np.searchsorted(run_ids, run_ids[-1]))
        pending = rows[last_run_start:]
        yield rows[:last_run_start], run_ids[:last_run_start]
    if pending is not None:
        yield pending, np.zeros(len(pending), np.int64)


def is_first_collision(
    table_ids: np.ndarray, diff_bits: np.ndarray, radius: int
) -> np.ndarray:
    """Return whether each colliding pair, given by its table id and differing bits, shares no run in an earlier table."""
    is_first = np.ones(len(table_ids), bool)
    for table_id in np.unique(table_ids).tolist():
        for block_mask in _earlier_block_masks(table_id, radius + 1):
            is_first &= (table_ids != table_id) | (
                diff_bits & np.uint64(block_mask) != 0
            )
    return is_first


def _earlier_block_masks(table_id: int, n_blocks: int) -> Iterator[int]:
    free_bit_masks = [1 << bit for bit in reversed(range(BITS))]
    for leading_block in map(int, f"{table_id:o}"[1:]):
        width = len(free_bit_masks) // n_blocks
        yield from (
            sum(free_bit_masks[block * width : (block + 1) * width])
            for block in range(leading_block)
        )
        free_bit_masks = (
            free_bit_masks[(leading_block + 1) * width :]
            + free_bit_masks[: leading_block * width]
        )
