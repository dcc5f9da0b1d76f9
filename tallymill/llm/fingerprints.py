"""Weighted SimHash document fingerprints and all-pairs search within a Hamming radius."""

from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from tallymill.llm.batches import make_arrow_udf, iter_index_pairs
from tallymill.llm.block_tables import (
    RUN_ROWS,
    build_block_tables,
    is_first_collision,
    rebatch_by_run,
)
from tallymill.llm.frames import join_results, unique_column_name, utf8
from tallymill.llm.simhash import shingle_hashes, compute_simhash
from tallymill.operators.staging import Sized, stage, store


def add_fingerprints(
    docs: DataFrame, text_cols: Mapping[str, str] | None = None, term_words: int = 2
) -> DataFrame:
    """Add a 64-bit `fingerprint` of `text`, or one fingerprint per `text_cols` entry (output column to text column).

    A term is `term_words` consecutive words. Each distinct term adds its weight where its hash has a one bit and
    subtracts it elsewhere. The weight is 1 + floor(log2(count)), so a repeated line cannot dominate the fingerprint.

    A fingerprint depends only on the full text, so duplicate rows get the same value and results are comparable
    across runs. Ties produce a zero bit, so null, empty and blank texts have fingerprint 0. Existing columns are
    preserved unless an output column has the same name. Empty input returns no rows.
    """
    fingerprint_udf = make_arrow_udf(partial(_weighted_simhash, term_words), "bigint")
    text_cols = text_cols or {"fingerprint": "text"}
    return docs.withColumns(
        {
            output_col: fingerprint_udf(utf8(text_col))
            for output_col, text_col in text_cols.items()
        }
    )


def _weighted_simhash(term_words: int, text: bytes) -> int:
    terms, counts = np.unique(shingle_hashes(text, term_words), return_counts=True)
    _, weights = np.frexp(counts)
    return compute_simhash(terms, weights)


def find_near_pairs(
    df: DataFrame, radius: int = 3, run_rows: int = RUN_ROWS
) -> DataFrame:
    """Return each pair of distinct fingerprints within `radius` bits once, as `left` < `right` with their `distance`.

    The `fingerprint` column is deduplicated first, so equal values are never paired. Nulls are ignored.
    """
    tables = build_block_tables(_count_by_fingerprint(df), radius, run_rows)
    return tables.mapInArrow(
        partial(_list_pairs, radius), "left bigint, right bigint, distance int"
    )


def count_near_duplicates(
    df: DataFrame, radius: int = 3, run_rows: int = RUN_ROWS
) -> DataFrame:
    """Add `n_near`, the number of other rows, including duplicates, whose `fingerprint` is within `radius` bits.

    Null fingerprints get 0. Pairs are counted in the task that finds them and never materialised as rows. The input
    is read twice and so is materialised first; drop text columns beforehand if the output does not need them.
    """
    df = store(df)
    fingerprint_counts = _count_by_fingerprint(df)
    tables = build_block_tables(fingerprint_counts, radius, run_rows)
    near_counts = tables.mapInArrow(
        partial(_count_neighbours, radius), "key bigint, value bigint"
    )
    exact_counts = fingerprint_counts.frame.where(col("n_rows") > 1).select(
        "fingerprint", col("n_rows") - 1
    )
    totals = stage(
        near_counts.union(exact_counts)
        .groupBy("key")
        .agg(F.sum("value").alias("value"))
    )
    tmp_col = unique_column_name(df, "_total")
    return (
        join_results(df, col("fingerprint"), totals, tmp_col)
        .withColumn("n_near", zeroifnull(tmp_col))
        .drop(tmp_col)
    )


def _count_by_fingerprint(df: DataFrame) -> Sized:
    return stage(
        df.select("fingerprint")
        .dropna()
        .groupBy("fingerprint")
        .agg(count("*").alias("n_rows"))
    )


def _find_pairs_within_radius(
    radius: int, batch: pa.RecordBatch, run_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
    tables = batch["table"].to_numpy()
    for left, right in iter_index_pairs(
        np.searchsorted(run_ids, run_ids, side="right")
    ):
        diff_bits = fingerprints[left] ^ fingerprints[right]
        matches = np.flatnonzero(np.bitwise_count(diff_bits) <= radius)
        matches = matches[
            is_first_collision(tables[left[matches]], diff_bits[matches], radius)
        ]
        yield left[matches], right[matches]


def _list_pairs(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, run_ids in rebatch_by_run(batches):
        for pairs in _find_pairs_within_radius(radius, batch, run_ids):
            left, right = np.sort(
                batch["fingerprint"].to_numpy()[np.stack(pairs)], axis=0
            )
            distance = np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int32)
            yield pa.record_batch({"left": left, "right": right, "distance": distance})


def _count_neighbours(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, run_ids in rebatch_by_run(batches):
        row_counts = batch["n_rows"].to_numpy()
        totals = np.zeros(len(batch), np.int64)
        for left, right in _find_pairs_within_radius(radius, batch, run_ids):
            np.add.at(totals, left, row_counts[right])
            np.add.at(totals, right, row_counts[left])
        yield pa.record_batch({"key": batch["fingerprint"], "value": totals}).filter(
            totals > 0
        )
