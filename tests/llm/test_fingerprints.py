"""Tests for weighted SimHash fingerprints, and for block table search against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
import xxhash

from tallymill.llm.block_tables import build_block_tables
from tallymill.llm.fingerprints import (
    add_fingerprints,
    count_near_duplicates,
    find_near_pairs,
)
from tallymill.operators.staging import stage
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, frame, collect_rows


def _to_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def _hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def _reference_simhash(text):
    words = (text or "").encode().lower().split()
    term_counts = Counter(map(b" ".join, pairwise(words)) if len(words) > 1 else words)
    hashes = [
        (xxhash.xxh64(term, seed=42).intdigest(), count.bit_length())
        for term, count in term_counts.items()
    ]
    bit_sums = (
        sum(weight if digest >> bit & 1 else -weight for digest, weight in hashes)
        for bit in range(64)
    )
    return _to_int64(
        sum(1 << bit for bit, bit_sum in enumerate(bit_sums) if bit_sum > 0)
    )


def _make_clustered_fingerprints():
    """Generate unrelated random fingerprints, plus clusters within a few bits of two of them."""
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(100)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        for _ in range(300)
    )
    return [
        _to_int64(value)
        for value in (
            *centres,
            *(rng.choice(centres[:2]) ^ mask for mask in flip_masks),
        )
    ]


def _make_fingerprints_df(spark, values):
    return frame(spark, [(value,) for value in values], "fingerprint bigint")


def test_fingerprints_match_reference_simhash(spark):
    rows = [*edge_case_documents(), (8, "Buy now " * 40 + random_text("advert", 30))]
    result_df = add_fingerprints(
        with_conflicting_columns(make_documents_df(spark, rows), "fingerprint")
    )
    assert_rows(
        result_df.select("doc_id", "fingerprint"),
        [(doc_id, _reference_simhash(text)) for doc_id, text in rows],
    )
    assert_conflicting_columns_preserved(result_df)


def test_repeated_boilerplate_does_not_dominate_fingerprint(spark):
    footer = " click here" * 500
    text = random_text("a", 300)
    rows = [
        (0, text + footer),
        (1, text.replace(" ", " new ", 1) + footer),
        (2, random_text("b", 300) + footer),
    ]
    fingerprints = dict(
        collect_rows(add_fingerprints(make_documents_df(spark, rows)).drop("text"))
    )
    assert (
        _hamming_distance(fingerprints[0], fingerprints[1])
        < 8
        < _hamming_distance(fingerprints[0], fingerprints[2])
    )


@pytest.mark.parametrize(
    ("radius", "run_rows"), [(0, 2048), (1, 8), (3, 2048), (3, 16), (7, 2048)]
)
def test_finds_each_pair_within_radius_exactly_once(spark, radius, run_rows):
    values = _make_clustered_fingerprints()
    pairs = [
        (left, right, _hamming_distance(left, right))
        for left, right in combinations(sorted(set(values)), 2)
    ]
    assert_rows(
        find_near_pairs(
            _make_fingerprints_df(spark, [*values, None]), radius, run_rows
        ),
        [p for p in pairs if p[2] <= radius],
    )


def test_near_duplicate_counts_include_exact_duplicates(spark, either_size):
    values = _make_clustered_fingerprints()
    result_df = count_near_duplicates(
        with_conflicting_columns(
            _make_fingerprints_df(spark, [*values, None]), "n_near"
        ),
        run_rows=40,
    )
    expected = [
        (value, sum(_hamming_distance(value, other) <= 3 for other in values) - 1)
        for value in values
    ]
    assert_rows(result_df.select("fingerprint", "n_near"), [*expected, (None, 0)])
    assert_conflicting_columns_preserved(result_df)


def test_prefix_buckets_do_not_exceed_row_limit(spark):
    block_tables_df = build_block_tables(
        stage(_make_fingerprints_df(spark, set(_make_clustered_fingerprints()))),
        3,
        run_rows=20,
    )
    assert (
        max(Counter(collect_rows(block_tables_df.select("table", "prefix"))).values())
        <= 20
    )


def test_empty_input_returns_no_rows(spark):
    fingerprints_df = add_fingerprints(make_documents_df(spark, []))
    assert (
        count_near_duplicates(fingerprints_df).isEmpty()
        and find_near_pairs(fingerprints_df).isEmpty()
    )


def test_rejects_unsupported_radius(spark):
    with pytest.raises(ValueError, match="radius"):
        find_near_pairs(_make_fingerprints_df(spark, [1]), radius=8)
