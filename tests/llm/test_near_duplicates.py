"""Test near-duplicate detection against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallymill import settings
from tallymill.llm import queries
from tallymill.llm.components import EDGE_SCHEMA, label_connected_components
from tallymill.llm.near_duplicates import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_candidate_pairs,
)
from tallymill.operators.staging import stage
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    edge_case_documents,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
    random_words,
)
from tests.support import assert_rows, configured, frame, collect_rows


def _reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> np.uint64(bit) & 1) > len(hashes)
    )


def _connected_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        merged = component_by_node[left] | component_by_node[right]
        component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


def _expected_clusters(rows, max_distance=3):
    fingerprints = [_reference_simhash(text) for _, text in rows]
    indices = range(len(rows))
    edges = [
        (a, b)
        for a, b in combinations(indices, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    clusters = _connected_components(indices, edges)
    cluster_ids = [
        min({rows[member][0] for member in clusters[i]} - {None}, default=None)
        for i in indices
    ]
    return [
        (rows[i][0], fingerprints[i], cluster_ids[i], len(clusters[i])) for i in indices
    ]


def _collect_unsigned_rows(df):
    return [
        (doc_id, fingerprint % 2**64, *rest)
        for doc_id, fingerprint, *rest in collect_rows(df)
    ]


def _make_near_duplicate_chain(n):
    """Yield `n` documents, each differing from the previous one by a single word."""
    words = random_words("drift", 150)
    rng = random.Random(1)
    for doc_id in rng.sample(range(100, 100 + n), n):
        words[rng.randrange(len(words))] = f"edit{doc_id}"
        yield doc_id, " ".join(words)


def test_sample_clusters_match_brute_force(spark, sample_dir):
    expected = _expected_clusters(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_rows(
        queries.near_duplicate_classes(spark, sample_dir),
        [(a, f"{b:016x}", *c) for a, b, *c in expected],
    )


@pytest.mark.parametrize(("distance", "run_rows"), [(0, 2048), (3, 12), (5, 2048)])
def test_clustering_is_transitive_regardless_of_run_size(spark, distance, run_rows):
    rows = list(_make_near_duplicate_chain(120))
    result = cluster_near_duplicates(
        make_documents_df(spark, rows), max_distance=distance, run_rows=run_rows
    )
    assert_rows(_collect_unsigned_rows(result), _expected_clusters(rows, distance))


def test_clusters_all_edge_case_rows(spark, either_size):
    rows = [
        *edge_case_documents(),
        (9, random_text("nameless", 60).replace(" ", "\n")),
        (10, "ONE"),
    ]
    assert_rows(
        _collect_unsigned_rows(
            cluster_near_duplicates(
                with_conflicting_columns(make_documents_df(spark, rows), "fingerprint")
            )
        ),
        _expected_clusters(rows),
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = [
        *edge_case_documents(),
        *[(20, random_text("flood", 50))] * 30,
        (21, random_text("flood", 50)),
        (9, random_text("nameless", 60)),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert Counter(row[0] for row in collect_rows(deduplicated_df)) == Counter(
        [1, 4, 5, 6, 7, 7, 9, 20, -(2**63), 2**63 - 1]
    )
    assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).isEmpty()
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_pivot_filter_has_full_recall_and_few_false_positives():
    random_fingerprints = np.random.default_rng(1).integers(
        2**64, size=1000, dtype=np.uint64
    )
    fingerprints = np.concatenate(
        [random_fingerprints, random_fingerprints[:50] ^ np.uint64(0b10101 << 30)]
    )
    batches = find_candidate_pairs(
        fingerprints, np.zeros(len(fingerprints), np.int64), 3
    )
    candidates = {
        tuple(sorted(pair))
        for left, right in batches
        for pair in zip(left.tolist(), right.tolist())
    }
    assert candidates >= {(i, 1000 + i) for i in range(50)}
    assert len(candidates) < 60


def test_contraction_labels_long_chains_and_large_stars(spark):
    edges = [
        *((node, node + 1) for node in range(300)),
        *((1000, leaf) for leaf in range(1001, 1200)),
        (-5, -7),
    ]
    with configured(spark, {settings.HOT_KEY_ROWS_CONF: 60}):
        labels = dict(
            collect_rows(
                label_connected_components(
                    stage(frame(spark, edges, EDGE_SCHEMA))
                ).frame
            )
        )
    assert all(labels[left] == labels[right] for left, right in edges)
    assert sorted(Counter(labels.values()).values()) == [2, 200, 301]
