"""Test passage deduplication against a reference that indexes every sliding window."""

import hashlib
import random

import pytest

from tallymill.llm import queries, sql
from tallymill.llm.passages import Anchoring, remove_repeated_passages
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    edge_case_documents,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
    random_words,
)
from tests.support import assert_rows, rows_moved, collect_rows, run_duckdb_query


def _expected_deduplicated_rows(rows, window=50):
    tokenized_docs = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    docs_with_ids = sorted(
        (doc_id, words) for doc_id, words in tokenized_docs if doc_id is not None
    )
    first_doc_ids = {}
    for doc_id, words in docs_with_ids:
        for start in range(len(words) - window + 1):
            first_doc_ids.setdefault(b" ".join(words[start : start + window]), doc_id)
    for doc_id, words in tokenized_docs:
        starts = range(len(words) - window + 1) if doc_id is not None else ()
        duplicate_starts = [
            start
            for start in starts
            if first_doc_ids[b" ".join(words[start : start + window])] < doc_id
        ]
        removed = {
            i for start in duplicate_starts for i in range(start, start + window)
        }
        yield doc_id, len(words), len(removed), b" ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def _collect_normalized_rows(df):
    rows = collect_rows(df.select("doc_id", "n_words", "n_removed", "text"))
    return [
        (*counts, b" ".join((text or "").encode().split())) for *counts, text in rows
    ]


@pytest.mark.parametrize("window", [1, 2, 7, 20, 50, 200])
def test_duplicate_windows_share_an_aligned_anchor(window):
    anchoring = Anchoring.for_windows_of(window)
    anchor_offsets = [
        set(anchoring.positions(start + window) - start)
        for start in range(anchoring.period)
    ]
    assert all(
        max(first & second) >= 0
        for first in anchor_offsets
        for second in anchor_offsets
    )


def test_anchor_density_is_below_20_percent():
    assert len(Anchoring.for_windows_of(50).positions(10_000)) < 2000


def test_sample_deduplication_matches_reference(spark, sample_dir):
    expected = _expected_deduplicated_rows(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    digests = [
        (*counts, hashlib.sha256(text).hexdigest()) for *counts, text in expected
    ]
    assert_rows(queries.repeated_passages(spark, sample_dir), digests)
    assert_rows(run_duckdb_query(sample_dir, sql.DUPLICATE_PASSAGE_WORDS), digests)


def test_removes_50_word_but_not_49_word_duplicates_at_every_offset(spark, either_size):
    full_passage = random_words("shared", 50)
    short_passage = random_words("nearly", 49)
    rows = [
        (
            n,
            " ".join(
                [
                    *random_words(n, n),
                    *full_passage,
                    f"mid{n}",
                    *short_passage,
                    *random_words(-n - 100, n % 3),
                ]
            ),
        )
        for n in range(70)
    ]
    actual = _collect_normalized_rows(
        remove_repeated_passages(make_documents_df(spark, rows))
    )
    assert sorted(n_removed for _, _, n_removed, _ in actual) == [0] + [50] * 69
    assert_rows(actual, _expected_deduplicated_rows(rows))


def test_finds_longer_match_in_later_source_document(spark):
    words = random_words("text", 80)
    rows = [
        (1, " ".join([*random_words("a", 30), *words[15:60], *random_words("b", 30)])),
        (2, " ".join(words)),
        (3, " ".join(words)),
    ]
    assert sorted(
        row[:3]
        for row in _collect_normalized_rows(
            remove_repeated_passages(make_documents_df(spark, rows))
        )
    )[1:] == [
        (2, 80, 0),
        (3, 80, 80),
    ]


@pytest.mark.parametrize("window", [1, 9, 13])
def test_handles_overlapping_matches_with_two_word_vocabulary(spark, window):
    rng = random.Random(window)
    rows = [
        (rng.randrange(50), " ".join(rng.choices("ab", k=rng.randrange(60))))
        for _ in range(80)
    ]
    assert_rows(
        _collect_normalized_rows(
            remove_repeated_passages(make_documents_df(spark, rows), window)
        ),
        _expected_deduplicated_rows(rows, window),
    )


def test_edge_case_rows_match_reference(spark):
    duplicates = [
        (8, random_text("other", 70)),
        (8, random_text("long", 30_000)),
        (9, random_text("nameless", 60)),
        (None, random_text("one", 70)),
    ]
    rows = [
        *edge_case_documents(),
        *duplicates,
        (10, "la " * 500),
        *[(11, "la " * 60)] * 20,
    ]
    result = remove_repeated_passages(
        with_conflicting_columns(make_documents_df(spark, rows), "n_words", "removed")
    )
    assert_rows(_collect_normalized_rows(result), _expected_deduplicated_rows(rows))
    assert_conflicting_columns_preserved(result)


def test_repeated_window_is_shuffled_once_per_document(spark):
    rows = [(doc_id, f"own{doc_id} " + "ha " * 3000) for doc_id in range(10)]
    with rows_moved(spark) as metrics:
        assert_rows(
            _collect_normalized_rows(
                remove_repeated_passages(make_documents_df(spark, rows))
            ),
            _expected_deduplicated_rows(rows),
        )
    assert 40 <= metrics["shuffled"] < 300


def test_preserves_whitespace_of_remaining_words(spark):
    rows = [(1, " a b\nc "), (2, "\tx\n\ny  a  b c\tz\n"), (3, "w\na b c\n"), (4, None)]
    result = remove_repeated_passages(make_documents_df(spark, rows), 3)
    expected = [
        (1, " a b\nc ", [], []),
        (2, "\tx\n\ny  z\n", [2], [5]),
        (3, "w", [1], [4]),
        (4, None, [], []),
    ]
    assert_rows(
        result.select("doc_id", "text", "removed.start", "removed.end"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).isEmpty()
