"""Test that sequence packing preserves every token, with no overlap and little padding."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from tallymill.llm import packing, queries
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows


def _ids(tokenizer, text):
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


def _sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


def _packed_piece_lengths(lengths, capacity, max_slack):
    pieces = (
        packing.Piece(doc_id, length, 0, np.zeros(length))
        for doc_id, length in enumerate(lengths)
    )
    return [
        [len(piece.ids) for piece in sequence]
        for sequence in packing.fill_sequences(pieces, capacity, max_slack)
    ]


def test_packs_sample_documents_with_little_padding(spark, sample_dir, tokenizer):
    pieces = queries.packed_pieces(spark, sample_dir).orderBy("start").collect()
    token_ids = {
        doc_id: _ids(tokenizer, text)
        for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    }
    packed_counts = Counter()
    for piece in pieces:
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in token_ids.items()
    }
    lengths = _sequence_lengths(pieces)
    assert max(lengths) <= 2048 and sum(lengths) > 0.997 * 2048 * len(lengths)
    assert len(pieces) < 1.02 * sum(
        -(-len(tokens) // 2048) for tokens in token_ids.values()
    )


def test_subset_sum_matches_brute_force():
    rng = random.Random(5)
    for _ in range(300):
        length_counts, capacity = {
            rng.randint(1, 40): rng.randint(1, 3) for _ in range(4)
        }, rng.randrange(100)
        sums = (
            sum(map(int.__mul__, length_counts, counts))
            for counts in product(*(range(n + 1) for n in length_counts.values()))
        )
        selected = packing.solve_subset_sum(length_counts.items(), capacity)
        assert sum(length * n for length, n in selected.items()) == max(
            total for total in sums if total <= capacity
        )
        assert all(n <= length_counts[length] for length, n in selected.items())


def test_finds_exact_fit_where_greedy_packing_fails():
    assert sorted(
        map(sorted, _packed_piece_lengths([5, 4, 3, 3, 3, 2], 10, max_slack=10))
    ) == [[2, 3, 5], [3, 3, 4]]


def test_splits_documents_only_to_respect_max_slack():
    assert _packed_piece_lengths([60] * 5, 100, max_slack=40) == [[60]] * 5
    assert (
        list(map(sum, _packed_piece_lengths([60] * 5, 100, max_slack=5))) == [100] * 3
    )


def test_packs_all_edge_case_rows(spark, vocabulary, tokenizer, either_size):
    rows = [*edge_case_documents(), *[(8, "again and again")] * 20]
    pieces = packing.pack_documents(
        with_conflicting_columns(make_documents_df(spark, rows), "length"),
        vocabulary,
        1,
        capacity=64,
    ).collect()
    packed = defaultdict(Counter)
    expected = defaultdict(Counter)
    for piece in pieces:
        packed[piece.doc_id].update(np.frombuffer(piece.token_ids, "<u4").tolist())
    for doc_id, text in rows:
        expected[doc_id].update(_ids(tokenizer, text).tolist())
    assert packed == expected
    assert max(_sequence_lengths(pieces)) == 64


def test_packing_is_independent_of_row_order_and_partitioning(spark, vocabulary):
    rows = [(doc_id, random_text(doc_id, doc_id % 30)) for doc_id in range(200)]
    original_df = make_documents_df(spark, rows)
    shuffled_df = make_documents_df(spark, rows[::-1]).repartition(7)
    assert_rows(
        packing.pack_documents(original_df, vocabulary, 1, 128),
        packing.pack_documents(shuffled_df, vocabulary, 1, 128),
    )


@pytest.mark.parametrize(("text", "width"), [("a b c", 4), ("a b c d", 16)])
def test_pads_sequences_unless_length_is_power_of_two(
    spark, vocabulary, tokenizer, text, width
):
    pieces_df = packing.pack_documents(
        make_documents_df(spark, [(7, text)]), vocabulary, 1, capacity=16
    )
    token_ids = _ids(tokenizer, text)
    padded = np.pad(token_ids, (0, width - len(token_ids)), constant_values=9).tobytes()
    assert_rows(
        packing.assemble_sequences(pieces_df, padding_id=9, capacity=16),
        [(0, len(token_ids), [7], [0], padded)],
    )


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert packing.pack_documents(make_documents_df(spark, []), vocabulary, 1).isEmpty()
