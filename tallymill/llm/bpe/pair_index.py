"""Vectorised BPE merging of many pieces, using an inverted index of pair positions.

The index maps the rank of every mergeable pair to all its positions. Each step merges all occurrences of the lowest
active rank and indexes only the pairs adjacent to the new tokens. Stale entries are discarded lazily when their rank is
popped. The number of steps scales with the ranks in use, not with the amount of text.
"""

import heapq

import numpy as np
import pyarrow as pa

from tallymill.llm.bpe.pieces import flatten_binary
from tallymill.llm.bpe.vocabulary import Vocabulary, pair_keys

# Separates pieces and marks tokens removed by a merge; never part of a mergeable pair.
_SENTINEL = -1


def merge_pieces(pieces: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Apply the BPE merges and return a list of token ids for each piece."""
    content, offsets = flatten_binary(pieces)
    tokens = _PairIndex(
        np.insert(vocabulary.byte_ids[content], offsets, _SENTINEL), vocabulary
    ).merge_all()
    token_positions = np.flatnonzero(tokens != _SENTINEL)
    return pa.LargeListArray.from_arrays(
        np.searchsorted(token_positions, offsets + np.arange(len(offsets))),
        tokens[token_positions],
    )


class _PairIndex:
    """A doubly linked list of tokens with a sentinel at each end, plus an index of pair positions by merge rank."""

    def __init__(self, tokens: np.ndarray, vocabulary: Vocabulary):
        self._tokens = tokens
        self._vocabulary = vocabulary
        positions = np.arange(len(tokens), dtype=np.int32)
        self._before = positions - 1
        self._after = positions + 1
        self._occurrences: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        self._add_pairs_at(positions[:-1])

    def merge_all(self) -> np.ndarray:
        """Apply all merges and return the tokens, with a sentinel in place of each merged pair's right token."""
        while self._active_ranks:
            self._merge(heapq.heappop(self._active_ranks))
        return self._tokens

    def _add_pairs_at(self, positions: np.ndarray) -> None:
        keys = pair_keys(self._tokens[positions], self._tokens[self._after[positions]])
        ranks = self._vocabulary.ranks.get_indexer(keys)
        entries = np.sort(pair_keys(ranks, positions)[ranks >= 0])
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self._occurrences:
                heapq.heappush(self._active_ranks, rank)
            self._occurrences.setdefault(rank, []).append(positions[start:end])

    def _merge(self, rank: int) -> None:
        left_id, right_id, merged_id = self._vocabulary.merges[rank].tolist()
        left = np.concatenate(self._occurrences.pop(rank), dtype=np.intp)
        left = left[
            (self._tokens[left] == left_id)
            & (self._tokens[self._after[left]] == right_id)
        ]
        if not len(left):
            return
        if left_id == right_id:
            left = self._without_overlaps(np.unique(left))
        right = self._after[left]
        successors = self._after[right]
        self._tokens[left], self._tokens[right] = merged_id, _SENTINEL
        self._after[left], self._before[successors] = successors, left
        self._add_pairs_at(np.concatenate([self._before[left], left]))

    def _without_overlaps(self, left: np.ndarray) -> np.ndarray:
        """Drop overlaps by keeping every other pair in a run of identical tokens, starting from the left."""
        indices = np.arange(len(left))
        is_run_start = np.append(True, self._after[left[:-1]] != left[1:])
        return left[(indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0]
