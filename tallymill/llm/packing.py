"""Pack documents into training sequences using the minimum bin slack heuristic.

Documents are hash-partitioned into shards, which mixes their sources and makes the result independent of the input file
layout. Each task streams its shard through a bounded pool of pending pieces. A sequence starts with the longest piece,
and a subset-sum search over the other lengths selects the pieces that best fill the remaining capacity.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallymill import settings
from tallymill.llm.batches import slice_texts
from tallymill.llm.bpe.coding import ID_TYPE, encode_texts, valid_utf8
from tallymill.llm.bpe.vocabulary import Vocabulary
from tallymill.llm.frames import doc_id
from tallymill.operators.skew import find_hot_keys

_INTEGER_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INTEGER_COLUMNS), ("token_ids", pa.binary())]
)
_PIECES_PER_BATCH = 1024
_SEQUENCES_IN_POOL = 512
# Each shard ends with one partially filled sequence, so a minimum shard size limits padding on small corpora.
_MIN_SHARD_BYTES = 2 * 2**20
_MAX_SHARD_BYTES = 32 * 2**20


class Piece(NamedTuple):
    """A contiguous run of token ids from one document."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split the piece into its first `length` tokens and the remainder."""
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    separator_id: int,
    capacity: int = 2048,
    max_slack: int = 8,
) -> DataFrame:
    """Tokenize each document, append `separator_id`, and pack the ids into sequences of at most `capacity` tokens.

    Returns one row per piece: `doc_id`, its `start` within the document's `doc_tokens` tokens, its `length` and
    `token_ids`, and its `offset` in the sequence `sequence_id`. Sequence ids are unique but not consecutive.

    Documents are split at multiples of `capacity`, and otherwise only when the best combination of whole pieces would
    leave more than `max_slack` positions empty. Only the last sequence of a shard can have more padding than that.

    Null or empty text encodes to just the separator. Duplicate rows and rows with a null id are packed like any other.
    Pieces of equal length are used in FIFO order. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if capacity < 1 or max_slack < 0:
        raise ValueError(
            "The capacity must be positive and the slack must not be negative."
        )
    texts = docs.select(doc_id(), valid_utf8().alias("text"))
    n_bytes = texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
    target_parallelism = min(
        settings.get_parallelism(docs.sparkSession), n_bytes // _MIN_SHARD_BYTES
    )
    n_shards = max(1, target_parallelism, math.ceil(n_bytes / _MAX_SHARD_BYTES))

    hot_ids = find_hot_keys(texts, ["doc_id"])
    salted = hot_ids.scatter(texts) if hot_ids else texts
    hashed = salted.select("doc_id", "text", xxhash64(*salted.columns).alias("lot"))
    sharded = hashed.withColumn(
        "shard", pmod("lot", lit(n_shards)).cast("int")
    ).repartitionById(n_shards, "shard")
    pack_shard = partial(_pack_shard, vocabulary, separator_id, capacity, max_slack)
    return sharded.sortWithinPartitions("lot", "doc_id").mapInArrow(
        pack_shard, from_arrow_schema(_PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, padding_id: int, capacity: int = 2048
) -> DataFrame:
    """Aggregate pieces into one row per `sequence_id`, with `n_tokens`, `doc_ids`, `offsets` and all `token_ids`.

    Sequences are padded to `capacity` unless their length is a power of two, which can be batched without padding.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    concatenated = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    n_bytes = (
        when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(capacity)
        * ID_TYPE.itemsize
    )
    padded = rpad(
        concatenated, n_bytes.cast("int"), lit(np.array(padding_id, ID_TYPE).tobytes())
    )
    piece_cols = col("pieces.doc_id").alias("doc_ids"), col("pieces.offset").alias(
        "offsets"
    )
    return sequences.select(
        "sequence_id", "n_tokens", *piece_cols, padded.alias("token_ids")
    )


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], target: int
) -> dict[int, int]:
    """Given (length, count) pairs, return the counts per length whose total is closest to `target` but not above it.

    Bit s of `sums` is set if some subset sums to s. The search stops as soon as `target` is reachable, and
    backtracking uses as few of the later lengths as possible.
    """
    sums, mask, history = 1, (2 << target) - 1, []
    for length, count in length_counts:
        history.append((length, sums))
        for _ in range(min(count, target // length)):
            sums |= (sums << length) & mask
        if sums >> target:
            break
    counts, remaining = {}, sums.bit_length() - 1
    for length, previous_sums in reversed(history):
        while not previous_sums >> remaining & 1:
            counts[length] = counts.get(length, 0) + 1
            remaining -= length
    return counts


class _PiecePool:
    """Buffer of pieces waiting to be packed, indexed by length."""

    def __init__(self):
        self.n_tokens = 0
        self._lengths: list[int] = []
        self._pieces: dict[int, deque[Piece]] = {}

    def add(self, piece: Piece) -> None:
        """Add a piece to the pool."""
        length = len(piece.ids)
        if length not in self._pieces:
            insort(self._lengths, length)
            self._pieces[length] = deque()
        self._pieces[length].append(piece)
        self.n_tokens += length

    def take_sequence(self, capacity: int, max_slack: int) -> list[Piece]:
        """Pop the longest piece and the pieces that best fill the remaining capacity.

        Longer pieces are tried first because shorter ones are easier to fit later.
        """
        sequence = [self._take(self._lengths[-1])]
        slack = capacity - len(sequence[0].ids)
        eligible = reversed(self._lengths[: bisect_right(self._lengths, slack)])
        for length, count in solve_subset_sum(
            ((length, len(self._pieces[length])) for length in eligible), slack
        ).items():
            sequence += [self._take(length) for _ in range(count)]
            slack -= length * count
        if slack > max_slack and self._lengths:
            head, tail = self._take(self._lengths[-1]).cut(slack)
            sequence.append(head)
            self.add(tail)
        return sequence

    def _take(self, length: int) -> Piece:
        piece = self._pieces[length].popleft()
        if not self._pieces[length]:
            del self._pieces[length], self._lengths[bisect_left(self._lengths, length)]
        self.n_tokens -= length
        return piece


def fill_sequences(
    documents: Iterable[Piece], capacity: int, max_slack: int
) -> Iterator[list[Piece]]:
    """Pack a stream of whole documents, yielding the pieces of each sequence."""
    pool = _PiecePool()
    for piece in documents:
        while len(piece.ids) > capacity:
            head, piece = piece.cut(capacity)
            yield [head]
        # Copy the tail: a view would keep a long document's entire token array in memory while it is in the pool.
        pool.add(piece._replace(ids=piece.ids.copy()) if piece.start else piece)
        while pool.n_tokens > _SEQUENCES_IN_POOL * capacity:
            yield pool.take_sequence(capacity, max_slack)
    while pool.n_tokens:
        yield pool.take_sequence(capacity, max_slack)


def _encode_documents(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, separator_id: int
) -> Iterator[Piece]:
    separator = np.array(separator_id, ID_TYPE).tobytes()
    for docs in (
        batch[chunk] for batch in batches for chunk in slice_texts(batch["text"])
    ):
        for document_id, encoded in zip(
            docs["doc_id"].to_pylist(), encode_texts(vocabulary, docs["text"])
        ):
            ids = np.frombuffer(encoded.as_py() + separator, ID_TYPE)
            yield Piece(document_id, len(ids), 0, ids)


def _assign_offsets(sequences: Iterable[list[Piece]], first_id: int) -> Iterator[tuple]:
    for sequence_id, pieces in enumerate(sequences, first_id):
        offset = 0
        for piece in pieces:
            yield piece.doc_id, piece.start, len(
                piece.ids
            ), piece.doc_tokens, sequence_id, offset, piece.ids.tobytes()
            offset += len(piece.ids)


def _pack_shard(
    vocabulary: Vocabulary,
    separator_id: int,
    capacity: int,
    max_slack: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    documents = _encode_documents(
        chain([first_batch], batches), vocabulary, separator_id
    )
    rows = _assign_offsets(
        fill_sequences(documents, capacity, max_slack),
        first_batch["shard"][0].as_py() << 32,
    )
    while batch_rows := list(islice(rows, _PIECES_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*batch_rows))), schema=_PIECE_SCHEMA)
