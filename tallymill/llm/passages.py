"""Deduplicate passages across documents using difference-cover anchors, keeping the earliest document's copy.

A difference cover is a set of residues modulo a period such that every residue is the difference of two members.
Wherever two copies of a window start, some shift smaller than the period therefore aligns both with cover positions.
This makes it sufficient to hash *anchors*, short windows at the cover positions: every duplicate window contains an
aligned anchor that occurs twice. Only these anchors are extended, left and right, to the full windows around them.

All occurrences of an anchor are extended at once and matched by grouping rather than by pairwise comparison. The cost
is linear in the number of documents sharing a passage, and each document is matched with whichever earlier document
gives the longest match.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_set,
    get,
    ifnull,
    lit,
    sort_array,
    struct,
    when,
)
from xxhash import xxh3_64_digest, xxh3_128_digest

from tallymill.llm.batches import make_arrow_udf, slice_texts
from tallymill.llm.frames import (
    add_struct_fields,
    join_results,
    doc_id,
    text_hash,
    unique_column_name,
    utf8,
)
from tallymill.operators.joins import lookup_join
from tallymill.operators.staging import stage

# Six residues cover this period, so a fifth of the positions are anchors. Longer periods give diminishing returns.
_MAX_PERIOD = 31
_ANCHOR_SCHEMA = (
    "anchor bigint, doc_id bigint, position int, is_repeat boolean, recurs boolean"
)
_WINDOW_SCHEMA = "high bigint, low bigint, doc_id bigint, text_hash bigint, position int, is_repeat boolean"
_REMOVAL_SCHEMA = "rest binary, n_words bigint, n_removed bigint, removed array<struct<start int, end int>>"


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a smallest set of residues whose pairwise differences cover every residue modulo `period`."""
    candidates = (
        (0, *others)
        for size in count()
        for others in combinations(range(1, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


@dataclass(frozen=True)
class Anchoring:
    """Anchor positions and length, chosen so that any two copies of a window share an anchor."""

    window_words: int
    period: int
    cover: tuple[int, ...]

    @classmethod
    def for_windows_of(cls, window_words: int) -> "Anchoring":
        """Build the anchoring for a window size. Anchors span over a third of a window to limit false positives."""
        if window_words < 1:
            raise ValueError("A window has at least one word.")
        period = min(_MAX_PERIOD, max(1, 2 * window_words // 3))
        return cls(window_words, period, difference_cover(period))

    @property
    def anchor_words(self) -> int:
        """The maximum anchor length that still fits in a window after the largest shift."""
        return self.window_words - self.period + 1

    def positions(self, n_words: int) -> np.ndarray:
        """Return the anchor start positions for a text. Texts shorter than a window have no anchors."""
        starts = (
            np.arange(0, n_words, self.period)[:, np.newaxis] + self.cover
        ).ravel()
        return starts[
            (starts + self.anchor_words <= n_words) & (n_words >= self.window_words)
        ].astype(np.int32)


def remove_repeated_passages(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Remove from `text` every window of `window_words` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization, using 128-bit hashes of whole windows. All
    windows are matched against the original input. Adds `n_words` (before removal), `n_removed`, and `removed`: the
    zero-based, half-open word spans as `start` and `end`. Whitespace around the remaining words is preserved.

    Text with nothing to remove is returned unchanged, including null. Duplicates within a document, or between rows
    with the same id, are kept. Rows with a null id are neither modified nor matched against. Texts are processed in
    full regardless of length. Other columns are preserved unless their names collide with an output column. Empty
    input returns an empty DataFrame.
    """
    anchoring = Anchoring.for_windows_of(window_words)
    texts = docs.select(doc_id(), text_hash(), utf8().alias("text")).where(
        col("doc_id").isNotNull()
    )

    anchors = stage(
        _merge_positions_into_spans(
            _find_shared_anchors(texts, anchoring), col("doc_id"), anchoring.period
        )
    )
    anchored = lookup_join(
        texts, anchors.select(col("key").alias("doc_id"), "value"), ["doc_id"]
    )
    duplicates = stage(
        _merge_positions_into_spans(
            _find_duplicate_windows(anchored, anchoring),
            struct("doc_id", "text_hash"),
            1,
        )
    )

    spans_col = unique_column_name(docs, "_spans")
    result = make_arrow_udf(partial(_cut, window_words), _REMOVAL_SCHEMA)(
        utf8(), spans_col
    )
    text = coalesce(result["rest"].cast("string"), col("text")).alias("text")
    fields = struct(
        text,
        *(result[field].alias(field) for field in ("n_words", "n_removed", "removed"))
    )
    return add_struct_fields(
        join_results(docs, struct(doc_id(), text_hash()), duplicates, spans_col), fields
    ).drop(spans_col)


def _find_shared_anchors(texts: DataFrame, anchoring: Anchoring) -> DataFrame:
    """Return one occurrence per text of each anchor that appears in multiple documents.

    Within each chunk of a few megabytes, only the first document's occurrence is shuffled by anchor alone, with a
    `recurs` flag. The others are known duplicates and are salted by document, so common passages create no hot keys.
    """
    anchors = texts.mapInArrow(partial(_hash_anchors, anchoring), _ANCHOR_SCHEMA)
    by_anchor = _salted_hash_window("anchor")
    is_shared = F.max("recurs").over(by_anchor) | (
        F.min("doc_id").over(by_anchor) < F.max("doc_id").over(by_anchor)
    )
    return anchors.withColumn("has_company", is_shared).where(
        col("is_repeat") | col("has_company")
    )


def _find_duplicate_windows(texts: DataFrame, anchoring: Anchoring) -> DataFrame:
    """Return the extended windows that also occur in an earlier document.

    Duplicates already detected within their chunk are salted as in `_find_shared_anchors`.
    """
    windows = texts.mapInArrow(partial(_extend_anchors, anchoring), _WINDOW_SCHEMA)
    with_first_id = windows.withColumn(
        "first_id", F.min("doc_id").over(_salted_hash_window("high", "low"))
    )
    return with_first_id.where(col("is_repeat") | (col("doc_id") > col("first_id")))


def _salted_hash_window(*hash_cols: str) -> WindowSpec:
    return Window.partitionBy(*hash_cols, when(col("is_repeat"), col("doc_id")))


def _merge_positions_into_spans(df: DataFrame, key: Column, max_gap: int) -> DataFrame:
    """Merge each `key`'s `position`s that are at most `max_gap` apart into a `value` array of (`first`, `last`) spans.

    The size of the collected arrays is bounded by the text's word count.
    """
    grouped = df.groupBy(key.alias("key")).agg(
        sort_array(collect_set("position")).alias("positions")
    )

    def find_bounds(direction: int) -> Column:
        def is_boundary(position: Column, index: Column) -> Column:
            return ifnull(
                F.abs(get("positions", index + direction) - position) > max_gap,
                lit(True),
            )

        return F.filter("positions", is_boundary)

    return grouped.select(
        "key",
        arrays_zip(find_bounds(-1).alias("first"), find_bounds(1).alias("last")).alias(
            "value"
        ),
    )


def _hash_windows(
    hash_fn: Callable[[bytes], bytes],
    words: list[bytes],
    starts: np.ndarray,
    length: int,
) -> list[bytes]:
    """Hash the window of `length` words at each start position."""
    joined = b" ".join([b"", *words, b""])
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == ord(" "))
    return [
        hash_fn(joined[start:end])
        for start, end in zip(spaces[starts].tolist(), spaces[starts + length].tolist())
    ]


def _expand_to_duplicates(
    starts: np.ndarray, digests: list[bytes], stretches: list[dict]
) -> np.ndarray:
    """Return the start positions inside the given spans, plus any others in the text that share a digest with them."""
    bounds = np.searchsorted(
        starts, [(span["first"], span["last"] + 1) for span in stretches]
    ).tolist()
    span_digests = {digest for low, high in bounds for digest in digests[low:high]}
    return starts[np.fromiter(map(span_digests.__contains__, digests), bool)]


def _coverage_mask(starts: np.ndarray, length: int, n_positions: int) -> np.ndarray:
    """Return a boolean mask of the positions covered by any [start, start + length). `starts` must be sorted."""
    indices = np.arange(n_positions)
    return np.searchsorted(starts, indices, side="right") > np.searchsorted(
        starts, indices - length, side="right"
    )


def _iter_distinct_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch and yield it in chunks of a few megabytes. Duplicate rows share the same result."""
    for batch in batches:
        distinct = batch.filter(
            ~batch.select(["doc_id", "text_hash"]).to_pandas().duplicated().to_numpy()
        )
        yield from (distinct[chunk] for chunk in slice_texts(distinct["text"]))


def _occurrences(
    docs: pa.RecordBatch, digest_maps: Iterable[dict[bytes, int]], hash_cols: list[str]
) -> pd.DataFrame:
    """Return one row per text and digest.

    Rows are flagged if the digest also occurs in this chunk under a smaller id (`is_repeat`) or a larger id (`recurs`).
    """
    digests, positions = zip(
        *(
            (b"".join(mapping), np.fromiter(mapping.values(), np.int32))
            for mapping in digest_maps
        )
    )
    pdf = pd.DataFrame(
        np.frombuffer(b"".join(digests), np.int64).reshape(-1, len(hash_cols)),
        columns=hash_cols,
    )
    for name in ("doc_id", "text_hash"):
        pdf[name] = np.repeat(docs[name].to_numpy(), list(map(len, positions)))
    ids_by_hash = pdf.groupby(hash_cols, sort=False)["doc_id"]
    is_repeat = pdf["doc_id"] > ids_by_hash.transform("min")
    recurs = pdf["doc_id"] < ids_by_hash.transform("max")
    return pdf.assign(
        position=np.concatenate(positions), is_repeat=is_repeat, recurs=recurs
    )


def _hash_anchors(
    anchoring: Anchoring, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def index_anchors(words: list[bytes]) -> dict[bytes, int]:
        starts = anchoring.positions(len(words))
        return dict(
            zip(
                _hash_windows(xxh3_64_digest, words, starts, anchoring.anchor_words),
                starts.tolist(),
            )
        )

    for docs in _iter_distinct_chunks(batches):
        pdf = _occurrences(
            docs,
            map(index_anchors, map(bytes.split, docs["text"].to_pylist())),
            ["anchor"],
        )
        yield pa.RecordBatch.from_pandas(pdf.drop(columns="text_hash"), nthreads=1)


def _extend_anchors(
    anchoring: Anchoring, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def index_windows(words: list[bytes], stretches: list[dict]) -> dict[bytes, int]:
        anchors = anchoring.positions(len(words))
        shared = _expand_to_duplicates(
            anchors,
            _hash_windows(xxh3_64_digest, words, anchors, anchoring.anchor_words),
            stretches,
        )
        n_windows = len(words) - anchoring.window_words + 1
        starts = np.flatnonzero(
            _coverage_mask(shared - anchoring.period + 1, anchoring.period, n_windows)
        )
        return dict(
            zip(
                _hash_windows(xxh3_128_digest, words, starts, anchoring.window_words),
                starts.tolist(),
            )
        )

    for docs in _iter_distinct_chunks(batches):
        digest_maps = map(
            index_windows,
            map(bytes.split, docs["text"].to_pylist()),
            docs["value"].to_pylist(),
        )
        yield pa.RecordBatch.from_pandas(
            _occurrences(docs, digest_maps, ["high", "low"]).drop(columns="recurs"),
            nthreads=1,
        )


def _cut(window_words: int, text: bytes, stretches: list[dict] | None) -> tuple:
    """Remove duplicate windows from `text` and return a `_REMOVAL_SCHEMA` row.

    `stretches` holds the spans of the windows' start positions. Each word is removed with its trailing whitespace.
    """
    codes = np.frombuffer(b" " + text, np.uint8)
    is_space = (codes == ord(" ")) | ((codes >= ord("\t")) & (codes <= ord("\r")))
    offsets = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    n_words = len(offsets) - 1
    if not stretches:
        return None, n_words, 0, []
    starts = np.arange(n_words - window_words + 1)
    duplicates = _expand_to_duplicates(
        starts,
        _hash_windows(xxh3_128_digest, text.split(), starts, window_words),
        stretches,
    )
    is_removed = _coverage_mask(duplicates, window_words, n_words)
    bounds = np.flatnonzero(np.diff(is_removed, prepend=False, append=False)).tolist()
    keep_offsets = [0, *offsets[bounds], len(text)]
    deduped = b"".join(
        text[start:end] for start, end in zip(keep_offsets[::2], keep_offsets[1::2])
    )
    return (
        deduped.rstrip() if is_removed[-1] else deduped,
        n_words,
        int(is_removed.sum()),
        list(zip(bounds[::2], bounds[1::2])),
    )
