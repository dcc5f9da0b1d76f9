"""Helpers for processing Arrow batches in chunks to bound a task's memory use."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_TEXT_BYTES_PER_CHUNK = 8 * 2**20
_PAIRS_PER_CHUNK = 2**19


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices over all items, each totalling at most `max_size`. An oversized item gets its own slice."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(cumulative_sizes):
        limit = cumulative_sizes[start] - sizes[start] + max_size
        stop = max(
            start + 1, int(np.searchsorted(cumulative_sizes, limit, side="right"))
        )
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array) -> Iterator[slice]:
    """Slice an array of non-null texts into chunks of a few megabytes, without splitting any text."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), _TEXT_BYTES_PER_CHUNK)


def iter_index_pairs(ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all index pairs `(i, j)` with `i < j < ends[i]`, as parallel arrays in chunks of bounded size."""
    positions = np.arange(len(ends))
    counts = ends - positions - 1
    for chunk in slice_by_size(counts, _PAIRS_PER_CHUNK):
        left = np.repeat(positions[chunk], counts[chunk])
        yield left, np.arange(len(left)) + np.repeat(
            ends[chunk] - np.cumsum(counts[chunk]), counts[chunk]
        )


def make_arrow_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to each row, converting only one row at a time to Python objects."""
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [func(*(value.as_py() for value in row)) for row in zip(*columns)],
            arrow_type,
        )

    return arrow_udf(process_batch, data_type)
