"""Array expressions for processing matches within a row, without a shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark does not eliminate common subexpressions in array functions."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of `values` with the associative function `combine`.

    The stride doubles on each pass, for O(n log n) work. Appending one element at a time would instead copy the
    array n times.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        def combine_at_index(value: Column, index: Column) -> Column:
            return when(index < stride, value).otherwise(
                combine(get(acc, index - stride), value)
            )

        return transform(acc, combine_at_index)

    def scan(items: Column) -> Column:
        passes = sequence(lit(0), log2(greatest(size(items), lit(1))).cast("int"))
        return aggregate(
            transform(passes, lambda exponent: F.pow(lit(2), exponent).cast("int")),
            items,
            scan_step,
        )

    return let(values, scan)


def find_match_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """Return the `start` and `end` of each leftmost, non-overlapping match, with the `value` of the given capture group.

    Offsets are zero-based, end-exclusive and in code points. They are the cumulative lengths of the matches and gaps.
    """

    def make_span(value: Column, end: Column) -> Column:
        return struct(
            (end - length(value)).alias("start"), end.alias("end"), value.alias("value")
        )

    def compute_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        offset_deltas = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = zip_with(
            matches,
            prefix_scan(offset_deltas, lambda acc, delta: acc + delta),
            make_span,
        )
        if group:
            values = regexp_extract_all(text, lit(pattern), group)
            spans = zip_with(
                spans, values, lambda span, value: span.withField("value", value)
            )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), compute_spans)
