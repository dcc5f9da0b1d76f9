"""Strict parsers for string columns.

Spark's casts trim whitespace and accept values such as `1d` or `2020-1`; in raw feeds those must parse to null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, when

from tallymill.functions.text import full_match

_INTEGER = r"[+-]?\d+"
_DECIMAL = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"


def is_finite(number: Column) -> Column:
    """Return whether `number` is neither NaN nor infinite, or null for null input."""
    return F.abs(number) < float("inf")


def to_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer, returning null if it is malformed or overflows `data_type`."""
    return when(full_match(text, _INTEGER), text.try_cast(data_type))


def to_double(text: Column) -> Column:
    """Parse a decimal number with optional sign and exponent. Values that overflow a double become infinite."""
    return when(full_match(text, _DECIMAL), text.try_cast("double"))


def compact_date(text: Column) -> Column:
    """Parse a yyyyMMdd date, returning null for invalid dates, including year 0000."""
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(full_match(text, r"(?!0000)\d{8}"), iso_date.try_cast("date"))
