"""Parse messages into points.

A payload is a valid *point* if its UTF-8 text starts with two finite decimal numbers separated by a single space.
Any further space-delimited fields are ignored.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, split_part, try_validate_utf8

from tallymill.functions.parsing import is_finite, to_double
from tallymill.operators.columns import evaluate_once


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add the parsed `x` and `y` columns and an `is_point` validity flag to each message."""
    text = try_validate_utf8(col("payload").cast("string"))
    x, y = (to_double(split_part(text, lit(" "), lit(position))) for position in (1, 2))
    parsed = evaluate_once(evaluate_once(messages, "x", x), "y", y)
    return parsed.withColumn(
        "is_point", coalesce(is_finite(col("x")) & is_finite(col("y")), lit(False))
    )


def parse_points(messages: DataFrame) -> DataFrame:
    """Return the valid messages, replacing `payload` with the parsed `x` and `y` columns."""
    return (
        validate_messages(messages).where(col("is_point")).drop("payload", "is_point")
    )
