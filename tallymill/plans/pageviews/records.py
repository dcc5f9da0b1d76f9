"""Parse raw page view lines into typed rows.

Fields are delimited by single spaces and are never quoted, so a title may start with a literal quote. There are two
formats. *Hourly* lines contain `language title views bytes` and take their hour from the file name. *Timed* lines
have an extra leading field, the time `slot`.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, element_at, split, when

from tallymill.functions.text import base_name, full_match
from tallymill.operators.columns import evaluate_once

HOURLY_FOLDER = "hourly/"
TIMED_FOLDER = "timed/"
ENGLISH = "en"

_FIELD_PATTERN = "[^ ]+"
# Up to 18 digits always fit in a 64-bit integer.
_COUNT_PATTERN = r"\d{1,18}"
_HOUR_KEY_LENGTH = len("YYYYMMDD-HH")


def _hourly_line_pattern(language: str | None = None) -> str:
    """Build the hourly line regex. Embedding `language` rejects other languages early, before lines are split."""
    return " ".join(
        [
            _FIELD_PATTERN if language is None else re.escape(language),
            _FIELD_PATTERN,
            _COUNT_PATTERN,
            _COUNT_PATTERN,
        ]
    )


def _timed_line_pattern(language: str | None = None) -> str:
    return f"{_FIELD_PATTERN} {_hourly_line_pattern(language)}"


def filter_by_folder(lines: DataFrame, folder: str) -> DataFrame:
    """Return the lines from files under `folder`. The input has one folder per line format."""
    return lines.where(col("file_name").startswith(folder))


def _hour_key_from_file_name() -> Column:
    """Extract YYYYMMDD-HH from a file name such as `pagecounts-20210228-130000.gz`."""
    return base_name(col("file_name")).substr(len("pagecounts-") + 1, _HOUR_KEY_LENGTH)


def _with_fields(lines: DataFrame, is_valid: Column) -> DataFrame:
    return evaluate_once(lines, "fields", when(is_valid, split("line", " ")))


def _pageview_columns() -> list[Column]:
    """Return typed columns for the last four fields, which are common to both formats."""
    language, title, views, size_bytes = (
        element_at("fields", position) for position in (-4, -3, -2, -1)
    )
    return [
        language.alias("language"),
        title.alias("title"),
        views.cast("bigint").alias("views"),
        size_bytes.cast("bigint").alias("bytes"),
    ]


def _parse_valid_lines(lines: DataFrame, pattern: str) -> DataFrame:
    return _with_fields(lines, full_match(col("line"), pattern)).where(
        col("fields").isNotNull()
    )


def parse_hourly(lines: DataFrame, language: str | None = None) -> DataFrame:
    """Parse valid hourly lines into `hour_key`, `language`, `title`, `views` and `bytes`, optionally for one language."""
    return _parse_valid_lines(lines, _hourly_line_pattern(language)).select(
        _hour_key_from_file_name().alias("hour_key"), *_pageview_columns()
    )


def parse_timed(lines: DataFrame, language: str | None = None) -> DataFrame:
    """Parse valid timed lines into `slot`, `language`, `title`, `views` and `bytes`, optionally for one language."""
    return _parse_valid_lines(lines, _timed_line_pattern(language)).select(
        col("fields")[0].alias("slot"), *_pageview_columns()
    )


def validate_pageviews(lines: DataFrame) -> DataFrame:
    """Parse lines of both formats into `hour_key` and page view columns, with a rejection `reason` for invalid lines."""
    line = col("line")
    file_name = col("file_name")
    is_hourly = file_name.startswith(HOURLY_FOLDER)
    is_timed = file_name.startswith(TIMED_FOLDER)
    is_valid = (is_hourly & full_match(line, _hourly_line_pattern())) | (
        is_timed & full_match(line, _timed_line_pattern())
    )
    hour_key = when(is_hourly, _hour_key_from_file_name()).otherwise(
        col("fields")[0].substr(1, _HOUR_KEY_LENGTH)
    )
    reason = when(~(is_hourly | is_timed), "unknown_layout").when(
        col("fields").isNull(), "bad_fields"
    )
    parsed = _with_fields(lines, is_valid)
    return parsed.select(
        "file_name",
        "line",
        hour_key.alias("hour_key"),
        *_pageview_columns(),
        reason.alias("reason"),
    )
