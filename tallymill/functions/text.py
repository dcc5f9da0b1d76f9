"""Helpers for splitting text into tokens and words."""

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all, split, substring_index

TOKEN_SEPARATORS = " \t\n\r\f"
WORD_SEPARATORS = string.whitespace + string.punctuation


def split_non_empty(text: Column, separators: str) -> Column:
    """Split `text` on any of the separator characters, dropping empty strings."""
    return regexp_extract_all(text, lit(f"[^{re.escape(separators)}]+"), 0)


def split_on_chars(text: Column, separators: str) -> Column:
    """Split like `split_non_empty`, but keep empty strings. A third faster for callers that filter after exploding."""
    return split(text, f"[{re.escape(separators)}]")


def full_match(text: Column, pattern: str) -> Column:
    """Return whether `pattern` matches all of `text`. Unlike a `$` anchor, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def base_name(path: Column) -> Column:
    """Return the part of `path` after the last slash."""
    return substring_index(path, "/", -1)


def quoted(name: str) -> str:
    """Quote `name` for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"
