"""Parse and validate raw JSON lines into typed comments.

A valid comment is a line containing one JSON object with a string `subreddit` and a 64-bit integer `score`, quoted or
unquoted. No other field can cause a line to be rejected, and lines are not deduplicated.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from tallymill.functions.json_fields import (
    READERS,
    extract_single_object,
    parse_envelope,
)
from tallymill.operators.columns import evaluate_once
from tallymill.sources.quarantine import select_accepted

# Schema of the typed comments table, as a mapping of field name to data type.
COMMENT_FIELDS = {
    "archived": "boolean",
    "author": "string",
    "author_flair_css_class": "string",
    "author_flair_text": "string",
    "body": "string",
    "controversiality": "bigint",
    "created_utc": "string",
    "distinguished": "string",
    "downs": "bigint",
    "edited": "string",
    "gilded": "bigint",
    "id": "string",
    "link_id": "string",
    "name": "string",
    "parent_id": "string",
    "retrieved_on": "bigint",
    "score": "bigint",
    "score_hidden": "boolean",
    "subreddit": "string",
    "subreddit_id": "string",
    "ups": "bigint",
}


def _parse_json_fields(lines: DataFrame, field_types: Mapping[str, str]) -> DataFrame:
    """Parse the given fields from each line (null if missing or invalid) and flag JSON objects with `is_object`."""
    envelopes = evaluate_once(
        lines, "envelope", parse_envelope(col("line"), field_types)
    )
    objects = envelopes.withColumn("object", extract_single_object(col("envelope")))
    object_col = col("object")
    fields = struct(
        *(
            READERS[dtype](object_col[name]).alias(name)
            for name, dtype in field_types.items()
        )
    )
    parsed = evaluate_once(objects, "fields", fields)
    return parsed.select(
        "file_name", "line", object_col.isNotNull().alias("is_object"), "fields.*"
    )


def _rejection_reason() -> Column:
    return (
        when(~col("is_object"), "not_json_object")
        .when(col("subreddit").isNull(), "bad_subreddit")
        .when(col("score").isNull(), "bad_score")
    )


def validate_comments(lines: DataFrame, extra_fields: Sequence[str] = ()) -> DataFrame:
    """Parse `subreddit`, `score` and `extra_fields` from each line, with a rejection `reason` for invalid lines."""
    field_types = {
        name: COMMENT_FIELDS[name] for name in ("subreddit", "score", *extra_fields)
    }
    return (
        _parse_json_fields(lines, field_types)
        .withColumn("reason", _rejection_reason())
        .drop("is_object")
    )


def validate_full_comments(lines: DataFrame) -> DataFrame:
    """Validate lines as in `validate_comments`, parsing all fields for the typed table.

    To avoid data loss, string columns keep non-string values as JSON text. For example, `edited` is either false or a
    timestamp.
    """
    field_types = {
        name: "text" if dtype == "string" else dtype
        for name, dtype in COMMENT_FIELDS.items()
    }
    return (
        _parse_json_fields(lines, {**field_types, "subreddit": "string"})
        .withColumn("reason", _rejection_reason())
        .drop("is_object")
    )


def parse_comments(lines: DataFrame, extra_fields: Sequence[str] = ()) -> DataFrame:
    """Return `file_name`, `subreddit`, `score` and `extra_fields` for valid comments. Other fields are not decoded."""
    return select_accepted(validate_comments(lines, extra_fields))


def parse_replies(lines: DataFrame) -> DataFrame:
    """Return `id` and `parent_id` for every JSON object with an id.

    Invalid comments are included so that a bad score does not orphan their replies.
    """
    objects = _parse_json_fields(lines, {"id": "string", "parent_id": "string"})
    return objects.where(col("id").isNotNull()).select("id", "parent_id")
