"""Parsing and validation of raw observation lines.

A *record* is a line of exactly eight comma-separated, unquoted fields. Nothing is trimmed and empty fields are null.
Temperatures are in tenths of a degree Celsius, and a null `qflag` means that the quality check passed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, nullif, size, split, when

from tallymill.functions.parsing import compact_date, to_integer
from tallymill.operators.columns import evaluate_once

# The fields of a record, in order.
FIELDS = (
    "station",
    "obs_date",
    "observation",
    "obs_value",
    "mflag",
    "qflag",
    "sflag",
    "obstime",
)
TENTHS_PER_DEGREE = 10


def _split_fields(lines: DataFrame) -> DataFrame:
    with_fields = evaluate_once(lines, "fields", split("line", ","))
    columns = [
        nullif(get("fields", index), lit("")).alias(name)
        for index, name in enumerate(FIELDS)
    ]
    parsed = with_fields.select(
        "file_name",
        "line",
        (size("fields") == len(FIELDS)).alias("is_record"),
        *columns,
    )
    return parsed.withColumn("obs_value", to_integer(col("obs_value"), "int"))


def parse_records(lines: DataFrame, *observation_types: str) -> DataFrame:
    """Parse lines into records, optionally filtered to the given `observation_types`.

    `obs_date` remains a raw string, and `obs_value` is null unless it is a valid 32-bit integer.
    """
    if not observation_types:
        return _split_fields(lines).where("is_record").select(*FIELDS)
    # A substring match on the raw line is much cheaper than splitting it, and filters out most irrelevant lines.
    prefilter = lit(False)
    for observation_type in observation_types:
        prefilter |= col("line").contains(f",{observation_type},")
    return parse_records(lines.where(prefilter)).where(
        col("observation").isin(*observation_types)
    )


def filter_unflagged(records: DataFrame) -> DataFrame:
    """Return the records that have no quality flag."""
    return records.where(col("qflag").isNull())


def validate_observations(lines: DataFrame) -> DataFrame:
    """Return each line with its eight typed fields and a `reason` if it is invalid. Flagged records count as valid."""
    typed = evaluate_once(_split_fields(lines), "day", compact_date(col("obs_date")))
    reason = (
        when(~col("is_record"), "wrong_field_count")
        .when(col("station").isNull(), "no_station")
        .when(col("observation").isNull(), "no_observation")
        .when(col("day").isNull(), "bad_date")
        .when(col("obs_value").isNull(), "bad_value")
    )
    return typed.withColumn("obs_date", col("day")).select(
        "file_name", "line", *FIELDS, reason.alias("reason")
    )
