"""Parsing and validation of raw access log lines.

A valid *request* is a line in the format below, with a valid timestamp and a byte count under 2^31. Duplicate lines
count as separate requests.

    host - - [25/Oct/2021:02:35:26 -0400] "GET /path HTTP/1.0" 200 4457
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    find_in_set,
    lit,
    split,
    timestamp_seconds,
    when,
)

from tallymill.functions.text import full_match
from tallymill.operators.columns import evaluate_once
from tallymill.sources.quarantine import select_accepted

SECONDS_PER_DAY = 86400

# Common Log Format without user names. A bytes field ending in a dash also matches, to get its own rejection reason.
_LINE = r'\S+ - - \[\S+ [+-]\d+\] "[A-Z]+ \S+ HTTP/\d\.\d" \d+ (?:\d+|\d*-)'
# Fields contain no spaces, so one regex match and one split replace a separate match per field.
_HOST, _TIME, _ZONE, _PATH, _BYTES = 0, 3, 4, 6, 9

_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
_TIME_FIELD = (
    rf"\[\d\d/(?:{'|'.join(_MONTHS)})/(?!0000)\d{{4}}:(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
)
_ZONE_FIELD = r"[+-](?:(?:0\d|1[0-7])[0-5]\d|1800)\]"


def _with_fields(lines: DataFrame) -> DataFrame:
    return evaluate_once(
        lines, "fields", when(full_match(col("line"), _LINE), split("line", " "))
    )


def _field(index: int) -> Column:
    return col("fields")[index]


def _parse_local_time(time_field: Column) -> Column:
    """Parse a field such as `[25/Oct/2021:02:35:26` into a `timestamp_ntz`, or null if the date or time is invalid."""
    month = find_in_set(time_field.substr(5, 3), lit(",".join(_MONTHS))).cast("string")
    date_str = concat_ws("-", time_field.substr(9, 4), month, time_field.substr(2, 2))
    return when(
        full_match(time_field, _TIME_FIELD),
        concat_ws(" ", date_str, time_field.substr(14, 8)).try_cast("timestamp_ntz"),
    )


def _parse_offset_seconds(zone_field: Column) -> Column:
    """Parse a field such as `-0400]` into a UTC offset in seconds."""
    seconds = (
        zone_field.substr(2, 2).try_cast("int") * 3600
        + zone_field.substr(4, 2).try_cast("int") * 60
    )
    return when(
        full_match(zone_field, _ZONE_FIELD),
        when(zone_field.startswith("-"), -1).otherwise(1) * seconds,
    )


def validate_requests(lines: DataFrame) -> DataFrame:
    """Parse each line into request columns and set a rejection `reason` on invalid lines.

    Adds `host`, `path`, `bytes` and four time columns, all independent of the session time zone: `log_date` and
    `local_time` as logged, `request_time` (the local time interpreted as UTC), and `utc_time` (the offset-adjusted
    instant, or null if the offset is malformed).
    """
    parsed_df = evaluate_once(
        _with_fields(lines), "local_time", _parse_local_time(_field(_TIME))
    )
    local_time = col("local_time")
    n_bytes = _field(_BYTES).try_cast("int")
    local_epoch_seconds = (local_time - lit("1970-01-01").cast("timestamp_ntz")).cast(
        "bigint"
    )
    reason = (
        when(col("fields").isNull(), "no_match")
        .when(_field(_BYTES).endswith("-"), "no_bytes")
        .when(local_time.isNull(), "bad_time")
        .when(n_bytes.isNull(), "bytes_too_large")
    )
    columns = {
        "host": _field(_HOST),
        "log_date": local_time.cast("date"),
        "request_time": timestamp_seconds(local_epoch_seconds),
        "utc_time": timestamp_seconds(
            local_epoch_seconds - _parse_offset_seconds(_field(_ZONE))
        ),
        "path": _field(_PATH),
        "bytes": n_bytes,
        "reason": reason,
    }
    return parsed_df.withColumns(columns).drop("fields")


def parse_requests(lines: DataFrame) -> DataFrame:
    """Return only valid requests, with the columns from `validate_requests`."""
    return select_accepted(validate_requests(lines))


def timed_requests(lines: DataFrame) -> DataFrame:
    """Return `host`, `local_time`, `utc_time`, `path` and `bytes` for each valid request."""
    return parse_requests(lines).select(
        "host", "local_time", "utc_time", "path", "bytes"
    )


def parse_transfers(lines: DataFrame) -> DataFrame:
    """Return `host` and `bytes` for each otherwise valid line, skipping timestamp validation."""
    transfers = _with_fields(lines).select(
        _field(_HOST).alias("host"), _field(_BYTES).try_cast("int").alias("bytes")
    )
    return transfers.where(col("bytes").isNotNull())
