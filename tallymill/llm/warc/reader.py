"""Read gzipped WARC archives in byte ranges, so that large files can be split across parallel tasks."""

import re
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallymill import settings
from tallymill.llm.warc.members import Archive
from tallymill.llm.warc.records import (
    HEAD_END,
    PAGE_ID,
    REFERS_TO_PAGE_ID,
    digest,
    resolve_filesystem,
    parse_head,
)

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "status": pa.int64(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)

_MIN_RANGE_BYTES = 2**18
_MAX_RANGE_BYTES = 2**26
_BATCH_BYTES = 2**23
_RECORD_OVERHEAD_BYTES = 2**11


def read_archives(
    spark: SparkSession,
    path: str,
    range_bytes: int | None = None,
    skip_damaged: bool = False,
) -> DataFrame:
    """Read the `.warc.gz` files at or below `path` into a DataFrame with `RECORD_SCHEMA`, one row per record.

    Files are split into ranges of `range_bytes`; the default targets two ranges per core, capped at 64 MB. Each task
    reads the gzip members that start in its ranges, holding one in memory at a time. Corrupt data raises an error
    unless `skip_damaged` is set.

    `payload` is the body for HTTP messages and the whole content block otherwise; `payload_bytes` and `payload_digest`
    are computed from it. Revisit records have no payload, so both values come from their headers and describe the
    referenced payload. Missing fields are null.
    """
    files_df = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    n_files, n_bytes = files_df.agg(count("*"), zeroifnull(F.sum("length"))).first()
    target_range_bytes = n_bytes // (2 * settings.get_parallelism(spark))
    range_bytes = range_bytes or min(
        max(target_range_bytes, _MIN_RANGE_BYTES), _MAX_RANGE_BYTES
    )

    starts = explode(
        sequence(lit(0), greatest(col("length") - 1, lit(0)), lit(range_bytes))
    )
    end = least(col("start") + range_bytes, "length")
    ranges_df = files_df.withColumn("start", starts).select(
        "path", "start", end.alias("end")
    )
    n_partitions = (
        n_bytes // max(range_bytes, _MIN_RANGE_BYTES)
        + min(n_files, settings.get_parallelism(spark))
        or 1
    )
    return ranges_df.repartition(n_partitions).mapInArrow(
        partial(_read_ranges, skip_damaged), from_arrow_schema(RECORD_SCHEMA)
    )


def _parse_int64(text: str | None) -> int | None:
    return (
        int(text)
        if text
        and re.fullmatch(r"-?[0-9]{1,19}", text)
        and -(2**63) <= int(text) < 2**63
        else None
    )


def _record_to_row(headers: dict[str, str], block: bytes) -> dict:
    status, http_headers, payload = None, {}, block
    if headers.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(HEAD_END)
        status_line, http_headers = parse_head(head)
        status = _parse_int64(status_line.partition(" ")[2][:3])
    if headers["warc-type"] == "revisit":
        declared_digest = (
            headers.get("warc-payload-digest", "").rpartition(":")[2] or None
        )
        payload_fields = {
            "payload_bytes": _parse_int64(http_headers.get("content-length")),
            "payload_digest": declared_digest,
        }
    else:
        payload_fields = {
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": digest(payload),
        }
    return {
        "record_type": headers["warc-type"],
        "url": headers.get("warc-target-uri"),
        "page_id": _parse_int64(headers.get(PAGE_ID.lower())),
        "refers_to": _parse_int64(headers.get(REFERS_TO_PAGE_ID.lower())),
        "headers": headers,
        "http_headers": http_headers,
        "status": status,
        **payload_fields,
    }


def _read_ranges(
    skip_damaged: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for split in (row for batch in batches for row in batch.to_pylist()):
        fs, file_path = resolve_filesystem(split["path"])
        with fs.open_input_file(file_path) as file:
            for member in Archive(file, split["path"]).members(
                split["start"], split["end"], skip_damaged
            ):
                for headers, block in member.records:
                    rows.append(
                        {
                            "path": split["path"],
                            "offset": member.start,
                            **_record_to_row(headers, block),
                        }
                    )
                    n_bytes += len(block) + _RECORD_OVERHEAD_BYTES
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
