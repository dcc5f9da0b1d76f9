"""Write pages to WARC archives, deduplicating payloads with revisit records."""

import datetime
import gzip
import string
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, sha2, struct, unhex, when

from tallymill.llm.batches import slice_texts
from tallymill.llm.frames import utf8
from tallymill.llm.warc.records import (
    HEAD_END,
    PAGE_ID,
    REFERS_TO_PAGE_ID,
    digest,
    format_head,
    resolve_filesystem,
)
from tallymill.operators.joins import lookup_join
from tallymill.operators.staging import stage, store
from tallymill.sources import filesystem

# WARC 1.1 profile URI for revisit records with an identical payload digest.
_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime.datetime | None = None,
) -> int:
    """Write one WARC record per (`page_id`, `url`, `html`) row to a new or empty folder and return the record count.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest ID is written as a response
    record, and its duplicates as revisit records that reference it and contain only the HTTP headers, including the
    payload length. Rows tied for the lowest ID are all responses, and null IDs sort last. Null HTML becomes an empty
    payload, a null URL becomes `about:blank`, and invalid URL characters are percent-encoded. Payloads are never
    truncated. Other columns are ignored, and empty input produces no archive files.

    Each task attempt writes a hidden temporary file. Only files from attempts that Spark accepted are committed by
    renaming, so failed or speculative attempts cannot duplicate or drop records.
    """
    spark = pages_df.sparkSession
    if filesystem.list_paths(spark, folder):
        raise FileExistsError(f"{folder} is not empty; choose another path.")
    payload = utf8("html")
    dedup_key = when(length(payload) >= min_revisit_bytes, unhex(sha2(payload, 256)))
    df = pages_df.select(
        col("page_id").cast("bigint"),
        "url",
        payload.alias("payload"),
        dedup_key.alias("content"),
    )

    original = F.min(when(col("page_id").isNotNull(), struct("page_id", "url")))
    groups_df = (
        df.dropna(subset="content")
        .groupBy("content")
        .agg(original.alias("original"), count("*").alias("n"))
    )
    originals = stage(groups_df.where(col("n") > 1).drop("n"))
    records_df = lookup_join(df, originals, ["content"], "left").drop("content")

    filesystem.touch(spark, f"{folder}/_STARTED")
    date = (
        (captured_at or datetime.datetime.now())
        .astimezone(datetime.timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    output_uri = filesystem.qualify_path(spark, folder)
    manifest_df = store(
        records_df.mapInArrow(
            partial(_write_file, output_uri, date), "name string, n bigint"
        )
    )
    n_records = (
        manifest_df.mapInArrow(partial(_commit_files, output_uri), "n bigint")
        .agg(F.sum("n"))
        .first()[0]
        or 0
    )
    filesystem.touch(spark, f"{folder}/_SUCCESS")
    return n_records


def _target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=string.punctuation)


def _record_id(page: dict, payload_digest: str, date: str) -> str:
    name = f"{_target_uri(page['url'])} {page['page_id']} {payload_digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _build_gzip_member(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    payload_digest = digest(page["payload"])
    block = format_head(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page, payload_digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        PAGE_ID: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None or original["page_id"] == page["page_id"]:
        block += payload
    else:
        headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _IDENTICAL_PAYLOAD,
            "WARC-Refers-To": _record_id(original, payload_digest, date),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            REFERS_TO_PAGE_ID: original["page_id"],
        }
    record = (
        format_head("WARC/1.1", {**headers, "Content-Length": len(block)})
        + block
        + HEAD_END
    )
    return gzip.compress(record, compresslevel=4, mtime=0)


def _write_file(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    fs, root = resolve_filesystem(folder)
    file_stem = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}"
    n_records = 0
    with fs.open_output_stream(f"{root}/_{file_stem}", compression=None) as stream:
        for batch in chain([first_batch], batches):
            for row_slice in slice_texts(batch["payload"]):
                stream.write(
                    b"".join(
                        _build_gzip_member(page, date)
                        for page in batch[row_slice].to_pylist()
                    )
                )
            n_records += len(batch)
    yield pa.record_batch({"name": [file_stem], "n": [n_records]})


def _commit_files(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = resolve_filesystem(folder)
    for batch in batches:
        for file_stem in batch["name"].to_pylist():
            if (
                fs.get_file_info(f"{root}/{file_stem}.warc.gz").type
                == FileType.NotFound
            ):
                fs.move(f"{root}/_{file_stem}", f"{root}/{file_stem}.warc.gz")
        yield batch.select(["n"])
