"""Tests for streaming sources and exactly-once publishing across batch failures."""

import os
from datetime import datetime, timezone

import pytest
from pyspark.errors import StreamingQueryException

from tallymill.sources import filesystem
from tallymill.sources.tables import MESSAGE_SCHEMA
from tallymill.streaming import changelog, sources
from tallymill.streaming.changelog import Changelog
from tests.support import assert_rows, frame, make_file_rows, write_files


def _count_lines(spark, tmp_path):
    sink = Changelog(spark, f"{tmp_path}/out", ["line"])
    lines_df = sources.stream_lines(spark, f"{tmp_path}/in")
    return sink.maintain(lines_df, lambda df: df.groupBy("line").count())


def test_uncommitted_batch_is_invisible_and_counted_once_on_retry(
    spark, tmp_path, monkeypatch
):
    def raise_os_error(*_):
        raise OSError("stopped")

    write_files(tmp_path / "in", make_file_rows("1.txt", "a", "b"))
    sink = _count_lines(spark, tmp_path)
    write_files(tmp_path / "in", make_file_rows("2.txt", "a"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(filesystem, "touch", raise_os_error)
        _count_lines(spark, tmp_path)
    assert_rows(sink.current(), [("a", 1), ("b", 1)])
    assert_rows(_count_lines(spark, tmp_path).current(), [("a", 2), ("b", 1)])


def test_backlog_is_processed_in_batches_and_session_conf_is_preserved(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sources, "_BATCH_BYTES_PER_CORE", 1)
    write_files(tmp_path / "in", [(f"{i}.txt", "a long enough line") for i in range(3)])
    original_conf = spark.conf.getAll
    assert_rows(
        _count_lines(spark, tmp_path).history().drop("line"), [(1, 1), (2, 2), (3, 3)]
    )
    assert spark.conf.getAll == original_conf
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "out" / "_checkpoint" / "offsets" / "2").read_text()
    )
    assert any((tmp_path / "out" / "_checkpoint" / "state").rglob("*.changelog"))


@pytest.mark.parametrize(
    ("n_batches", "visited"), [(2, {1, 2}), (6, {6}), (8, {6, 7, 8})]
)
def test_current_reads_only_latest_snapshot_and_later_batches(
    spark, tmp_path, monkeypatch, n_batches, visited
):
    monkeypatch.setattr(changelog, "_BATCHES_PER_SNAPSHOT", 3)
    sink = Changelog(spark, str(tmp_path), ["key"])
    batch_ids = range(1, n_batches + 1)
    for batch_id in (*batch_ids, n_batches):
        sink.publish(
            frame(spark, [(0, -batch_id), (batch_id, batch_id)], "key int, value int"),
            batch_id,
        )
    assert_rows(sink.current(), [(0, -n_batches), *zip(batch_ids, batch_ids)])
    assert {
        int(path.split("batch=")[1].split("/")[0])
        for path in sink.current().inputFiles()
    } == visited


def test_kafka_url_is_parsed_into_bootstrap_servers_and_topic():
    options = sources.build_kafka_options(
        "kafka://one.example:9092,two.example:9092/points"
    )
    assert options == {
        "kafka.bootstrap.servers": "one.example:9092,two.example:9092",
        "subscribe": "points",
    }
    with pytest.raises(ValueError):
        sources.build_kafka_options("kafka://one.example:9092")


def test_kafka_records_are_normalized_to_message_schema(spark):
    sent_at = datetime(2022, 3, 14, tzinfo=timezone.utc)
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages_df = sources.normalize_kafka_records(
        frame(spark, [(None, b"1 2", "points", 3, 4, sent_at)], schema)
    )
    assert messages_df.dtypes == frame(spark, [], MESSAGE_SCHEMA).dtypes
    assert_rows(messages_df, [(3, 4, sent_at, b"1 2")])


def test_late_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    write_files(tmp_path / "in", make_file_rows("new.txt", "a"))
    _count_lines(spark, tmp_path)
    os.utime(
        write_files(tmp_path / "in", make_file_rows("restored.txt", "a"))
        / "restored.txt",
        (10**9, 10**9),
    )
    assert_rows(_count_lines(spark, tmp_path).current(), [("a", 2)])
