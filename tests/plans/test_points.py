"""Tests for point parsing, linear regression and streaming. All payloads, including malformed ones, are synthetic."""

import random
import statistics
import time
from datetime import datetime, timedelta, timezone

import pytest

from tallymill.plans.points import queries, sql, streams
from tallymill.sources.tables import MESSAGE_SCHEMA
from tallymill.streaming import changelog, replay
from tallymill.streaming.changelog import Changelog
from tests.support import (
    assert_query,
    assert_rows,
    frame,
    collect_rows,
    run_duckdb_query,
    write_parquet,
)

START = datetime(2022, 3, 14, 21, tzinfo=timezone.utc)
INVALID_PAYLOADS = [
    None,
    "",
    "1",
    "a b",
    "1  2",
    " 1 2",
    "1,2",
    "1\t2",
    "1 2\n",
    "NaN 1",
    "1 1e999",
    "1d 2",
    b"\xff",
]


def timestamp_at(minutes):
    return START + timedelta(minutes=minutes)


def make_message(offset, payload, minutes=0, partition=0):
    return (
        partition,
        offset,
        timestamp_at(minutes),
        payload.encode() if isinstance(payload, str) else payload,
    )


def fit_line(points):
    return (len(points), *statistics.linear_regression(*zip(*points)))


def test_point_parsing_requires_two_leading_finite_numbers(spark, tables):
    points = {
        "1 2": (1.0, 2.0),
        "-.5 +3. ignored": (-0.5, 3.0),
        "1E2 -2e-1 ": (100.0, -0.2),
    }
    data_dir = tables(
        xy_messages=[
            make_message(*offset_and_payload)
            for offset_and_payload in enumerate([*points, *INVALID_PAYLOADS])
        ]
    )
    expected = [
        (0, offset, START, *point) for offset, point in enumerate(points.values())
    ]
    assert_query(
        spark, queries.xy_stream_points, sql.DISTINCT_POINTS, data_dir, expected
    )


def test_fit_requires_x_variance_and_correlation_also_requires_y_variance(
    spark, tables
):
    payloads_by_partition = {
        0: ["0 32", "2 17", "2 17"],
        1: ["0.1 1", "0.1 2", "0.1 4"],
        2: ["1 0.1", "3 0.1"],
        3: ["none"],
    }
    messages = [
        make_message(offset, payload, partition=partition)
        for partition, payloads in payloads_by_partition.items()
        for offset, payload in enumerate(payloads)
    ]
    expected = [
        (0, 3, -7.5, 32.0, -1.0),
        (1, 3, None, None, None),
        (2, 2, 0.0, 0.1, None),
    ]
    assert_query(
        spark,
        queries.xy_line_fit,
        sql.LINES_PER_PARTITION,
        tables(xy_messages=messages),
        expected,
    )


def test_convergence_fits_all_points_before_each_window_end(spark, tables):
    timed_points = [
        (0, (0.1, 1)),
        (9.99, (0.1, 2)),
        (10, (0.1, 5)),
        (25, (3, 4)),
        (61, (-2, 8)),
        (65, (7, 7)),
    ]
    data_dir = tables(
        xy_messages=[
            make_message(offset, f"{x} {y}", minutes)
            for offset, (minutes, (x, y)) in enumerate(timed_points)
        ]
    )
    points = [point for _, point in timed_points]
    expected = [
        (timestamp_at(10), 2, None, None),
        (timestamp_at(20), 3, None, None),
        (timestamp_at(30), *fit_line(points[:4])),
        (timestamp_at(70), *fit_line(points)),
    ]
    assert_query(spark, queries.xy_fit_convergence, sql.CONVERGENCE, data_dir, expected)


def test_fit_is_numerically_stable_for_large_x(spark, tables, either_size):
    rng = random.Random(2)
    points = [(x, 3 * x + rng.random()) for x in rng.sample(range(500), 200)]
    data_dir = tables(
        xy_messages=[
            make_message(offset, f"{x + 10**9} {y}", minutes=offset)
            for offset, (x, y) in enumerate(points)
        ]
    )
    assert queries.xy_line_fit(spark, data_dir).first().slope == pytest.approx(
        fit_line(points)[1], rel=1e-8
    )
    slopes = [
        row[2]
        for row in sorted(collect_rows(queries.xy_fit_convergence(spark, data_dir)))
    ]
    assert slopes == pytest.approx(
        [fit_line(points[:n])[1] for n in range(10, 201, 10)], rel=1e-8
    )


def test_fit_history_starts_with_empty_fit_and_adds_one_row_per_batch(spark, tables):
    data_dir = tables(
        xy_messages=[
            make_message(0, "0 1", 0),
            make_message(1, "1 3", 10),
            make_message(2, "2 11", 20),
        ]
    )
    expected = [
        (0, 0, None, None),
        (1, 1, None, None),
        (2, 2, 2.0, 1.0),
        (3, 3, 5.0, 0.0),
    ]
    assert_rows(
        queries.xy_stream_fit_history(spark, data_dir, n_batches=3),
        expected,
        ordered=True,
    )


def test_replay_runs_single_stream_and_converges_to_overall_fit(
    spark, sample_dir, monkeypatch
):
    original_run, stream_runs = changelog.run, []
    monkeypatch.setattr(
        changelog, "run", lambda *args: stream_runs.append(original_run(*args))
    )
    monkeypatch.setattr(replay, "_ROWS_PER_FILE", 500)
    history = collect_rows(
        queries.xy_stream_fit_history(spark, sample_dir, n_batches=3)
    )
    assert len(stream_runs) == 1 and [row[0] for row in history] == [0, 1, 2, 3]
    assert_rows([history[-1][1:]], run_duckdb_query(sample_dir, sql.OVERALL_LINE))


def test_deduplication_scans_only_topic_partitions_in_batch(spark, tmp_path):
    streams.store_batch(
        frame(
            spark,
            [make_message(0, "1 2", partition=n) for n in range(4)],
            MESSAGE_SCHEMA,
        ),
        str(tmp_path),
    )
    table = streams.messages_table(spark, str(tmp_path))
    new_messages_df = table.unseen(
        frame(spark, [(*make_message(1, None, partition=2), 1.0, 2.0)], table.schema)
    )
    assert spark.read.parquet(*new_messages_df.inputFiles()).count() == 1


def test_streams_resume_and_handle_late_and_duplicate_messages(spark, run, tmp_path):
    initial_messages = [
        make_message(0, "0 1"),
        make_message(0, "0 1"),
        make_message(1, "bad"),
        make_message(2, "5 5", minutes=600),
    ]
    late_messages = [
        *initial_messages[1:3],
        make_message(2**40, "0 1", minutes=1),
        make_message(0, "2 5", partition=1),
    ]
    for batch_index, batch_rows in enumerate([initial_messages, late_messages]):
        write_parquet(
            tmp_path / "in" / f"{batch_index}.parquet", batch_rows, MESSAGE_SCHEMA
        )
        output = run(
            "points", "follow-line", tmp_path / "in", tmp_path / "line", "--seconds", 0
        )
        run(
            "points",
            "follow-periods",
            tmp_path / "in",
            tmp_path / "periods",
            "--seconds",
            0,
        )
        run("points", "store", tmp_path / "in", tmp_path / "table", "--seconds", 0)

    assert "|6  |" in output
    assert_rows(
        Changelog(spark, str(tmp_path / "line")).current(),
        [fit_line([*[(0, 1)] * 4, (5, 5), (2, 5)])],
    )
    periods_df = Changelog(spark, str(tmp_path / "periods"), ["period_start"]).current()
    assert_rows(periods_df, [(START, 5, 2.0, 1.0), (timestamp_at(600), 1, None, None)])
    table = streams.messages_table(spark, str(tmp_path / "table"))
    expected_points = [
        (0, 0, START, 0.0, 1.0),
        (0, 2, timestamp_at(600), 5.0, 5.0),
        (0, 2**40, timestamp_at(1), 0.0, 1.0),
        (1, 0, START, 2.0, 5.0),
    ]
    assert_rows(streams.read_stored_points(table), expected_points)
    assert_rows(streams.read_rejected_messages(table), [make_message(1, "bad")])


def test_store_batch_is_idempotent(spark, tmp_path):
    batch_df = frame(
        spark, [make_message(0, "1 2"), make_message(1, None)], MESSAGE_SCHEMA
    )
    for _ in range(2):
        streams.store_batch(batch_df, str(tmp_path))
    assert streams.messages_table(spark, str(tmp_path)).read().count() == 2


def test_stream_stops_after_timeout(spark, run, tmp_path):
    (tmp_path / "in").mkdir()
    start_time = time.monotonic()
    run("points", "follow-line", tmp_path / "in", tmp_path / "line", "--seconds", 1.5)
    assert time.monotonic() - start_time >= 1.5
    assert not spark.streams.active
    assert_rows(Changelog(spark, str(tmp_path / "line")).current(), [(0, None, None)])
