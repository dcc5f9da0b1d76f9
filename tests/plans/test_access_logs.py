"""Tests for access log parsing, loading and traffic reports. All hosts and lines, including malformed ones, are synthetic."""

import statistics
from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import input_file_name

from tallymill import settings
from tallymill.plans.access_logs import (
    jobs,
    loading,
    queries,
    running_correlation,
    sql,
    traffic,
)
from tallymill.sources.keyed_table import KeyedTable
from tallymill.sources.tables import LINE_SCHEMA, read_table
from tallymill.streaming.changelog import Changelog
from tests.support import (
    assert_query,
    assert_rows,
    configured,
    frame,
    make_file_rows,
    read_output_lines,
    rows_moved,
    collect_rows,
    run_duckdb_query,
    write_files,
)

MONDAY = "access-20211025-000.log.gz"
TUESDAY = "access-20211026-000.log"
NOON = datetime(2021, 10, 25, 12, tzinfo=timezone.utc)


def make_log_line(
    host="h", size=10, time="25/Oct/2021:12:00:00", zone="-0400", path="/"
):
    return f'{host} - - [{time} {zone}] "GET {path} HTTP/1.0" 200 {size}'


INVALID_TIMESTAMPS = [
    "31/Nov/2021:00:00:00",
    "29/Feb/2021:00:00:00",
    "00/Oct/2021:00:00:00",
    "25/oct/2021:00:00:00",
    "25/Okt/2021:00:00:00",
    "5/Oct/2021:00:00:00",
    "25/Oct/21:00:00:00",
    "25/Oct/0000:00:00:00",
    "25/Oct/2021:24:00:00",
    "25/Oct/2021:23:59:60",
]
REJECTED_LINES = {
    make_log_line(size="-"): "no_bytes",
    make_log_line(size="-", time="never"): "no_bytes",
    "": "no_match",
    "-": "no_match",
    make_log_line()[:40]: "no_match",
    make_log_line() + " ": "no_match",
    make_log_line(path="/a b"): "no_match",
    make_log_line(zone="EST"): "no_match",
    make_log_line(size="١"): "no_match",
    make_log_line().replace("GET", "get"): "no_match",
    make_log_line().replace("- -", "- ann"): "no_match",
    make_log_line().replace(" HTTP/1.0", ""): "no_match",
    **{make_log_line("late", time=time): "bad_time" for time in INVALID_TIMESTAMPS},
    make_log_line(size=2**31, time="never"): "bad_time",
    make_log_line(size=2**31): "bytes_too_large",
    make_log_line(size=10**30): "bytes_too_large",
}
VALID_LINES = [
    make_log_line("a", 0),
    *[make_log_line("b", 2**31 - 1)] * 2,
    *[make_log_line("B", 7)] * 5,
]
EXPECTED_REQUESTS = [
    ("a", NOON, "/", 0),
    *[("b", NOON, "/", 2**31 - 1)] * 2,
    *[("B", NOON, "/", 7)] * 5,
]
EXPECTED_CORRELATION = statistics.correlation([1, 2, 5], [0, 2 * (2**31 - 1), 35])


@pytest.fixture
def data_dir(tables):
    return tables(
        access_log_lines=make_file_rows(MONDAY, *VALID_LINES, *REJECTED_LINES)
    )


def test_quarantine_reports_first_rejection_reason(spark, data_dir):
    expected = [(MONDAY, line, reason) for line, reason in REJECTED_LINES.items()]
    assert_query(
        spark, queries.access_log_quarantine, sql.REJECTED_LINES, data_dir, expected
    )


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York"])
def test_utc_conversion_uses_log_offset_not_session_timezone(
    spark, tables, session_zone
):
    # This local time falls in New York's daylight saving gap.
    local_time = datetime(2021, 3, 14, 2, 30)
    utc_parts = {
        "-0400": (14, 6, 30),
        "+0530": (13, 21, 0),
        "+1800": (13, 8, 30),
        "-0000": (14, 2, 30),
    }
    invalid_offsets = ["+1801", "-0460", "-400", "+00000"]
    lines = [
        make_log_line(zone, 1, "14/Mar/2021:02:30:00", zone)
        for zone in [*utc_parts, *invalid_offsets]
    ]
    utc_times = {
        zone: datetime(2021, 3, *parts, tzinfo=timezone.utc)
        for zone, parts in utc_parts.items()
    }
    expected = [
        (zone, local_time, utc_times.get(zone), "/", 1)
        for zone in [*utc_parts, *invalid_offsets]
    ]
    data_dir = tables(access_log_lines=make_file_rows(MONDAY, *lines))
    with configured(spark, {"spark.sql.session.timeZone": session_zone}):
        assert_rows(
            queries.access_log_parse_utc(spark, data_dir).orderBy("host"),
            sorted(expected),
            ordered=True,
        )
    assert_rows(run_duckdb_query(data_dir, sql.TIMED_REQUESTS), expected)


@pytest.mark.parametrize(
    "query", [queries.access_log_load, queries.access_log_load_stream]
)
def test_identical_lines_are_separate_requests(spark, data_dir, query, either_size):
    loaded_df = query(spark, data_dir)
    assert_rows(loaded_df.drop("id"), EXPECTED_REQUESTS)
    assert loaded_df.select("host", "id").dropna().distinct().count() == len(
        EXPECTED_REQUESTS
    )
    assert_rows(run_duckdb_query(data_dir, sql.REQUESTS_WITHOUT_IDS), EXPECTED_REQUESTS)


def test_load_spreads_hot_key_across_write_tasks(spark, tables):
    data_dir = tables(
        access_log_lines=make_file_rows(
            MONDAY, *[make_log_line()] * 10_000, *VALID_LINES
        )
    )
    with configured(spark, {settings.HOT_KEY_ROWS_CONF: 100}):
        loaded_df = queries.access_log_load(spark, data_dir)
    assert (
        max(n for _, n in collect_rows(loaded_df.groupBy(input_file_name()).count()))
        < 2500
    )
    assert loaded_df.select("id").distinct().count() == 10_000 + len(VALID_LINES)


def test_byte_sums_do_not_overflow_32_bits(spark, data_dir):
    per_host = [("a", 1, 0), ("b", 2, 2**32 - 2), ("B", 5, 35)]
    assert_query(
        spark,
        queries.access_log_bytes_per_host,
        sql.TRAFFIC_PER_HOST,
        data_dir,
        per_host,
    )
    assert_query(
        spark,
        queries.access_log_total_bytes,
        sql.TOTAL_TRAFFIC,
        data_dir,
        [(8, 2**32 + 33)],
    )


def test_only_raw_correlation_includes_invalid_timestamps(spark, data_dir):
    raw_corr = statistics.correlation(
        [1, 2, 5, len(INVALID_TIMESTAMPS)],
        [0, 2 * (2**31 - 1), 35, 10 * len(INVALID_TIMESTAMPS)],
    )
    assert_query(
        spark,
        queries.access_log_correlation,
        sql.TRANSFER_CORRELATION,
        data_dir,
        [(4, raw_corr, raw_corr**2)],
    )
    assert_query(
        spark,
        queries.access_log_table_correlation,
        sql.REQUEST_CORRELATION,
        data_dir,
        [(3, EXPECTED_CORRELATION, EXPECTED_CORRELATION**2)],
    )


@pytest.mark.parametrize(
    ("lines", "n_hosts"),
    [
        ([make_log_line()], 1),
        ([make_log_line("a", 1), make_log_line("b", 2)], 2),
        ([make_log_line("a", 2), make_log_line("b", 1), make_log_line("b", 1)], 2),
    ],
)
def test_correlation_is_null_when_requests_or_bytes_have_zero_variance(
    spark, tables, lines, n_hosts
):
    data_dir = tables(access_log_lines=make_file_rows(MONDAY, *lines))
    assert_query(
        spark,
        queries.access_log_correlation,
        sql.TRANSFER_CORRELATION,
        data_dir,
        [(n_hosts, None, None)],
    )


def test_top_paths_are_grouped_by_local_log_date(spark, tables):
    frequent_lines = [
        make_log_line(host, 5, "25/Oct/2021:23:59:59", path="/z?q") for host in "aab"
    ]
    rare_lines = [make_log_line(path=f"/{letter}") for letter in "kjihgfedcba"]
    data_dir = tables(
        access_log_lines=make_file_rows(
            TUESDAY,
            *frequent_lines,
            *rare_lines,
            make_log_line(time="26/Oct/2021:00:00:00"),
        )
    )
    monday_rows = [
        (1, "/z?q", 3, 15, 2),
        *((rank, f"/{letter}", 1, 10, 1) for rank, letter in enumerate("abcdefghi", 2)),
    ]
    expected = [
        *((date(2021, 10, 25), *row) for row in monday_rows),
        (date(2021, 10, 26), 1, "/", 1, 10, 1),
    ]
    assert_query(
        spark,
        queries.access_log_daily_top_paths,
        sql.DAILY_TOP_PATHS,
        data_dir,
        expected,
    )


def test_approx_distinct_hosts_are_within_tolerance_and_ignore_duplicates(
    spark, tables
):
    hosts_by_day = {25: range(2), 26: range(40_000), 28: range(30_000, 60_000)}
    lines = [
        make_log_line(f"h{host}", time=f"{day}/Oct/2021:12:00:00")
        for day, hosts in hosts_by_day.items()
        for host in hosts
    ]
    data_dir = tables(access_log_lines=make_file_rows(MONDAY, *lines))
    estimates = sorted(
        collect_rows(queries.access_log_distinct_hosts_approx(spark, data_dir))
    )
    exact_counts = sorted(
        collect_rows(run_duckdb_query(data_dir, sql.EXACT_DAILY_HOSTS))
    )
    assert [row[2:] for row in exact_counts] == [
        (2, 2),
        (40_000, 40_000),
        (30_000, 60_000),
    ]
    assert [row[:2] for row in estimates] == [row[:2] for row in exact_counts]
    assert [row[2:] for row in estimates] == [
        pytest.approx(row[2:], rel=0.03) for row in exact_counts
    ]
    duplicated_dir = tables(
        access_log_lines=make_file_rows(MONDAY, *reversed(lines), *lines)
    )
    estimates_with_duplicates = sorted(
        collect_rows(queries.access_log_distinct_hosts_approx(spark, duplicated_dir))
    )
    assert [row[2:] for row in estimates_with_duplicates] == [
        row[2:] for row in estimates
    ]


def test_reload_preserves_ids_and_new_files_are_appended(spark, run, tmp_path):
    monday_dir = write_files(
        tmp_path / "monday", make_file_rows(MONDAY, *VALID_LINES, "broken", "broken")
    )
    tuesday_dir = write_files(
        tmp_path / "tuesday", make_file_rows(TUESDAY, VALID_LINES[0])
    )
    table = loading.log_table(spark, str(tmp_path / "table"))
    run("logs", "load", monday_dir, table.path)
    initial_rows = collect_rows(loading.read_stored_requests(table))
    run("logs", "load", tuesday_dir, table.path)
    run("logs", "load", monday_dir, table.path)
    assert set(initial_rows) < set(collect_rows(loading.read_stored_requests(table)))
    assert_rows(
        loading.read_stored_requests(table).drop("id"),
        [*EXPECTED_REQUESTS, EXPECTED_REQUESTS[0]],
    )
    assert_rows(
        loading.read_stored_rejects(table).drop("file_name"),
        [("broken", "no_match")] * 2,
    )
    assert f"|9         |{2**32 + 33}" in run("logs", "total-bytes", table.path)


def test_load_batch_is_idempotent_per_batch_id(spark, tmp_path):
    lines_df = frame(
        spark, make_file_rows(MONDAY, VALID_LINES[0], "broken"), LINE_SCHEMA
    )
    for batch_id in (0, 0, 1, 1):
        loading.load_batch(lines_df, batch_id, str(tmp_path))
    table = loading.log_table(spark, str(tmp_path))
    assert loading.read_stored_requests(table).select("id").distinct().count() == 2
    assert_rows(
        loading.read_stored_requests(table).drop("id"), [EXPECTED_REQUESTS[0]] * 2
    )
    assert loading.read_stored_rejects(table).count() == 2


def test_streams_resume_and_aggregate_hosts_across_batches(spark, run, tmp_path):
    for batch_rows in (
        make_file_rows(MONDAY, *VALID_LINES[::2]),
        make_file_rows(TUESDAY, *VALID_LINES[1::2], "broken"),
    ):
        source = write_files(tmp_path / "in", batch_rows)
        run("logs", "load-stream", source, tmp_path / "table")
        run("logs", "correlate-stream", source, tmp_path / "out")
    assert_rows(
        jobs.correlate_table(spark, str(tmp_path / "table")),
        [(3, EXPECTED_CORRELATION, EXPECTED_CORRELATION**2)],
    )
    assert_rows(
        Changelog(spark, str(tmp_path / "out")).current(),
        [(3, EXPECTED_CORRELATION, EXPECTED_CORRELATION**2)],
    )
    assert Changelog(spark, str(tmp_path / "out")).history().count() == 3


def test_file_is_deduplicated_across_load_modes_and_directories_unless_labelled(
    spark, run, tmp_path
):
    first_dir, second_dir = (
        write_files(tmp_path / name, make_file_rows(MONDAY, *VALID_LINES, "broken"))
        for name in ("here", "there")
    )
    table = loading.log_table(spark, str(tmp_path / "table"))
    for job, source in [
        ("load", first_dir),
        ("load-stream", first_dir),
        ("load", second_dir),
    ]:
        run("logs", job, source, table.path)
        assert table.read().count() == len(VALID_LINES) + 1
    run("logs", "load", second_dir, table.path, "--label", "other-server")
    assert_rows(loading.read_stored_requests(table).drop("id"), EXPECTED_REQUESTS * 2)


def test_initial_load_shuffles_each_line_once_and_reports_reuse_table(
    spark, sample_dir, tmp_path
):
    n_lines = read_table(spark, sample_dir, "access_log_lines").count()
    with rows_moved(spark) as metrics:
        loaded_df = queries.access_log_load(spark, sample_dir, str(tmp_path))
    assert n_lines <= metrics["shuffled"] < 1.02 * n_lines
    assert (
        queries.access_log_total_bytes(spark, "/no/such/folder", str(tmp_path))
        .first()
        .n_requests
        == loaded_df.count()
    )


def test_running_correlation_writes_only_changed_hosts_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    def fail_update(*_):
        raise OSError("stopped")

    def make_requests_df(rows):
        return frame(spark, rows, "host string, bytes int")

    batches = [
        [(f"h{i % 300}", i**2) for i in range(500)],
        [("h1", 2**31 - 1)],
        [("h1", 5), ("new", 0)],
    ]
    for batch_id, rows in enumerate(batches, start=1):
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(KeyedTable, "update", fail_update)
            running_correlation.apply_batch(
                make_requests_df(rows), batch_id, str(tmp_path)
            )
        for _ in range(2):
            running_correlation.apply_batch(
                make_requests_df(rows), batch_id, str(tmp_path)
            )
    assert_rows(
        Changelog(spark, str(tmp_path)).current(),
        traffic.host_correlation(make_requests_df(sum(batches, []))),
    )
    assert spark.read.parquet(str(tmp_path / "_hosts" / "load-000003")).count() == 2


def test_bare_name_resolves_to_warehouse_table(spark, run, tmp_path):
    run(
        "logs",
        "load",
        write_files(tmp_path / "in", make_file_rows(MONDAY, *VALID_LINES)),
        "named_logs",
    )
    assert_rows(
        jobs.correlate_table(spark, "named_logs"),
        [(3, EXPECTED_CORRELATION, EXPECTED_CORRELATION**2)],
    )
    run("logs", "bytes-per-host", "named_logs", tmp_path / "out")
    assert "B,5,35" in read_output_lines(tmp_path / "out")


def test_reports_read_catalog_table_and_ignore_null_bytes(spark):
    rows = [(host, size) for host, _, _, size in EXPECTED_REQUESTS] + [
        ("a", None),
        ("silent", None),
    ]
    frame(spark, rows, "host string, bytes int").createOrReplaceTempView(
        "logs_elsewhere"
    )
    assert_rows(
        jobs.correlate_table(spark, "logs_elsewhere"),
        [(3, EXPECTED_CORRELATION, EXPECTED_CORRELATION**2)],
    )


def test_missing_table_raises_file_not_found(spark):
    with pytest.raises(FileNotFoundError):
        jobs.total_bytes(spark, "never_loaded")
