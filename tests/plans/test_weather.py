"""Tests for observation parsing, corrections and temperature ranges. All lines, valid or malformed, are synthetic."""

from datetime import date

from tallymill.plans.weather import corrections, queries, sql
from tallymill.sources.quarantine import read_rejected
from tallymill.streaming.changelog import Changelog
from tests.support import (
    assert_query,
    assert_rows,
    make_file_rows,
    read_output_lines,
    list_part_files,
    write_files,
)

FIRST_WEEK = "daily-20200105-000.csv.gz"
SECOND_WEEK = "daily-20200112-000.csv.gz"
NEW_YEAR = date(2020, 1, 1)


def make_observation_line(station, observation, value, day="20200101", qflag=""):
    return f"{station},{day},{observation},{value},,{qflag},S,"


INVALID_LINES = {
    "": "wrong_field_count",
    "CA1,20200101,TMAX,1,,,S": "wrong_field_count",
    '"CA,1",20200101,TMAX,1,,,S,': "wrong_field_count",
    make_observation_line("", "TMAX", 1): "no_station",
    make_observation_line("US1", "", 1): "no_observation",
    "station,date,observation,value,mflag,qflag,sflag,obstime": "bad_date",
    **{
        make_observation_line("US1", "PRCP", 1, day): "bad_date"
        for day in ("", "20200230", "2020-01-07", "00000101", "2020011")
    },
    **{
        make_observation_line("US1", "PRCP", value): "bad_value"
        for value in ("", "12.5", " 1", "x", 2**31)
    },
}


def test_ingest_parses_valid_lines_keeps_flagged_and_quarantines_invalid(spark, tables):
    valid_lines = [
        "CA1,20200229,TMAX,-25,,X,S,0700",
        *[" ca1,20200101,tmax,+7,,,,"] * 2,
    ]
    expected = [
        ("CA1", date(2020, 2, 29), "TMAX", -25, None, "X", "S", "0700"),
        *[(" ca1", NEW_YEAR, "tmax", 7, None, None, None, None)] * 2,
    ]
    data_dir = tables(
        observation_lines=make_file_rows(FIRST_WEEK, *valid_lines, *INVALID_LINES)
    )
    assert_query(
        spark,
        queries.weather_observation_ingest,
        sql.VALID_OBSERVATIONS,
        data_dir,
        expected,
    )
    expected_rejected = [
        (FIRST_WEEK, line, reason) for line, reason in INVALID_LINES.items()
    ]
    assert_query(
        spark,
        queries.weather_observation_quarantine,
        sql.INVALID_LINES,
        data_dir,
        expected_rejected,
    )


def test_etl_keeps_canadian_tmax_with_null_date_or_value(spark, tables):
    included_lines = [
        *[make_observation_line("CA1", "TMAX", 25)] * 2,
        make_observation_line("CA2", "TMAX", "x", day=""),
    ]
    excluded_lines = [
        make_observation_line("CA1", "TMAX", 9, qflag="X"),
        make_observation_line("ca1", "TMAX", 9),
        make_observation_line("CA1", "TMIN", 9, day="TMAX"),
    ]
    data_dir = tables(
        observation_lines=make_file_rows(
            FIRST_WEEK, *included_lines, *excluded_lines, *INVALID_LINES
        )
    )
    expected = [*[("CA1", "20200101", 2.5)] * 2, ("CA2", None, None)]
    assert_query(
        spark, queries.weather_tmax_etl, sql.CANADIAN_HIGHS, data_dir, expected
    )


def test_quality_report_counts_sum_to_total(spark, tables):
    values = [(10, ""), (15, ""), ("", ""), (999, "X"), ("", "X")]
    lines = [
        *(
            make_observation_line("CA1", "TMAX", value, qflag=flag)
            for value, flag in values
        ),
        make_observation_line("U", "SNOW", "?", day=""),
    ]
    data_dir = tables(
        observation_lines=make_file_rows(
            FIRST_WEEK, *lines, make_observation_line("", "TMAX", 1)
        )
    )
    expected = [("CA", "TMAX", 5, 2, 1, 2, 12.5), ("U", "SNOW", 1, 0, 1, 0, None)]
    assert_query(
        spark, queries.weather_quality_report, sql.QUALITY_REPORT, data_dir, expected
    )


TEMPERATURE_EXTREME_LINES = [
    *[make_observation_line("A", "TMAX", 25)] * 3,
    make_observation_line("A", "TMAX", 10),
    *[make_observation_line("A", "TMIN", -5)] * 3,
    make_observation_line("B", "TMAX", 41),
    make_observation_line("B", "TMIN", 11),
    make_observation_line("B", "TMAX", 999, qflag="X"),
    make_observation_line("C", "TMAX", 500),
    make_observation_line("D", "TMAX", 0, day="someday"),
    make_observation_line("D", "TMIN", 7, day="someday"),
    make_observation_line("E", "TMAX", 2**31 - 1, day="20200102"),
    make_observation_line("E", "TMIN", -(2**31), day="20200102"),
    make_observation_line("F", "TMIN", 1, day="20200103"),
]


def test_daily_range_joins_every_tmax_to_every_tmin_per_station_day(
    spark, tables, either_size
):
    expected = [
        *[("A", "20200101", 2.5, -0.5, 3.0)] * 9,
        *[("A", "20200101", 1.0, -0.5, 1.5)] * 3,
        ("B", "20200101", 4.1, 1.1, 3.0),
        ("D", "someday", 0.0, 0.7, -0.7),
        ("E", "20200102", 214748364.7, -214748364.8, 429496729.5),
    ]
    data_dir = tables(
        observation_lines=make_file_rows(
            FIRST_WEEK, *TEMPERATURE_EXTREME_LINES, *INVALID_LINES
        )
    )
    assert_query(
        spark,
        queries.weather_station_daily_range,
        sql.PAIRED_RANGES,
        data_dir,
        expected,
    )


def test_widest_daily_ranges_are_sorted_and_include_ties(spark, tables, either_size):
    first_day_rows = [*[("20200101", "A", 3.0)] * 9, ("20200101", "B", 3.0)]
    expected = [*first_day_rows, ("20200102", "E", 429496729.5), ("someday", "D", -0.7)]
    data_dir = tables(
        observation_lines=make_file_rows(
            FIRST_WEEK, *TEMPERATURE_EXTREME_LINES, *INVALID_LINES
        )
    )
    assert_query(
        spark,
        queries.weather_widest_daily_range,
        sql.WIDEST_RANGES,
        data_dir,
        expected,
        ordered=True,
    )


DELIVERIES = {
    FIRST_WEEK: [make_observation_line(station, "TMAX", 50) for station in "ABC"]
    + [make_observation_line("A", "TMAX", 1, day="20191231")],
    SECOND_WEEK: [
        make_observation_line("A", "TMAX", 10, qflag="X"),
        make_observation_line("B", "TMAX", "broken"),
        *(
            make_observation_line("D", "TMAX", value, qflag=flag)
            for value, flag in [(1, "Z"), (2, ""), (2, "G")]
        ),
    ],
}
EXPECTED_CURRENT_ROWS = [
    ("A", date(2019, 12, 31), "TMAX", 1, None, FIRST_WEEK),
    ("A", NEW_YEAR, "TMAX", 10, "X", SECOND_WEEK),
    ("B", NEW_YEAR, "TMAX", 50, None, FIRST_WEEK),
    ("C", NEW_YEAR, "TMAX", 50, None, FIRST_WEEK),
    ("D", NEW_YEAR, "TMAX", 2, "G", SECOND_WEEK),
]


def test_upsert_keeps_record_from_latest_file(spark, tables):
    data_dir = tables(
        observation_lines=[
            (file_name, line)
            for file_name, lines in DELIVERIES.items()
            for line in lines
        ]
    )
    assert_query(
        spark,
        queries.weather_observation_upsert,
        sql.CURRENT_OBSERVATIONS,
        data_dir,
        EXPECTED_CURRENT_ROWS,
    )


def test_replaying_old_delivery_preserves_corrections(spark, run, tmp_path):
    for i, file_name in enumerate([FIRST_WEEK, SECOND_WEEK, FIRST_WEEK]):
        input_dir = write_files(
            tmp_path / f"in{i}",
            make_file_rows(f"folder-{i}/{file_name}", *DELIVERIES[file_name]),
        )
        run("weather", "apply-delivery", input_dir, tmp_path / "table")
    assert_rows(
        corrections.observations_table(spark, str(tmp_path / "table")).read(),
        EXPECTED_CURRENT_ROWS,
    )


def test_ingest_overwrites_valid_and_rejected_output(spark, run, tmp_path):
    run(
        "weather",
        "ingest",
        write_files(tmp_path / "bad", make_file_rows(FIRST_WEEK, *INVALID_LINES)),
        tmp_path / "out",
    )
    assert read_rejected(spark, str(tmp_path / "out")).count() == len(INVALID_LINES)
    run(
        "weather",
        "ingest",
        write_files(
            tmp_path / "good", make_file_rows("a.csv", TEMPERATURE_EXTREME_LINES[0])
        ),
        tmp_path / "out",
    )
    assert read_rejected(spark, str(tmp_path / "out")).count() == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1


def test_jobs_write_gzipped_json_and_csv_with_header(run, tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        make_file_rows(
            FIRST_WEEK,
            make_observation_line("CA1", "TMAX", 25),
            make_observation_line("CA1", "TMIN", -5),
        ),
    )
    run("weather", "daily-highs", input_dir, tmp_path / "highs")
    run("weather", "widest-ranges", input_dir, tmp_path / "widest")
    assert {path.suffix for path in list_part_files(tmp_path / "highs")} == {".gz"}
    assert read_output_lines(tmp_path / "highs") == [
        '{"station":"CA1","date":"20200101","tmax":2.5}'
    ]
    assert read_output_lines(tmp_path / "widest") == [
        "date,station,range",
        "20200101,CA1,3.0",
    ]


def test_stream_emits_range_after_both_tmax_and_tmin_arrive(spark, run, tmp_path):
    batches = [
        [make_observation_line("A", "TMAX", 20), make_observation_line("B", "TMAX", 5)],
        [make_observation_line("A", "TMIN", 10)],
        [make_observation_line("A", "TMAX", 40)],
    ]
    for i, lines in enumerate(batches):
        run(
            "weather",
            "range-stream",
            write_files(tmp_path / "in", make_file_rows(f"{i}.csv", *lines)),
            tmp_path / "out",
        )
    sink = Changelog(spark, str(tmp_path / "out"), ["station", "obs_date"])
    assert_rows(sink.history(), [("A", "20200101", 1.0, 2), ("A", "20200101", 3.0, 3)])
    assert_rows(sink.current(), [("A", "20200101", 3.0)])
