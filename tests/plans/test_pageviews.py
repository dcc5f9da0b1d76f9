"""Tests for page view parsing and top article reports. All input lines, including malformed ones, are synthetic."""

import json

import pytest

from tallymill.plans.pageviews import queries, sql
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

NOON_FILE = "hourly/site-000/pagecounts-20210301-120000.gz"
OTHER_SITE_NOON_FILE = "hourly/site-001/pagecounts-20210301-120007"
EVENING_FILE = "hourly/site-000/pagecounts-20210301-180000"
TIMESTAMPED_FILE = "timed/site-000/views-00.txt"

NON_ARTICLE_LINES = ["en Main_Page 900 1", "en Special:Search 800 1"]
MALFORMED_LINES = [
    "",
    "en A 99",
    "en A 99 1 1",
    "en  99 1",
    "en A -99 1",
    "en A ٩٩ 1",
    "en A 99 1 ",
    f"en A {'9' * 19} 1",
]
HOURLY_LINES = [
    *make_file_rows(
        NOON_FILE,
        'en "Quoted 7 10',
        "en B 7 10",
        "en B 7 10",
        "en C 4 1",
        "fr Z 50 1",
        "EN Z 60 1",
        *NON_ARTICLE_LINES,
    ),
    *make_file_rows(OTHER_SITE_NOON_FILE, "en C 6 1", *MALFORMED_LINES),
    *make_file_rows(EVENING_FILE, "en special:x 002 1", "en C 1 1"),
]
TIMESTAMPED_LINES = make_file_rows(
    TIMESTAMPED_FILE,
    "20210226-010000 en Z 5 1",
    "20210226-000000 en Z 3 1",
    "20210226-000000 en Z 3 1",
    "20210226-000000 en É 3 1",
    "20210226-000000 de en 30 1",
    "20210226-020000 en Main_Page 9 1",
    "en Untimed 99 1",
)
LINES = [*HOURLY_LINES, *TIMESTAMPED_LINES, ("other/views.txt", "en A 99 1")]
REJECTED_ROWS = [
    *((OTHER_SITE_NOON_FILE, line, "bad_fields") for line in MALFORMED_LINES),
    (TIMESTAMPED_FILE, "en Untimed 99 1", "bad_fields"),
    ("other/views.txt", "en A 99 1", "unknown_layout"),
]
TOP_PAGES_WITH_TIES = [
    ("20210301-12", '"Quoted', 7),
    *[("20210301-12", "B", 7)] * 2,
    ("20210301-18", "special:x", 2),
]


@pytest.fixture
def data_dir(tables):
    return tables(pageview_lines=LINES)


def test_ingest_extracts_hour_from_both_layouts(spark, tables):
    data_dir = tables(
        pageview_lines=[
            *make_file_rows(NOON_FILE, "fr a%20b 1 2", *MALFORMED_LINES),
            (TIMESTAMPED_FILE, "20210226-010000 en Z 5 6"),
        ]
    )
    expected = [("20210301-12", "fr", "a%20b", 1, 2), ("20210226-01", "en", "Z", 5, 6)]
    assert_query(spark, queries.pageview_ingest, sql.TYPED_VIEWS, data_dir, expected)


def test_quarantine_lists_invalid_lines_with_reason(spark, data_dir):
    assert_query(
        spark, queries.pageview_quarantine, sql.UNUSABLE_LINES, data_dir, REJECTED_ROWS
    )


def test_hourly_max_does_not_sum_views_across_lines(spark, data_dir):
    expected = [("20210226-000000", 3), ("20210226-010000", 5)]
    assert_query(
        spark, queries.pageview_hourly_max, sql.MAX_VIEWS_PER_SLOT, data_dir, expected
    )


def test_top_page_breaks_ties_by_title_descending(spark, data_dir):
    expected = [("20210226-000000", 3, "É"), ("20210226-010000", 5, "Z")]
    assert_query(
        spark,
        queries.pageview_hourly_top_page,
        sql.TOP_PAGE_PER_SLOT,
        data_dir,
        expected,
        ordered=True,
    )


def test_top_ties_keeps_all_tied_rows_including_duplicates(
    spark, data_dir, either_size
):
    assert_query(
        spark,
        queries.pageview_hourly_top_ties,
        sql.TOP_PAGES_WITH_TIES,
        data_dir,
        TOP_PAGES_WITH_TIES,
        ordered=True,
    )


def test_daily_totals_sum_across_hours_and_sites(spark, data_dir):
    english_rows = [
        ("en", 1, "B", 14),
        ("en", 2, "C", 11),
        ("en", 3, '"Quoted', 7),
        ("en", 4, "special:x", 2),
    ]
    expected = [
        ("20210301", *row)
        for row in [*english_rows, ("fr", 1, "Z", 50), ("EN", 1, "Z", 60)]
    ]
    assert_query(
        spark, queries.pageview_daily_top_pages, sql.DAILY_TOP_PAGES, data_dir, expected
    )


def test_daily_total_overflowing_64_bits_is_null_and_ranks_first(spark, tables):
    data_dir = tables(
        pageview_lines=make_file_rows(
            NOON_FILE, *[f"en Huge {'9' * 18} 1"] * 10, "en Small 1 1"
        )
    )
    expected = [("20210301", "en", 1, "Huge", None), ("20210301", "en", 2, "Small", 1)]
    assert_rows(queries.pageview_daily_top_pages(spark, data_dir), expected)


def test_ingest_stores_every_line_as_valid_or_rejected(spark, run, tmp_path):
    run("pageviews", "ingest", write_files(tmp_path / "in", LINES), tmp_path / "out")
    assert_rows(read_rejected(spark, str(tmp_path / "out")), REJECTED_ROWS)
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(LINES)


def test_hourly_max_and_top_page_jobs_write_tsv(run, tmp_path):
    source = write_files(tmp_path / "in", TIMESTAMPED_LINES)
    run("pageviews", "hourly-max", source, tmp_path / "max", "--language", "de")
    run("pageviews", "top-page", source, tmp_path / "top")
    assert read_output_lines(tmp_path / "max") == ["20210226-000000\t30"]
    assert read_output_lines(tmp_path / "top") == [
        "20210226-000000\t(3, É)",
        "20210226-010000\t(5, Z)",
    ]


def test_ties_are_written_as_sorted_gzipped_json(run, tmp_path):
    run(
        "pageviews",
        "top-ties",
        write_files(tmp_path / "in", HOURLY_LINES),
        tmp_path / "out",
    )
    assert {path.suffix for path in list_part_files(tmp_path / "out")} == {".gz"}
    expected = [
        {"hour": hour, "title": title, "views": views}
        for hour, title, views in TOP_PAGES_WITH_TIES
    ]
    assert [
        json.loads(line) for line in read_output_lines(tmp_path / "out")
    ] == expected


def test_late_arriving_file_updates_hourly_top_page(spark, run, tmp_path):
    for batch_rows in (
        HOURLY_LINES,
        make_file_rows("late/pagecounts-20210301-120000", "en Late 8 1"),
    ):
        run(
            "pageviews",
            "top-stream",
            write_files(tmp_path / "in", batch_rows),
            tmp_path / "out",
        )
    changelog = Changelog(spark, str(tmp_path / "out"), ["hour_key"])
    assert_rows(changelog.history().where("batch = 2"), [("20210301-12", 8, "Late", 2)])
    assert_rows(
        changelog.current(),
        [("20210301-12", 8, "Late"), ("20210301-18", 2, "special:x")],
    )
