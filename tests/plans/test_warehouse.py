"""Tests for SQL over typed views and for keyed table maintenance."""

import pytest

from tallymill.plans.warehouse import jobs
from tallymill.plans.warehouse.views import register_views
from tallymill.plans.weather.queries import weather_widest_daily_range
from tests.support import assert_rows, make_file_rows, read_output_lines, write_files

WIDEST_RANGES_SQL = """
WITH good AS (SELECT * FROM observations WHERE qflag IS NULL),
ranges AS (
    SELECT obs_date, station, high.obs_value - low.obs_value AS tenths
    FROM good AS high JOIN good AS low USING (station, obs_date)
    WHERE high.observation = 'TMAX' AND low.observation = 'TMIN'
)
SELECT date_format(obs_date, 'yyyyMMdd'), station, tenths / 10
FROM ranges
WHERE (obs_date, tenths) IN (SELECT obs_date, max(tenths) FROM ranges GROUP BY obs_date)
"""


def test_ad_hoc_sql_matches_report_query(spark, sample_dir):
    expected_df = weather_widest_daily_range(spark, sample_dir).where(
        "try_to_date(obs_date, 'yyyyMMdd') IS NOT NULL"
    )
    assert_rows(jobs.sql(spark, sample_dir, WIDEST_RANGES_SQL), expected_df)


def test_every_view_has_rows(spark, sample_dir):
    view_names = register_views(spark, sample_dir)
    assert {
        "words",
        "comments",
        "pageviews",
        "observations",
        "requests",
        "links",
        "points",
        "purchases",
    } < set(view_names)
    assert not any(spark.table(name).isEmpty() for name in view_names)


def test_registers_views_only_for_existing_tables(spark, run, tables, tmp_path):
    data_dir = tables(link_lines=make_file_rows("links.txt", "1: 2 2"))
    assert register_views(spark, data_dir) == ["link_lines", "links"]
    run(
        "warehouse",
        "sql",
        data_dir,
        "SELECT * FROM links",
        "--output",
        tmp_path / "out",
    )
    assert read_output_lines(tmp_path / "out") == ["1,2,2"]


def test_sql_reads_keyed_tables_and_converts_colours(spark, run, tables, tmp_path):
    for score in (1, 2):
        line = f'{{"subreddit": "a", "score": {score}, "id": "x", "retrieved_on": {score}}}'
        run(
            "comments",
            "merge-latest",
            write_files(tmp_path / f"in{score}", make_file_rows("a.json", line)),
            tmp_path / "t",
        )
    statement = "SELECT id, score, rgb_to_hsv(0, 255, 0), round(rgb_to_lab(255, 0, 0)[0], 2) FROM latest"
    result_df = jobs.sql(
        spark, tables(), statement, keyed=f"latest=comments:{tmp_path}/t"
    )
    assert_rows(result_df, [("x", 2, [1 / 3, 1.0, 1.0], 53.24)])


def test_compaction_lists_obsolete_folders_and_preserves_rows(run, tmp_path):
    for month in (1, 2):
        lines = make_file_rows(
            f"comments-2021-0{month}-000.json", '{"subreddit": "a", "score": 3}'
        )
        run(
            "comments",
            "update-averages",
            write_files(tmp_path / "in", lines),
            tmp_path / "table",
        )
    assert len(run("warehouse", "compact", "totals", tmp_path / "table").split()) == 4
    assert len(run("warehouse", "folders", "totals", tmp_path / "table").split()) == 2
    run(
        "warehouse",
        "export",
        "totals",
        tmp_path / "table",
        tmp_path / "out",
        "--form",
        "csv",
    )
    expected = [
        f"2021-0{month},{subreddit},comments-2021-0{month}-000.json,1,3"
        for month in (1, 2)
        for subreddit in ("", "a")
    ]
    assert sorted(read_output_lines(tmp_path / "out")) == expected
    with pytest.raises(ValueError, match="is not a table of"):
        run("warehouse", "compact", "logs", tmp_path / "table")
