"""Test the CLI, including that jobs reading raw files match their queries reading the same data from tables."""

import subprocess
import sys
from pathlib import Path

import pytest

from tallymill import cli
from tallymill.plans.access_logs import queries as logs
from tallymill.plans.colours import queries as colours
from tallymill.plans.comments import queries as comments
from tallymill.plans.graph import queries as graph
from tallymill.plans.pageviews import queries as pageviews
from tallymill.plans.points import queries as points
from tallymill.plans.purchases import queries as purchases
from tallymill.plans.tmax import queries as tmax
from tallymill.plans.weather import queries as weather
from tallymill.sources.tables import SCHEMAS
from tests.support import (
    assert_rows,
    make_file_rows,
    collect_rows,
    run_duckdb_query,
    write_files,
    write_tables,
)

ROOT = Path(__file__).parents[1]


def _to_csv_lines(rows):
    return [
        ",".join("" if value is None else str(value) for value in row) for row in rows
    ]


@pytest.fixture(scope="module")
def inputs(spark, sample_dir, tmp_path_factory):
    """Return a directory of the smallest sample tables and, per subject, a path to the same data as job input."""
    smallest_sample_dir = Path(sample_dir).with_name("sf0.001")
    tables = {
        name: collect_rows(run_duckdb_query(smallest_sample_dir, f"FROM {name}"))
        for name in SCHEMAS
        if name != "documents"
    }
    tables["tmax_readings"] = [
        row for row in tables["tmax_readings"] if row[-1] == "train"
    ]
    data_dir = write_tables(tmp_path_factory.mktemp("tables"), **tables)
    lines_by_subject = {
        "comments": tables["comment_lines"],
        "pageviews": [
            row for row in tables["pageview_lines"] if row[0].startswith("hourly/")
        ],
        "weather": tables["observation_lines"],
        "logs": tables["access_log_lines"],
        "graph": tables["link_lines"],
        "colours": make_file_rows(
            "answers.csv", *_to_csv_lines(tables["colour_words"])
        ),
        "tmax": make_file_rows(
            "readings.csv", *_to_csv_lines(row[:-1] for row in tables["tmax_readings"])
        ),
    }
    sources = {
        subject: write_files(tmp_path_factory.mktemp(subject), rows)
        for subject, rows in lines_by_subject.items()
    }
    return data_dir, {
        **sources,
        "purchases": data_dir,
        "points": f"{data_dir}/xy_messages.parquet",
    }


@pytest.mark.parametrize(
    ("command", "query"),
    [
        ("comments set-aside", comments.comment_quarantine),
        (
            "comments percentiles --form parquet",
            comments.subreddit_score_quantiles_approx,
        ),
        ("comments best-comments --form parquet", comments.subreddit_best_comments),
        ("comments rate-authors --form parquet", comments.author_relative_score),
        ("comments top-words --form parquet", comments.subreddit_top_words),
        ("comments thread-depths", comments.comment_thread_depth),
        ("pageviews daily-top --form parquet", pageviews.pageview_daily_top_pages),
        ("weather quality-report", weather.weather_quality_report),
        ("weather station-ranges", weather.weather_station_daily_range),
        ("logs set-aside", logs.access_log_quarantine),
        ("logs parse-utc", logs.access_log_parse_utc),
        ("logs top-paths --form parquet", logs.access_log_daily_top_paths),
        ("logs daily-hosts --form parquet", logs.access_log_distinct_hosts_approx),
        ("graph edge-list", graph.graph_edge_list),
        ("graph set-aside", graph.graph_quarantine),
        ("purchases by-cuisine --form parquet", purchases.purchase_spend_by_cuisine),
        ("purchases crossings", purchases.purchase_first_crossing),
        ("points partition-lines --form parquet", points.xy_line_fit),
        ("points convergence --form parquet", points.xy_fit_convergence),
        ("colours to-lab --form parquet", colours.colour_rgb_to_lab),
        ("colours to-hsv --form parquet", colours.colour_rgb_to_hsv),
        ("colours label-index --form parquet", colours.colour_label_index),
        ("tmax features", tmax.tmax_previous_day_features),
        ("tmax split", tmax.tmax_stable_split),
        ("tmax station-fits --form parquet", tmax.tmax_station_persistence_fit),
    ],
)
def test_job_output_matches_query(spark, run, inputs, tmp_path, command, query):
    (data_dir, sources), (subject, job, *options), output_dir = (
        inputs,
        command.split(),
        tmp_path / "out",
    )
    run(subject, job, sources[subject], output_dir, *options)
    expected_df = query(spark, data_dir).drop("folder")
    output_format = "parquet" if any(output_dir.glob("*.parquet")) else "csv"
    assert_rows(
        spark.read.load(
            str(output_dir), output_format, expected_df.schema, header=True
        ),
        expected_df,
    )


@pytest.mark.parametrize(
    ("command", "column"),
    [
        ("purchases by-payment-type --province BC", "avg_purchase"),
        ("purchases by-origin", "|median"),
        ("purchases by-origin --approximate", "approx_median"),
        ("purchases by-dish --dish pizza", "in_metro"),
        ("purchases by-day --month 12 --first-day 24 --last-day 26", "|2021-12-26|"),
        ("logs correlate", "n_hosts"),
        ("points replay --batches 1", "|0    |0  |NULL"),
        ("tmax baseline", "rmse"),
    ],
)
def test_report_prints_to_console(run, inputs, command, column):
    subject, job, *options = command.split()
    assert column in run(subject, job, inputs[1][subject], *options)


@pytest.mark.parametrize("output", ["in/", "in/inner", "."])
def test_rejects_output_path_overlapping_source(run, tmp_path, output):
    source = write_files(tmp_path / "in", make_file_rows("part-00000", "precious"))
    with pytest.raises(SystemExit):
        run("words", "rebalance", source, f"{tmp_path}/{output}")
    assert (source / "part-00000").exists()


def test_module_entry_point_prints_help():
    result = subprocess.run(
        [sys.executable, "-m", "tallymill", "--help"],
        cwd=ROOT,
        capture_output=True,
        text=True,
    )
    assert result.returncode == 0
    assert all(subject in result.stdout for subject in cli.JOB_MODULES)


def test_readme_lists_every_command():
    readme = (ROOT / "README.md").read_text()
    commands = [
        f"{name} {job.__name__.replace('_', '-')}"
        for name, module in cli.JOB_MODULES.items()
        for job in module.JOBS
    ]
    assert [command for command in commands if f"`{command}`" not in readme] == []
