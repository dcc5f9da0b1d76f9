"""Tests for the tmax model: examples, baselines, training and forecasts. Inline readings are synthetic."""

import math
import random
import statistics
from datetime import date, timedelta

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.linalg import Vectors

from tallymill.plans.tmax import evaluation, queries, readings, sql
from tallymill.plans.tmax.model import FEATURES, TmaxModel
from tallymill.plans.tmax.pairing_stage import build_pairing_stage
from tallymill.sources.tables import read_table
from tests.support import (
    assert_query,
    assert_rows,
    make_file_rows,
    read_output_lines,
    collect_rows,
    run_duckdb_query,
    write_files,
)

DEFAULT_LOCATION = (49.25, -123.0, -999.5)
NAN = float("nan")


def date_from_offset(day_offset):
    return date(2018, 12, 31) + timedelta(day_offset)


def make_reading(station, day_offset, tmax, folder="train", place=DEFAULT_LOCATION):
    return (
        station,
        None if day_offset is None else date_from_offset(day_offset),
        *place,
        tmax,
        folder,
    )


def csv_line(row):
    return ",".join("" if value is None else str(value) for value in row[:6])


def root_mean_square(errors):
    return math.sqrt(statistics.fmean(error**2 for error in errors))


READINGS = [
    *[make_reading("A", 0, 1.0)] * 3,
    make_reading("A", 0, 2.0),
    *[make_reading("A", 1, 3.0)] * 3,
    make_reading("A", 2, 9.0, "test"),
    make_reading("A", 3, 4.0),
    make_reading("A", 4, NAN),
    make_reading("A", 5, 5.0),
    make_reading("A", 6, 6.0, place=(None, 0.0, 0.0)),
    make_reading("a", 1, 7.0),
    make_reading("A", None, 8.0),
    make_reading(None, 0, 1.0),
    make_reading(None, 1, 1.0),
]


def test_examples_pair_complete_readings_from_consecutive_days(
    spark, tables, either_size
):
    current_day_row = ("train", "A", date_from_offset(1), *DEFAULT_LOCATION, 3.0, 1)
    expected = [*[(*current_day_row, 1.0)] * 9, *[(*current_day_row, 2.0)] * 3]
    assert_query(
        spark,
        queries.tmax_previous_day_features,
        sql.EXAMPLES,
        tables(tmax_readings=READINGS),
        expected,
    )


def test_pairing_stage_emits_each_pair_once_with_or_without_tiling(spark, tables):
    rng = random.Random(5)
    random_readings = [
        make_reading(rng.choice("AAAAB"), rng.randrange(8), float(rng.randrange(3)))
        for _ in range(120)
    ]
    data_dir = tables(tmax_readings=READINGS + random_readings)
    raw_df = (
        read_table(spark, data_dir, "tmax_readings")
        .where("folder = 'train'")
        .selectExpr("*", "map(1, 2) AS tiles")
    )
    paired_df = build_pairing_stage(pairs_per_task=30).transform(raw_df)
    expected = run_duckdb_query(data_dir, sql.EXAMPLES)
    assert paired_df.columns == [*raw_df.columns, "yesterday_tmax", "day_of_year"]
    assert_rows(paired_df.select(*expected.column_names), expected)


def test_statistics_are_null_for_zero_variance(spark, tables):
    constant_readings = [
        make_reading("B", 0, 0.1, "test"),
        make_reading("B", 1, 0.1, "test"),
        make_reading("B", 2, 0.1, "test"),
    ]
    data_dir = tables(tmax_readings=READINGS + constant_readings)
    expected_metrics = [("train", 12, math.sqrt(3.25), None), ("test", 2, 0.0, None)]
    assert_query(
        spark,
        queries.tmax_persistence_baseline,
        sql.PERSISTENCE_BASELINE,
        data_dir,
        expected_metrics,
    )
    expected_fits = [("A", 12, 0.0, 3.0, None), ("B", 2, None, None, None)]
    assert_query(
        spark,
        queries.tmax_station_persistence_fit,
        sql.STATION_PERSISTENCE,
        data_dir,
        expected_fits,
    )


def test_statistics_from_daily_aggregates_match_pairwise_statistics(spark, tables):
    rng = random.Random(3)
    day_offsets = [rng.randrange(30) for _ in range(400)]
    rows = [
        make_reading(
            rng.choice("AAB"), n, rng.gauss(n, 4), rng.choice(["train", "test"])
        )
        for n in day_offsets
    ]
    data_dir = tables(tmax_readings=rows)
    assert_rows(
        queries.tmax_persistence_baseline(spark, data_dir),
        run_duckdb_query(data_dir, sql.PERSISTENCE_BASELINE),
    )
    assert_rows(
        queries.tmax_station_persistence_fit(spark, data_dir),
        run_duckdb_query(data_dir, sql.STATION_PERSISTENCE),
    )


def test_statistics_and_training_avoid_materializing_billions_of_pairs(spark, tables):
    data_dir = tables(
        tmax_readings=[make_reading("A", 0, 1.0), make_reading("A", 1, 4.0)] * 70_000
    )
    assert_rows(
        queries.tmax_persistence_baseline(spark, data_dir),
        [("train", 70_000**2, 3.0, None)],
    )
    assert queries.tmax_model_train(spark, data_dir).first().n_examples == 70_000**2


def test_split_depends_only_on_station_and_date(spark, tables):
    rows = [
        make_reading(f"S{station}", day_offset, 0.0)
        for station in range(20)
        for day_offset in range(200)
    ]
    full_split = collect_rows(
        queries.tmax_stable_split(spark, tables(tmax_readings=rows + READINGS[-3:]))
    )
    assert len(full_split) == len(rows)
    validation_rows = [row for row in full_split if row[3] == "validation"]
    assert len(validation_rows) / len(full_split) == pytest.approx(
        0.25, abs=2 / math.sqrt(len(full_split))
    )
    assert len({row[0] for row in validation_rows}) == 20
    sampled_split = collect_rows(
        queries.tmax_stable_split(spark, tables(tmax_readings=rows[::-7] * 2))
    )
    assert {
        (station, obs_date, n // 2, subset)
        for station, obs_date, n, subset in sampled_split
    } < set(full_split)


OBSERVATIONS = [
    *["A,20200101,TMAX,25,,,S,"] * 3,
    "A,20200230,TMAX,1,,,S,",
    "A,20200101,TMAX,1,,X,S,",
    "Z,20200101,TMAX,1,,,,",
]
RELOCATED_STATION_READINGS = [
    make_reading("A", 0, 1.0),
    make_reading("A", 1, None, place=(1.0, 2.0, 3.0)),
    make_reading("A", 1, 1.0, place=(1.0, 1.0, 9.0)),
    make_reading("A", 2, 1.0, place=(None, 5.0, 5.0)),
]


def test_observations_are_joined_to_latest_station_location(spark, tables, either_size):
    data_dir = tables(
        observation_lines=make_file_rows("daily.csv", *OBSERVATIONS),
        tmax_readings=RELOCATED_STATION_READINGS * 2,
    )
    expected = [("A", date(2020, 1, 1), 1.0, 2.0, 3.0, 2.5)] * 3
    assert_query(
        spark,
        queries.tmax_training_table,
        sql.READINGS_FROM_OBSERVATIONS,
        data_dir,
        expected,
    )


def test_prepared_readings_are_headerless_csv(run, tmp_path):
    observations_dir = write_files(
        tmp_path / "observations", make_file_rows("daily.csv.gz", *OBSERVATIONS)
    )
    readings_dir = write_files(
        tmp_path / "known",
        make_file_rows("readings.csv", *map(csv_line, RELOCATED_STATION_READINGS)),
    )
    run("tmax", "prepare", observations_dir, readings_dir, tmp_path / "out")
    assert read_output_lines(tmp_path / "out") == ["A,2020-01-01,1.0,2.0,3.0,2.5"] * 3


@pytest.fixture(scope="module")
def trained(spark, sample_dir, tmp_path_factory):
    """Return the path and validation metrics of a model trained on input partitioned differently from the queries'."""
    train_df = readings.filter_by_folder(
        read_table(spark, sample_dir, "tmax_readings"), "train"
    ).repartition(5)
    model, metrics_df = evaluation.train_and_validate(train_df)
    path = str(tmp_path_factory.mktemp("model"))
    model.save(path)
    return path, metrics_df.first()


@pytest.fixture(scope="module")
def model_path(trained):
    return trained[0]


@pytest.fixture(scope="module")
def predict(model_path):
    """Return a function that predicts one day's tmax at `DEFAULT_LOCATION` using the saved tree ensemble."""
    trees = TmaxModel.load(model_path).trees
    return lambda target_date, yesterday_tmax: trees.predict(
        Vectors.dense(
            *DEFAULT_LOCATION, target_date.timetuple().tm_yday, yesterday_tmax
        )
    )


def test_model_meets_metric_thresholds_with_75_25_split(trained, sample_dir):
    _, metrics = trained
    assert (
        metrics.n_examples
        == run_duckdb_query(
            sample_dir, f"FROM ({sql.EXAMPLES}) WHERE folder = 'train'"
        ).num_rows
    )
    assert 0.22 < metrics.n_validation / metrics.n_examples < 0.28
    assert metrics.r2 > 0.8
    assert 0.8 < metrics.rmse / metrics.baseline_rmse < 1.25


def test_metrics_are_consistent_with_test_set_predictions(
    spark, sample_dir, model_path
):
    predictions = collect_rows(
        queries.tmax_test_predictions(spark, sample_dir, model_path)
    )
    examples_sql = f"SELECT station, obs_date, tmax, yesterday_tmax FROM ({sql.EXAMPLES}) WHERE folder = 'test'"
    assert_rows(
        [row[:4] for row in predictions], run_duckdb_query(sample_dir, examples_sql)
    )
    baseline_rmse, rmse = (
        root_mean_square(row[2] - row[column] for row in predictions)
        for column in (3, 4)
    )
    r2 = 1 - rmse**2 / statistics.pvariance(row[2] for row in predictions)
    assert_rows(
        queries.tmax_model_test(spark, sample_dir, model_path),
        [(len(predictions), baseline_rmse, rmse, r2)],
    )
    assert 0.8 < rmse / baseline_rmse < 2


def test_saved_model_loads_as_pipeline_model_and_scores_raw_readings(
    spark, sample_dir, model_path
):
    raw_df = readings.filter_by_folder(
        read_table(spark, sample_dir, "tmax_readings"), "test"
    ).drop("folder")
    rmse = RegressionEvaluator(labelCol="tmax").evaluate(
        PipelineModel.load(model_path).transform(raw_df)
    )
    assert rmse == pytest.approx(
        queries.tmax_model_test(spark, sample_dir, model_path).first().rmse
    )


def test_yesterday_tmax_has_highest_feature_importance(spark, sample_dir, model_path):
    importances = dict(
        collect_rows(queries.tmax_feature_importance(spark, sample_dir, model_path))
    )
    assert tuple(importances) == FEATURES
    assert sum(importances.values()) == pytest.approx(1)
    assert max(importances, key=importances.get) == "yesterday_tmax"


def test_forecasts_recursively_from_latest_complete_reading(
    spark, tables, model_path, predict
):
    rows = [
        make_reading("A", -9, 30.0),
        make_reading("A", -3, 2.0),
        make_reading("A", -3, 4.0, "test"),
        make_reading("A", 0, NAN),
    ]
    data_dir = tables(tmax_readings=rows)
    expected = []
    tmax = 4.0
    for horizon in range(1, 8):
        tmax = predict(date_from_offset(horizon - 3), tmax)
        expected.append(("A", horizon, date_from_offset(horizon - 3), 4.0, tmax))
    assert_rows(queries.tmax_forecast_week(spark, data_dir, model_path), expected)
    assert_rows(
        queries.tmax_forecast_next_day(spark, data_dir, model_path),
        [("A", *expected[0][2:])],
    )


def test_cli_forecasts_from_single_reading(run, model_path, predict):
    report = run(
        "tmax", "tomorrow", model_path, "HOME", "2023-11-17", *DEFAULT_LOCATION, 12
    )
    assert (
        f"|HOME   |2023-11-18   |12.0     |{predict(date(2023, 11, 18), 12)}|" in report
    )


def test_jobs_write_predictions_and_forecasts_from_saved_model(
    run, model_path, predict, tmp_path
):
    input_dir = write_files(
        tmp_path / "in",
        make_file_rows(
            "a.csv", *(csv_line(make_reading("A", n, float(n))) for n in (1, 2))
        ),
    )
    run(
        "tmax",
        "predict",
        model_path,
        input_dir,
        tmp_path / "predicted",
        "--form",
        "csv",
    )
    run("tmax", "forecast", model_path, input_dir, tmp_path / "forecast")
    assert read_output_lines(tmp_path / "predicted") == [
        f"A,{date_from_offset(2)},2.0,1.0,{predict(date_from_offset(2), 1)}"
    ]
    assert read_output_lines(tmp_path / "forecast") == [
        f"A,1,{date_from_offset(3)},2.0,{predict(date_from_offset(3), 2)}"
    ]


def test_comparisons_without_training_examples_report_counts_and_null_metrics(
    run, tmp_path
):
    one_day_rows, two_day_rows = (
        make_file_rows(
            "a.csv", *(csv_line(make_reading("A", n, 0.0)) for n in range(n_days))
        )
        for n_days in (1, 2)
    )
    train_dir = write_files(tmp_path / "train", one_day_rows)
    test_dir = write_files(tmp_path / "test", two_day_rows)
    assert "|without_yesterday|test      |1  |NULL|NULL|" in run(
        "tmax", "ablation", train_dir, test_dir
    )
    assert "|station|0         |0     |NULL|NULL " in run(
        "tmax", "holdouts", train_dir, "--latest-from", "2019-01-01"
    )


def test_stream_scores_each_reading_exactly_once_across_restarts(
    spark, run, model_path, predict, tmp_path
):
    for i, batch_rows in enumerate(
        [
            [make_reading("A", 5, 1.0), make_reading("A", 6, None)],
            [make_reading("A", 5, 1.0)],
            [],
        ]
    ):
        input_dir = write_files(
            tmp_path / "in", make_file_rows(f"{i}.csv", *map(csv_line, batch_rows))
        )
        run("tmax", "forecast-stream", model_path, input_dir, tmp_path / "out")
    assert_rows(
        spark.read.parquet(str(tmp_path / "out")),
        [("A", date_from_offset(6), 1.0, predict(date_from_offset(6), 1.0))] * 2,
    )


def test_streaming_query_scores_test_folder(spark, tables, model_path, predict):
    forecasts_df = queries.tmax_scoring_stream(
        spark, tables(tmax_readings=READINGS), model_path
    )
    assert_rows(
        forecasts_df,
        [("A", date_from_offset(3), 9.0, predict(date_from_offset(3), 9.0))],
    )


def test_ablation_reproduces_model_metrics_and_yesterday_tmax_lowers_rmse(
    spark, sample_dir, trained
):
    metrics = {
        row[:2]: row[2:]
        for row in collect_rows(queries.tmax_yesterday_ablation(spark, sample_dir))
    }
    assert metrics["with_yesterday", "validation"] == pytest.approx(
        tuple(trained[1])[1:4]
    )
    for subset in ("validation", "test"):
        n, rmse, _ = metrics["with_yesterday", subset]
        n_ablated, rmse_ablated, _ = metrics["without_yesterday", subset]
        assert n == n_ablated and rmse < rmse_ablated


def test_each_holdout_is_evaluated_on_its_own_examples(spark, sample_dir, trained):
    metrics = {
        row[0]: row[1:]
        for row in collect_rows(queries.tmax_holdout_comparison(spark, sample_dir))
    }
    assert metrics["random"] == pytest.approx(
        (*trained[1][:3], trained[1].baseline_rmse)
    )
    date_holdout = collect_rows(
        run_duckdb_query(
            sample_dir,
            f"FROM ({sql.EXAMPLES}) WHERE folder = 'train' AND obs_date >= '2019-07-01'",
        )
    )
    assert metrics["date"][1::2] == pytest.approx(
        (len(date_holdout), root_mean_square(row[6] - row[8] for row in date_holdout))
    )
    assert set(metrics) == {"random", "station", "date"}
    assert all(
        0.8 < rmse / baseline_rmse < 2.5
        for _, _, rmse, baseline_rmse in metrics.values()
    )


def test_jobs_train_overwrite_and_evaluate_model_from_csv(run, model_path, tmp_path):
    alternating_readings = [
        make_reading("A", day_offset, 10.0 * (day_offset % 2))
        for day_offset in range(41)
    ]
    input_dir = write_files(
        tmp_path / "in",
        make_file_rows(
            "readings.csv.gz", *map(csv_line, alternating_readings), "broken,line"
        ),
    )
    TmaxModel.load(model_path).save(str(tmp_path / "model"))
    assert "|40 " in run("tmax", "train", input_dir, tmp_path / "model")
    report = run("tmax", "evaluate", tmp_path / "model", input_dir)
    assert (
        "|40        |10.0         |0.0 |1.0|" in report
        and "|yesterday_tmax|1.0 " in report
    )


def test_training_without_examples_raises_and_preserves_saved_model(
    run, model_path, tmp_path
):
    input_dir = write_files(
        tmp_path, make_file_rows("readings.csv", csv_line(make_reading("A", 0, 1.0)))
    )
    with pytest.raises(ValueError, match="no examples"):
        run("tmax", "train", input_dir, model_path)
    assert TmaxModel.load(model_path).trees.getNumTrees == 10
