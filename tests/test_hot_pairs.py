"""Test that many-to-many joins spread a skewed key across partitions, with default limits and one input file."""

from datetime import date

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import spark_partition_id

from tallymill.plans.tmax import queries as tmax
from tallymill.plans.weather import queries as weather
from tallymill.sources.tables import SCHEMAS
from tests.support import make_file_rows, write_parquet


@pytest.fixture(scope="module", params=[(3000, 3000), (400_000, 20)])
def one_key(request, tmp_path_factory):
    """Write tables with duplicate rows on both sides of one join key; return their directory and the joined row count."""
    data_dir, (n_left, n_right) = tmp_path_factory.mktemp("tables"), request.param
    lines = ["CA1,20200101,TMAX,50,,,S,"] * n_left + [
        "CA1,20200101,TMIN,10,,,S,"
    ] * n_right
    write_parquet(
        data_dir / "observation_lines.parquet",
        make_file_rows("daily.csv", *lines),
        SCHEMAS["observation_lines"],
    )
    readings = [
        ("CA1", date(2019, 1, day), 50.0, 8.0, 9.0, 5.0, "test")
        for day in [2] * n_left + [1] * n_right
    ]
    write_parquet(
        data_dir / "tmax_readings.parquet", readings, SCHEMAS["tmax_readings"]
    )
    return str(data_dir), n_left * n_right


@pytest.fixture(scope="module")
def model_path(spark, sample_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("models") / "tmax")
    tmax.tmax_model_train(spark, sample_dir, path)
    return path


def _assert_partitions_balanced(df, n_pairs):
    partition_sizes = [
        n
        for _, n in df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == n_pairs
    assert max(partition_sizes) <= n_pairs / 4


@pytest.mark.parametrize(
    "query", [weather.weather_station_daily_range, tmax.tmax_previous_day_features]
)
def test_skewed_join_balances_partitions(spark, one_key, query):
    data_dir, n_pairs = one_key
    _assert_partitions_balanced(query(spark, data_dir), n_pairs)


def test_scoring_with_saved_model_balances_partitions(spark, one_key, model_path):
    data_dir, n_pairs = one_key
    _assert_partitions_balanced(
        tmax.tmax_test_predictions(spark, data_dir, model_path), n_pairs
    )


def test_directly_loaded_pipeline_balances_partitions(spark, one_key, model_path):
    data_dir, n_pairs = one_key
    readings_df = spark.read.parquet(f"{data_dir}/tmax_readings.parquet")
    _assert_partitions_balanced(
        PipelineModel.load(model_path).transform(readings_df), n_pairs
    )
