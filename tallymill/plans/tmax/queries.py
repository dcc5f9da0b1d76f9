"""Temperature model queries over the `tmax_readings` table.

Queries that need the saved model load it from `model_path`. If no path is given, they first train and save a model
using the 'train' folder. Training is deterministic, so they all get the same model.

See `jobs` for the equivalent entry points that read input files and write results.
"""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.tmax import evaluation, examples, forecasts, persistence, readings
from tallymill.plans.tmax.model import TmaxModel
from tallymill.plans.weather.records import parse_records
from tallymill.sources.scratch import new_scratch_path
from tallymill.sources.tables import read_table
from tallymill.streaming.sources import stream_table

_TABLE = "tmax_readings"


def _folder(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    return readings.filter_by_folder(read_table(spark, data_dir, _TABLE), folder)


def _load_model(
    spark: SparkSession, data_dir: str, model_path: str | None
) -> TmaxModel:
    if model_path is None:
        model_path = new_scratch_path(spark, "tmax-model")
        tmax_model_train(spark, data_dir, model_path)
    return TmaxModel.load(model_path)


def tmax_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw weather observations to six-column readings, using each station's latest known location."""
    records = parse_records(read_table(spark, data_dir, "observation_lines"), "TMAX")
    return readings.from_observations(records, read_table(spark, data_dir, _TABLE))


def tmax_previous_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's examples: each reading with its day of year and the previous day's tmax."""
    return examples.build_examples(read_table(spark, data_dir, _TABLE))


def tmax_stable_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train/validation assignment of each station-day."""
    return readings.deterministic_split(_folder(spark, data_dir, "train"))


def tmax_persistence_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-folder metrics for the persistence baseline, which predicts the previous day's tmax."""
    return persistence.compute_baseline_metrics(read_table(spark, data_dir, _TABLE))


def tmax_station_persistence_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's linear regression of tmax on the previous day's tmax."""
    return persistence.fit_per_station(read_table(spark, data_dir, _TABLE))


def tmax_model_train(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train the model, save it at `model_path` for the other queries, and return its validation metrics."""
    model, metrics = evaluation.train_and_validate(_folder(spark, data_dir, "train"))
    model.save(model_path or new_scratch_path(spark, "tmax-model"))
    return metrics


def tmax_model_test(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Evaluate the saved model on the 'test' folder."""
    return evaluation.score(
        _load_model(spark, data_dir, model_path), _folder(spark, data_dir, "test")
    )


def tmax_test_predictions(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return every example in the 'test' folder with the saved model's prediction."""
    return evaluation.predict_examples(
        _load_model(spark, data_dir, model_path), _folder(spark, data_dir, "test")
    )


def tmax_feature_importance(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return the importance of each of the saved model's five features."""
    return _load_model(spark, data_dir, model_path).importances(spark)


def tmax_forecast_next_day(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return the saved model's forecast for the day after each station's latest reading."""
    latest = readings.latest_per_station(read_table(spark, data_dir, _TABLE))
    return forecasts.forecast_next_day(_load_model(spark, data_dir, model_path), latest)


def tmax_forecast_week(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return the saved model's forecasts for the seven days after each station's latest reading."""
    latest = readings.latest_per_station(read_table(spark, data_dir, _TABLE))
    return forecasts.forecast(_load_model(spark, data_dir, model_path), latest, days=7)


def tmax_scoring_stream(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Stream all available readings in the 'test' folder and return the table of next-day forecasts."""
    model = _load_model(spark, data_dir, model_path)
    test_stream = readings.filter_by_folder(
        stream_table(spark, data_dir, _TABLE), "test"
    )
    return forecasts.forecast_stream(
        model, test_stream, new_scratch_path(spark, "forecasts")
    )


def tmax_yesterday_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation and test metrics for the model with and without `yesterday_tmax`."""
    return evaluation.run_lag_ablation(
        _folder(spark, data_dir, "train"), _folder(spark, data_dir, "test")
    )


def tmax_holdout_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model's error under random, station-based and time-based holdouts."""
    return evaluation.compare_holdout_strategies(_folder(spark, data_dir, "train"))
