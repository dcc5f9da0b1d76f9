"""Jobs over folders of CSV files with the columns station, date, latitude, longitude, elevation and tmax."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.tmax import evaluation, examples, forecasts, persistence, readings
from tallymill.plans.tmax.model import TmaxModel
from tallymill.plans.tmax.readings import read_readings
from tallymill.plans.weather.records import parse_records
from tallymill.sources import sinks
from tallymill.sources.lines import read_lines
from tallymill.sources.literals import literal_frame
from tallymill.sources.tables import READING_SCHEMA


def prepare(
    spark: SparkSession, observations: str, known_readings: str, output: str
) -> None:
    """Convert raw weather observations to readings, looking up station locations in existing readings."""
    records = parse_records(read_lines(spark, observations), "TMAX")
    sinks.write_csv(
        readings.from_observations(
            records, read_readings(spark, known_readings, "known")
        ),
        output,
    )


def features(
    spark: SparkSession, source: str, output: str, form: str = "parquet"
) -> None:
    """Write the model's examples: each reading with its day of year and the previous day's tmax."""
    sinks.write_as(
        examples.build_examples(read_readings(spark, source, "all")).drop("folder"),
        output,
        form,
    )


def split(spark: SparkSession, source: str, output: str, form: str = "parquet") -> None:
    """Write the deterministic train/validation assignment of each station-day."""
    sinks.write_as(
        readings.deterministic_split(read_readings(spark, source, "train")),
        output,
        form,
    )


def baseline(spark: SparkSession, source: str) -> DataFrame:
    """Report rmse and r2 of the persistence baseline, which predicts the previous day's tmax."""
    return persistence.compute_baseline_metrics(
        read_readings(spark, source, "all")
    ).drop("folder")


def station_fits(
    spark: SparkSession, source: str, output: str, form: str = "csv"
) -> None:
    """Write each station's linear regression of tmax on the previous day's tmax."""
    sinks.write_as(
        persistence.fit_per_station(read_readings(spark, source, "all")), output, form
    )


def train(spark: SparkSession, source: str, model: str) -> DataFrame:
    """Train and save the model, overwriting any existing one, and report its validation r2 and rmse."""
    fitted_model, metrics = evaluation.train_and_validate(
        read_readings(spark, source, "train")
    )
    if fitted_model.trees is None:
        raise ValueError(
            f"{source} has no examples to learn from; {model} is left as it was."
        )
    fitted_model.save(model)
    return metrics


def evaluate(
    spark: SparkSession, model: str, source: str
) -> tuple[DataFrame, DataFrame]:
    """Report r2 and rmse of the saved model on a separate test set, and its feature importances."""
    saved_model = TmaxModel.load(model)
    return evaluation.score(
        saved_model, read_readings(spark, source, "test")
    ), saved_model.importances(spark)


def predict(
    spark: SparkSession, model: str, source: str, output: str, form: str = "parquet"
) -> None:
    """Write every example with the saved model's prediction, for error analysis."""
    sinks.write_as(
        evaluation.predict_examples(
            TmaxModel.load(model), read_readings(spark, source, "test")
        ),
        output,
        form,
    )


def forecast(
    spark: SparkSession,
    model: str,
    source: str,
    output: str,
    days: int = 1,
    form: str = "csv",
) -> None:
    """Write the saved model's forecast for the days after each station's latest reading."""
    latest = readings.latest_per_station(read_readings(spark, source, "all"))
    sinks.write_as(
        forecasts.forecast(TmaxModel.load(model), latest, days), output, form
    )


def tomorrow(
    spark: SparkSession,
    model: str,
    station: str,
    date: datetime.date,
    latitude: float,
    longitude: float,
    elevation: float,
    tmax: float,
) -> DataFrame:
    """Report the saved model's next-day forecast for a single reading."""
    reading = literal_frame(
        spark, [(station, date, latitude, longitude, elevation, tmax)], READING_SCHEMA
    )
    return forecasts.forecast_next_day(TmaxModel.load(model), reading)


def forecast_stream(
    spark: SparkSession, model: str, source: str, output: str, seconds: float = 0
) -> None:
    """Append the saved model's next-day forecast to a table as each reading arrives."""
    forecasts.forecast_stream(
        TmaxModel.load(model), readings.stream_readings(spark, source), output, seconds
    )


def ablation(spark: SparkSession, train_source: str, test_source: str) -> DataFrame:
    """Report how much the previous day's tmax improves the model, and how much each variant overfits."""
    return evaluation.run_lag_ablation(
        read_readings(spark, train_source, "train"),
        read_readings(spark, test_source, "test"),
    )


def holdouts(
    spark: SparkSession,
    source: str,
    latest_from: datetime.date = evaluation.HOLDOUT_START_DATE,
) -> DataFrame:
    """Report whether a random split overestimates performance compared with station-based and time-based holdouts."""
    return evaluation.compare_holdout_strategies(
        read_readings(spark, source, "train"), latest_from
    )


JOBS = (
    prepare,
    features,
    split,
    baseline,
    station_fits,
    train,
    evaluate,
    predict,
    forecast,
    tomorrow,
    forecast_stream,
    ablation,
    holdouts,
)
