"""Batch and streaming tmax forecasts for the days after a reading."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, date_add, dayofyear, inline, lit, struct

from tallymill.plans.tmax.model import TmaxModel
from tallymill.plans.tmax.readings import filter_complete
from tallymill.streaming.runner import run


def forecast(model: TmaxModel, readings: DataFrame, days: int) -> DataFrame:
    """Return a `prediction` for each complete reading and each `horizon` from 1 to `days`.

    The forecast is recursive: each prediction becomes the next day's `yesterday_tmax`. Horizons stay in columns of one
    row until the final explode, so there is no shuffle and streaming DataFrames are supported.
    """
    if days < 1:
        raise ValueError("A forecast covers at least one day.")
    df = filter_complete(readings)
    lag_tmax = col("tmax")
    horizon_structs = []
    for horizon in range(1, days + 1):
        features = {
            "day_of_year": dayofyear(date_add("obs_date", horizon)),
            "yesterday_tmax": lag_tmax,
        }
        df = model.predict(df.withColumns(features), f"day_{horizon}")
        lag_tmax = col(f"day_{horizon}")
        horizon_structs.append(
            struct(lit(horizon).alias("horizon"), lag_tmax.alias("prediction"))
        )
    return df.select(
        "station", "obs_date", "tmax", inline(array(*horizon_structs))
    ).select(
        "station",
        "horizon",
        date_add("obs_date", "horizon").alias("forecast_date"),
        col("tmax").alias("last_tmax"),
        "prediction",
    )


def forecast_next_day(model: TmaxModel, readings: DataFrame) -> DataFrame:
    """Return `station`, `forecast_date`, `last_tmax` and `prediction` for the day after each complete reading."""
    return forecast(model, readings, 1).drop("horizon")


def forecast_stream(
    model: TmaxModel, readings: DataFrame, path: str, seconds: float = 0
) -> DataFrame:
    """Append a next-day forecast for each streamed reading to the Parquet table at `path`, and return that table.

    Spark's file sink tracks the files of each committed batch, so each reading appears in the table exactly once.
    """
    forecasts = forecast_next_day(model, readings)
    run(
        readings.sparkSession,
        forecasts.writeStream.format("parquet").option("path", path),
        path,
        seconds,
    )
    return readings.sparkSession.read.schema(forecasts.schema).parquet(path)
