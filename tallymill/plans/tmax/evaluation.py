"""Model training and evaluation on held-out examples.

Readings are paired before splitting; splitting first would lose any pair whose two days fall in different subsets.
All examples of a station-day go to the same subset, so duplicates cannot leak between training and validation.
"""

import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from tallymill.functions.holdout import VALIDATION, is_held_out
from tallymill.functions.statistics import r_squared, rmse
from tallymill.operators.copies import COPIES
from tallymill.operators.staging import stage
from tallymill.operators.training import fit_in_parallel
from tallymill.plans.tmax.examples import build_weighted_examples, build_examples
from tallymill.plans.tmax.model import FEATURES, TmaxModel
from tallymill.plans.tmax.readings import STATION_DAY_KEY

HOLDOUT_START_DATE = datetime.date(2019, 7, 1)

_FEATURE_SETS = {
    "with_yesterday": FEATURES,
    "without_yesterday": tuple(name for name in FEATURES if name != "yesterday_tmax"),
}


def _compute_metrics(
    model: TmaxModel, examples: DataFrame, held_out: Column
) -> DataFrame:
    """Return one row: the total `n_examples`, plus `n_held`, `rmse`, `r2` and `baseline_rmse` for the holdout set."""
    actual = when(held_out, col("tmax"))
    weight = when(held_out, col(COPIES))
    return model.predict(examples).agg(
        zeroifnull(F.sum(COPIES)).alias("n_examples"),
        zeroifnull(F.sum(weight)).alias("n_held"),
        rmse(actual, col("prediction"), weight).alias("rmse"),
        r_squared(actual, col("prediction"), weight).alias("r2"),
        rmse(actual, col("yesterday_tmax"), weight).alias("baseline_rmse"),
    )


def train_and_validate(readings: DataFrame) -> tuple[TmaxModel, DataFrame]:
    """Train on a deterministic 75% of the examples; return the model and one row of metrics for the other 25%."""
    examples = stage(build_weighted_examples(readings))
    held_out = is_held_out(*STATION_DAY_KEY)
    model = TmaxModel.fit(examples.where(~held_out))
    return model, _compute_metrics(model, examples.frame, held_out).withColumnRenamed(
        "n_held", "n_validation"
    )


def score(model: TmaxModel, readings: DataFrame) -> DataFrame:
    """Return one row of `n_examples`, `baseline_rmse`, `rmse` and `r2` over all examples built from `readings`."""
    return _compute_metrics(model, build_weighted_examples(readings), lit(True)).select(
        "n_examples", "baseline_rmse", "rmse", "r2"
    )


def predict_examples(model: TmaxModel, readings: DataFrame) -> DataFrame:
    """Build examples from `readings` and add the model's `prediction` to each."""
    return model.predict(build_examples(readings)).select(
        *STATION_DAY_KEY, "tmax", "yesterday_tmax", "prediction"
    )


def run_lag_ablation(train_readings: DataFrame, test_readings: DataFrame) -> DataFrame:
    """Return validation and test metrics with and without `yesterday_tmax`, using the same examples and split."""
    spark = train_readings.sparkSession
    examples = stage(build_weighted_examples(train_readings))
    held_out = is_held_out(*STATION_DAY_KEY)
    models = fit_in_parallel(
        spark,
        lambda name: TmaxModel.fit(examples.where(~held_out), _FEATURE_SETS[name]),
        _FEATURE_SETS,
    )
    subsets = {
        VALIDATION: examples.where(held_out),
        "test": stage(build_weighted_examples(test_readings)),
    }
    metric_dfs = [
        _compute_metrics(model, subset.frame, lit(True)).select(
            lit(variant).alias("variant"),
            lit(name).alias("subset"),
            col("n_held").alias("n"),
            "rmse",
            "r2",
        )
        for variant, model in models.items()
        for name, subset in subsets.items()
    ]
    return reduce(DataFrame.union, metric_dfs)


def compare_holdout_strategies(
    readings: DataFrame, holdout_start: datetime.date = HOLDOUT_START_DATE
) -> DataFrame:
    """Return metrics for models trained with random, station-based and time-based holdouts.

    A random split evaluates on stations and seasons seen in training; the other two show how optimistic that is.
    """
    spark = readings.sparkSession
    examples = stage(build_weighted_examples(readings))
    holdouts = {
        "random": is_held_out(*STATION_DAY_KEY),
        "station": is_held_out("station"),
        "date": col("obs_date") >= lit(holdout_start),
    }
    models = fit_in_parallel(
        spark, lambda name: TmaxModel.fit(examples.where(~holdouts[name])), holdouts
    )
    # Report the baseline only when there is a model RMSE to compare it with.
    baseline_rmse = when(col("rmse").isNotNull(), col("baseline_rmse")).alias(
        "baseline_rmse"
    )
    metric_dfs = [
        _compute_metrics(models[name], examples.frame, held_out).select(
            lit(name).alias("holdout"), "n_examples", "n_held", "rmse", baseline_rmse
        )
        for name, held_out in holdouts.items()
    ]
    return reduce(DataFrame.union, metric_dfs)
