"""Colour classifier evaluation: accuracy, confusion matrices and decision boundaries."""

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    map_from_arrays,
    struct,
    when,
    zeroifnull,
)

from tallymill.functions.holdout import VALIDATION
from tallymill.functions.statistics import safe_divide
from tallymill.operators.copies import COPIES, expand_copies
from tallymill.plans.colours.answers import SplitAnswers, get_display_colour
from tallymill.plans.colours.classifier import LABELS, predict_colour_names
from tallymill.sources.literals import literal_frame

Models = Mapping[str, PipelineModel | None]


def _predict_with_models(models: Models, colours: DataFrame) -> DataFrame:
    """Apply all models in a single pass, returning one row per input row and `model` with its `predicted` name."""
    predictions_df = colours
    for name, model in models.items():
        predictions_df = predict_colour_names(model, predictions_df, f"by_{name}")
    prediction_structs = [
        struct(lit(name).alias("model"), col(f"by_{name}").alias("predicted"))
        for name in models
    ]
    return predictions_df.select(*colours.columns, inline(array(*prediction_structs)))


def _weighted_count_if(condition: Column) -> Column:
    return zeroifnull(F.sum(when(condition, col(COPIES))))


def _padded_predictions(models: Models, split: SplitAnswers) -> DataFrame:
    """Return all predictions, padded with zero-weight rows so that every (model, true label) pair is present."""
    padding_rows = [(model_name, label, 0) for model_name in models for label in LABELS]
    padding_df = literal_frame(
        split.counted.sparkSession,
        padding_rows,
        f"model string, word string, {COPIES} bigint",
    )
    return _predict_with_models(models, split.counted).unionByName(
        padding_df, allowMissingColumns=True
    )


def compute_accuracies(models: Models, split: SplitAnswers) -> DataFrame:
    """Compute `n_usable`, `n_validation` and validation `accuracy` for each `model`."""
    is_validation = col("subset") == VALIDATION
    n_correct = _weighted_count_if(is_validation & (col("predicted") == col("word")))
    n_validation = _weighted_count_if(is_validation)
    per_model = _padded_predictions(models, split).groupBy("model")
    return per_model.agg(
        F.sum(COPIES).alias("n_usable"),
        n_validation.alias("n_validation"),
        safe_divide(n_correct, n_validation).alias("accuracy"),
    )


def compute_confusion_matrix(models: Models, split: SplitAnswers) -> DataFrame:
    """Count validation answers (`n`) per model, true `word` and `predicted` name, including zero counts.

    `n_word` is the total number of answers with that true label across the training and validation sets.
    """
    is_validation = col("subset") == VALIDATION
    counts = [
        _weighted_count_if(is_validation & (col("predicted") == label))
        for label in LABELS
    ]
    per_true_label = _padded_predictions(models, split).groupBy("model", "word")
    counts_by_prediction = map_from_arrays(lit(LABELS), array(*counts))
    matrix_df = per_true_label.agg(
        counts_by_prediction.alias("row"), F.sum(COPIES).alias("n_word")
    )
    return matrix_df.select(
        "model", "word", explode("row").alias("predicted", "n"), "n_word"
    )


def predict_answers(model: PipelineModel | None, split: SplitAnswers) -> DataFrame:
    """Return every valid answer with its `subset` and `predicted` name. Duplicates are scored once, then expanded."""
    return expand_copies(predict_colour_names(model, split.counted))


def compute_decision_boundaries(models: Models, grid: DataFrame) -> DataFrame:
    """Return each `model`'s predicted `word` for every grid colour, with its `display` colour for plotting."""
    predictions_df = _predict_with_models(models, grid).withColumnRenamed(
        "predicted", "word"
    )
    return predictions_df.select(
        "model", *grid.columns, "word", get_display_colour(col("word")).alias("display")
    )
