"""Colour queries over the `colour_words` table. Training is deterministic, so all queries produce the same models.

See `jobs` for the equivalent entry points that read input files and write results.
"""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.colours import classifier, evaluation, spaces
from tallymill.plans.colours.answers import SplitAnswers, build_label_index
from tallymill.sources.tables import read_table

_COMPARED_SPACES = ("RGB", "LAB")


def _load_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "colour_words")


def _train_and_predict(spark: SparkSession, data_dir: str, space: str) -> DataFrame:
    split = SplitAnswers.of(_load_answers(spark, data_dir))
    return evaluation.predict_answers(classifier.train(split, [space])[space], split)


def colour_rgb_to_lab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every answer with its colour converted to LAB (D65)."""
    return spaces.to_lab(_load_answers(spark, data_dir), keep=["word"])


def colour_rgb_to_hsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every answer with its colour converted to HSV."""
    return spaces.to_hsv(_load_answers(spark, data_dir), keep=["word"])


def colour_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's class label, count and display colour."""
    return build_label_index(_load_answers(spark, data_dir))


def colour_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation accuracy of classifiers trained on RGB and on LAB features."""
    split = SplitAnswers.of(_load_answers(spark, data_dir))
    return evaluation.compute_accuracies(
        classifier.train(split, _COMPARED_SPACES), split
    )


def colour_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrices of the RGB and LAB classifiers on the validation set."""
    split = SplitAnswers.of(_load_answers(spark, data_dir))
    return evaluation.compute_confusion_matrix(
        classifier.train(split, _COMPARED_SPACES), split
    )


def colour_grid_predictions(
    spark: SparkSession, data_dir: str, luminance: float = 70, resolution: int = 256
) -> DataFrame:
    """Return the decision boundaries of the RGB and LAB classifiers on a fixed-luminance LAB grid."""
    models = classifier.train(
        SplitAnswers.of(_load_answers(spark, data_dir)), _COMPARED_SPACES
    )
    return evaluation.compute_decision_boundaries(
        models, spaces.build_lab_grid(spark, luminance, resolution)
    )


def colour_lab_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid answer with the word predicted by a classifier trained on LAB features."""
    return _train_and_predict(spark, data_dir, "LAB")


def colour_hsv_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid answer with the word predicted by a classifier trained on HSV features."""
    return _train_and_predict(spark, data_dir, "HSV")
