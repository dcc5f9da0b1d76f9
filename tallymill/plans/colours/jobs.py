"""Colour jobs that read directories of CSV files with the columns r, g, b, word and confidence."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.colours import answers, classifier, evaluation, spaces
from tallymill.plans.colours.answers import SplitAnswers, read_answers
from tallymill.sources import sinks


def to_lab(spark: SparkSession, source: str, output: str, form: str = "csv") -> None:
    """Convert each answer's RGB colour to LAB (D65) and write the result."""
    sinks.write_as(spaces.to_lab(read_answers(spark, source)), output, form)


def to_hsv(spark: SparkSession, source: str, output: str, form: str = "csv") -> None:
    """Convert each answer's RGB colour to HSV and write the result."""
    sinks.write_as(spaces.to_hsv(read_answers(spark, source)), output, form)


def label_index(
    spark: SparkSession, source: str, output: str, form: str = "csv"
) -> None:
    """Write each word's class label, count and display colour, which helps identify words missing from the palette."""
    sinks.write_as(
        answers.build_label_index(read_answers(spark, source)).orderBy("label"),
        output,
        form,
    )


def compare(
    spark: SparkSession,
    source: str,
    colour_spaces: str = "RGB,LAB",
    models: str = "",
    max_answers: int = 0,
) -> DataFrame:
    """Train a model per colour space and report accuracy; optionally sample about max-answers rows and save models."""
    split = SplitAnswers.of(read_answers(spark, source))
    trained_models = classifier.train(split, colour_spaces.split(","), max_answers)
    for space, model in trained_models.items():
        if models and model is not None:
            sinks.write_model(model, f"{models}/{space}")
    return evaluation.compute_accuracies(trained_models, split)


def confusion(
    spark: SparkSession, source: str, output: str, colour_spaces: str = "RGB,LAB"
) -> None:
    """Write each classifier's confusion matrix on the validation set as CSV with a header."""
    split = SplitAnswers.of(read_answers(spark, source))
    sinks.write_csv(
        evaluation.compute_confusion_matrix(
            classifier.train(split, colour_spaces.split(",")), split
        ),
        output,
        header=True,
    )


def predict(
    spark: SparkSession, source: str, output: str, space: str = "LAB", form: str = "csv"
) -> DataFrame:
    """Train one classifier, write every valid answer with its predicted word, and report validation accuracy."""
    split = SplitAnswers.of(read_answers(spark, source))
    trained_models = classifier.train(split, [space])
    sinks.write_as(
        evaluation.predict_answers(trained_models[space], split), output, form
    )
    return evaluation.compute_accuracies(trained_models, split)


def boundaries(
    spark: SparkSession,
    models: str,
    output: str,
    colour_spaces: str = "RGB,LAB",
    luminance: float = 70,
    resolution: int = 256,
) -> None:
    """Write saved classifiers' predictions on a LAB grid as CSV with a header, for plotting decision boundaries."""
    saved_models = {
        space: PipelineModel.load(f"{models}/{space}")
        for space in colour_spaces.split(",")
    }
    sinks.write_csv(
        evaluation.compute_decision_boundaries(
            saved_models, spaces.build_lab_grid(spark, luminance, resolution)
        ),
        output,
        header=True,
    )


JOBS = (to_lab, to_hsv, label_index, compare, confusion, predict, boundaries)
