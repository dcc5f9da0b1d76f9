"""A multilayer perceptron that predicts colour names. Input is always RGB, regardless of the feature colour space.

Pipelines use only built-in Spark ML stages, so any Spark application can load a saved model without this library.
"""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import (
    IndexToString,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tallymill.functions.colour import hsv_from_rgb, lab_from_rgb
from tallymill.operators.copies import COPIES, expand_copies
from tallymill.operators.training import fit_in_parallel, repartition_for_training
from tallymill.plans.colours.answers import PALETTE, SplitAnswers
from tallymill.plans.colours.spaces import MAX_CHANNEL_VALUE, RGB

# Class labels are the indices of the colour names in descending alphabetical order.
LABELS = sorted(PALETTE, reverse=True)
HIDDEN_UNITS = 30

# Conversion function and per-feature (centre, scale) for each colour space. The network converges much faster on
# zero-centred inputs, and fixed scaling parameters avoid the pass over the data that fitting them would require.
_COLOUR_SPACES = {
    "RGB": (lambda *channels: channels, [(0.5, 0.25)] * 3),
    "LAB": (lab_from_rgb, [(50, 25), (0, 35), (0, 35)]),
    "HSV": (hsv_from_rgb, [(0.5, 0.25)] * 3),
}
_FEATURE_COLUMNS = ["axis_1", "axis_2", "axis_3"]
_MAX_ITERATIONS = 60
_NUM_HASH_BUCKETS = 2**30
_SEED = 7


def _build_standardiser(space: str) -> SQLTransformer:
    if space not in _COLOUR_SPACES:
        raise ValueError(
            f"Unknown colour space {space!r}; choose one of {', '.join(_COLOUR_SPACES)}."
        )
    convert, scaling_params = _COLOUR_SPACES[space]
    channel_exprs = convert(*(f"{name} / {MAX_CHANNEL_VALUE}" for name in RGB))
    feature_exprs = (
        f"({expr} - {centre}) / {scale} AS {name}"
        for name, expr, (centre, scale) in zip(
            _FEATURE_COLUMNS, channel_exprs, scaling_params
        )
    )
    return SQLTransformer(
        statement=f"SELECT *, {', '.join(feature_exprs)} FROM __THIS__"
    )


def _fit_pipeline(space: str, train_df: DataFrame) -> PipelineModel:
    classifier = MultilayerPerceptronClassifier(
        layers=[len(_FEATURE_COLUMNS), HIDDEN_UNITS, len(LABELS)],
        maxIter=_MAX_ITERATIONS,
        seed=_SEED,
        probabilityCol="",
        rawPredictionCol="",
    )
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=LABELS
    )
    assembler = VectorAssembler(inputCols=_FEATURE_COLUMNS, outputCol="features")
    return Pipeline(
        stages=[_build_standardiser(space), assembler, classifier, label_converter]
    ).fit(train_df)


def train(
    split: SplitAnswers, spaces: Sequence[str], max_answers: int = 0
) -> dict[str, PipelineModel | None]:
    """Fit one model per colour space. If the training set is empty, each space maps to None.

    Every iteration scans the full training set. To limit that cost, set `max_answers` to train on a hash-based sample
    of approximately that many answers.
    """
    n_answers = split.train.agg(F.sum(COPIES)).first()[0]
    if not n_answers:
        return dict.fromkeys(spaces)
    # The classifier has no sample weights, so expand counts into rows; the copy index spreads them across partitions.
    answers = expand_copies(split.train.select(*RGB, "word", COPIES), number_as="copy")
    sample_size = min(n_answers, max_answers or n_answers)
    sampled_df = answers.where(
        pmod(xxhash64(*answers.columns), lit(_NUM_HASH_BUCKETS))
        < _NUM_HASH_BUCKETS * sample_size / n_answers
    )
    indexer = StringIndexerModel.from_labels(LABELS, inputCol="word", outputCol="label")
    train_df = indexer.transform(repartition_for_training(sampled_df, sample_size))
    return fit_in_parallel(
        train_df.sparkSession, lambda space: _fit_pipeline(space, train_df), spaces
    )


def predict_colour_names(
    model: PipelineModel | None, colours: DataFrame, output_col: str = "predicted"
) -> DataFrame:
    """Add the colour name predicted from each row's `r`, `g` and `b`, or null if `model` is None."""
    if model is None:
        return colours.withColumn(output_col, lit(None).cast("string"))
    return model.transform(colours).select(
        *colours.columns, col("predicted").alias(output_col)
    )
