"""Ten gradient-boosted regression trees that predict tmax from location, day of year and the previous day's tmax."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallymill.operators.copies import COPIES
from tallymill.operators.staging import Sized
from tallymill.operators.training import repartition_for_training
from tallymill.plans.tmax.pairing_stage import build_pairing_stage
from tallymill.plans.tmax.readings import LOCATION_COLUMNS
from tallymill.sources.literals import literal_frame
from tallymill.sources.sinks import write_model

FEATURES = (*LOCATION_COLUMNS, "day_of_year", "yesterday_tmax")

_NUM_TREES = 10
# The default of 32 bins would limit the resolution of `yesterday_tmax` to about two degrees.
_MAX_BINS = 64
_SEED = 7


def _build_assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features")


@dataclass(frozen=True)
class TmaxModel:
    """A fitted tmax model. If the training set was empty, `trees` is None and predictions are null."""

    features: Sequence[str]
    trees: GBTRegressionModel | None

    @classmethod
    def fit(cls, examples: Sized, features: Sequence[str] = FEATURES) -> "TmaxModel":
        """Fit the model on all given examples, weighted by their `copies` column."""
        if examples.frame.isEmpty():
            return cls(features, None)
        train_df = repartition_for_training(
            examples.frame.select(*features, "tmax", COPIES),
            examples.n_rows,
            weight=COPIES,
        )
        regressor = GBTRegressor(
            labelCol="tmax",
            weightCol=COPIES,
            maxIter=_NUM_TREES,
            maxBins=_MAX_BINS,
            seed=_SEED,
        )
        return cls(
            features, regressor.fit(_build_assembler(features).transform(train_df))
        )

    @classmethod
    def load(cls, path: str) -> "TmaxModel":
        """Load a model written by `save`."""
        _, assembler, *trees = PipelineModel.load(path).stages
        return cls(assembler.getInputCols(), trees[0] if trees else None)

    def save(self, path: str) -> None:
        """Save a standard Spark ML pipeline from raw readings to `prediction`, overwriting any existing one."""
        stages = [build_pairing_stage(), _build_assembler(self.features)]
        write_model(
            PipelineModel(stages if self.trees is None else [*stages, self.trees]), path
        )

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add the predicted tmax to a batch or streaming DataFrame that has the model's feature columns."""
        if self.trees is None:
            return df.withColumn(output_col, lit(None).cast("double"))
        predictions = self.trees.transform(
            _build_assembler(self.features).transform(df)
        )
        return predictions.select(*df.columns, col("prediction").alias(output_col))

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each `feature` with its `importance`: its share of the error reduction across all tree splits."""
        scores = (
            [0.0] * len(self.features)
            if self.trees is None
            else self.trees.featureImportances.toArray().tolist()
        )
        return literal_frame(
            spark, zip(self.features, scores), "feature string, importance double"
        )
