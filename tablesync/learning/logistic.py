"""Logistic regression on named feature columns: trained with MLlib, stored as JSON, scored as a column expression."""

import logging
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.storage.ledger import VersionLog
from tablesync.storage.scratch import materialize

log = logging.getLogger(__name__)

MAX_ITERATIONS = 30
TOLERANCE = 1e-4

# Round weights for reproducibility, since their low-order bits depend on task completion order.
WEIGHT_DIGITS = 4


@dataclass(frozen=True)
class LogisticModel:
    """A model's intercept, per-feature weights and training row count (0 if the weights were set manually)."""

    intercept: float
    weights: dict[str, float]
    training_rows: int = 0

    def probability(self) -> Column:
        """Return the predicted probability as an expression over the feature columns."""
        margin = sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
        return 1 / (1 + F.exp(-margin))

    def refit(
        self, train_df: DataFrame, label: Column, reg_param: float
    ) -> "LogisticModel":
        """Fit a new model with the same features on `train_df`, using L2 regularization strength `reg_param`.

        Returns the current model unchanged if either class has no training examples.
        """
        # Merge duplicate examples into one weighted row, since every iteration scans the full training set.
        weighted_df = materialize(
            train_df.groupBy(*self.weights, label.cast("double").alias("label")).count()
        )
        counts = weighted_df.agg(
            *(
                F.sum(F.when(F.col("label") == value, F.col("count")))
                for value in (0, 1)
            )
        ).first()
        if not all(counts):
            log.warning(
                "The examples do not have both classes, so the model keeps its weights"
            )
            return self
        estimator = LogisticRegression(
            weightCol="count", regParam=reg_param, maxIter=MAX_ITERATIONS, tol=TOLERANCE
        )
        model = estimator.fit(
            weighted_df.withColumn("features", array_to_vector(F.array(*self.weights)))
        )
        intercept, *weights = (
            round(float(value), WEIGHT_DIGITS)
            for value in (model.intercept, *model.coefficients)
        )
        return LogisticModel(
            intercept, dict(zip(self.weights, weights, strict=True)), sum(counts)
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model as the latest version in `model_dir`."""
        VersionLog(spark, model_dir).update(lambda _: asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "LogisticModel":
        """Load the latest model version from `model_dir`."""
        return cls(**VersionLog(spark, model_dir).read())
