"""Linear models fitted with MLlib and scored with native column expressions."""

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Matrices
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwake.sources.scratch import checkpoint_with_metrics

# Keeps a probability strictly between 0 and 1 in double precision.
_MAX_LOG_ODDS = 30.0


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and weights keyed by feature name."""

    intercept: float
    weights: Mapping[str, float]

    def value(self, features: Mapping[str, Column]) -> Column:
        return sum(
            (features[name] * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )

    def probability(self, features: Mapping[str, Column]) -> Column:
        log_odds = F.least(
            F.greatest(self.value(features), F.lit(-_MAX_LOG_ODDS)),
            F.lit(_MAX_LOG_ODDS),
        )
        return 1 / (1 + F.exp(-log_odds))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to Parquet as (feature, weight) rows. The intercept row has a null feature."""
        terms = [(None, self.intercept), *self.weights.items()]
        rows = (
            F.struct(
                F.lit(name).cast("string").alias("feature"), F.lit(w).alias("weight")
            )
            for name, w in terms
        )
        spark.range(1, numPartitions=1).select(F.inline(F.array(*rows))).write.parquet(
            path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        weights = dict(
            spark.read.schema("feature STRING, weight DOUBLE").parquet(path).collect()
        )
        return cls(weights.pop(None), weights)


def fit_logistic(
    examples: DataFrame, features: Sequence[str], non_negative: Collection[str] = ()
) -> LinearModel:
    """Fit a logistic regression on (*features, label, weight) rows.

    If either class is missing, return an intercept-only model that predicts the smoothed positive rate.
    """
    examples, metrics = checkpoint_with_metrics(
        examples,
        ones=F.expr("coalesce(sum(weight * label), 0)"),
        zeros=F.expr("coalesce(sum(weight * (1 - label)), 0)"),
    )
    if not (metrics["ones"] and metrics["zeros"]):
        return LinearModel(math.log((metrics["ones"] + 1) / (metrics["zeros"] + 1)), {})
    regression = LogisticRegression(
        weightCol="weight", regParam=1 / (metrics["ones"] + metrics["zeros"]), tol=1e-5
    )
    if non_negative:
        bounds = [0.0 if name in non_negative else -math.inf for name in features]
        regression.setLowerBoundsOnCoefficients(
            Matrices.dense(1, len(features), bounds)
        )
    return _fit(regression, examples, features)


def fit_huber_regression(examples: DataFrame, features: Sequence[str]) -> LinearModel:
    """Fit a linear regression on (*features, label, weight) rows, using Huber loss for robustness to outliers."""
    examples, metrics = checkpoint_with_metrics(
        examples, low=F.min("label"), high=F.max("label")
    )
    if metrics["low"] == metrics["high"]:
        return LinearModel(float(metrics["low"] or 0), {})
    return _fit(
        LinearRegression(weightCol="weight", loss="huber", epsilon=1.1, tol=1e-5),
        examples,
        features,
    )


def _fit(
    estimator: LogisticRegression | LinearRegression,
    examples: DataFrame,
    features: Sequence[str],
) -> LinearModel:
    model = estimator.fit(
        VectorAssembler(inputCols=list(features), outputCol="features").transform(
            examples
        )
    )
    return LinearModel(
        model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
    )
