"""Relevance model that combines text match score and author rank, trained on relevance judgments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwake.operators.models.linear import LinearModel, fit_logistic
from linkwake.operators.skew import skew_join
from linkwake.sources.scratch import materialize_with_count


def with_relative_author_rank(
    pairs: DataFrame, documents: DataFrame, ranks: DataFrame
) -> DataFrame:
    """Look up each row's author by line_no and add `standing`, their rank relative to the uniform rank 1/N."""
    ranks, user_count = materialize_with_count(ranks)
    relative_ranks = ranks.select(
        "user_id", (F.col("rank") * user_count).alias("standing")
    )
    authors = documents.select("line_no", "user_id")
    return skew_join(
        pairs.join(authors, "line_no"), relative_ranks, "user_id", keys_like=authors
    ).drop("user_id")


def fit_relevance_model(examples: DataFrame) -> LinearModel:
    """Fit the model on (score, standing, label) rows. The score is 0 for documents the search did not retrieve."""
    features = _relevance_features()
    training_data = examples.select(
        *(column.alias(name) for name, column in features.items()), "label"
    )
    return fit_logistic(training_data.withColumn("weight", F.lit(1)), list(features))


def relevance_probability(model: LinearModel) -> Column:
    """Return the predicted probability that a (score, standing) row is judged relevant."""
    return model.probability(_relevance_features())


def _relevance_features() -> dict[str, Column]:
    return {
        "is_hit": (F.col("score") > 0).cast("double"),
        "score": F.col("score"),
        "log_standing": F.log1p("standing"),
    }
