"""Friend count and link prediction for data missing from the crawl."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwake.operators.graph.two_hop import (
    find_all_candidates,
    compute_degrees,
    build_two_hop_graph,
)
from linkwake.operators.models.linear import (
    LinearModel,
    fit_logistic,
    fit_huber_regression,
)
from linkwake.operators.skew import skew_join
from linkwake.sources.scratch import materialize, materialize_with_metrics

MAX_TRAINING_PATHS = 50_000_000

# One in this many friendships is held out of the training graph as a positive example.
_EDGE_HOLDOUT_MODULUS = 8
# Training features are quantized to this step size, so examples aggregate into a small number of weighted rows.
_FEATURE_STEP = 0.05


def predict_friend_counts(accounts: DataFrame, training_lists: DataFrame) -> DataFrame:
    """Add `predicted_friends` to `accounts` from each account_id's in-degree in the (account_id, friends) lists.

    Friendships are mostly reciprocal, so incoming links are a sample of the account's own friend list. Celebrities
    are outliers, so the model uses robust regression.
    """
    listings = training_lists.select(F.explode("friends").alias("account_id"))
    in_degrees = materialize(
        listings.groupBy("account_id").agg(F.count("*").alias("listings"))
    )

    def with_in_degree(df: DataFrame) -> DataFrame:
        return df.join(in_degrees, "account_id", "left").fillna({"listings": 0})

    labeled = with_in_degree(
        training_lists.select("account_id", F.size("friends").alias("label"))
    )
    model = fit_huber_regression(
        labeled.groupBy("listings", "label").agg(F.count("*").alias("weight")),
        ["listings"],
    )
    prediction = F.greatest(model.value({"listings": F.col("listings")}), F.lit(0.0))
    return (
        with_in_degree(accounts)
        .withColumn("predicted_friends", prediction)
        .drop("listings")
    )


def build_link_examples(
    edges: DataFrame, max_paths: int = MAX_TRAINING_PATHS
) -> DataFrame:
    """Hold out some edges and return friends of friends as (account_id, candidate_id, label, weight, *metrics).

    Held-out friendships have label 1. If the graph has more than `max_paths` two-hop paths, accounts are hash-sampled
    at the fraction expected to yield that many. Each sampled account keeps all its candidates, weighted by the inverse
    of that fraction, which preserves the class balance.
    """
    # Hold out both directions of a friendship together to prevent label leakage.
    is_holdout = (
        F.pmod(
            F.xxhash64(F.least("src", "dst"), F.greatest("src", "dst")),
            F.lit(_EDGE_HOLDOUT_MODULUS),
        )
        == 0
    )
    train_edges = materialize(
        edges.select("src", "dst").filter(~is_holdout).hint("rebalance")
    )
    degrees, metrics = materialize_with_metrics(
        compute_degrees(train_edges), paths=F.expr("sum(DOUBLE(size) * listed_by)")
    )
    sample_fraction = min(1.0, max_paths / (metrics["paths"] or 1))
    sampled = train_edges.filter(
        F.shiftrightunsigned(F.xxhash64("src"), 11) < sample_fraction * 2**53
    )
    positives = edges.filter(is_holdout).selectExpr(
        "src AS account_id", "dst AS candidate_id", "1 AS label"
    )
    candidates = materialize(
        find_all_candidates(sampled, train_edges, degrees).join(
            positives, positives.columns[:2], "left"
        )
    )
    examples = skew_join(candidates, _candidate_in_degrees(degrees), "candidate_id")
    return examples.withColumns(
        {"label": F.zeroifnull("label"), "weight": F.lit(1 / sample_fraction)}
    )


def fit_link_model(
    edges: DataFrame, max_paths: int = MAX_TRAINING_PATHS
) -> LinearModel:
    """Fit a logistic regression on `build_link_examples` to distinguish held-out friendships from other candidates."""
    features = _link_features()
    rounded = (
        (F.rint(value / _FEATURE_STEP) * _FEATURE_STEP).alias(name)
        for name, value in features.items()
    )
    examples = (
        build_link_examples(edges, max_paths)
        .groupBy(*rounded, "label")
        .agg(F.sum("weight").alias("weight"))
    )
    # The top-k candidate search requires scores to be non-decreasing in the path metrics.
    return fit_logistic(
        examples, list(features), non_negative=("log_shared_friends", "log_allocation")
    )


def predict_links(edges: DataFrame, model: LinearModel, k: int = 10) -> DataFrame:
    """Return (account_id, candidate_id, position, score) for each account's top `k` friends of friends."""
    graph = build_two_hop_graph(edges)
    top_candidates = graph.best(
        k, model.probability(_link_features()), _candidate_in_degrees(graph.degrees)
    )
    return top_candidates.select("account_id", "candidate_id", "position", "score")


def _candidate_in_degrees(degrees: DataFrame) -> DataFrame:
    return degrees.selectExpr("id AS candidate_id", "listed_by")


def _link_features() -> dict[str, Column]:
    return {
        f"log_{name}": F.log(name)
        for name in ("shared_friends", "allocation", "listed_by")
    }
