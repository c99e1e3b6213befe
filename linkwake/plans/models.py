"""Batch jobs that train models. The supervised jobs hold out part of their input for evaluation."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwake.operators.crawl.friend_graph import FriendGraph
from linkwake.operators.models.friendships import (
    MAX_TRAINING_PATHS,
    fit_link_model,
    predict_friend_counts,
    predict_links,
)
from linkwake.operators.models.latent import (
    LatentSpace,
    latent_search,
    fit_latent_space,
)
from linkwake.operators.models.linear import LinearModel
from linkwake.operators.models.relevance import (
    fit_relevance_model,
    relevance_probability,
    with_relative_author_rank,
)
from linkwake.operators.models.topics import cluster_documents
from linkwake.operators.ordering import top_per_group
from linkwake.operators.skew import skew_join
from linkwake.operators.text.index import TermIndex
from linkwake.operators.text.mentions import mention_links, rank_authors
from linkwake.operators.text.search import (
    leading_terms,
    majority_vote_labels,
    build_query_vectors,
    search,
)
from linkwake.plans.posts import read_posts
from linkwake.sources.inputs import read_table
from linkwake.sources.scratch import materialize, output_folder, write_table

HOLDOUT_MODULUS = 5

log = logging.getLogger(__name__)


def search_relevance_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a query-post relevance model on rater labels and save it.

    Returns every judged pair with its predicted probability. A fifth of the posts is held out of training.
    """
    index, ranks, queries = _load_search_inputs(spark, data_dir)
    labels = majority_vote_labels(
        read_table(spark, data_dir, "search_judgments"), index.documents, queries
    )
    scored = labels.join(
        search(index, queries), ["query_id", "line_no"], "left"
    ).fillna({"score": 0.0})
    pairs = materialize(
        with_relative_author_rank(scored, index.documents, ranks)
    ).withColumn("held_out", _is_holdout("line_no"))
    model = fit_relevance_model(pairs.filter("NOT held_out"))
    model.save(spark, f"{output_folder(spark, out_dir)}/relevance_model")
    return pairs.select(
        "query_id",
        "line_no",
        "label",
        "held_out",
        relevance_probability(model).alias("probability"),
    )


def search_by_relevance(
    spark: SparkSession, data_dir: str, model_dir: str, count: int = 50
) -> DataFrame:
    """Return each saved search's top hits, judged or not, ranked by the model saved by `search_relevance_model`."""
    index, ranks, queries = _load_search_inputs(spark, data_dir)
    probability = relevance_probability(
        LinearModel.load(spark, f"{model_dir}/relevance_model")
    )
    hits = with_relative_author_rank(
        search(index, queries), index.documents, ranks
    ).withColumn("probability", probability)
    return top_per_group(
        hits, ["query_id"], [F.desc("probability"), "line_no"], count
    ).select("query_id", "position", "line_no", "probability")


def post_topic_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, clusters: int = 8
) -> DataFrame:
    """Cluster posts into topics by their TF-IDF vectors, then write and log each topic's size and top terms."""
    index = TermIndex.build(read_posts(spark, data_dir))
    assignments = cluster_documents(index, clusters)
    sorted_terms = F.sort_array(F.collect_list(F.struct("position", "term")))[
        "term"
    ].alias("leading_terms")
    cluster_terms = (
        leading_terms(index, assignments, by="cluster_id", count=10)
        .groupBy("cluster_id")
        .agg(sorted_terms)
    )
    cluster_sizes = assignments.groupBy("cluster_id").agg(F.count("*").alias("posts"))
    report = write_table(
        cluster_sizes.join(cluster_terms, "cluster_id"),
        f"{output_folder(spark, out_dir)}/topics",
    )
    for cluster_id, post_count, top_terms in sorted(report.collect()):
        log.info(
            "topic %d: %d posts about %s", cluster_id, post_count, ", ".join(top_terms)
        )
    return index.documents.join(assignments, "line_no", "left")


def search_latent_semantic(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    dimensions: int = 16,
    count: int = 50,
) -> DataFrame:
    """Fit and save a latent semantic space, and return each saved search's nearest posts in that space.

    `shares_term` is false for posts that a keyword search would have missed.
    """
    folder = output_folder(spark, out_dir)
    index = TermIndex.build(read_posts(spark, data_dir))
    fitted_space = fit_latent_space(index, dimensions)
    space = LatentSpace(
        write_table(fitted_space.terms, f"{folder}/term_vectors"),
        write_table(fitted_space.documents, f"{folder}/document_vectors"),
        fitted_space.dimensions,
    )
    query_vectors = build_query_vectors(
        index, read_table(spark, data_dir, "search_queries")
    )
    hits = materialize(latent_search(space, query_vectors, count))
    hit_terms = skew_join(
        hits.join(index.postings, "line_no"),
        query_vectors,
        ["query_id", "term"],
        "left",
    )
    return hit_terms.groupBy(*hits.columns).agg(
        (F.count("weight") > 0).alias("shares_term")
    )


def crawl_yield_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each account's friend count from other accounts' friend lists, to prioritise high-degree accounts.

    The friend lists of a fifth of the accounts are held out: they are used neither for training nor for features.
    """
    graph = FriendGraph.from_log(read_table(spark, data_dir, "fetch_log"))
    held_out = _is_holdout("id").alias("held_out")
    accounts = graph.accounts().select(
        F.col("id").alias("account_id"), "friend_count", held_out
    )
    return predict_friend_counts(
        accounts, graph.lists.filter(~_is_holdout("account_id"))
    )


def friend_link_model(
    spark: SparkSession,
    data_dir: str,
    count: int = 10,
    max_training_paths: int = MAX_TRAINING_PATHS,
) -> DataFrame:
    """Predict friendships missing from the crawl.

    Edges between IDs that end in the same digit are held out; `hidden` flags those the model recovers.
    The model trains on a sample of accounts with about `max_training_paths` paths and predicts for all accounts.
    """
    edges = FriendGraph.from_log(read_table(spark, data_dir, "fetch_log")).edges()
    is_holdout_edge = F.abs(F.col("src") % 10) == F.abs(F.col("dst") % 10)
    training_edges = edges.filter(~is_holdout_edge)
    holdout_edges = edges.filter(is_holdout_edge).selectExpr(
        "src AS account_id", "dst AS candidate_id", "true AS hidden"
    )
    predictions = predict_links(
        training_edges, fit_link_model(training_edges, max_training_paths), count
    )
    return predictions.join(
        holdout_edges, ["account_id", "candidate_id"], "left"
    ).fillna({"hidden": False})


def _load_search_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[TermIndex, DataFrame, DataFrame]:
    """Return the term index, author ranks and saved searches."""
    index = TermIndex.build(read_posts(spark, data_dir), "user_id", "mentions")
    return (
        index,
        rank_authors(mention_links(index.documents)),
        read_table(spark, data_dir, "search_queries"),
    )


def _is_holdout(id_column: str) -> Column:
    return F.col(id_column) % HOLDOUT_MODULUS == 0
