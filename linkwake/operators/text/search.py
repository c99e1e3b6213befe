"""Batch TF-IDF search over the term index, and reports built on the search hits."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkwake.functions.terms import ASCII_TERM, term_counts, terms, tf_weight
from linkwake.functions.times import floor_div
from linkwake.operators.ordering import (
    running_sum,
    top_per_group,
    with_position,
    with_running,
)
from linkwake.operators.skew import skew_join
from linkwake.operators.text.index import TermIndex
from linkwake.sources.scratch import materialize

# Round to these precisions before sorting so that floating-point summation order cannot break ties.
SCORE_DECIMALS = 9
RANK_DECIMALS = 12
KEYWORD_DECIMALS = 6


def hit_order() -> list[Column | str]:
    """Return the sort keys for hits: score descending, then line_no ascending."""
    return [F.round("score", SCORE_DECIMALS).desc(), "line_no"]


def build_query_vectors(
    index: TermIndex, queries: DataFrame, strict: bool = False
) -> DataFrame:
    """Return an L2-normalised TF-IDF vector per query as (query_id, term, idf, weight).

    Terms that appear in no documents or in every document have no discriminative power and are dropped. If `strict`,
    any query containing such a term is dropped entirely.
    """
    return build_unit_vectors(
        index.vocabulary, query_terms(queries, index.pattern), strict
    )


def query_terms(queries: DataFrame, pattern: str = ASCII_TERM) -> DataFrame:
    """Return (query_id, term, tf) for the distinct terms of each query."""
    return queries.select("query_id", F.inline(term_counts("query_text", pattern)))


def build_unit_vectors(
    vocabulary: DataFrame, term_freqs: DataFrame, strict: bool = False
) -> DataFrame:
    """Build vectors as in `build_query_vectors`, from (query_id, term, tf) and the matching vocabulary rows."""
    tf_idf = F.zeroifnull(tf_weight("tf") * F.col("idf"))
    query_window = Window.partitionBy("query_id")
    vectors = skew_join(term_freqs, vocabulary, "term", "left").select(
        "query_id",
        "term",
        "idf",
        F.try_divide(tf_idf, F.sqrt(F.sum(tf_idf * tf_idf).over(query_window))).alias(
            "weight"
        ),
        ((F.min(tf_idf).over(query_window) if strict else tf_idf) > 0).alias("usable"),
    )
    return materialize(vectors.filter("usable").drop("usable"))


def cosine_hits(index: TermIndex, vectors: DataFrame) -> DataFrame:
    """Return cosine similarity as (query_id, line_no, score) for documents that share a term with a query vector."""
    dot_products = (
        skew_join(index.postings, vectors, "term")
        .groupBy("query_id", "line_no")
        .agg(F.sum(tf_weight("tf") * F.col("idf") * F.col("weight")).alias("product"))
    )
    return dot_products.join(index.lengths(), "line_no").selectExpr(
        "query_id", "line_no", "product / length AS score"
    )


def search(index: TermIndex, queries: DataFrame) -> DataFrame:
    """Return (query_id, line_no, score) for all hits, i.e. documents with positive cosine similarity."""
    return cosine_hits(index, build_query_vectors(index, queries))


def top_hits(hits: DataFrame, count: int) -> DataFrame:
    """Return (query_id, position, line_no, score) for the top `count` hits per query."""
    return top_per_group(hits, ["query_id"], hit_order(), count).select(
        "query_id", "position", "line_no", "score"
    )


def paginate_hits(
    index: TermIndex, queries: DataFrame, page_size: int = 10
) -> DataFrame:
    """Return all hits with position, zero-based page_no and post_id as a string. Requires post_id in the index."""
    hits = search(index, queries).join(
        index.documents.select("line_no", "post_id"), "line_no"
    )
    return with_position(hits, hit_order(), by=["query_id"]).select(
        "query_id",
        "position",
        floor_div(F.col("position") - 1, page_size).alias("page_no"),
        "line_no",
        F.col("post_id").cast("string"),
        "score",
    )


def summarize_hits(index: TermIndex, queries: DataFrame, count: int = 10) -> DataFrame:
    """Return each query's hit count, top post ids and top hit's user name. Requires post_id and user_name."""
    hits = materialize(search(index, queries))
    hit_counts = hits.groupBy("query_id").agg(F.count("*").alias("total_hits"))
    top_posts = (
        top_hits(hits, count)
        .join(index.documents, "line_no")
        .groupBy("query_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("position", "post_id", "user_name"))
            ).alias("leading")
        )
    )
    return (
        queries.join(hit_counts, "query_id", "left")
        .join(top_posts, "query_id", "left")
        .select(
            "query_id",
            F.zeroifnull("total_hits").alias("total_hits"),
            F.concat_ws(",", F.col("leading.post_id").cast("array<string>")).alias(
                "top_post_ids"
            ),
            F.coalesce(F.get("leading.user_name", 0), F.lit("-")).alias("best_name"),
        )
    )


def find_similar_to_top_hit(
    index: TermIndex, queries: DataFrame, count: int = 10
) -> DataFrame:
    """Find the documents most similar to each query's top hit, excluding duplicates of that post. Requires post_id."""
    index = replace(index, stored_lengths=materialize(index.lengths()))
    post_ids = index.documents.select("line_no", "post_id")
    anchors = materialize(
        top_hits(search(index, queries), 1)
        .select("query_id", "line_no")
        .join(post_ids, "line_no")
    )
    anchor_terms = index.postings.join(anchors, "line_no").select(
        "query_id", "term", "tf"
    )
    similar_docs = cosine_hits(
        index, build_unit_vectors(index.vocabulary, anchor_terms)
    ).join(post_ids, "line_no")
    anchor_ids = anchors.selectExpr(
        "query_id", "line_no AS anchor_line_no", "post_id AS anchor_post_id"
    )
    candidates = skew_join(similar_docs, anchor_ids, "query_id").filter(
        "post_id != anchor_post_id"
    )
    return top_per_group(candidates, ["query_id"], hit_order(), count).selectExpr(
        "query_id", "position", "anchor_line_no", "line_no", "score AS similarity"
    )


def top_authors(
    index: TermIndex, ranks: DataFrame, queries: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top authors per query by expertise (total hit score times author rank). Requires user_id."""
    authors = (
        search(index, queries)
        .join(index.documents.select("line_no", "user_id"), "line_no")
        .groupBy("query_id", "user_id")
        .agg(F.count("*").alias("hits"), F.sum("score").alias("relevance"))
        .join(ranks, "user_id")
        .withColumn("expertise", F.col("relevance") * F.col("rank"))
    )
    return top_per_group(
        authors,
        ["query_id"],
        [F.round("expertise", RANK_DECIMALS).desc(), "user_id"],
        count,
    ).select("query_id", "position", "user_id", "hits", "relevance", "expertise")


def leading_terms(
    index: TermIndex, groups: DataFrame, by: str, count: int = 5
) -> DataFrame:
    """Return (by, position, term, weight, posts) for the top-weighted terms per group of (line_no, by) documents."""
    weights = (
        index.weights()
        .filter("weight > 0")
        .join(groups.select("line_no", by), "line_no")
    )
    totals = weights.groupBy(by, "term").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("posts")
    )
    order = [F.round("weight", KEYWORD_DECIMALS).desc(), "term"]
    return top_per_group(totals, [by], order, count).select(
        by, "position", "term", "weight", "posts"
    )


def match_all_terms(documents: DataFrame, queries: DataFrame) -> DataFrame:
    """Match each query (query_id, query_text, ...) to the documents (line_no, text, ...) containing all its terms.

    The result has all columns of both inputs except text and query_text. A query without terms matches nothing.
    """
    required_terms = F.array_distinct(terms("query_text"))
    exploded_queries = queries.withColumn("needed", F.size(required_terms)).withColumn(
        "term", F.explode(required_terms)
    )
    exploded_docs = documents.withColumn(
        "term", F.explode(F.array_distinct(terms("text")))
    )
    matches = skew_join(
        exploded_docs.drop("text"), exploded_queries.drop("query_text"), "term"
    ).drop("term")
    return (
        matches.groupBy(*matches.columns)
        .count()
        .filter("count = needed")
        .drop("count", "needed")
    )


def majority_vote_labels(
    judgments: DataFrame, documents: DataFrame, queries: DataFrame
) -> DataFrame:
    """Return (query_id, line_no, label) for judged pairs with known ids; label is 1 if a majority voted relevant."""
    return (
        judgments.filter("relevant IS NOT NULL")
        .groupBy("query_id", "line_no")
        .agg(F.expr("CAST(2 * count_if(relevant = 1) > count(*) AS INT) AS label"))
        .join(documents.select("line_no"), "line_no", "left_semi")
        .transform(skew_join, queries.select("query_id"), "query_id", "left_semi")
    )


def evaluate_ranking(hits: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute precision@10 and average precision for each judged query, ignoring unjudged hits."""
    judged_docs = materialize(labels.join(hits, ["query_id", "line_no"], "left"))
    # Documents that were not retrieved have a null score and sort last, so they do not affect hit positions.
    running_totals = {
        "place": running_sum(F.lit(1)),
        "relevant_so_far": running_sum(F.col("label")),
    }
    is_relevant_hit = "label = 1 AND score IS NOT NULL"
    return (
        with_running(judged_docs, hit_order(), ["query_id"], **running_totals)
        .groupBy("query_id")
        .agg(
            F.count("*").alias("judged"),
            F.sum("label").alias("relevant"),
            F.expr(f"count_if({is_relevant_hit}) AS found"),
            F.expr(
                f"count_if({is_relevant_hit} AND place <= 10) / 10 AS precision_at_10"
            ),
            F.expr(
                f"try_divide(sum(if({is_relevant_hit}, relevant_so_far / place, 0)), sum(label)) AS average_precision"
            ),
        )
    )
