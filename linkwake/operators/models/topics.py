"""Document clustering with spherical k-means (Dhillon and Modha 2001) over the full vocabulary."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwake.operators.models.term_matrix import open_term_matrix
from linkwake.operators.ordering import top_per_group
from linkwake.operators.text.index import TermIndex
from linkwake.sources.scratch import materialize, materialize_with_metrics

# Round similarities to this precision so that summation order cannot put identical documents in different clusters.
_SIMILARITY_STEP = 1e-9


def cluster_documents(
    index: TermIndex,
    num_clusters: int = 8,
    max_iterations: int = 20,
    tolerance: float = 0.01,
) -> DataFrame:
    """Return (line_no, cluster_id) for every document with at least one positive term weight.

    Stops when the relative improvement in cohesion (the sum of cosine similarities between documents and their
    centroids) is at most `tolerance`. No cluster is left empty if there are enough distinct documents.
    """
    cluster_cols = [f"cluster_{i}" for i in range(num_clusters)]
    one_hot_cols = [
        (F.col("cluster_id") == i).cast("double").alias(name)
        for i, name in enumerate(cluster_cols)
    ]
    squared_norms = {
        name: F.expr(f"coalesce(sum({name} * {name}), 0)") for name in cluster_cols
    }
    with open_term_matrix(index) as matrix:
        initial_cluster = F.pmod(
            F.bit_xor(F.xxhash64("term")), F.lit(num_clusters)
        ).alias("cluster_id")
        assignments = matrix.entries.groupBy("line_no").agg(initial_cluster)
        cohesion = 0.0
        for _ in range(max_iterations):
            cluster_sums = matrix.per_term(
                assignments.select("line_no", *one_hot_cols), cluster_cols
            )
            centroids, metrics = materialize_with_metrics(cluster_sums, **squared_norms)
            norms = {name: math.sqrt(metrics[name]) for name in cluster_cols}
            similarities = F.array(
                *(
                    F.rint(F.col(name) / ((norms[name] or 1.0) * _SIMILARITY_STEP))
                    for name in cluster_cols
                )
            )
            nearest = (
                F.array_position(similarities, F.array_max(similarities)) - 1
            ).cast("int")
            assignments = matrix.per_document(centroids, cluster_cols).select(
                "line_no", nearest.alias("cluster_id")
            )
            previous_cohesion, cohesion = cohesion, sum(norms.values())
            if cohesion <= previous_cohesion * (1 + tolerance):
                break
        assignments, metrics = materialize_with_metrics(
            assignments, used=F.collect_set("cluster_id")
        )
    empty_ids = sorted(set(range(num_clusters)) - set(metrics["used"]))
    return (
        _fill_empty_clusters(index, assignments, empty_ids)
        if empty_ids
        else assignments
    )


def _fill_empty_clusters(
    index: TermIndex, assignments: DataFrame, empty_ids: list[int]
) -> DataFrame:
    """Reassign one group of identical documents to each empty cluster, without emptying the source cluster."""
    content_hashes = index.postings.groupBy("line_no").agg(
        F.bit_xor(F.xxhash64("term", "tf")).alias("content")
    )
    documents = materialize(assignments.join(content_hashes, "line_no"))
    distinct_hashes = documents.select("cluster_id", "content").distinct()
    candidates = top_per_group(
        distinct_hashes, ["cluster_id"], ["content"], len(empty_ids) + 1
    ).filter("position > 1")
    cluster_id = F.col("cluster_id")
    for empty_id, row in zip(
        empty_ids, candidates.orderBy("position", "content").take(len(empty_ids))
    ):
        cluster_id = F.when(F.col("content") == row.content, empty_id).otherwise(
            cluster_id
        )
    return documents.select("line_no", cluster_id.alias("cluster_id"))
