"""Community structure: label propagation and triangle counting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwake.operators.graph.messaging import (
    edge_endpoints,
    open_graph,
    to_undirected_edges,
    with_vertex_attributes,
)
from linkwake.operators.skew import skew_join
from linkwake.sources.scratch import checkpoint_with_metrics, materialize


def mutual_edges(edges: DataFrame) -> DataFrame:
    """Return the edges whose reverse edge also exists. `edges` must be distinct."""
    pairs = edges.groupBy(
        F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high")
    ).count()
    return pairs.filter("count = 2").selectExpr(
        "stack(2, low, high, high, low) AS (src, dst)"
    )


def propagate_labels(
    vertices: DataFrame, edges: DataFrame, max_iterations: int = 10
) -> DataFrame:
    """Run synchronous label propagation and return (id, label).

    Each vertex starts with its id as its label and repeatedly adopts the most frequent label among its neighbours
    and itself. Ties are broken by the smallest label.
    """
    labels, initial_metrics = checkpoint_with_metrics(
        vertices.select("id", F.col("id").alias("label")), rows=F.count("*")
    )
    vote_aggs = [F.count("*").alias("votes"), F.max("own").alias("own")]
    top_label = F.min(F.struct(-F.col("votes"), "label"))["label"]
    label_aggs = [
        top_label.alias("label"),
        (top_label != F.max(F.when(F.col("own"), F.col("label")))).alias("changed"),
    ]
    with open_graph(edges, initial_metrics["rows"]) as graph:
        for _ in range(max_iterations):
            votes = graph.send(labels, label=F.col("label"), own=F.lit(False))
            votes = votes.union(labels.selectExpr("id", "label", "true"))
            next_labels = (
                votes.groupBy("id", "label")
                .agg(*vote_aggs)
                .groupBy("id")
                .agg(*label_aggs)
            )
            labels, metrics = checkpoint_with_metrics(
                next_labels, changed=F.count_if("changed")
            )
            if not metrics["changed"]:
                break
    return labels.select("id", "label")


def count_triangles(edges: DataFrame) -> DataFrame:
    """Return (id, neighbours, triangles) for every vertex with a neighbour, ignoring direction and duplicate edges.

    Each edge is oriented towards its higher-degree endpoint. This bounds the out-degree by sqrt(2 * edge count),
    even for hubs, and each triangle is found exactly once by intersecting two short adjacency lists.
    """
    undirected = materialize(to_undirected_edges(edges))
    degrees = materialize(
        edge_endpoints(undirected).groupBy("id").agg(F.count("*").alias("neighbours"))
    )
    in_degree_order = F.col("src_end.neighbours") <= F.col("dst_end.neighbours")
    endpoints = F.when(in_degree_order, F.array("src", "dst")).otherwise(
        F.array("dst", "src")
    )
    oriented = with_vertex_attributes(undirected, degrees).select(
        endpoints[0].alias("low"), endpoints[1].alias("high")
    )
    adjacency_lists = materialize(
        oriented.groupBy("low").agg(F.collect_list("high").alias("above_low"))
    )

    candidate_edges = adjacency_lists.withColumn("middle", F.explode("above_low"))
    triangles = skew_join(
        candidate_edges, adjacency_lists.toDF("middle", "above_middle"), "middle"
    ).select(
        "low",
        "middle",
        F.explode(F.array_intersect("above_low", "above_middle")).alias("high"),
    )
    triangle_vertices = triangles.select(
        F.explode(F.array("low", "middle", "high")).alias("id")
    )
    triangle_counts = triangle_vertices.groupBy("id").agg(
        F.count("*").alias("triangles")
    )
    return degrees.join(triangle_counts, "id", "left").fillna({"triangles": 0})
