"""HITS hub and authority scores (Kleinberg 1999)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwake.operators.graph.messaging import Graph, open_graph, reverse_edges
from linkwake.sources.scratch import checkpoint_with_metrics, materialize

_RESCALE_ABOVE = 1e200


def hubs_and_authorities(links: DataFrame, iterations: int = 10) -> DataFrame:
    """Return (id, hub, authority), ignoring duplicate links and self-links. Each score column sums to 1.

    Both updates are linear, so normalization is deferred to the end unless the scores approach overflow.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    edges = materialize(links.select("src", "dst").filter("src != dst").distinct())
    score, total = F.col("score"), F.sum("score")

    def propagate_scores(graph: Graph, scores: DataFrame) -> DataFrame:
        return graph.send(scores, score=score).groupBy("id").agg(total.alias("score"))

    def checkpoint_scores(scores: DataFrame) -> tuple[DataFrame, float]:
        scores, metrics = checkpoint_with_metrics(scores, total=total)
        return scores, metrics["total"] or 1.0

    with open_graph(edges) as forward, open_graph(reverse_edges(edges)) as backward:
        hubs = (
            edges.select(F.col("src").alias("id"))
            .distinct()
            .withColumn("score", F.lit(1.0))
        )
        for _ in range(iterations - 1):
            hubs, hub_total = checkpoint_scores(
                propagate_scores(backward, propagate_scores(forward, hubs))
            )
            if hub_total > _RESCALE_ABOVE:
                hubs = hubs.withColumn("score", score / hub_total)
        authorities, authority_total = checkpoint_scores(
            propagate_scores(forward, hubs)
        )
        hubs, hub_total = checkpoint_scores(propagate_scores(backward, authorities))

    normalized = hubs.select(
        "id", (score / hub_total).alias("hub"), F.lit(0.0).alias("authority")
    ).union(authorities.select("id", F.lit(0.0), score / authority_total))
    return normalized.groupBy("id").agg(
        F.sum("hub").alias("hub"), F.sum("authority").alias("authority")
    )
