"""PageRank variants defined by their update rule and stopping criterion.

For PageRank solved to a guaranteed accuracy, see `stationary`.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwake.operators.graph.messaging import (
    ActiveAdjacencyLists,
    Graph,
    edge_endpoints,
    open_graph,
)
from linkwake.operators.skew import skew_join
from linkwake.sources.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    materialize,
    materialize_with_count,
)

DAMPING = 0.85
TOLERANCE = 0.0001

_DELTAS_PER_COMPACTION = 24


class IterationStats(NamedTuple):
    """Metrics for one iteration of bulk PageRank."""

    round_no: int
    pages: int
    total_rank: float
    moved: int
    max_change: float | None


class BulkPageRankResult(NamedTuple):
    """The final ranks (id, rank) and per-iteration metrics."""

    ranks: DataFrame
    iterations: list[IterationStats]


def bulk_pagerank(
    pages: DataFrame,
    links: DataFrame,
    max_iterations: int = 10,
    page_count: int | None = None,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> BulkPageRankResult:
    """Recompute all ranks until none changes by more than `tolerance`, for at most `max_iterations`.

    The distinct `pages` start with equal ranks. Each iteration ranks exactly the pages that received a contribution,
    so pages without incoming links are dropped and the rank of dangling pages is lost.
    """
    pages, counts = checkpoint_with_metrics(
        pages.select("id").distinct(), pages=F.count("*")
    )
    page_count = page_count or max(counts["pages"], 1)
    ranks = pages.withColumn("rank", F.lit(1 / page_count))
    new_rank = damping * F.col("received") + (1 - damping) / page_count
    metric_exprs = {
        "pages": F.count("*"),
        "total_rank": F.coalesce(F.sum("rank"), F.lit(0.0)),
        "moved": F.count_if(_abs_rank_change() > tolerance),
        "max_change": F.max(_abs_rank_change()),
    }
    iterations: list[IterationStats] = []
    with open_graph(links, counts["pages"]) as graph:
        for iteration in range(1, max_iterations + 1):
            updated = (
                _propagate_rank(graph, ranks)
                .filter("received IS NOT NULL")
                .withColumn("rank", new_rank)
            )
            ranks, metrics = checkpoint_with_metrics(updated, **metric_exprs)
            iterations.append(IterationStats(iteration, **metrics))
            if not metrics["moved"]:
                break
    return BulkPageRankResult(ranks.select("id", "rank"), iterations)


def delta_pagerank(
    sources: DataFrame,
    edges: DataFrame,
    max_iterations: int = 100,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return (id, rank) for all sources and targets, propagating only deltas above `tolerance` / number of sources.

    Each iteration reads and writes only active vertices and skips the adjacency lists of inactive ones. Iterations
    never need the ranks themselves, so the stored deltas are summed periodically instead of being joined to them.
    """
    sources, counts = checkpoint_with_metrics(
        sources.select("id").distinct(), heads=F.count("*")
    )
    uniform_rank = 1 / max(counts["heads"], 1)
    contribution = damping * F.col("delta") / F.col("out_degree")
    is_significant = F.abs("delta") > tolerance * uniform_rank
    total_delta = F.sum("delta").alias("delta")

    def sum_deltas(dfs: Sequence[DataFrame]) -> DataFrame:
        return (
            reduce(lambda left, right: left.union(right), dfs)
            .groupBy("id")
            .agg(total_delta)
        )

    with open_graph(edges, counts["heads"]) as graph:
        messages = graph.send(
            sources.withColumn("delta", F.lit(uniform_rank)), delta=contribution
        )
        initial = checkpoint(
            sum_deltas(
                [
                    messages,
                    sources.withColumn("delta", F.lit((1 - damping) * uniform_rank)),
                ]
            )
        )
        delta_dfs = [initial]
        deltas = initial.withColumn("delta", F.col("delta") - uniform_rank)
        active = ActiveAdjacencyLists(graph, counts["heads"])
        for _ in range(max_iterations):
            received = sum_deltas([active.graph.send(deltas, delta=contribution)])
            deltas, active_count = active.advance(received.filter(is_significant))
            if not active_count:
                break
            delta_dfs.append(deltas)
            if len(delta_dfs) > _DELTAS_PER_COMPACTION:
                delta_dfs = [checkpoint(sum_deltas(delta_dfs))]
    return sum_deltas(delta_dfs).withColumnRenamed("delta", "rank")


def personalized_pagerank(
    seeds: DataFrame,
    edges: DataFrame,
    damping: float,
    by: Sequence[str] = (),
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compute PageRank using `seeds` (*by, id, weight) as both the teleport distribution and the initial ranks.

    Each `by` group is ranked independently over the same edges; all groups stop together, once no rank changes by
    more than `tolerance`. The rank of dangling vertices is not redistributed. Returns (*by, id, weight, rank) for
    the vertices reached, with a null weight for those not in `seeds`.
    """
    ranks, counts = checkpoint_with_metrics(
        seeds.withColumn("rank", F.col("weight")), rows=F.count("*")
    )
    new_rank = damping * _coalesce_zero("received") + (1 - damping) * _coalesce_zero(
        "weight"
    )
    changed_count = F.count_if(
        F.abs(F.col("rank") - _coalesce_zero("previous")) > tolerance
    )
    with open_graph(edges, counts["rows"]) as graph:
        while True:
            updated = _propagate_rank(graph, ranks, by, carry=["weight"]).withColumn(
                "rank", new_rank
            )
            ranks, metrics = checkpoint_with_metrics(updated, moved=changed_count)
            if not metrics["moved"]:
                return ranks.select(*by, "id", "weight", "rank")


def pagerank_by_group(
    edges: DataFrame, by: str, damping: float, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute (by, id, rank) in one loop for a small number of graphs, given as distinct (by, src, dst) edges.

    Each graph is ranked as in `personalized_pagerank`, teleporting uniformly over its own vertices, until it converges.
    """
    edges = materialize(
        edges.select(
            *(
                F.struct(by, F.col(end).alias("vertex")).alias(end)
                for end in ("src", "dst")
            )
        )
    )
    group = F.col(f"id.{by}")
    vertices, vertex_count = materialize_with_count(
        edge_endpoints(edges).distinct().withColumn(by, group)
    )
    weights = materialize(vertices.groupBy(by).agg((1 / F.count("*")).alias("weight")))
    ranks = skew_join(vertices, weights, by).selectExpr(
        "id", "weight", "weight AS rank"
    )
    new_rank = damping * _coalesce_zero("received") + (1 - damping) * F.col("weight")
    metric_exprs = {
        "present": F.collect_set(group),
        "moving": F.collect_set(F.when(_abs_rank_change() > tolerance, group)),
    }
    converged = [ranks.limit(0)]
    with open_graph(edges, vertex_count) as graph:
        while True:
            updated = _propagate_rank(graph, ranks, carry=["weight"]).withColumn(
                "rank", new_rank
            )
            ranks, metrics = checkpoint_with_metrics(updated, **metric_exprs)
            if len(metrics["moving"]) < len(metrics["present"]):
                converged.append(ranks.filter(~group.isin(metrics["moving"])))
                ranks = ranks.filter(group.isin(metrics["moving"]))
            if not metrics["moving"]:
                return reduce(
                    DataFrame.union, (df.select("id.*", "rank") for df in converged)
                ).toDF(by, "id", "rank")


def random_walk_with_restart(
    seeds: DataFrame,
    edges: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compute personalized PageRank, redistributing all teleport and dangling rank to the `seeds` vertices.

    Stops once the absolute changes sum to at most `tolerance`. Returns (id, rank) for the seed vertices, all
    sources and every vertex reached; the ranks sum to 1.
    """
    vertex_flags = seeds.select(
        "id", F.lit(True).alias("is_start"), F.lit(False).alias("has_edges")
    ).union(edges.select("src", F.lit(False), F.lit(True)))
    vertices, counts = checkpoint_with_metrics(
        vertex_flags.groupBy("id").agg(
            F.max("is_start").alias("is_start"), F.max("has_edges").alias("has_edges")
        ),
        starts=F.count_if("is_start"),
        linked_starts=F.count_if(F.col("is_start") & F.col("has_edges")),
    )
    seed_count = counts["starts"]
    if not seed_count:
        return vertices.select("id", F.lit(0.0).alias("rank"))

    def distribute_to_seeds(total_rank: float) -> Column:
        return F.when(F.col("is_start"), total_rank / seed_count).otherwise(0.0)

    ranks = vertices.withColumn("rank", distribute_to_seeds(1.0))
    non_dangling_rank = counts["linked_starts"] / seed_count
    metric_exprs = {
        "change": F.sum(F.abs(F.col("rank") - _coalesce_zero("previous"))),
        "linked_rank": F.sum(F.when(F.col("has_edges"), F.col("rank")).otherwise(0.0)),
    }
    with open_graph(edges, seed_count) as graph:
        while True:
            propagated = _propagate_rank(graph, ranks, carry=["is_start", "has_edges"])
            new_rank = damping * _coalesce_zero("received") + distribute_to_seeds(
                1 - damping * non_dangling_rank
            )
            ranks, metrics = checkpoint_with_metrics(
                propagated.withColumn("rank", new_rank), **metric_exprs
            )
            if metrics["change"] <= tolerance:
                return ranks.select("id", "rank")
            non_dangling_rank = metrics["linked_rank"]


def _propagate_rank(
    graph: Graph, ranks: DataFrame, by: Sequence[str] = (), carry: Sequence[str] = ()
) -> DataFrame:
    """Split each vertex's rank evenly over its outgoing edges and return (*by, id, received, previous, *carry).

    Each vertex's own row is aggregated with its incoming messages, which avoids joining the old and new ranks.
    """
    contributions = graph.send(
        ranks,
        **{name: F.col(name) for name in by},
        received=F.expr("rank / out_degree"),
    )
    previous_ranks = ranks.selectExpr(*by, "id", "rank AS previous", *carry)
    return (
        contributions.unionByName(previous_ranks, allowMissingColumns=True)
        .groupBy(*by, "id")
        .agg(
            F.expr("sum(received) AS received"),
            *(F.expr(f"max({name}) AS {name}") for name in ("previous", *carry)),
        )
    )


def _abs_rank_change() -> Column:
    return F.abs(F.col("rank") - F.col("previous"))


def _coalesce_zero(col_name: str) -> Column:
    return F.coalesce(col_name, F.lit(0.0))
