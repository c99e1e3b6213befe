"""Graph traversal: breadth-first search and approximate k-hop reach."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwake.operators.graph.messaging import open_graph, reverse_edges
from linkwake.sources.scratch import checkpoint, checkpoint_with_metrics

_LEVELS_PER_COMPACTION = 12


def breadth_first_levels(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (id, depth, found_by) for every vertex reachable from `seeds`, with no depth limit.

    found_by is the BFS parent: the smallest in-neighbor in the previous level, or null at depth 0.
    """
    frontier, metrics = checkpoint_with_metrics(
        seeds.select("id")
        .distinct()
        .selectExpr("id", "0 AS depth", "CAST(NULL AS BIGINT) AS found_by"),
        rows=F.count("*"),
    )
    levels = [frontier]

    def get_visited() -> DataFrame:
        return reduce(lambda left, right: left.union(right), levels)

    with open_graph(edges, metrics["rows"]) as graph:
        while metrics["rows"]:
            messages = graph.send(
                frontier, depth=F.col("depth") + 1, found_by=F.col("id")
            )
            neighbors = messages.groupBy("id").agg(
                F.min("depth").alias("depth"), F.min("found_by").alias("found_by")
            )
            unvisited = neighbors.join(
                get_visited().select("id").hint("merge"), "id", "left_anti"
            )
            frontier, metrics = checkpoint_with_metrics(unvisited, rows=F.count("*"))
            levels.append(frontier)
            if len(levels) > _LEVELS_PER_COMPACTION:
                levels[:] = [checkpoint(get_visited().repartition("id"))]
    return get_visited()


def estimate_reach(edges: DataFrame, steps: int, precision: int = 10) -> DataFrame:
    """Return (id, reach_1, ..., reach_<steps>) per source, where reach_k counts the other vertices within k hops.

    `edges` must be distinct and free of self-loops. reach_1 is exact. The others are estimated from HyperLogLog
    sketches of 2**precision buckets merged along the edges (HyperANF; Boldi, Rosa and Vigna 2011), so paths are
    never enumerated. The standard error is 1.04 / sqrt(2**precision).
    """
    members = edges.select(
        F.col("src").alias("id"), F.explode(F.array("src", "dst")).alias("member")
    )
    with open_graph(reverse_edges(edges)) as reversed_graph:
        state = members.groupBy("id").agg(
            F.hll_sketch_agg("member", precision).alias("sketch"),
            F.count_if(F.expr("member != id")).alias("reach_1"),
        )
        for step in range(2, steps + 1):
            state = checkpoint(state)
            reach_cols = [f"reach_{prev_step}" for prev_step in range(1, step)]
            state = (
                state.unionByName(
                    reversed_graph.send(state, sketch=F.col("sketch")),
                    allowMissingColumns=True,
                )
                .groupBy("id")
                .agg(
                    F.hll_union_agg("sketch").alias("sketch"),
                    *(F.max(name).alias(name) for name in reach_cols),
                )
                .withColumn(
                    f"reach_{step}",
                    F.greatest(reach_cols[-1], F.hll_sketch_estimate("sketch") - 1),
                )
            )
        return checkpoint(state.drop("sketch"))
