"""K-core decomposition: compute the core number of each vertex."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwake.operators.graph.messaging import (
    Graph,
    open_graph,
    reverse_edges,
    to_undirected_edges,
)
from linkwake.operators.skew import hot_key_rows
from linkwake.sources.scratch import checkpoint, checkpoint_with_metrics, materialize

# The largest h such that at least h neighbours have a bound >= h, from a histogram sorted by descending bound.
_H_INDEX_EXPR = """
aggregate(
    tally,
    struct(0L AS seen, 0L AS h),
    (state, next) -> struct(
        state.seen + next.neighbours AS seen, greatest(state.h, least(next.bound, state.seen + next.neighbours)) AS h
    ),
    state -> state.h
) AS core"""
_HISTOGRAM_EXPR = "sort_array(collect_list(if(neighbours > 0, struct(bound, neighbours), NULL)), false) AS tally"
_CORE_DECREASED_EXPR = "core < previous"


def core_numbers(edges: DataFrame) -> DataFrame:
    """Return (id, core) for every vertex with a neighbour, ignoring direction and duplicate edges.

    A vertex's degree is an upper bound on its core number, as is the h-index of its neighbours' bounds. Iterating to
    convergence gives the exact core numbers (Montresor, De Pellegrini and Miorandi 2013). Neighbours are
    pre-aggregated by bound before being collected, so a hub receives one row per distinct bound.

    A large graph takes hundreds of iterations, most of which lower few bounds. Each vertex therefore keeps a histogram
    of its neighbours' bounds, and only decreased bounds are sent. An iteration checkpoints only `delta_state`, the
    vertices updated since `base_state` was written. The two are compacted once the delta writes have cost as much as
    rewriting the full state.
    """
    undirected = materialize(to_undirected_edges(edges))
    symmetric_edges = undirected.union(reverse_edges(undirected))
    metric_exprs = {
        "rows": F.count("*"),
        "fallen": F.count_if(F.expr(_CORE_DECREASED_EXPR)),
    }
    with open_graph(symmetric_edges) as graph:
        base_state, metrics = checkpoint_with_metrics(
            _initial_state(graph, symmetric_edges).sortWithinPartitions("id"),
            **metric_exprs
        )
        delta_state, vertex_count, rows_written = (
            base_state.filter(_CORE_DECREASED_EXPR),
            metrics["rows"],
            0,
        )
        while metrics["fallen"]:
            if rows_written >= vertex_count:
                base_state = checkpoint(
                    _upsert_state(base_state, delta_state).sortWithinPartitions("id")
                )
                delta_state, rows_written = delta_state.filter(_CORE_DECREASED_EXPR), 0
            histogram_deltas = _compute_histogram_deltas(
                graph, delta_state.filter(_CORE_DECREASED_EXPR), metrics["fallen"]
            )
            delta_state, metrics = checkpoint_with_metrics(
                _next_state(base_state, delta_state, histogram_deltas), **metric_exprs
            )
            rows_written += metrics["rows"]
        return checkpoint(_upsert_state(base_state, delta_state).select("id", "core"))


def _initial_state(graph: Graph, edges: DataFrame) -> DataFrame:
    """Build the initial (id, previous, tally, core) state from the degrees of each vertex's neighbours."""
    degrees = edges.groupBy(F.col("src").alias("id")).agg(
        F.count("*").alias("previous")
    )
    bound_counts = (
        graph.send(degrees, bound=F.col("previous"))
        .groupBy("id", "bound")
        .agg(F.count("*").alias("neighbours"))
    )
    return (
        bound_counts.groupBy("id")
        .agg(F.sum("neighbours").alias("previous"), F.expr(_HISTOGRAM_EXPR))
        .selectExpr("*", _H_INDEX_EXPR)
    )


def _compute_histogram_deltas(
    graph: Graph, changed_vertices: DataFrame, changed_count: int
) -> DataFrame:
    """Return (id, bound, neighbours) histogram deltas for the neighbours of vertices whose bound decreased."""
    messages = graph.send(
        changed_vertices, previous=F.col("previous"), core=F.col("core")
    )
    deltas = messages.selectExpr(
        "id", "stack(2, previous, -1L, core, 1L) AS (bound, neighbours)"
    )
    if changed_count > hot_key_rows(changed_vertices.sparkSession):
        # Pre-aggregate to avoid skew: a hub may receive a message from every changed vertex.
        deltas = deltas.groupBy("id", "bound").agg(
            F.sum("neighbours").alias("neighbours")
        )
    return deltas.repartition("id")


def _next_state(
    base_state: DataFrame, delta_state: DataFrame, histogram_deltas: DataFrame
) -> DataFrame:
    """Advance the vertices in `delta_state` or `histogram_deltas` by one iteration, without shuffling the state."""
    current_state = _upsert_state(
        base_state.join(histogram_deltas.hint("merge"), "id", "left_semi"), delta_state
    )
    bound_counts = current_state.selectExpr("id", "inline(tally)", "core").unionByName(
        histogram_deltas, allowMissingColumns=True
    )
    return (
        bound_counts.groupBy("id", "bound")
        .agg(F.expr("sum(neighbours) AS neighbours"), F.expr("max(core) AS core"))
        .groupBy("id")
        .agg(F.expr("max(core) AS previous"), F.expr(_HISTOGRAM_EXPR))
        .selectExpr("*", _H_INDEX_EXPR)
    )


def _upsert_state(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into `state` by id. Unlike an outer join, this preserves the partitioning and size estimate."""
    return (
        state.join(updates.hint("merge"), "id", "left_anti")
        .union(updates)
        .repartition("id")
    )
