"""Converged PageRank that preserves all vertices and the total rank, with a per-vertex error bound.

Redistributing the rank of dangling vertices uniformly only rescales the solution. It is therefore enough to solve
score = 1 + A score, where A splits `damping` times each score evenly over the outgoing edges, and then normalize.

If the residual 1 + A score - score is within e of zero everywhere, every score is within a factor 1 +- e of the
solution, because (I - A)^-1 has no negative entries. This is the stopping criterion.

Power iteration reduces the error only by a factor of `damping` per pass over the edges. After each cycle of passes,
the iterates are combined to minimize the residual (reduced rank extrapolation; Sidi 2008, "Vector extrapolation
methods with applications to solution of large systems of equations and to PageRank computations"), which roughly
halves the number of passes.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwake.operators.graph.messaging import Graph, open_graph
from linkwake.operators.graph.pagerank import DAMPING
from linkwake.sources.scratch import checkpoint, checkpoint_with_metrics

_ITERATIONS_PER_CYCLE = 10
_RIDGE = 1e-13


def stationary_pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    relative_error: float = 0.001,
    start_scores: DataFrame | None = None,
    save_progress: Callable[[DataFrame], object] | None = None,
    damping: float = DAMPING,
) -> DataFrame:
    """Return (id, rank, score) for `vertices`, which may contain duplicates and must include every edge endpoint.

    `save_progress` is called with (id, score) after each unconverged cycle. Passing those scores, or scores from an
    earlier version of the graph, as `start_scores` warm-starts the run without affecting the error bound.
    """
    tolerance = relative_error / (2 + relative_error)
    scores = vertices.select("id").distinct()
    if start_scores is None:
        scores = scores.withColumn("score", F.lit(1.0))
    else:
        scores = scores.join(start_scores.select("id", "score"), "id", "left").fillna(
            {"score": 1.0}
        )
    scores, counts = checkpoint_with_metrics(scores, vertices=F.count("*"))
    metric_exprs = {
        "residual": _max_abs("residual"),
        "total": F.sum(F.col("score") + F.col("residual")),
    }

    with open_graph(edges, counts["vertices"]) as graph:
        state, metrics = checkpoint_with_metrics(
            _with_residual(graph, scores, damping), **metric_exprs
        )
        while metrics["residual"] > tolerance:
            history, residual_cols = _run_cycle(graph, state, damping, tolerance)
            state, metrics = checkpoint_with_metrics(
                _select_best_iterate(history, residual_cols), **metric_exprs
            )
            if save_progress and metrics["residual"] > tolerance:
                save_progress(state.select("id", "score"))

    # Adding the residual applies one more power iteration without another pass over the edges.
    score = F.col("score") + F.col("residual")
    return state.select(
        "id", (score / (metrics["total"] or 1.0)).alias("rank"), score.alias("score")
    )


def _with_residual(graph: Graph, scores: DataFrame, damping: float) -> DataFrame:
    contributions = graph.send(
        scores, residual=damping * F.col("score") / F.col("out_degree")
    )
    base_residuals = scores.withColumn("residual", 1 - F.col("score"))
    return (
        base_residuals.unionByName(contributions, allowMissingColumns=True)
        .groupBy("id")
        .agg(F.max("score").alias("score"), F.sum("residual").alias("residual"))
    )


def _run_cycle(
    graph: Graph, state: DataFrame, damping: float, tolerance: float
) -> tuple[DataFrame, list[str]]:
    """Return (id, score, r0, r1, ...) and the residual column names; rN is the residual after N power iterations."""
    contribution = damping * F.col("residual") / F.col("out_degree")
    total_residual = F.sum("residual").alias("residual")
    max_residual = _max_abs("residual")
    residuals = [state]
    for _ in range(_ITERATIONS_PER_CYCLE):
        propagated = (
            graph.send(residuals[-1], residual=contribution)
            .groupBy("id")
            .agg(total_residual)
        )
        residual, metrics = checkpoint_with_metrics(propagated, residual=max_residual)
        residuals.append(residual)
        if metrics["residual"] <= tolerance:
            break
    residual_cols = [f"r{step}" for step in range(len(residuals))]
    dfs = [state.selectExpr("id", "0 AS slot", "score AS value")]
    dfs += [
        residual.selectExpr("id", str(slot), "residual")
        for slot, residual in enumerate(residuals, 1)
    ]
    aggs = (
        F.expr(f"sum(if(slot = {slot}, value, 0)) AS {name}")
        for slot, name in enumerate(["score", *residual_cols])
    )
    return (
        checkpoint(
            reduce(lambda left, right: left.union(right), dfs).groupBy("id").agg(*aggs)
        ),
        residual_cols,
    )


def _select_best_iterate(history: DataFrame, residual_cols: Sequence[str]) -> DataFrame:
    """Return (id, score, residual) for the extrapolated or last power iterate, whichever has the smaller residual.

    Power iteration always reduces the residual's L1 norm, so falling back to it guarantees convergence.
    """
    weights = _extrapolation_weights(history, residual_cols)
    extrapolated_norm, last_norm = history.agg(
        F.sum(F.abs(_weighted_sum(residual_cols, weights))),
        F.sum(F.abs(residual_cols[-1])),
    ).first()
    if not extrapolated_norm < last_norm:
        weights = np.eye(len(residual_cols))[-1]
    # Iterate i is the score plus all residuals before i, so each residual is scaled by the sum of the later weights.
    tail_weights = 1 - np.cumsum(weights)
    return history.select(
        "id",
        (F.col("score") + _weighted_sum(residual_cols, tail_weights)).alias("score"),
        _weighted_sum(residual_cols, weights).alias("residual"),
    )


def _extrapolation_weights(
    history: DataFrame, residual_cols: Sequence[str]
) -> np.ndarray:
    """Return the weights, summing to 1, that minimize the L2 norm of the weighted sum of residuals."""
    pairs = list(combinations_with_replacement(range(len(residual_cols)), 2))
    products = history.selectExpr(
        *(f"sum({residual_cols[i]} * {residual_cols[j]})" for i, j in pairs)
    ).first()
    gram = np.zeros((len(residual_cols), len(residual_cols)))
    for (i, j), product in zip(pairs, products):
        gram[i, j] = gram[j, i] = product
    norms = np.sqrt(np.diag(gram))
    if not norms.all():
        return np.eye(len(residual_cols))[-1]
    weights = (
        np.linalg.solve(
            gram / np.outer(norms, norms) + _RIDGE * np.eye(len(residual_cols)),
            1 / norms,
        )
        / norms
    )
    return weights / weights.sum()


def _weighted_sum(columns: Sequence[str], weights: np.ndarray) -> Column:
    return F.expr(
        " + ".join(f"{name} * {weight:.17e}" for name, weight in zip(columns, weights))
    )


def _max_abs(col_name: str) -> Column:
    return F.coalesce(F.max(F.abs(col_name)), F.lit(0.0))
