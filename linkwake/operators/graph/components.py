"""Connected and strongly connected components, computed by contracting the graph until no edges remain.

Each round produces an (id, leader) mapping that merges vertices known to share a component into a representative
vertex, the leader. The next round runs on the contracted graph of leaders.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwake.operators.graph.messaging import (
    edge_endpoints,
    open_graph,
    reverse_edges,
    to_undirected_edges,
    with_vertex_attributes,
)
from linkwake.operators.skew import skew_join
from linkwake.sources.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    materialize,
    materialize_with_count,
)

_STEPS_BEFORE_POINTER_JUMPING = 14
_STEP_LIMIT = 24
_DIRECTIONS = ("upstream", "downstream")


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (id, component_id, size) for distinct `vertices`, ignoring edge direction.

    `component_id` is the smallest vertex id in the component.

    Each vertex merges with the minimum-hash vertex within a bounded number of hops. In a small-world graph this
    already covers its whole component. Otherwise each round shrinks the graph by a factor of roughly that hop limit,
    so long chains take a logarithmic number of steps (based on Bögeholz, Brand and Todor 2020).
    """
    remaining_edges = edges
    mappings: list[DataFrame] = []
    while True:
        undirected = materialize(to_undirected_edges(remaining_edges))
        leaders, converged = _find_local_leaders(
            undirected.union(reverse_edges(undirected)), seed=len(mappings)
        )
        mappings.append(materialize(leaders))
        if converged:
            return _resolve_component_ids(vertices, mappings)
        remaining_edges = with_vertex_attributes(undirected, mappings[-1]).selectExpr(
            "src_end.leader AS src", "dst_end.leader AS dst"
        )


def strong_components(links: DataFrame) -> DataFrame:
    """Return the strongly connected components as (id, component_id, size, closed) for every vertex in `links`.

    A component is closed if it has at least one internal link and no outgoing links.

    The minimum upstream and downstream hashes are propagated to each vertex. If they are equal, the vertex lies on
    a cycle with the vertex that has that hash and merges with it. Once the hashes have converged, an edge whose
    endpoints differ in either hash cannot lie on a cycle and is dropped.
    """
    edges = materialize(links.select("src", "dst").distinct())
    remaining_edges, edge_count = materialize_with_count(edges.filter("src != dst"))
    mappings: list[DataFrame] = []
    step_limit = _STEP_LIMIT
    while edge_count:
        min_hashes, converged = _propagate_min_hashes(
            remaining_edges, seed=len(mappings), step_limit=step_limit
        )
        min_hashes = materialize(_with_leaders(min_hashes))
        mappings.append(min_hashes.select("id", "leader"))
        candidate_edges = with_vertex_attributes(remaining_edges, min_hashes).filter(
            "src_end.leader != dst_end.leader"
        )
        if converged:
            candidate_edges = candidate_edges.filter(
                "src_end.upstream = dst_end.upstream AND src_end.downstream = dst_end.downstream"
            )
        else:
            step_limit += _STEP_LIMIT // 2
        remaining_edges, edge_count = materialize_with_count(
            candidate_edges.selectExpr(
                "src_end.leader AS src", "dst_end.leader AS dst"
            ).distinct()
        )

    components = materialize(
        _resolve_component_ids(edge_endpoints(edges).distinct(), mappings)
    )
    closed_flags = (
        with_vertex_attributes(edges, components.select("id", "component_id"))
        .groupBy(F.col("src_end.component_id").alias("component_id"))
        .agg(
            F.bool_and(F.expr("src_end.component_id = dst_end.component_id")).alias(
                "closed"
            )
        )
    )
    flagged = skew_join(components, materialize(closed_flags), "component_id", "left")
    return flagged.select(
        "id", "component_id", "size", F.coalesce("closed", F.lit(False)).alias("closed")
    )


def _find_local_leaders(edges: DataFrame, seed: int) -> tuple[DataFrame, bool]:
    """Return the (id, leader) mapping for symmetric `edges`, and whether it converged to one leader per component."""
    leader_expr = f"min_by(leader, xxhash64({seed}, leader))"
    leader_aggs = [
        F.expr(f"{leader_expr} AS leader"),
        F.expr(f"{leader_expr} != max(previous) AS changed"),
    ]
    state = (
        edges.selectExpr("src AS id")
        .distinct()
        .selectExpr("id", "id AS leader", "true AS changed")
    )
    with open_graph(edges) as graph:
        for _ in range(_STEP_LIMIT):
            messages = graph.send(
                state.filter("changed"), leader=F.col("leader"), previous=F.lit(None)
            )
            next_state = (
                messages.union(state.select("id", "leader", "leader"))
                .groupBy("id")
                .agg(*leader_aggs)
            )
            state, metrics = checkpoint_with_metrics(
                next_state, changed=F.count_if("changed")
            )
            if not metrics["changed"]:
                break
    return state.drop("changed"), not metrics["changed"]


def _propagate_min_hashes(
    edges: DataFrame, seed: int, step_limit: int
) -> tuple[DataFrame, bool]:
    """Return (id, own, upstream, downstream), and whether the minimum hashes converged within `step_limit` steps.

    Only vertices with both incoming and outgoing edges can lie on a cycle, so only those are assigned an `own` hash.
    xxhash64 is injective on BIGINT, so each hash identifies exactly one vertex.
    """
    endpoints = edges.select(F.posexplode(F.array("src", "dst")).alias("role", "id"))
    own_hash = F.when(
        F.min("role") < F.max("role"), F.xxhash64(F.lit(seed), "id")
    ).alias("own")
    with open_graph(edges) as forward, open_graph(reverse_edges(edges)) as backward:
        state = checkpoint(
            endpoints.groupBy("id")
            .agg(own_hash)
            .selectExpr("*", "own AS upstream", "own AS downstream", "true AS changed")
        )
        for step in range(1, step_limit + 1):
            active = state.filter("changed")
            messages = [
                forward.send(active, upstream=F.col("upstream")),
                backward.send(active, downstream=F.col("downstream")),
            ]
            if step > _STEPS_BEFORE_POINTER_JUMPING:
                messages.append(_pointer_jump_messages(state))
            state, metrics = checkpoint_with_metrics(
                _merge_min_hashes(state, messages), changed=F.count_if("changed")
            )
            if not metrics["changed"]:
                break
    return state.drop("changed"), not metrics["changed"]


def _pointer_jump_messages(state: DataFrame) -> DataFrame:
    """Send each vertex the minimum hashes held by the vertices that its current minimum hashes identify.

    This pointer jumping propagates a hash along a long path in few steps.
    """
    upstream, downstream = (
        skew_join(
            state.select("id", F.col(direction).alias("own")).dropna(),
            state.select("own", direction).dropna(),
            "own",
        ).drop("own")
        for direction in _DIRECTIONS
    )
    return materialize(upstream.unionByName(downstream, allowMissingColumns=True))


def _merge_min_hashes(state: DataFrame, messages: Sequence[DataFrame]) -> DataFrame:
    combined = state.selectExpr(
        "*", "upstream AS old_upstream", "downstream AS old_downstream"
    )
    for message_df in messages:
        combined = combined.unionByName(message_df, allowMissingColumns=True)
    return combined.groupBy("id").agg(
        *(F.expr(f"min({name}) AS {name}") for name in ("own", *_DIRECTIONS)),
        F.expr(
            "NOT (min(upstream) <=> min(old_upstream) AND min(downstream) <=> min(old_downstream)) AS changed"
        ),
    )


def _with_leaders(min_hashes: DataFrame) -> DataFrame:
    """Add `leader`: the smallest id among vertices sharing one hash in both directions, else the vertex's own id."""
    cycle_leaders = (
        min_hashes.filter("upstream = downstream")
        .groupBy(*_DIRECTIONS)
        .agg(F.min("id").alias("leader"))
    )
    joined = skew_join(
        min_hashes.drop("own"), materialize(cycle_leaders), _DIRECTIONS, "left"
    )
    return joined.withColumn("leader", F.coalesce("leader", "id"))


def _resolve_component_ids(
    vertices: DataFrame, mappings: Sequence[DataFrame]
) -> DataFrame:
    """Compose the mappings from last (smallest) to first, and label each component with its smallest vertex id."""
    *earlier_mappings, members = [
        vertices.select("id", F.col("id").alias("leader")),
        *mappings,
    ]
    for mapping in reversed(earlier_mappings):
        joined = skew_join(
            mapping,
            members.selectExpr("id AS leader", "leader AS final"),
            "leader",
            "left",
        )
        members = materialize(
            joined.select("id", F.coalesce("final", "leader").alias("leader"))
        )
    components = members.groupBy("leader").agg(
        F.min("id").alias("component_id"), F.count("*").alias("size")
    )
    return skew_join(members, components, "leader").drop("leader")
