"""Message passing along edges, the step that every iterative graph algorithm repeats.

Edges are grouped into adjacency lists, partitioned and sorted by source, and cached once. Each iteration's aggregation
leaves the state co-partitioned with those lists, so the join needs no shuffle and only the pre-aggregated messages are
shuffled. Pre-aggregation also handles skewed targets; skewed sources are split into chunks.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwake.operators.skew import hot_key_rows, skew_join
from linkwake.session import fixed_shuffle_partitions
from linkwake.sources.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    materialize_with_count,
)

_SHRINK_FACTOR = 4


@dataclass(frozen=True)
class Graph:
    """Adjacency lists prepared for iterative message passing; see `open_graph`."""

    lists: DataFrame
    hubs: DataFrame | None = None
    hub_chunks: DataFrame | None = None

    def send(self, state: DataFrame, **message: Column) -> DataFrame:
        """Return one row (id, *message) per edge whose source is in `state`, where id is the edge's target.

        Message expressions may reference the source's columns in `state` and its `out_degree`.
        """

        def build_messages(joined: DataFrame) -> DataFrame:
            outgoing = joined.select(
                "targets", *(value.alias(name) for name, value in message.items())
            )
            return outgoing.select(F.explode("targets").alias("id"), *message)

        messages = build_messages(self.lists.join(state.hint("merge"), "id"))
        if self.hubs is None:
            return messages
        return messages.union(
            build_messages(
                self.hub_chunks.join(self._per_chunk(state), ["id", "chunk"])
            )
        )

    def restricted_to(self, sources: DataFrame) -> "Graph":
        """Return a checkpointed subgraph with only the outgoing edges of `sources` (id)."""
        lists = checkpoint(self.lists.join(sources.hint("merge"), "id", "left_semi"))
        if self.hubs is None:
            return Graph(lists)
        chunks = checkpoint(
            self.hub_chunks.join(self._per_chunk(sources), ["id", "chunk"], "left_semi")
        )
        return Graph(lists, self.hubs, chunks)

    def _per_chunk(self, state: DataFrame) -> DataFrame:
        chunk = F.explode(F.sequence(F.lit(0), "last_chunk"))
        return state.join(self.hubs, "id").withColumn("chunk", chunk).hint("merge")


class ActiveAdjacencyLists:
    """Prunes `graph` to the adjacency lists of active vertices, so iteration cost scales with the state size.

    Whenever the state shrinks to a quarter of its size, the current subgraph is pruned again. The full graph is
    rescanned only when a pruned vertex is reactivated; its adjacency list is then retained until the next pruning.
    """

    def __init__(self, graph: Graph, vertex_count: int):
        self.graph = self._whole = graph
        self._sources: DataFrame | None = None
        self._sized_for = vertex_count

    def advance(self, state: DataFrame) -> tuple[DataFrame, int]:
        """Checkpoint and count the next state (one row per id), and update `graph` to cover its vertices."""
        next_state, metrics = checkpoint_with_metrics(
            self._marked(state), rows=F.count("*"), covered=F.count("covered")
        )
        row_count = metrics["rows"]
        active_ids = next_state.select("id")
        if metrics["covered"] < row_count:
            self._sources = checkpoint(self._sources.union(active_ids).distinct())
            self.graph = self._whole.restricted_to(self._sources)
        elif 0 < row_count * _SHRINK_FACTOR <= self._sized_for:
            self._sources, self._sized_for = active_ids, row_count
            self.graph = self.graph.restricted_to(active_ids)
        return next_state.drop("covered"), row_count

    def _marked(self, state: DataFrame) -> DataFrame:
        """Add a `covered` flag, which is null for vertices pruned from `graph`."""
        if self._sources is None:
            return state.withColumn("covered", F.lit(True))
        # Avoid a join: it would multiply the two states' size estimates, doubling their digit count every iteration.
        combined = state.select("id", F.struct("*").alias("row")).unionByName(
            self._sources.withColumn("covered", F.lit(True)), allowMissingColumns=True
        )
        merged = combined.groupBy("id").agg(
            *(
                F.first(name, ignorenulls=True).alias(name)
                for name in ("row", "covered")
            )
        )
        value_cols = (f"row.{name}" for name in state.drop("id").columns)
        return merged.filter("row IS NOT NULL").select("id", *value_cols, "covered")


@contextmanager
def open_graph(edges: DataFrame, vertex_count: int = 0) -> Iterator[Graph]:
    """Yield a cached graph of materialized edges (src, dst), keeping duplicates. Checkpoint results used after exit."""
    spark = edges.sparkSession
    edge_count = edges.count()
    hubs = _find_hubs(edges) if edge_count > hot_key_rows(spark) else None
    with fixed_shuffle_partitions(spark, edge_count + vertex_count):
        if hubs is None:
            graph = Graph(_build_adjacency_lists(edges).persist())
        else:
            non_hub_edges = skew_join(
                edges, hubs.select(F.col("id").alias("src")), "src", "left_anti"
            )
            graph = Graph(
                _build_adjacency_lists(non_hub_edges).persist(),
                hubs,
                _build_hub_chunks(edges, hubs).persist(),
            )
        try:
            yield graph
        finally:
            graph.lists.unpersist()
            if graph.hub_chunks is not None:
                graph.hub_chunks.unpersist()


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap the source and destination of every edge."""
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def edge_endpoints(edges: DataFrame) -> DataFrame:
    """Return (id) for both endpoints of every edge, including duplicates."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id"))


def to_undirected_edges(edges: DataFrame) -> DataFrame:
    """Return deduplicated undirected edges with src < dst, dropping self-loops."""
    pairs = edges.select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    )
    return pairs.filter("src != dst").distinct()


def with_vertex_attributes(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Join the attributes of both endpoints onto each edge, as the structs `src_end` and `dst_end`."""
    attributes = F.struct(*(name for name in vertices.columns if name != "id"))
    joined = edges
    for endpoint in ("src", "dst"):
        endpoint_attributes = vertices.select(
            F.col("id").alias(endpoint), attributes.alias(f"{endpoint}_end")
        )
        joined = skew_join(joined, endpoint_attributes, endpoint, keys_like=edges)
    return joined


def _build_adjacency_lists(edges: DataFrame) -> DataFrame:
    lists = edges.groupBy(F.col("src").alias("id")).agg(
        F.collect_list("dst").alias("targets")
    )
    return lists.withColumn("out_degree", F.size("targets")).sortWithinPartitions("id")


def _find_hubs(edges: DataFrame) -> DataFrame | None:
    """Return (id, out_degree, last_chunk) for sources whose adjacency list is too large for one row, if any."""
    max_degree = hot_key_rows(edges.sparkSession)
    hubs, hub_count = materialize_with_count(
        edges.groupBy(F.col("src").alias("id"))
        .agg(F.count("*").alias("out_degree"))
        .filter(F.col("out_degree") > max_degree)
        .withColumn("last_chunk", F.floor(F.col("out_degree") / max_degree))
    )
    return hubs if hub_count else None


def _build_hub_chunks(edges: DataFrame, hubs: DataFrame) -> DataFrame:
    # Salt by row ID rather than by target, so duplicate edges are also spread across chunks.
    indexed_edges = edges.select(
        F.col("src").alias("id"), "dst", F.monotonically_increasing_id().alias("row")
    )
    chunk = F.pmod(F.xxhash64("row"), F.col("last_chunk") + 1).alias("chunk")
    chunks = (
        skew_join(indexed_edges, hubs, "id")
        .groupBy("id", chunk)
        .agg(F.collect_list("dst").alias("targets"))
    )
    return chunks.sortWithinPartitions("id", "chunk")
