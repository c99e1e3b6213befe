"""An exact self-join of sets under Jaccard distance, by recursive Voronoi partitioning; see `voronoi` for the rules.

A region that is too large for a task is split around its pivots by one round of Spark jobs, slice by slice. Once it
fits in a task, the recursion continues locally until only a few sets remain, which are compared exactly. A large
region that pivots no longer shrink is split into tiles (pairs of slices), so no task holds more than two slices.
Pairs of core slices need no tile.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwake.llm.blocks import materialize_and_release_shuffles
from linkwake.llm.voronoi import PIVOT_CANDIDATES, Geometry
from linkwake.operators.ordering import top_per_group
from linkwake.operators.skew import skew_join
from linkwake.sources.scratch import materialize, materialize_with_metrics

SLICE_SETS = 512

_SLICE_ELEMENTS = 500_000
_LEAF_SETS = 32
_STALL_RATIO = 0.9
# Each depth uses two of the 63 bits in `marks`: Spark rounds first, then the two sides of a tile, then in-task depths.
_TILE_DEPTH, _MAX_DEPTH = 20, 30
_MEMBER_COLUMNS = ["set_id", "copies", "size", "elements"]
_PLACEMENT_SCHEMA = (
    "set_id BIGINT, copies BIGINT, size BIGINT, elements BINARY, parent_sets BIGINT, "
    "region STRING, marks BIGINT, in_core BOOLEAN"
)
_LINKS_SCHEMA = "set_id BIGINT, peer BIGINT, links BIGINT"


def join_regions(
    members: DataFrame, geometry: Geometry, slice_sets: int = SLICE_SETS
) -> DataFrame:
    """Link the sets within each initial `region` whose Jaccard similarity meets the threshold.

    `members` has one row per non-empty set: region STRING, set_id, copies (the number of documents it represents),
    size, and elements (ascending 64-bit integers as BINARY). Each slice holds about `slice_sets` sets.

    Returns rows (set_id, peer, links). Joining every set to its peers gives the connected components of the link
    graph. Where links are counted, a set's `links` sum to the number of documents in the other sets linked to it.
    """
    members = members.selectExpr(
        "*", "0L AS marks", "false AS in_core", "BIGINT(NULL) AS parent_sets"
    )
    core_links, leaf_regions = [], []
    for depth in range(_TILE_DEPTH + 1):
        should_split = F.col("shrinks") & F.lit(depth < _TILE_DEPTH)
        large_regions, metrics = materialize_with_metrics(
            _find_large_regions(members, slice_sets), splits=F.count_if(should_split)
        )
        sliced = _assign_slices(members, large_regions)
        leaf_regions.append(sliced.filter(~should_split))
        if not metrics["splits"]:
            break
        members = materialize_and_release_shuffles(
            _place_around_pivots(
                sliced.filter(should_split).drop("partners"), geometry, depth
            )
        )
        core_links.append(_core_links(members))
    tile_links = _join_in_tiles(reduce(DataFrame.unionByName, leaf_regions), geometry)
    return reduce(DataFrame.unionByName, core_links, tile_links).filter("links > 0")


def _find_large_regions(members: DataFrame, slice_sets: int) -> DataFrame:
    """Return the regions too large for one task, flagging whether any pairs are undecided and splitting still helps.

    The first `core_slices` of a region's `slices` are reserved for its core.
    """

    def count_slices(condition: Column) -> Column:
        num_sets = F.count_if(condition)
        num_elements = F.sum(F.when(condition, F.col("size")))
        return F.least(
            num_sets,
            F.ceil(F.greatest(num_sets / slice_sets, num_elements / _SLICE_ELEMENTS)),
        )

    in_core = F.col("in_core")
    undecided = F.bit_and("marks") == 0
    region_stats = members.groupBy("region").agg(
        F.count("*").alias("sets"),
        (count_slices(F.lit(True)) > 1).alias("large"),
        count_slices(in_core).alias("core_slices"),
        (count_slices(in_core) + count_slices(~in_core)).alias("slices"),
        undecided.alias("undecided"),
        (
            undecided
            & F.coalesce(
                F.count("*") <= _STALL_RATIO * F.max("parent_sets"), F.lit(True)
            )
        ).alias("shrinks"),
    )
    return region_stats.filter("large").drop("large")


def _assign_slices(members: DataFrame, large_regions: DataFrame) -> DataFrame:
    """Keep members that may have undiscovered links, adding a hashed `slice` and the slices to join it to (`partners`)."""
    in_core = "in_core AND core_slices > 0"
    return (
        skew_join(
            members.select("region", "marks", "in_core", *_MEMBER_COLUMNS),
            large_regions,
            "region",
            "left",
        )
        .fillna({"slices": 1, "core_slices": 0, "undecided": True, "shrinks": False})
        .filter("undecided")
        .selectExpr(
            "*",
            f"""CASE WHEN {in_core} THEN pmod(xxhash64(set_id), core_slices)
                ELSE core_slices + pmod(xxhash64(set_id), slices - core_slices) END AS slice""",
            f"sequence(if({in_core}, core_slices, 0), slices - 1) AS partners",
        )
    )


def _place_around_pivots(
    pending: DataFrame, geometry: Geometry, depth: int
) -> DataFrame:
    """Split large regions. A few candidates are replicated to every slice of a region, so all derive the same pivots."""

    def partition_slice(members: pa.Table, candidates: pa.Table) -> pa.Table:
        pivots = geometry.choose_pivots(_decode_sets(candidates.sort_by("position")))
        placement = geometry.place(
            _decode_sets(members), members["marks"].to_numpy(), pivots, depth
        )
        parent_region = candidates["region"][0].as_py()
        return pa.table(
            {
                **{
                    name: members[name].take(placement.member)
                    for name in _MEMBER_COLUMNS
                },
                "parent_sets": members["sets"].take(placement.member),
                "region": pa.array(
                    [f"{parent_region}/{subregion}" for subregion in placement.region],
                    pa.string(),
                ),
                "marks": placement.marks,
                "in_core": placement.in_core,
            }
        )

    keyed = pending.withColumn("draw", F.xxhash64(F.lit(depth), "set_id"))
    candidates = top_per_group(
        keyed, ["region"], ["draw", "set_id"], PIVOT_CANDIDATES
    ).selectExpr(
        "region", "explode(sequence(0, slices - 1)) AS slice", "position", "elements"
    )
    grouped = [
        df.toDF(*df.columns).groupBy("region", "slice") for df in (pending, candidates)
    ]
    return (
        grouped[0].cogroup(grouped[1]).applyInArrow(partition_slice, _PLACEMENT_SCHEMA)
    )


def _core_links(placements: DataFrame) -> DataFrame:
    members = placements.filter("in_core").select("region", "set_id", "copies")
    cores = materialize(
        members.groupBy("region").agg(
            F.min("set_id").alias("peer"), F.sum("copies").alias("total")
        )
    )
    return skew_join(members, cores, "region").selectExpr(
        "set_id", "peer", "total - copies AS links"
    )


def _join_in_tiles(members: DataFrame, geometry: Geometry) -> DataFrame:
    """Self-join each region with one task per pair of slices. Most regions have a single slice."""

    def join_tile(table: pa.Table) -> pa.Table:
        table = table.sort_by([("draw", "ascending")])
        tile = _Tile(_decode_sets(table), table["copies"].to_numpy(), geometry)
        link_batches = tile.join(
            np.arange(len(table)), table["marks"].to_numpy(), _TILE_DEPTH + 1
        )
        member, peer, links = np.concatenate(
            [np.empty((3, 0), np.int64), *link_batches], axis=1
        )
        return pa.table(
            {
                "set_id": table["set_id"].take(member),
                "peer": table["set_id"].take(peer),
                "links": links,
            }
        )

    # Pairs within a slice are handled by its diagonal tile, so other tiles set a mark bit per side to skip them.
    side_mark = f"CASE WHEN slice = other THEN 0 ELSE shiftleft(if(slice < other, 1L, 2L), {2 * _TILE_DEPTH}) END"
    tiled = members.selectExpr("*", "explode(partners) AS other").selectExpr(
        "region",
        "least(slice, other) AS low",
        "greatest(slice, other) AS high",
        f"marks | {side_mark} AS marks",
        "xxhash64(set_id) AS draw",
        *_MEMBER_COLUMNS,
    )
    return tiled.groupBy("region", "low", "high").applyInArrow(join_tile, _LINKS_SCHEMA)


@dataclass(frozen=True)
class _Tile:
    """The sets joined within one task. Links are returned as arrays with three rows: members, peers and link counts."""

    sets: list[np.ndarray]
    copies: np.ndarray
    geometry: Geometry

    def join(
        self, members: np.ndarray, marks: np.ndarray, depth: int
    ) -> Iterator[np.ndarray]:
        sets = [self.sets[i] for i in members]
        placement = self.geometry.place(
            sets, marks, self.geometry.choose_pivots(sets[:PIVOT_CANDIDATES]), depth
        )
        for region in np.unique(placement.region):
            in_region = placement.region == region
            if len(core := members[placement.member[in_region & placement.in_core]]):
                yield np.stack(
                    [
                        core,
                        np.full(len(core), core[0]),
                        self.copies[core].sum() - self.copies[core],
                    ]
                )
            region_members = members[placement.member[in_region]]
            region_marks = placement.marks[in_region]
            if len(region_members) < 2 or np.bitwise_and.reduce(region_marks):
                continue
            if (
                _LEAF_SETS < len(region_members) <= _STALL_RATIO * len(members)
                and depth < _MAX_DEPTH
            ):
                yield from self.join(region_members, region_marks, depth + 1)
            else:
                yield self._compare(region_members, region_marks)

    def _compare(self, members: np.ndarray, marks: np.ndarray) -> np.ndarray:
        adjacency = self.geometry.links([self.sets[i] for i in members], marks)
        return np.stack(
            [
                members,
                members[_find_component_roots(adjacency)],
                adjacency @ self.copies[members],
            ]
        )


def _decode_sets(members: pa.Table) -> list[np.ndarray]:
    return [
        np.frombuffer(elements, np.uint64)
        for elements in members["elements"].to_pylist()
    ]


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        root = unvisited.argmax()
        frontier = np.array([root])
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
