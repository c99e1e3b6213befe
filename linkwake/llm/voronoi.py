"""Voronoi partitioning for the metric join, on sets that fit in one task. Each set is an ascending integer array.

Jaccard distance is a metric, so for a join radius r the triangle inequality gives two rules:

- Window. If x is nearest to pivot p and y is within r of x, then y is at most 2r further from p than from its own
  pivot. Replicating such boundary sets into p's region preserves every link (following Jacox and Samet 2008).
- Core. Any two sets within r / 2 of the same pivot are linked, so their links are counted without comparing or
  enumerating pairs. If only connected components are needed, the pivot is itself a member and the core radius grows
  to r, because all those sets are connected through the pivot.

Each member of a region has a bitmask of flags (`marks`). A pair that shares a flag is counted elsewhere, because both
members are replicas or both are in the same core. This ensures that every link is counted exactly once.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from linkwake.llm.batches import lengths_to_offsets, segment_sums

PIVOT_CANDIDATES = 16

_MATRIX_CELLS = 1 << 22
_ROUNDING_TOLERANCE = 1e-9


class Placement(NamedTuple):
    """Region assignments as parallel arrays, with one entry per assigned (set, region) pair."""

    member: np.ndarray
    region: np.ndarray
    marks: np.ndarray
    in_core: np.ndarray


@dataclass(frozen=True)
class Geometry:
    """Partitioning and matching rules for a similarity threshold, either counting every link or only connectivity."""

    threshold: Fraction
    count_links: bool = True

    @property
    def radius(self) -> float:
        return float(1 - self.threshold)

    def choose_pivots(self, candidates: list[np.ndarray]) -> list[np.ndarray]:
        """Choose one pivot per well-separated cluster of candidates: the elements found in at least half of its sets.

        For near duplicates, this consensus set approximates their common source text, which is closer to them than
        they are to each other. When the pivot must be a member, the member nearest to the consensus is used.
        """
        intersections, unions = _intersection_and_union_sizes(candidates)
        distances = 1 - intersections / unions
        available = np.ones(len(candidates), bool)
        pivots = []
        while available.any():
            adjacency = (distances <= 2 * self.radius) & available & available[:, None]
            centre = adjacency.sum(axis=1).argmax()
            cluster = [candidates[i] for i in np.flatnonzero(adjacency[centre])]
            elements, counts = np.unique(np.concatenate(cluster), return_counts=True)
            consensus = elements[2 * counts >= len(cluster)]
            pivots.append(
                consensus
                if self.count_links
                else cluster[_distances_to_pivots([consensus], cluster)[0].argmin()]
            )
            available &= distances[centre] > 3 * self.radius
        return pivots

    def place(
        self,
        sets: list[np.ndarray],
        marks: np.ndarray,
        pivots: list[np.ndarray],
        depth: int,
    ) -> Placement:
        """Assign each set to its nearest pivot's region and replicate it to the lower-numbered regions it borders.

        Sets further than 2r from all pivots form a final region, as if around a virtual pivot at that distance from
        every set. Each recursion `depth` uses its own two bits of `marks`.
        """
        replica_bit = 1 << 2 * depth
        core_bit = 2 << 2 * depth
        radius = self.radius
        distances = np.column_stack(
            [*_distances_to_pivots(pivots, sets), np.full(len(sets), 2 * radius)]
        )
        nearest = distances.argmin(axis=1)[:, None]
        max_distance = (
            np.minimum(distances.min(axis=1) + 2 * radius, 3 * radius)[:, None]
            + _ROUNDING_TOLERANCE
        )
        regions = np.arange(len(pivots) + 1)
        member, region = np.nonzero(
            (regions == nearest) | (regions < nearest) & (distances <= max_distance)
        )

        marks = marks[member] | np.where(region == nearest[member, 0], 0, replica_bit)
        core_radius = radius / 2 if self.count_links else radius
        in_core = (marks == 0) & (
            distances[member, region] <= core_radius - _ROUNDING_TOLERANCE
        )
        return Placement(
            member, region, marks | np.where(in_core, core_bit, 0), in_core
        )

    def links(self, sets: list[np.ndarray], marks: np.ndarray) -> np.ndarray:
        """Return the adjacency matrix of links not counted elsewhere, using exact integer arithmetic."""
        intersections, unions = _intersection_and_union_sizes(sets)
        linked = (
            intersections * self.threshold.denominator
            >= unions * self.threshold.numerator
        )
        np.fill_diagonal(linked, False)
        return linked & (marks & marks[:, None] == 0)


def _intersection_and_union_sizes(
    sets: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Compute exact pairwise intersection and union sizes from products of the incidence matrix of shared elements."""
    sizes = np.array([len(elements) for elements in sets])
    _, inverse, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    rows = np.repeat(np.arange(len(sets)), sizes)[is_shared[inverse]]
    columns = (np.cumsum(is_shared) - 1)[inverse[is_shared[inverse]]]

    intersections = np.zeros((len(sets), len(sets)), np.int64)
    chunk_width = _MATRIX_CELLS // len(sets)
    column_count = np.count_nonzero(is_shared)
    for start in range(0, column_count, chunk_width):
        in_chunk = (columns >= start) & (columns < start + chunk_width)
        matrix = np.zeros(
            (len(sets), min(chunk_width, column_count - start)), np.float32
        )
        matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        intersections += (matrix @ matrix.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return intersections, sizes + sizes[:, None] - intersections


def _distances_to_pivots(
    pivots: list[np.ndarray], sets: list[np.ndarray]
) -> list[np.ndarray]:
    sizes = np.array([len(elements) for elements in sets], np.int64)
    elements = np.concatenate([np.empty(0, np.uint64), *sets])
    offsets = lengths_to_offsets(sizes)
    distances = []
    for pivot in pivots:
        intersections = segment_sums(
            np.searchsorted(pivot, elements, "right")
            - np.searchsorted(pivot, elements),
            offsets,
        )
        distances.append(1 - intersections / (sizes + len(pivot) - intersections))
    return distances
