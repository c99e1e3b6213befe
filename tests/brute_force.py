"""Brute-force reference implementations for verifying the distributed graph algorithms."""

from collections import Counter, defaultdict

import numpy as np


def adjacency(edges):
    neighbors = defaultdict(set)
    for src, dst in edges:
        neighbors[src].add(dst)
    return neighbors


def reachable_vertices(neighbors, start, max_hops=None):
    """Return all vertices within `max_hops` of `start`, including `start` itself."""
    visited = frontier = {start}
    while frontier and max_hops != 0:
        frontier = {dst for src in frontier for dst in neighbors.get(src, ())} - visited
        visited = visited | frontier
        max_hops = max_hops and max_hops - 1
    return visited


def stationary_ranks(vertices, edges):
    """Compute PageRank by solving rank = 0.15/N + 0.85 * (incoming + dangling/N) as a linear system."""
    index = {
        vertex: i
        for i, vertex in enumerate(
            {*vertices, *(endpoint for edge in edges for endpoint in edge)}
        )
    }
    n = len(index)
    transitions = np.zeros((n, n))
    for src, dst in edges:
        transitions[index[dst], index[src]] += 1
    transitions[:, transitions.sum(axis=0) == 0] = 1
    ranks = np.linalg.solve(
        np.eye(n) - 0.85 * transitions / transitions.sum(axis=0), np.full(n, 0.15 / n)
    )
    return dict(zip(index, ranks))


def top_two_hop_candidates(edges, k, score=lambda candidate, path_count: path_count):
    """Return {account: top `k` candidates} by enumerating every two-hop path."""
    neighbors = dict(adjacency(edges))
    top_candidates = {}
    for account, friends in neighbors.items():
        two_hop_neighbors = (
            dst for friend in friends for dst in neighbors.get(friend, ())
        )
        path_counts = Counter(
            dst for dst in two_hop_neighbors if dst != account and dst not in friends
        )
        if path_counts:
            top_candidates[account] = sorted(
                path_counts, key=lambda dst: (-score(dst, path_counts[dst]), dst)
            )[:k]
    return top_candidates
