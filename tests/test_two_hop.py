"""Tests that two-hop candidates are counted within each account's partition, without shuffling one row per path."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from linkwake.operators.graph.two_hop import build_two_hop_graph
from linkwake.sources.scratch import materialize
from tests import brute_force
from tests.measuring import count_shuffled_rows


def test_shuffles_adjacency_lists_instead_of_paths_with_shared_hub(spark):
    rng = random.Random(3)
    pairs = sorted(
        {
            (src, dst)
            for src in range(600)
            for dst in [0, *rng.sample(range(600), 20)]
            if src != dst
        }
    )
    edges = materialize(
        spark.createDataFrame(pairs, "src BIGINT, dst BIGINT").coalesce(1)
    )
    graph = build_two_hop_graph(edges, hub_paths=10_000)
    top_rows = []
    shuffled_rows = count_shuffled_rows(
        spark, lambda: top_rows.extend(graph.best(5, F.col("shared_friends")).collect())
    )
    candidates_by_account = defaultdict(list)
    for row in sorted(top_rows, key=lambda row: row.position):
        candidates_by_account[row.account_id].append(row.candidate_id)
    assert candidates_by_account == brute_force.top_two_hop_candidates(pairs, 5)
    assert 0 < shuffled_rows < 3 * len(pairs)
