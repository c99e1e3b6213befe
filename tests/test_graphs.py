"""Compare graph algorithms with hand-computed examples and brute-force implementations."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from linkwake.operators.graph.components import connected_components, strong_components
from linkwake.operators.graph.messaging import ActiveAdjacencyLists, open_graph
from linkwake.operators.graph.pagerank import bulk_pagerank, delta_pagerank
from linkwake.operators.graph.traversal import breadth_first_levels
from linkwake.operators.graph.two_hop import build_two_hop_graph
from linkwake.plans import friends, links
from linkwake.plans.links_sql import PAGES_AND_LINKS
from linkwake.plans.shared_sql import FRIEND_GRAPH
from linkwake.sources.scratch import materialize
from tests import brute_force, made_up
from tests.comparing import sql_rows
from tests.stopping import run_with_injected_failure


def make_edges_df(spark, edges):
    return materialize(
        spark.createDataFrame(edges, "src BIGINT, dst BIGINT").coalesce(1)
    )


def make_ids_df(spark, ids):
    return spark.createDataFrame([(id_,) for id_ in ids], "id BIGINT").coalesce(1)


def load_link_graph(data_dir):
    pages = [id_ for (id_,) in sql_rows(data_dir, f"WITH {PAGES_AND_LINKS} FROM pages")]
    return pages, sql_rows(data_dir, f"WITH {PAGES_AND_LINKS} FROM links")


def load_friend_graph(data_dir):
    members = [
        id_ for (id_,) in sql_rows(data_dir, f"WITH {FRIEND_GRAPH} FROM members")
    ]
    return members, sql_rows(data_dir, f"WITH {FRIEND_GRAPH} FROM edges")


def expected_strong_components(edges):
    forward = brute_force.adjacency(edges)
    backward = brute_force.adjacency(edge[::-1] for edge in edges)
    rows = set()
    for page in {*forward, *backward}:
        component = brute_force.reachable_vertices(
            forward, page
        ) & brute_force.reachable_vertices(backward, page)
        targets = {dst for vertex in component for dst in forward.get(vertex, ())}
        rows.add(
            (
                page,
                min(component),
                len(component),
                bool(targets) and targets <= component,
            )
        )
    return rows


def expected_components(vertices, edges):
    adjacency = brute_force.adjacency([*edges, *(edge[::-1] for edge in edges)])
    components = {
        vertex: brute_force.reachable_vertices(adjacency, vertex) for vertex in vertices
    }
    return {
        (vertex, min(component), len(component))
        for vertex, component in components.items()
    }


def test_bulk_pagerank_iteration_matches_hand_computed_ranks(spark):
    """Page 1 links twice to 2 and once to unlisted 9, 2 has a self-loop, 3 is dangling, and unlisted 8 has no rank."""
    edges_df = make_edges_df(spark, [(1, 2), (1, 2), (1, 9), (2, 2), (8, 1)])
    ranks = dict(
        bulk_pagerank(
            make_ids_df(spark, [1, 2, 3, 3]), edges_df, max_iterations=1
        ).ranks.collect()
    )
    assert ranks == pytest.approx(
        {2: 0.85 * (2 / 9 + 1 / 3) + 0.05, 9: 0.85 / 9 + 0.05}
    )


def test_bulk_and_delta_pagerank_converge_without_dangling_vertices(spark):
    edges = [
        (page, (page * step + 1) % 12) for page in range(12) for step in (1, 2, 3, 6)
    ]
    pages_df = make_ids_df(spark, range(12))
    edges_df = make_edges_df(spark, edges)
    expected = pytest.approx(brute_force.stationary_ranks([], edges), abs=2e-4)
    assert (
        dict(bulk_pagerank(pages_df, edges_df, max_iterations=100).ranks.collect())
        == expected
    )
    assert dict(delta_pagerank(pages_df, edges_df).collect()) == expected


def test_inactive_adjacency_lists_are_pruned_until_reactivated(spark, as_if_large):
    hubs = (0, 1)
    edges = [
        (page, (page + step) % 40)
        for page in range(40)
        for step in range(20 if page in hubs else 2)
    ]
    iterations = [
        (range(30), range(40)),
        (range(1, 10), range(1, 10)),
        (range(1, 6), range(1, 10)),
        ([0, 2, 35], [*range(10), 35]),
        ([1, 35], [1, 35]),
    ]
    with open_graph(make_edges_df(spark, edges)) as graph:
        active = ActiveAdjacencyLists(graph, 40)
        for active_ids, expected_ids in iterations:
            state_df, row_count = active.advance(
                make_ids_df(spark, active_ids).withColumn("sender", F.col("id"))
            )
            retained_df = active.graph.lists.select("id").union(
                active.graph.hub_chunks.select("id")
            )
            assert row_count == len(active_ids) and {
                row.id for row in retained_df.collect()
            } == set(expected_ids)
            messages = (
                active.graph.send(state_df, sender=F.col("sender"))
                .select("sender", "id")
                .collect()
            )
            assert sorted(messages) == sorted(
                edge for edge in edges if edge[0] in active_ids
            )


def test_delta_pagerank_reactivates_vertices_as_delta_propagates(spark):
    # Only the first ring page starts with a nonzero delta, which then propagates around the ring one page at a time.
    ring, sources = range(45), range(45, 48)
    edges = [(page, (page + 1) % len(ring)) for page in ring] + [
        (src, 0) for src in sources
    ]
    ranks = dict(
        delta_pagerank(
            make_ids_df(spark, range(48)),
            make_edges_df(spark, edges),
            max_iterations=30,
        ).collect()
    )
    expected = {
        page: (1 + (page <= 30) * len(sources) * 0.85 ** (page + 1)) / 48
        for page in ring
    }
    expected |= {
        page: expected[page] - len(sources) * 0.85 ** (page + 2) / 48
        for page in range(30)
    }
    assert ranks == pytest.approx(expected | dict.fromkeys(sources, 0.15 / 48))


def test_pagerank_converges_after_restart_on_edge_cases(
    spark, odd_dir, tmp_path, as_if_large
):
    run_with_injected_failure(
        lambda: links.pagerank_converged(spark, odd_dir, str(tmp_path)),
        tmp_path,
        after_writes=1,
    )
    assert list((tmp_path / "progress").iterdir()) and not (tmp_path / "ranks").exists()
    ranks = dict(links.pagerank_converged(spark, odd_dir, str(tmp_path)).collect())
    assert ranks == pytest.approx(
        brute_force.stationary_ranks(*load_link_graph(odd_dir)), rel=1e-3
    )
    assert sum(ranks.values()) == pytest.approx(1)


def test_approximate_top_pages_are_within_tolerance(spark, medium_dir):
    expected = brute_force.stationary_ranks(*load_link_graph(medium_dir))
    cutoff = sorted(expected.values())[-100]
    top_pages = dict(links.pagerank_top_approx(spark, medium_dir).collect())
    assert len(top_pages) == 100
    assert top_pages == pytest.approx(
        {page: expected[page] for page in top_pages}, rel=0.1
    )
    assert {page for page, rank in expected.items() if rank > 1.1 * cutoff} <= set(
        top_pages
    )
    assert min(expected[page] for page in top_pages) >= 0.9 * cutoff


def test_rank_refresh_after_restart_matches_full_recompute(spark, odd_dir, tmp_path):
    first_day = [
        row
        for row in made_up.make_skewed_tables()["fetch_log"]
        if row[1] < made_up.MIDNIGHT
    ]
    old_dir = made_up.write_tables(tmp_path, {"fetch_log": first_day})
    run_with_injected_failure(
        lambda: friends.friend_rank_refresh(spark, odd_dir, str(tmp_path)),
        tmp_path,
        after_writes=3,
    )
    rows = friends.friend_rank_refresh(spark, odd_dir, str(tmp_path)).collect()
    for column, data_dir in (("old_rank", old_dir), ("new_rank", odd_dir)):
        ranks = {row.account_id: row[column] for row in rows if row[column] is not None}
        assert ranks == pytest.approx(
            brute_force.stationary_ranks(*load_friend_graph(data_dir)), rel=1e-3
        )


def test_strong_components_match_brute_force_on_edge_cases(spark, odd_dir, as_if_large):
    actual = links.link_strong_components(spark, odd_dir).collect()
    assert sorted(actual) == sorted(
        expected_strong_components(load_link_graph(odd_dir)[1])
    )


def test_strong_components_with_diameter_above_step_limit(spark):
    ring = list(pairwise([*range(150), 0]))
    bidirectional_chain = [
        edge for pair in pairwise(range(200, 280)) for edge in (pair, pair[::-1])
    ]
    edges = ring + bidirectional_chain + [(5, 190), (190, 191), (191, 200)]
    assert sorted(strong_components(make_edges_df(spark, edges)).collect()) == sorted(
        expected_strong_components(edges)
    )


def test_connected_components_match_brute_force_on_edge_cases(
    spark, odd_dir, as_if_large
):
    actual = friends.friend_components(spark, odd_dir).collect()
    assert sorted(actual) == sorted(expected_components(*load_friend_graph(odd_dir)))


def test_connected_components_with_diameter_above_step_limit(spark):
    chain = random.Random(1).sample(range(-300, 300), 600)
    edges = [*pairwise(chain[:500]), *pairwise(chain[500:]), (900, 900)]
    vertices = [*chain, 900, 901]
    actual = connected_components(
        make_ids_df(spark, vertices), make_edges_df(spark, edges)
    ).collect()
    assert sorted(actual) == sorted(expected_components(vertices, edges))


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_core_numbers_match_peeling_algorithm(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    if tables == "odd_dir":
        request.getfixturevalue("as_if_large")
    members, edges = load_friend_graph(data_dir)
    neighbours = {member: set() for member in members}
    cores = {}
    level = 0
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    while neighbours:
        min_degree_vertex = min(neighbours, key=lambda member: len(neighbours[member]))
        level = cores[min_degree_vertex] = max(
            level, len(neighbours[min_degree_vertex])
        )
        for neighbour in neighbours.pop(min_degree_vertex):
            neighbours[neighbour].remove(min_degree_vertex)
    core_sizes = {
        core: sum(other >= core for other in cores.values())
        for core in set(cores.values())
    }
    expected = sorted(
        (member, core, core_sizes[core]) for member, core in cores.items()
    )
    assert sorted(friends.friend_core_numbers(spark, data_dir).collect()) == expected


def test_bfs_has_no_depth_limit(spark):
    edges = [*pairwise(range(17)), (16, 0), (3, 3), (9, 2)]
    levels = breadth_first_levels(
        make_ids_df(spark, [0, 0]), make_edges_df(spark, edges)
    ).collect()
    assert sorted(levels) == [
        (0, 0, None),
        *((page, page, page - 1) for page in range(1, 17)),
    ]


@pytest.fixture(scope="module")
def edges_with_hubs():
    rng = random.Random(2)
    edges = {
        (hub, friend) for hub in range(3) for friend in rng.sample(range(400), 250)
    }
    edges |= {
        (account, hub) for hub in range(3) for account in rng.sample(range(400), 200)
    }
    edges |= {(rng.randrange(400), rng.randrange(400)) for _ in range(700)} | {
        (0, 1),
        (1, 0),
    }
    return sorted((src, dst) for src, dst in edges if src != dst)


def test_top_two_hop_candidates_are_exact_with_attribute_scoring(
    spark, edges_with_hubs, either_size
):
    bonus_df = spark.range(400).selectExpr("id AS candidate_id", "id % 7 AS bonus")
    graph = build_two_hop_graph(make_edges_df(spark, edges_with_hubs), hub_paths=10_000)
    top_candidates_df = graph.best(5, F.expr("3 * shared_friends + bonus"), bonus_df)
    actual = defaultdict(list)
    for row in top_candidates_df.orderBy("position").collect():
        actual[row.account_id].append(row.candidate_id)
    assert actual == brute_force.top_two_hop_candidates(
        edges_with_hubs, 5, lambda candidate, shared: 3 * shared + candidate % 7
    )


def test_paths_through_hubs_are_not_enumerated(spark, edges_with_hubs):
    graph = build_two_hop_graph(make_edges_df(spark, edges_with_hubs), hub_paths=10_000)
    retained_candidates = graph.contenders(5, F.col("shared_friends")).count()
    total_candidates = sum(
        map(len, brute_force.top_two_hop_candidates(edges_with_hubs, 400).values())
    )
    assert retained_candidates < total_candidates / 10


def test_reach_estimates_are_within_tolerance(spark, medium_dir):
    adjacency = dict(brute_force.adjacency(load_friend_graph(medium_dir)[1]))
    rows = friends.friend_reach_approx(spark, medium_dir).collect()
    assert all(
        len(adjacency.get(row.account_id, ()))
        == row.reach_1
        <= row.reach_2
        <= row.reach_3
        for row in rows
    )
    assert all(row.reach_3 == 0 for row in rows if row.reach_1 == 0)
    for hops in (2, 3):
        exact = [
            len(brute_force.reachable_vertices(adjacency, row.account_id, hops)) - 1
            for row in rows
        ]
        in_tolerance = [
            abs(row[f"reach_{hops}"] - reach) <= max(2, 0.15 * reach)
            for row, reach in zip(rows, exact)
        ]
        assert sum(in_tolerance) >= 0.95 * len(rows)


@pytest.mark.parametrize(
    "job",
    [
        links.pagerank_converged,
        links.link_strong_components,
        friends.friend_components,
        friends.friend_core_numbers,
        friends.friend_rank_refresh,
        friends.friend_reach_approx,
    ],
)
def test_empty_graph_returns_no_rows(spark, job, empty_dir):
    assert job(spark, empty_dir).collect() == []
