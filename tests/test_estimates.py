"""Test that sketches and probabilistic filters stay within their documented error bounds."""

import random
from collections import Counter, defaultdict

import pytest

from linkwake.functions.times import HOUR
from linkwake.plans.crawl import api_latency_quantiles_approx
from linkwake.plans.frontier import frontier_distinct_uris_approx, visited_filter_approx
from linkwake.streaming.frontier import frontier_heavy_uris_approx
from linkwake.streaming.job import StreamOptions
from tests import made_up
from tests.comparing import sorted_rows
from tests.stopping import run_with_injected_failure


@pytest.fixture(scope="module")
def entries():
    """Generate four hours of URIs with cardinality far above sketch capacity and a range of frequencies around 1%."""
    rng = random.Random(3)
    uris = (
        [f"sn://id{rng.randrange(10**5)}" for _ in range(50_000)]
        + ["sn://id7"] * 25_000
        + [None, ""] * 300
    )
    uris += [f"flood{size}" for size in range(200, 1100, 100) for _ in range(size)]
    rng.shuffle(uris)
    return [
        (seq, made_up.START + rng.randrange(4 * HOUR), uri)
        for seq, uri in enumerate(uris)
    ]


def hourly_counts(entries):
    counts_by_hour = defaultdict(Counter)
    for _, ts, uri in entries:
        if uri is not None:
            counts_by_hour[ts - ts % HOUR][uri] += 1
    return counts_by_hour


def test_visited_filter_is_compact_and_has_no_false_negatives(spark, entries, tmp_path):
    visited = {f"sn://id{account}" for account in range(1, 300_000, 2)}
    data_dir = made_up.write_tables(
        tmp_path, {"frontier": entries, "visited": [(uri, 1) for uri in visited]}
    )
    passed = dict(
        visited_filter_approx(spark, data_dir, str(tmp_path / "out")).collect()
    )
    unvisited = Counter(
        uri for _, _, uri in entries if uri is not None and uri not in visited
    )
    assert passed.items() <= unvisited.items()
    assert len(passed) >= 0.998 * len(unvisited)
    assert sum(
        file.stat().st_size for file in (tmp_path / "out/visited_filter").iterdir()
    ) <= 4 * len(visited)


def test_empty_visited_store_keeps_all_non_null_uris(spark, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path, {"frontier": [(1, 0, "a"), (2, 0, "a"), (3, 0, ""), (4, 0, None)]}
    )
    assert dict(visited_filter_approx(spark, data_dir).collect()) == {"a": 2, "": 1}


def test_distinct_uri_estimates_are_within_tolerance(
    spark, entries, tmp_path, either_size
):
    data_dir = made_up.write_tables(tmp_path, {"frontier": entries})
    rows = sorted_rows(frontier_distinct_uris_approx(spark, data_dir).toArrow())
    counts_by_hour = hourly_counts(entries)
    seen = set()
    assert [row[0] for row in rows] == sorted(counts_by_hour)
    for hour, count, hourly_distinct, cumulative_distinct in rows:
        seen |= set(counts_by_hour[hour])
        assert count == counts_by_hour[hour].total()
        assert (hourly_distinct, cumulative_distinct) == pytest.approx(
            (len(counts_by_hour[hour]), len(seen)), rel=0.05
        )


def test_finds_heavy_hitters_across_micro_batches_and_restart(spark, entries, tmp_path):
    for part_no in range(3):
        made_up.write_part_file(tmp_path, "frontier", entries[part_no::3], part_no)

    def run():
        return frontier_heavy_uris_approx(
            spark,
            str(tmp_path),
            str(tmp_path / "out"),
            StreamOptions(files_per_batch=1),
        )

    run_with_injected_failure(run, tmp_path, after_writes=2)
    reported = {
        (hour, uri): (estimate, total)
        for hour, uri, estimate, total in sorted_rows(run().toArrow())
    }
    exact = hourly_counts(entries)
    totals = {hour: counts.total() for hour, counts in exact.items()}
    heavy_hitters = {
        (hour, uri)
        for hour in exact
        for uri, count in exact[hour].items()
        if count >= 0.01 * totals[hour]
    }
    assert heavy_hitters <= set(reported)
    for (hour, uri), (estimate, total) in reported.items():
        assert total == totals[hour]
        assert abs(estimate - exact[hour][uri]) <= 0.005 * total <= exact[hour][uri]


def test_latency_quantiles_are_within_rank_error(spark, tmp_path):
    rng = random.Random(4)
    calls = made_up.make_skewed_tables()["api_responses"]
    calls += [
        (10**6 + i, i, "profile", made_up.START, int(rng.expovariate(0.002)), 200, None)
        for i in range(60_000)
    ]
    groups = defaultdict(list)
    for _, _, kind, ts, latency, _, _ in set(calls):
        if latency is not None:
            groups[kind, ts - ts % HOUR].append(latency)
    data_dir = made_up.write_tables(tmp_path, {"api_responses": calls})
    rows = sorted_rows(api_latency_quantiles_approx(spark, data_dir).toArrow())
    assert [row[:2] for row in rows] == sorted(groups)
    for kind, hour, count, slow_count, *quantiles in rows:
        latencies = groups[kind, hour]
        assert (count, slow_count) == (
            len(latencies),
            sum(latency > 1000 for latency in latencies),
        )
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            assert value in latencies
            assert (
                sum(latency < value for latency in latencies)
                <= (probability + 0.005) * count
            )
            assert (
                sum(latency <= value for latency in latencies)
                >= (probability - 0.005) * count
            )
