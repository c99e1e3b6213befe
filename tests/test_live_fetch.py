"""Test live fetching with real threads and timeouts, using fake clients and responses."""

import json
import threading
import time
from collections import Counter

import pytest
from pyspark import SparkContext, TaskContext

from linkwake.functions.fetches import outcome
from linkwake.operators.crawl.live import fetch_live
from linkwake.operators.crawl.stores import CrawlStore
from linkwake.operators.crawl.throughput import ThroughputMeter
from linkwake.streaming.crawl import fetch_live_service
from tests import made_up
from tests.stopping import run_with_injected_failure


def make_connect_with_hook(hook_factory):
    """Return a `connect` function whose client runs a per-task hook before returning a valid response body."""

    def connect():
        hook = hook_factory()

        def call(account_id, kind):
            status = hook(account_id, kind) or 200
            profile = {"first_name": "Account", "last_name": str(account_id)}
            response = [profile if kind == "profile" else account_id + 1]
            return status, json.dumps({"response": response})

        return call

    return connect


def entries(spark, count):
    return spark.range(0, count, numPartitions=1).selectExpr(
        "id AS seq", "concat('sn://id', id) AS uri"
    )


def test_failures_are_isolated_per_uri(spark, tmp_path):
    def hook(account_id, kind):
        if account_id == 2:
            raise ConnectionResetError("by peer")
        return 503 if (account_id, kind) == (3, "friends") else None

    uris = ["sn://id1", "sn://id/1", "sn://id2", "sn://id3", "nonsense", None]
    data_dir = made_up.write_tables(
        tmp_path, {"frontier": [(seq, 0, uri) for seq, uri in enumerate(uris)]}
    )
    log = sorted(
        fetch_live_service(
            spark, data_dir, make_connect_with_hook(lambda: hook), str(tmp_path / "out")
        ).collect()
    )
    assert [row.data[:3] if row.ok else row.error_msg for row in log] == [
        (1, "Account 1", [2]),
        (1, "Account 1", [2]),
        "ConnectionResetError: by peer",
        "bad status: friends status 503",
        "bad uri: not an account",
        "bad uri: not an account",
    ]
    assert {
        row.uri
        for row in CrawlStore(spark, str(tmp_path / "out")).visited.read().collect()
    } == set(uris[:-1])


def test_both_requests_for_thirty_uris_run_concurrently(spark):
    def make_barrier_hook():
        barrier = threading.Barrier(60, timeout=30)
        return lambda account_id, kind: barrier.wait() and None

    results_df = fetch_live(
        entries(spark, 60),
        make_connect_with_hook(make_barrier_hook),
        time_limit_ms=60_000,
    )
    assert [row.ok for row in results_df.collect()] == [True] * 60


@pytest.mark.parametrize("concurrency, shares", [(30, [8, 8, 7, 7]), (3, [1, 1, 1])])
def test_service_splits_concurrency_across_cores(
    spark, tmp_path, monkeypatch, concurrency, shares
):
    def connect():
        profile = {
            "first_name": "Task",
            "last_name": str(TaskContext.get().partitionId()),
        }
        return lambda account_id, kind: (
            200,
            json.dumps({"response": [profile] if kind == "profile" else []}),
        )

    monkeypatch.setattr(SparkContext, "defaultParallelism", 4)
    data_dir = made_up.write_tables(
        tmp_path, {"frontier": [(seq, 0, f"sn://id{seq}") for seq in range(200)]}
    )
    log = fetch_live_service(
        spark, data_dir, connect, str(tmp_path / "out"), concurrency=concurrency
    ).collect()
    assert sorted(row.seq for row in log) == list(range(200))
    batch_sizes = Counter((row.data.name, row.crawl_date) for row in log)
    max_batch_sizes = {
        task: size for (task, _), size in reversed(batch_sizes.most_common())
    }
    assert max_batch_sizes == {
        f"Task {task}": share for task, share in enumerate(shares)
    }


def test_slow_request_times_out_only_its_batch(spark):
    connect = make_connect_with_hook(
        lambda: lambda account_id, kind: time.sleep(3 * (account_id == 40))
    )
    results = (
        fetch_live(entries(spark, 90), connect)
        .select("seq", outcome(), "crawl_date")
        .collect()
    )
    assert [row[1] for row in sorted(results)] == ["ok"] * 30 + ["timed_out"] * 30 + [
        "ok"
    ] * 30
    assert len({row.crawl_date for row in results if row[1] == "timed_out"}) == 1


def test_backlog_resumes_without_repeating_committed_steps(spark, tmp_path, caplog):
    def run(status):
        connect = make_connect_with_hook(lambda: lambda account_id, kind: status)
        return fetch_live_service(
            spark, data_dir, connect, str(out_dir), concurrency=60, entries_per_step=40
        )

    caplog.set_level("INFO", "linkwake")
    out_dir = tmp_path / "out"
    data_dir = made_up.write_tables(
        tmp_path, {"frontier": [(seq, 0, f"sn://id{seq}") for seq in range(100)]}
    )
    run_with_injected_failure(lambda: run(200), out_dir, after_writes=1)
    assert [row.ok for row in sorted(run(503).collect())] == [True] * 40 + [False] * 60
    assert len(CrawlStore(spark, str(out_dir)).fetch_log.parts()) == 3
    assert "80 results" in caplog.text


def test_fast_steps_are_written_together_but_reported_separately(
    spark, tmp_path, caplog
):
    def run(status):
        connect = make_connect_with_hook(lambda: lambda account_id, kind: status)
        return fetch_live_service(
            spark,
            data_dir,
            connect,
            str(out_dir),
            entries_per_step=10,
            join_within_seconds=3600,
        )

    caplog.set_level("INFO", "linkwake")
    out_dir = tmp_path / "out"
    data_dir = made_up.write_tables(
        tmp_path, {"frontier": [(seq, 0, f"sn://id{seq}") for seq in range(305)]}
    )
    run_with_injected_failure(lambda: run(200), out_dir, after_writes=3)
    caplog.clear()
    assert [(row.seq, row.ok) for row in sorted(run(503).collect())] == [
        (seq, seq < 210) for seq in range(305)
    ]
    store = CrawlStore(spark, str(out_dir))
    assert len(store.fetch_log.parts()) == 4 and store.visited.read().count() == 305
    assert [
        int(line.split()[0]) for line in caplog.messages if "per second" in line
    ] == list(range(220, 301, 10))


def test_late_response_does_not_leak_into_later_batch(spark):
    def make_hook():
        attempts = iter(range(2))
        retry_started = threading.Event()

        def hook(account_id, kind):
            if kind == "profile" and next(attempts) == 0:
                retry_started.wait(30)
                return 503
            if kind == "profile":
                retry_started.set()
                time.sleep(0.1)

        return hook

    queue_df = entries(spark, 3).replace(
        {"sn://id1": "nonsense", "sn://id2": "sn://id0"}
    )
    results = (
        fetch_live(queue_df, make_connect_with_hook(make_hook), concurrency=1)
        .select("seq", outcome())
        .collect()
    )
    assert sorted(results) == [(0, "timed_out"), (1, "error"), (2, "ok")]


def test_throughput_within_one_write_uses_result_timestamps(spark):
    lines, clock = [], iter([0.0, 6.0, 6.0, 6.0])
    meter = ThroughputMeter(
        every=2,
        record_bytes=1024 * 1024,
        report=lines.append,
        clock=lambda: next(clock),
    )
    timestamps = [(millis * 1000,) for millis in (1000, 2000, 2200, 2500, 6000)]
    meter.add_results(spark.createDataFrame(timestamps, "crawl_date BIGINT"), 5)
    assert lines == [
        "2 results, 1 per second, 1.000 MB/s",
        "4 results, 4 per second, 4.000 MB/s",
    ]


def test_throughput_is_reported_at_each_interval():
    lines, clock = [], iter([0.0, 2.0, 3.0])
    meter = ThroughputMeter(
        every=100,
        record_bytes=1024 * 1024,
        report=lines.append,
        clock=lambda: next(clock),
    )
    for _ in range(7):
        meter.add(30)
    assert lines == [
        "120 results, 60 per second, 60.000 MB/s",
        "210 results, 90 per second, 90.000 MB/s",
    ]
