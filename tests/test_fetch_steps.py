"""Test that a crawl step's cost scales with its entries rather than all recorded responses, using synthetic data."""

import pytest

from linkwake.operators.crawl.answers import TIME_LIMIT_MS, prepare_answers
from linkwake.operators.crawl.fetching import fetch_entries
from linkwake.operators.crawl.stores import CrawlStore
from linkwake.operators.skew import HOT_KEY_SETTING
from linkwake.session import LOOP_ROWS_SETTING, overridden
from linkwake.sources.inputs import read_table
from linkwake.streaming.crawl import (
    crawl_inject_and_fetch,
    fetch_frontier_stream,
    run_crawl,
)
from linkwake.streaming.crawl_sql import CRAWL_INJECT_AND_FETCH, FETCH_FRONTIER
from tests import made_up
from tests.comparing import assert_matches_sql
from tests.measuring import count_shuffled_rows

NUM_ACCOUNTS = 3000
RESPONSE_BODIES = {
    "profile": '{"response":[{"first_name":"Some","last_name":"One"}]}',
    "friends": '{"response":[1]}',
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write three batches of input where account 0 is a hot key (every other entry) and account 41 is slow."""
    calls = [
        (
            2 * account + offset,
            account,
            kind,
            0,
            2000 if account == 41 else 5,
            200,
            body,
        )
        for account in range(NUM_ACCOUNTS)
        for offset, (kind, body) in enumerate(RESPONSE_BODIES.items())
    ]
    frontier = [
        (seq, 0, None if seq % 4 == 3 else f"sn://id{seq * (seq % 2)}")
        for seq in range(90)
    ]
    tables = {
        "api_responses": calls,
        "frontier": frontier,
        "start_ids": [(index, 100 + index) for index in range(30)],
    }
    return made_up.write_tables(tmp_path_factory.mktemp("steps"), tables)


@pytest.mark.parametrize("hot_key_rows", [6, 1000])
def test_fetch_does_not_reshuffle_responses_every_step(
    spark, data_dir, as_if_large, hot_key_rows
):
    def run():
        assert_matches_sql(
            fetch_frontier_stream(spark, data_dir, batches_per_step=1),
            data_dir,
            FETCH_FRONTIER,
        )

    with overridden(spark, {HOT_KEY_SETTING: hot_key_rows}):
        assert NUM_ACCOUNTS < count_shuffled_rows(spark, run) < 3 * NUM_ACCOUNTS


def test_crawl_does_not_reshuffle_responses_every_step(spark, data_dir, as_if_large):
    def run():
        store = run_crawl(spark, data_dir, inject=True, fetch=True, batches_per_step=1)
        on_time_ids = [0, *range(1, 30, 4), *range(61, 90, 4), *range(100, 130)]
        assert {row.uri for row in store.visited.read().collect()} == {
            f"sn://id{account}" for account in on_time_ids
        }

    assert NUM_ACCOUNTS < count_shuffled_rows(spark, run) < 3 * NUM_ACCOUNTS


def test_timeout_detection_does_not_shuffle_entries(spark, data_dir):
    entries = spark.range(2 * NUM_ACCOUNTS).selectExpr(
        f"id % {NUM_ACCOUNTS} AS account_id", "id DIV 30 AS batch_no"
    )

    def run():
        results = fetch_entries(entries, responses, TIME_LIMIT_MS).collect()
        assert len(results) == 2 * NUM_ACCOUNTS
        assert (
            sorted(row.batch_no for row in results if not row.ok)
            == [1] * 30 + [101] * 30
        )

    # Simulate a large input: responses span several partitions and only the slow ones fit the broadcast threshold.
    with overridden(
        spark, {LOOP_ROWS_SETTING: 1, "spark.sql.autoBroadcastJoinThreshold": 2000}
    ):
        responses = prepare_answers(read_table(spark, data_dir, "api_responses"))
        assert (
            2 * NUM_ACCOUNTS <= count_shuffled_rows(spark, run) < 2 * NUM_ACCOUNTS + 30
        )


@pytest.mark.parametrize("accounts", [15, 60])
def test_write_amplification_does_not_grow_with_crawl_size(
    spark, tmp_path, monkeypatch, accounts
):
    monkeypatch.setattr("linkwake.operators.crawl.queue_fetcher.BATCHES_PER_STEP", 1)
    calls = [
        (2 * account + offset, account, kind, 0, 5, 200, body)
        for account in range(accounts)
        for offset, (kind, body) in enumerate(RESPONSE_BODIES.items())
    ]
    frontier = [(seq, 0, f"sn://id{seq % accounts}") for seq in range(16 * accounts)]
    input_dir = made_up.write_tables(
        tmp_path, {"api_responses": calls, "frontier": frontier}
    )
    assert_matches_sql(
        crawl_inject_and_fetch(spark, input_dir, f"{tmp_path}/out"),
        input_dir,
        CRAWL_INJECT_AND_FETCH,
    )
    log = CrawlStore(spark, f"{tmp_path}/out").fetch_log
    assert [log.part(name).count() for name in log.parts()] == [8 * accounts] * 2
