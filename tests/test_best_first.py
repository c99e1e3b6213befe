"""Compare the best-first crawl with a pure Python reference implementation."""

from collections import Counter
from itertools import count

from linkwake.plans.crawl import crawl_best_first
from linkwake.plans.shared_sql import ACCOUNT_RESPONSES
from tests.comparing import sql_rows
from tests.stopping import run_with_injected_failure


def expected_crawl(data_dir, budget=None):
    friends = dict(
        sql_rows(
            data_dir,
            f"WITH {ACCOUNT_RESPONSES} SELECT account_id, friends FROM accounts WHERE ok",
        )
    )
    batch = {
        account for (account,) in sql_rows(data_dir, "SELECT account_id FROM start_ids")
    } - {None}
    budget = budget or len(batch)
    fetched = {}
    referrers = Counter()
    for round_no in count():
        if not batch:
            return sorted(fetched.values())
        fetched |= {
            account: (account, round_no, referrers[account], account in friends)
            for account in batch
        }
        referrers.update(
            friend for account in batch for friend in set(friends.get(account, ()))
        )
        batch = sorted(
            referrers.keys() - fetched.keys(),
            key=lambda account: (-referrers[account], account),
        )[:budget]


def test_matches_reference_on_sample_data(spark, small_dir):
    assert sorted(crawl_best_first(spark, small_dir).collect()) == expected_crawl(
        small_dir
    )


def test_budgeted_crawl_resumes_after_failures_on_edge_cases(
    spark, odd_dir, tmp_path, as_if_large, caplog
):
    def run():
        return crawl_best_first(
            spark, odd_dir, str(tmp_path), budget=15, report_every=25
        )

    caplog.set_level("INFO", "linkwake")
    for num_writes in (3, 1):
        run_with_injected_failure(run, tmp_path, after_writes=num_writes)
    assert sorted(run().collect()) == expected_crawl(odd_dir, budget=15)
    assert [
        message.split(",")[0] for message in caplog.messages if "MB/s" in message
    ] == ["25 results"]


def test_returns_no_rows_without_seed_accounts(spark, empty_dir):
    assert crawl_best_first(spark, empty_dir).collect() == []
