"""Every exact streaming job against the SQL that states its result, however its input is cut or interrupted."""

from functools import partial

import pytest

from linkwake.streaming import (
    calls,
    calls_sql,
    crawl,
    crawl_sql,
    frontier,
    frontier_sql,
    monitoring,
    monitoring_sql,
    posts,
    posts_sql,
    progress,
    progress_sql,
    upserts,
    upserts_sql,
)
from linkwake.streaming.job import StreamOptions
from tests import made_up
from tests.comparing import assert_matches_sql
from tests.stopping import run_with_injected_failure

SQL_BY_JOB = {
    crawl.fetch_frontier_stream: crawl_sql.FETCH_FRONTIER,
    crawl.parse_fetch_stream: crawl_sql.PARSE_FETCH,
    crawl.crawl_inject_and_fetch: crawl_sql.CRAWL_INJECT_AND_FETCH,
    crawl.crawl_feedback_stream: crawl_sql.CRAWL_FEEDBACK,
    calls.api_call_pairing_stream: calls_sql.API_CALL_PAIRING,
    frontier.frontier_rate_stream: frontier_sql.FRONTIER_RATE,
    frontier.crawl_date_lookup_stream: frontier_sql.CRAWL_DATE_LOOKUP,
    frontier.frontier_dedup_stream: frontier_sql.FRONTIER_DEDUP,
    frontier.requeue_top_outlinks_stream: frontier_sql.REQUEUE_TOP_OUTLINKS,
    monitoring.monitor_fetch_stream: monitoring_sql.MONITOR_FETCH,
    monitoring.count_total_fetched_stream: monitoring_sql.COUNT_TOTAL_FETCHED,
    monitoring.top_uris_per_minute_stream: monitoring_sql.TOP_URIS_PER_MINUTE,
    monitoring.fetch_error_alerts_stream: monitoring_sql.FETCH_ERROR_ALERTS,
    monitoring.crawl_stalls_stream: monitoring_sql.CRAWL_STALLS,
    monitoring.fetch_late_arrivals_stream: monitoring_sql.FETCH_LATE_ARRIVALS,
    upserts.visited_upsert_stream: upserts_sql.VISITED_UPSERT,
    upserts.fetch_store_sink_stream: upserts_sql.FETCH_STORE_SINK,
    upserts.profile_table_merge_stream: upserts_sql.PROFILE_TABLE_MERGE,
    posts.trending_mentions_stream: posts_sql.TRENDING_MENTIONS,
    posts.author_rank_daily_stream: posts_sql.AUTHOR_RANK_DAILY,
    posts.saved_search_alerts_stream: posts_sql.SAVED_SEARCH_ALERTS,
    posts.search_index_update_stream: posts_sql.SEARCH_INDEX_UPDATE,
    progress.crawl_state_stream: progress_sql.CRAWL_STATE,
    progress.crawl_lag_stream: progress_sql.CRAWL_LAG,
}
BATCH_DEPENDENT_COLUMNS = {
    frontier.frontier_dedup_stream: ("seq",),
    posts.saved_search_alerts_stream: ("line_no",),
}
FRONTIER_FEEDBACK_JOBS = (crawl.crawl_inject_and_fetch, crawl.crawl_feedback_stream)
STREAMED_TABLES = ("frontier", "fetch_log", "post_lines")


def parametrize_jobs(jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


def check(spark, job, data_dir):
    assert_matches_sql(job(spark, data_dir), data_dir, SQL_BY_JOB[job])


def check_cut_and_stopped(spark, job, folder):
    tables = made_up.make_skewed_tables()
    streamed = (
        ["api_responses"] if job is calls.api_call_pairing_stream else STREAMED_TABLES
    )
    data = folder / job.__name__ / "data"
    out = str(folder / job.__name__ / "out")

    def run():
        return job(spark, str(data), out, StreamOptions(files_per_batch=1))

    made_up.write_tables(
        data, tables | {table: tables[table][:50] for table in streamed}
    )
    run()
    for table in streamed:
        made_up.write_part_file(data, table, tables[table][100:], piece=1)
        made_up.write_part_file(data, table, tables[table][50:100], piece=2)
    run_with_injected_failure(run, out, after_writes=1)
    assert_matches_sql(
        run(), str(data), SQL_BY_JOB[job], BATCH_DEPENDENT_COLUMNS.get(job, ())
    )


@parametrize_jobs(SQL_BY_JOB)
def test_sample_tables(job, small_dir, side_by_side):
    side_by_side(partial(check, data_dir=small_dir))


@parametrize_jobs(SQL_BY_JOB)
def test_empty_tables(job, empty_dir, side_by_side):
    side_by_side(partial(check, data_dir=empty_dir))


@parametrize_jobs([job for job in SQL_BY_JOB if job not in FRONTIER_FEEDBACK_JOBS])
def test_odd_rows_that_arrive_out_of_order_between_stops(
    job, tmp_path_factory, side_by_side
):
    side_by_side(
        partial(check_cut_and_stopped, folder=tmp_path_factory.mktemp("streams")),
        as_if_large=True,
    )


@parametrize_jobs(FRONTIER_FEEDBACK_JOBS)
def test_a_crawl_that_is_stopped_after_each_kind_of_write(
    spark, job, odd_dir, tmp_path
):
    def run():
        return job(spark, odd_dir, str(tmp_path))

    for _ in range(6):
        run_with_injected_failure(run, tmp_path, after_writes=1)
    assert_matches_sql(run(), odd_dir, SQL_BY_JOB[job])
    assert_matches_sql(run(), odd_dir, SQL_BY_JOB[job])
