"""Compare each exact batch job with its reference SQL query."""

from functools import partial

import pytest

from linkwake.plans import (
    crawl,
    crawl_sql,
    fetch_log,
    fetch_log_sql,
    friends,
    friends_sql,
    frontier,
    frontier_sql,
    links,
    links_sql,
    posts,
    posts_sql,
    search,
    search_sql,
)
from tests.comparing import assert_matches_sql

SQL_BY_JOB = {
    crawl.batch_fetch_profiles: crawl_sql.BATCH_FETCH_PROFILES,
    crawl.inject_start_ids: crawl_sql.INJECT_START_IDS,
    crawl.api_call_verdicts: crawl_sql.API_CALL_VERDICTS,
    crawl.crawl_depth_levels: crawl_sql.CRAWL_DEPTH_LEVELS,
    crawl.fetch_timeout_culprits: crawl_sql.FETCH_TIMEOUT_CULPRITS,
    crawl.fetch_batch_tradeoff: crawl_sql.FETCH_BATCH_TRADEOFF,
    frontier.frontier_uri_audit: frontier_sql.FRONTIER_URI_AUDIT,
    frontier.frontier_throughput_marks: frontier_sql.FRONTIER_THROUGHPUT_MARKS,
    frontier.frontier_backlog_priority: frontier_sql.FRONTIER_BACKLOG_PRIORITY,
    frontier.timed_out_retry_queue: frontier_sql.TIMED_OUT_RETRY_QUEUE,
    frontier.recrawl_due: frontier_sql.RECRAWL_DUE,
    frontier.queue_wait_times: frontier_sql.QUEUE_WAIT_TIMES,
    fetch_log.profile_name_history: fetch_log_sql.PROFILE_NAME_HISTORY,
    fetch_log.friend_list_changes: fetch_log_sql.FRIEND_LIST_CHANGES,
    fetch_log.fetch_log_compaction: fetch_log_sql.FETCH_LOG_COMPACTION,
    fetch_log.fetch_error_breakdown: fetch_log_sql.FETCH_ERROR_BREAKDOWN,
    fetch_log.repeat_fetch_waste: fetch_log_sql.REPEAT_FETCH_WASTE,
    fetch_log.crawl_discovery_curve: fetch_log_sql.CRAWL_DISCOVERY_CURVE,
    fetch_log.profile_audience_report: fetch_log_sql.PROFILE_AUDIENCE_REPORT,
    links.pagerank_bulk: links_sql.PAGERANK_BULK,
    links.pagerank_delta: links_sql.PAGERANK_DELTA,
    links.link_adjacency_export: links_sql.LINK_ADJACENCY_EXPORT,
    links.page_link_audit: links_sql.PAGE_LINK_AUDIT,
    links.pagerank_round_trace: links_sql.PAGERANK_ROUND_TRACE,
    links.top_page_rank_sources: links_sql.TOP_PAGE_RANK_SOURCES,
    links.page_hubs_authorities: links_sql.PAGE_HUBS_AUTHORITIES,
    friends.friend_rank_from_crawl: friends_sql.FRIEND_RANK_FROM_CRAWL,
    friends.start_proximity_rank: friends_sql.START_PROXIMITY_RANK,
    friends.friend_communities: friends_sql.FRIEND_COMMUNITIES,
    friends.friend_triangles: friends_sql.FRIEND_TRIANGLES,
    friends.friend_suggestions: friends_sql.FRIEND_SUGGESTIONS,
    friends.friend_list_mismatches: friends_sql.FRIEND_LIST_MISMATCHES,
    friends.friend_degree_distribution: friends_sql.FRIEND_DEGREE_DISTRIBUTION,
    posts.post_ingest: posts_sql.POST_INGEST,
    posts.author_rank: posts_sql.AUTHOR_RANK,
    posts.mention_edges: posts_sql.MENTION_EDGES,
    posts.mention_in_link_sets: posts_sql.MENTION_IN_LINK_SETS,
    posts.mention_graph_totals: posts_sql.MENTION_GRAPH_TOTALS,
    posts.user_names_latest: posts_sql.USER_NAMES_LATEST,
    posts.topic_author_rank: posts_sql.TOPIC_AUTHOR_RANK,
    posts.author_keywords: posts_sql.AUTHOR_KEYWORDS,
    posts.post_repost_cascades: posts_sql.POST_REPOST_CASCADES,
    search.search_with_author_rank: search_sql.SEARCH_WITH_AUTHOR_RANK,
    search.search_paged_export: search_sql.SEARCH_PAGED_EXPORT,
    search.search_hit_summary: search_sql.SEARCH_HIT_SUMMARY,
    search.tfidf_index: search_sql.TFIDF_INDEX,
    search.term_idf: search_sql.TERM_IDF,
    search.search_unicode: search_sql.SEARCH_UNICODE,
    search.search_more_like_this: search_sql.SEARCH_MORE_LIKE_THIS,
    search.search_experts: search_sql.SEARCH_EXPERTS,
    search.search_quality_report: search_sql.SEARCH_QUALITY_REPORT,
    search.search_phrase_passages: search_sql.SEARCH_PHRASE_PASSAGES,
    search.term_associations: search_sql.TERM_ASSOCIATIONS,
}
IGNORED_COLUMNS_BY_JOB = {crawl.batch_fetch_profiles: ("error_msg",)}

pytestmark = pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)


def check(spark, job, data_dir):
    assert_matches_sql(
        job(spark, data_dir),
        data_dir,
        SQL_BY_JOB[job],
        IGNORED_COLUMNS_BY_JOB.get(job, ()),
    )


def test_matches_sql_on_sample_data(job, small_dir, side_by_side):
    side_by_side(partial(check, data_dir=small_dir))


def test_matches_sql_on_edge_cases_with_hot_key_splitting(job, odd_dir, side_by_side):
    side_by_side(partial(check, data_dir=odd_dir), as_if_large=True)


def test_matches_sql_on_empty_tables(job, empty_dir, side_by_side):
    side_by_side(partial(check, data_dir=empty_dir))
