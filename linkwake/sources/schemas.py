"""Declared schemas of the input tables. The README describes their columns."""

FRONTIER_SCHEMA = "seq BIGINT, ts TIMESTAMP, uri STRING"
FETCH_LOG_SCHEMA = (
    "seq BIGINT, ts TIMESTAMP, uri STRING, crawl_date BIGINT, ok BOOLEAN, "
    "data STRUCT<id BIGINT, name STRING, friends ARRAY<BIGINT>, json STRING>, error_msg STRING"
)
TEXT_LINES_SCHEMA = "line_no BIGINT, line STRING"

INPUT_SCHEMAS = {
    "start_ids": "list_pos BIGINT, account_id BIGINT",
    "frontier": FRONTIER_SCHEMA,
    "api_responses": (
        "call_id BIGINT, account_id BIGINT, kind STRING, called_at TIMESTAMP, latency_ms INT, status INT, body STRING"
    ),
    "fetch_log": FETCH_LOG_SCHEMA,
    "visited": "uri STRING, crawl_date BIGINT",
    "page_lines": TEXT_LINES_SCHEMA,
    "link_lines": TEXT_LINES_SCHEMA,
    "adjacency_lines": TEXT_LINES_SCHEMA,
    "post_lines": "line_no BIGINT, ts TIMESTAMP, line STRING",
    "search_queries": "query_id BIGINT, query_text STRING, topic STRING",
    "search_judgments": "query_id BIGINT, line_no BIGINT, relevant INT",
}
