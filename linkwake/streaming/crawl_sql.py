"""DuckDB reference queries for the results of the `crawl` jobs after all input is processed."""

from linkwake.plans.shared_sql import (
    ACCOUNT_RESPONSES,
    UNVISITED_OUTLINKS,
    uri_to_account_id_sql,
    account_id_to_uri_sql,
)

# Requires a `queue` CTE with columns (source, seq, uri). Entries are ordered by source, then seq.
_FETCHED = f"""{ACCOUNT_RESPONSES},
batched AS (
    SELECT seq, uri, (row_number() OVER (ORDER BY source, seq) - 1) // 30 AS batch_no, {uri_to_account_id_sql("uri")} AS account_id
    FROM queue QUALIFY batch_no < count(*) OVER () // 30
),
fetched AS (
    SELECT *, CASE
        WHEN max(latency_ms) OVER (PARTITION BY batch_no) > 1000 THEN 'timed_out' WHEN ok THEN 'ok' ELSE 'error'
    END AS outcome
    FROM batched
    LEFT JOIN (SELECT account_id, ok, latency_ms, name, len(friends) AS size FROM accounts) USING (account_id)
)"""

FETCH_FRONTIER = f"""
WITH queue AS (SELECT 0 AS source, seq, uri FROM frontier),{_FETCHED}
SELECT seq, uri, batch_no, account_id, outcome, CASE WHEN outcome = 'ok' THEN name END AS name,
    CASE WHEN outcome = 'ok' THEN CAST(size AS INT) END AS friend_count
FROM fetched
"""

PARSE_FETCH = f"WITH {UNVISITED_OUTLINKS} SELECT seq, friend_pos, uri FROM outlinks"

CRAWL_INJECT_AND_FETCH = f"""
WITH queue AS (
    SELECT 0 AS source, seq, uri FROM frontier
    UNION ALL SELECT 1, list_pos, {account_id_to_uri_sql("account_id")} FROM start_ids WHERE account_id IS NOT NULL
),{_FETCHED},
marked AS (SELECT uri, count(*) AS times FROM fetched WHERE uri IS NOT NULL AND outcome != 'timed_out' GROUP BY uri)
SELECT uri, crawl_date IS NOT NULL AS was_visited, coalesce(times, 0) AS marks,
    CASE WHEN times IS NULL THEN crawl_date END AS kept_date
FROM visited FULL JOIN marked USING (uri)
"""

CRAWL_FEEDBACK = f"""
WITH RECURSIVE {ACCOUNT_RESPONSES},
edges AS (SELECT account_id AS src, unnest(friends) AS dst FROM accounts WHERE ok),
starts AS (SELECT DISTINCT account_id FROM start_ids WHERE account_id IS NOT NULL),
reached(account_id) AS (
    SELECT account_id FROM starts
    UNION
    SELECT dst FROM reached JOIN edges ON src = account_id WHERE {account_id_to_uri_sql("dst")} NOT IN (SELECT uri FROM visited)
)
SELECT {account_id_to_uri_sql("account_id")} AS uri, account_id IN (SELECT account_id FROM starts) AS injected,
    coalesce(accounts.ok, false) AS ok, CASE WHEN accounts.ok THEN CAST(len(friends) AS INT) END AS friend_count
FROM reached LEFT JOIN accounts USING (account_id)
"""
