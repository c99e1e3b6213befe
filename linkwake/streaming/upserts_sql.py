"""DuckDB reference queries for the output of the `upserts` jobs once all input has been processed."""

from linkwake.plans.shared_sql import IS_TIMEOUT, TYPED_PROFILES

VISITED_UPSERT = f"""
WITH written AS (SELECT uri, arg_max(crawl_date, seq) AS new_date FROM fetch_log WHERE NOT {IS_TIMEOUT} GROUP BY uri)
SELECT uri, coalesce(new_date, visited.crawl_date) AS crawl_date,
    CASE WHEN new_date IS NULL THEN 'kept' WHEN visited.crawl_date IS NULL THEN 'inserted' ELSE 'updated' END AS state
FROM visited FULL JOIN written USING (uri)
"""

FETCH_STORE_SINK = """
SELECT uri, seq, crawl_date, ok, data.name AS name, error_msg
FROM fetch_log QUALIFY seq = max(seq) OVER (PARTITION BY uri)
"""

PROFILE_TABLE_MERGE = f"WITH {TYPED_PROFILES} FROM profiles"
