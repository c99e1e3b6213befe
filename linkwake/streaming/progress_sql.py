"""DuckDB reference queries for the output of the `progress` jobs once all input has been processed."""

from linkwake.functions.times import MINUTE
from linkwake.plans.shared_sql import IS_TIMEOUT, uri_to_account_id_sql, bucket

CRAWL_STATE = f"""
WITH queued AS (
    SELECT {uri_to_account_id_sql("uri")} AS account_id, count(*) AS entries, min(ts) AS first_queued FROM frontier GROUP BY ALL
),
logged AS (SELECT {uri_to_account_id_sql("uri")} AS account_id, * FROM fetch_log),
tried AS (SELECT account_id, count(*) AS results FROM logged GROUP BY ALL),
deciding AS (
    SELECT account_id, ok, crawl_date FROM logged WHERE NOT {IS_TIMEOUT}
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY crawl_date DESC, seq DESC) = 1
),
known AS (SELECT {uri_to_account_id_sql("uri")} AS account_id, max(crawl_date) AS visited_date FROM visited GROUP BY ALL)
SELECT account_id,
    CASE WHEN ok THEN 'fetched' WHEN NOT ok THEN 'failed' WHEN visited_date IS NOT NULL THEN 'known'
        WHEN tried.results > 0 THEN 'timed_out' ELSE 'waiting' END AS state,
    coalesce(entries, 0) AS entries, coalesce(results, 0) AS results, first_queued,
    coalesce(crawl_date, visited_date) AS last_crawl_date
FROM queued FULL JOIN tried USING (account_id) FULL JOIN deciding USING (account_id) FULL JOIN known USING (account_id)
WHERE account_id IS NOT NULL
"""

CRAWL_LAG = f"""
WITH minutes AS (
    SELECT {bucket("epoch_us(ts)", MINUTE)} AS window_start,
        count(*) FILTER (is_entry) AS queued, count(*) FILTER (NOT is_entry) AS fetched
    FROM (SELECT ts, true AS is_entry FROM frontier UNION ALL SELECT ts, false FROM fetch_log) GROUP BY ALL
),
totals AS (
    SELECT *, sum(queued) OVER so_far AS all_queued, sum(fetched) OVER so_far AS all_fetched
    FROM minutes WINDOW so_far AS (ORDER BY window_start)
)
SELECT window_start, queued, fetched, fetched * 200 / 1048576 / 60 AS mb_per_second,
    CAST(all_queued - all_fetched AS BIGINT) AS lag_entries,
    CASE WHEN all_queued > all_fetched THEN date_diff(
        'minute',
        (SELECT min(window_start) FROM totals AS past WHERE past.all_queued > totals.all_fetched),
        window_start
    ) ELSE 0 END AS lag_minutes
FROM totals
"""
