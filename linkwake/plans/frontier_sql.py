"""DuckDB reference queries for the jobs in `frontier`."""

from linkwake.functions.times import DAY
from linkwake.plans.shared_sql import (
    FRIEND_GRAPH,
    IS_TIMEOUT,
    uri_to_account_id_sql,
    account_id_to_uri_sql,
)

FRONTIER_URI_AUDIT = f"""
WITH queued AS (
    SELECT uri, count(*) AS entries, {uri_to_account_id_sql("uri")} AS account_id FROM frontier WHERE uri IS NOT NULL GROUP BY uri
),
known AS (SELECT uri, {uri_to_account_id_sql("uri")} AS account_id FROM visited)
SELECT uri, entries, account_id,
    CASE WHEN account_id IS NULL THEN 'malformed' WHEN uri = {account_id_to_uri_sql("account_id")} THEN 'canonical' ELSE 'variant' END
        AS form,
    uri NOT IN (SELECT uri FROM known)
        AND EXISTS (FROM known WHERE known.account_id = queued.account_id) AS missed_visit
FROM queued
"""

FRONTIER_THROUGHPUT_MARKS = """
WITH marks AS (
    SELECT row_number() OVER (ORDER BY ts) AS received, epoch_us(ts) AS us FROM frontier QUALIFY received % 100 = 0
)
SELECT received, make_timestamp(us) AS ts, us - lag(us) OVER (ORDER BY received) AS elapsed_us,
    100 / (nullif(elapsed_us, 0) / 1e6) AS rows_per_second, rows_per_second * 32 / 1048576 AS mb_per_second
FROM marks QUALIFY elapsed_us IS NOT NULL
"""

FRONTIER_BACKLOG_PRIORITY = f"""
WITH {FRIEND_GRAPH},
crawled AS (
    SELECT account_id AS dst FROM latest
    UNION SELECT {uri_to_account_id_sql("uri")} FROM visited
    UNION SELECT {uri_to_account_id_sql("uri")} FROM fetch_log WHERE NOT {IS_TIMEOUT}
)
SELECT dst AS account_id, count(*) AS referrers, row_number() OVER (ORDER BY count(*) DESC, dst) AS position
FROM edges ANTI JOIN crawled USING (dst) GROUP BY dst
"""

TIMED_OUT_RETRY_QUEUE = f"""
SELECT uri, count(DISTINCT crawl_date) AS attempts, max(crawl_date) AS last_attempt
FROM (
    SELECT uri, crawl_date FROM fetch_log
    QUALIFY bool_and({IS_TIMEOUT}) OVER (PARTITION BY uri ORDER BY seq DESC)
)
GROUP BY uri
"""

RECRAWL_DUE = f"""
WITH last_crawls AS (
    SELECT {uri_to_account_id_sql("uri")} AS account_id, max(crawl_date) AS last_crawl_date,
        (SELECT max(crawl_date) FROM fetch_log) - last_crawl_date AS age
    FROM (SELECT uri, crawl_date FROM visited UNION ALL SELECT uri, crawl_date FROM fetch_log WHERE NOT {IS_TIMEOUT})
    GROUP BY account_id
)
SELECT account_id, last_crawl_date, age // {DAY} AS age_days
FROM last_crawls WHERE account_id IS NOT NULL AND age > {30 * DAY}
"""

QUEUE_WAIT_TIMES = """
SELECT fetch_log.seq AS fetch_seq, queued.seq AS frontier_seq, crawl_date - queued_at AS wait_us
FROM fetch_log
ASOF LEFT JOIN (SELECT uri, epoch_us(ts) AS queued_at, max(seq) AS seq FROM frontier GROUP BY ALL) AS queued
    ON queued.uri = fetch_log.uri AND crawl_date >= queued_at
"""
