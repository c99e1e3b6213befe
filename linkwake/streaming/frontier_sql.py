"""DuckDB reference queries for the results of the `frontier` jobs after all input is processed."""

from linkwake.functions.times import HOUR, MINUTE, SECOND
from linkwake.plans.shared_sql import (
    UNVISITED_OUTLINKS,
    uri_to_account_id_sql,
    bucket,
    account_id_to_uri_sql,
)

FRONTIER_RATE = f"""
SELECT {bucket("epoch_us(ts)", 5 * SECOND)} AS window_start, count(*) AS entries FROM frontier GROUP BY window_start
"""

CRAWL_DATE_LOOKUP = "SELECT seq, uri, coalesce(crawl_date, 0) AS crawl_date FROM frontier LEFT JOIN visited USING (uri)"

# With multiple micro-batches, the job emits an account's earliest entry from the first micro-batch that contains it.
FRONTIER_DEDUP = f"""
SELECT account_id, {account_id_to_uri_sql("account_id")} AS uri, min(seq) AS seq
FROM (SELECT {uri_to_account_id_sql("uri")} AS account_id, seq FROM frontier)
ANTI JOIN (SELECT {uri_to_account_id_sql("uri")} AS account_id FROM visited) USING (account_id)
WHERE account_id IS NOT NULL GROUP BY account_id
"""

REQUEUE_TOP_OUTLINKS = f"""
WITH {UNVISITED_OUTLINKS},
totals AS (
    SELECT {bucket("epoch_us(ts) - back", 15 * MINUTE)} AS window_start, uri, count(*) AS refs
    FROM (SELECT ts, uri, unnest(range(0, {HOUR}, {15 * MINUTE})) AS back FROM outlinks) GROUP BY ALL
)
SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start ORDER BY refs DESC, uri) AS INT) AS position,
    uri, refs
FROM totals QUALIFY position <= 100
"""
