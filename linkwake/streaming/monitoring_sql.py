"""DuckDB reference queries for the results of the `monitoring` jobs after all input is processed."""

from linkwake.functions.times import MINUTE, SECOND
from linkwake.plans.shared_sql import IS_TIMEOUT, bucket

_URIS_PER_MINUTE = f"""
per_minute AS (
    SELECT {bucket("epoch_us(ts)", MINUTE)} AS window_start, uri, count(*) AS fetches FROM fetch_log GROUP BY ALL
)"""

MONITOR_FETCH = f"""
WITH {_URIS_PER_MINUTE}
SELECT 'total' AS report, {bucket("epoch_us(ts)", 30 * SECOND)} AS window_start, NULL AS uri, count(*) AS fetches
FROM fetch_log GROUP BY window_start
UNION ALL
SELECT 'uri', window_start, uri, fetches
FROM per_minute QUALIFY row_number() OVER (PARTITION BY window_start, fetches ORDER BY uri) <= 10
"""

TOP_URIS_PER_MINUTE = f"""
WITH {_URIS_PER_MINUTE}
SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start ORDER BY fetches DESC, uri) AS INT) AS position,
    uri, fetches
FROM per_minute QUALIFY position <= 10
"""

COUNT_TOTAL_FETCHED = f"""
SELECT {bucket("epoch_us(ts)", SECOND)} AS window_start, count(*) AS fetches,
    CAST(sum(count(*)) OVER (ORDER BY window_start) AS BIGINT) AS total_fetched
FROM fetch_log GROUP BY window_start
"""

FETCH_ERROR_ALERTS = f"""
SELECT {bucket("epoch_us(ts) - back", 30 * SECOND)} AS window_start, count(*) AS fetches,
    count(*) FILTER (NOT ok) AS errors, count(*) FILTER ({IS_TIMEOUT}) AS timeouts
FROM (SELECT ts, ok, error_msg, unnest([0, {30 * SECOND}]) AS back FROM fetch_log)
GROUP BY window_start HAVING fetches >= 10 AND 2 * errors > fetches
"""

CRAWL_STALLS = f"""
WITH gaps AS (SELECT seq, ok, epoch_us(ts) AS us, us - lag(us) OVER (ORDER BY us, seq) AS gap FROM fetch_log),
spells AS (SELECT *, count(*) FILTER (gap > {MINUTE}) OVER (ORDER BY us, seq) AS spell FROM gaps)
SELECT make_timestamp(min(us)) AS first_ts, make_timestamp(max(us)) AS last_ts, count(*) AS fetches,
    count(*) FILTER (NOT ok) AS errors, min(us) - lag(max(us)) OVER (ORDER BY spell) AS stall_us
FROM spells GROUP BY spell
"""

FETCH_LATE_ARRIVALS = f"""
SELECT {bucket("crawl_date", MINUTE)} AS window_start, count(*) FILTER (delay <= {10 * MINUTE}) AS on_time,
    count(*) FILTER (delay > {10 * MINUTE}) AS late, max(delay) AS max_delay_us
FROM (SELECT crawl_date, epoch_us(ts) - crawl_date AS delay FROM fetch_log) GROUP BY window_start
"""
