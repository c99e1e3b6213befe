"""DuckDB reference queries for the jobs in `crawl`."""

from linkwake.plans.shared_sql import (
    ACCOUNT_RESPONSES,
    CLASSIFIED_CALLS,
    uri_to_account_id_sql,
    json_integer,
    account_id_to_uri_sql,
)

INJECT_START_IDS = f"""
SELECT uri, count(*) AS entries, count(*) FILTER (is_new) AS injected
FROM (
    SELECT uri, false AS is_new FROM frontier
    UNION ALL SELECT {account_id_to_uri_sql("account_id")}, true FROM start_ids WHERE account_id IS NOT NULL
)
GROUP BY uri
"""

# Omits error_msg because its exact wording is unspecified.
BATCH_FETCH_PROFILES = f"""
WITH {ACCOUNT_RESPONSES}
SELECT list_pos, (row_number() OVER (ORDER BY list_pos) - 1) // 20 AS batch_no, {account_id_to_uri_sql("account_id")} AS uri,
    coalesce(accounts.ok, false) AS ok, CASE WHEN accounts.ok THEN name END AS name,
    CASE WHEN accounts.ok THEN coalesce(array_to_string(friends, ','), '') END AS friends
FROM start_ids LEFT JOIN accounts USING (account_id) WHERE account_id IS NOT NULL
"""

CRAWL_DEPTH_LEVELS = f"""
WITH RECURSIVE {ACCOUNT_RESPONSES},
edges AS (SELECT account_id AS src, unnest(friends) AS dst FROM accounts WHERE ok),
levels(account_id, depth, found_by) USING KEY (account_id) AS (
    SELECT DISTINCT account_id, 0, NULL::BIGINT FROM start_ids WHERE account_id IS NOT NULL
    UNION ALL
    SELECT dst, min(depth) + 1, min(src) FROM levels JOIN edges ON src = account_id
    WHERE dst NOT IN (SELECT account_id FROM recurring.levels) GROUP BY dst
)
SELECT account_id, depth, coalesce(ok, false) AS ok, found_by FROM levels LEFT JOIN accounts USING (account_id)
"""

API_CALL_VERDICTS = f"""
WITH {CLASSIFIED_CALLS}
SELECT call_id, account_id, kind, verdict,
    CASE WHEN verdict = 'api_error' THEN {json_integer("answer", "$.error.error_code")} END AS error_code
FROM calls
"""

_TIMED_QUEUE = f"""{ACCOUNT_RESPONSES},
queue AS (
    SELECT row_number() OVER (ORDER BY seq) - 1 AS place, count(*) OVER () AS total, account_id, latency_ms
    FROM (SELECT seq, {uri_to_account_id_sql("uri")} AS account_id FROM frontier) LEFT JOIN accounts USING (account_id)
)"""

FETCH_TIMEOUT_CULPRITS = f"""
WITH {_TIMED_QUEUE},
slow AS (
    SELECT *, place // 30 AS batch_no, count(DISTINCT account_id) OVER (PARTITION BY batch_no) AS culprits
    FROM queue WHERE latency_ms > 1000 AND place // 30 < total // 30
)
SELECT account_id, latency_ms, count(*) AS entries, count(DISTINCT batch_no) AS batches,
    count(DISTINCT batch_no) FILTER (culprits = 1) AS batches_alone
FROM slow GROUP BY ALL
"""

FETCH_BATCH_TRADEOFF = f"""
WITH {_TIMED_QUEUE},
settings AS (
    SELECT *, unnest([500, 1000, 2000]) AS time_limit_ms FROM (SELECT unnest([1, 10, 20, 30, 60]) AS batch_size)
)
SELECT batch_size, time_limit_ms, count(DISTINCT place // batch_size) AS lost_batches,
    coalesce(lost_batches * batch_size / max(total), 0) AS lost_share
FROM settings LEFT JOIN queue ON latency_ms > time_limit_ms AND place // batch_size < total // batch_size
GROUP BY batch_size, time_limit_ms
"""
