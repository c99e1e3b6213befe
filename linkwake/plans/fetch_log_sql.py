"""DuckDB reference queries for the jobs in `fetch_log`."""

from linkwake.functions.times import HOUR, MINUTE
from linkwake.plans.shared_sql import (
    IS_TIMEOUT,
    SUCCESSFUL_FETCHES,
    TYPED_PROFILES,
    uri_to_account_id_sql,
    bucket,
)

FETCH_LOG_COMPACTION = """
SELECT min(seq) AS seq, uri, CAST(make_timestamp(crawl_date) AS DATE) AS crawl_day, count(*) AS copies
FROM fetch_log GROUP BY uri, crawl_date, ok, error_msg, data
"""

FETCH_ERROR_BREAKDOWN = f"""
WITH classed AS (
    SELECT {bucket("epoch_us(ts)", HOUR)} AS hour_start, ok, uri, count(*) OVER (PARTITION BY hour_start) AS fetches,
        coalesce(nullif(lower(trim(split_part(error_msg, ':', 1), ' ')), ''), 'unknown') AS error_class
    FROM fetch_log
)
SELECT hour_start, error_class, count(*) AS errors, count(DISTINCT uri) AS uris, count(*) / max(fetches) AS share
FROM classed WHERE NOT ok GROUP BY hour_start, error_class
"""

REPEAT_FETCH_WASTE = f"""
WITH fetches AS (SELECT DISTINCT {uri_to_account_id_sql("uri")} AS account_id, crawl_date FROM fetch_log WHERE NOT {IS_TIMEOUT}),
sorted_out AS (
    SELECT crawl_date, CASE
        WHEN account_id IN (SELECT {uri_to_account_id_sql("uri")} FROM visited) THEN 'known'
        WHEN crawl_date = min(crawl_date) OVER (PARTITION BY account_id) THEN 'first'
        ELSE 'repeat'
    END AS sort
    FROM fetches WHERE account_id IS NOT NULL
)
SELECT {bucket("crawl_date", HOUR)} AS hour_start, count(*) FILTER (sort = 'first') AS first_fetches,
    count(*) FILTER (sort = 'repeat') AS repeat_fetches, count(*) FILTER (sort = 'known') AS known_fetches,
    1 - first_fetches / count(*) AS waste
FROM sorted_out GROUP BY hour_start
"""

CRAWL_DISCOVERY_CURVE = f"""
WITH {SUCCESSFUL_FETCHES},
firsts AS (
    SELECT min(crawl_date) AS us, true AS is_fetch FROM successes GROUP BY account_id
    UNION ALL
    SELECT min(crawl_date), false
    FROM (SELECT crawl_date, unnest(list_append(friends, account_id)) AS id FROM successes) GROUP BY id
),
minutes AS (
    SELECT {bucket("us", MINUTE)} AS window_start,
        count(*) FILTER (NOT is_fetch) AS discovered, count(*) FILTER (is_fetch) AS fetched
    FROM firsts GROUP BY window_start
)
SELECT *, CAST(sum(discovered) OVER so_far AS BIGINT) AS discovered_total,
    CAST(sum(fetched) OVER so_far AS BIGINT) AS fetched_total, discovered_total - fetched_total AS backlog
FROM minutes WINDOW so_far AS (ORDER BY window_start)
"""

PROFILE_NAME_HISTORY = f"""
WITH {SUCCESSFUL_FETCHES},
beginnings AS (
    SELECT account_id, name, crawl_date, row_number() OVER in_order AS place,
        count(*) OVER (PARTITION BY account_id) AS total
    FROM successes WINDOW in_order AS (PARTITION BY account_id ORDER BY crawl_date, seq)
    QUALIFY place = 1 OR name IS DISTINCT FROM lag(name) OVER in_order
)
SELECT account_id, CAST(row_number() OVER in_order AS INT) AS version, name, crawl_date AS valid_from,
    lead(crawl_date) OVER in_order AS valid_to, coalesce(lead(place) OVER in_order, total + 1) - place AS fetches
FROM beginnings WINDOW in_order AS (PARTITION BY account_id ORDER BY place)
"""

FRIEND_LIST_CHANGES = f"""
WITH {SUCCESSFUL_FETCHES},
compared AS (
    SELECT *, lag(friends) OVER (PARTITION BY account_id ORDER BY crawl_date, seq) AS earlier
    FROM successes WHERE friends IS NOT NULL QUALIFY earlier IS NOT NULL
)
SELECT account_id, seq, crawl_date, friend_id, if(list_contains(friends, friend_id), 'added', 'removed') AS change
FROM (SELECT *, unnest(list_concat(friends, earlier)) AS friend_id FROM compared)
WHERE list_contains(friends, friend_id) != list_contains(earlier, friend_id)
"""

_AUDIENCE_LABELS = ", ".join(
    f"CASE WHEN grouping(p.{field}) = 1 THEN 'all' ELSE coalesce(CAST(p.{field} AS VARCHAR), 'unknown') END AS {field}"
    for field in ("country", "city", "sex", "birth_decade")
)

PROFILE_AUDIENCE_REPORT = f"""
WITH {TYPED_PROFILES}
SELECT {_AUDIENCE_LABELS}, count(*) AS accounts, count(*) / (SELECT count(*) FROM profiles) AS share,
    avg(friend_count) AS mean_friends, median(CAST(followers AS DOUBLE)) AS median_followers
FROM (SELECT *, birth_year // 10 * 10 AS birth_decade FROM profiles) AS p
GROUP BY ROLLUP (p.country, p.city), CUBE (p.sex, p.birth_decade) HAVING count(*) > 0
"""
