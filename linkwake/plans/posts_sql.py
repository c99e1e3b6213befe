"""DuckDB SQL equivalents of the jobs in `posts`."""

from linkwake.plans.shared_sql import (
    POSTS,
    RANKS_WITH_GLOBAL_CONVERGENCE,
    author_ranks,
    ranked_hits_ctes,
)

POST_INGEST = f"""
WITH {POSTS}
SELECT line_no, verdict, post_id, user_id, screen_name, text, CAST(len(mentions) AS INT) AS mentions FROM posts
UNION ALL BY NAME SELECT line_no, verdict FROM judged_lines WHERE verdict != 'valid'
"""

MENTION_EDGES = f"""
WITH {POSTS}
SELECT src AS source_id, dst AS target_id, count(*) AS mentions, count(DISTINCT line_no) AS posts,
    make_timestamp(min(epoch_us(ts))) AS first_ts, make_timestamp(max(epoch_us(ts))) AS last_ts
FROM mentioned GROUP BY src, dst
"""

MENTION_IN_LINK_SETS = f"""
WITH {POSTS},
ends AS (SELECT src, dst, unnest([src, dst]) AS user_id FROM (SELECT DISTINCT src, dst FROM mentioned))
SELECT user_id, count(*) FILTER (dst = user_id) AS in_degree, count(*) FILTER (src = user_id) AS out_degree,
    coalesce(string_agg(src, ',' ORDER BY src) FILTER (dst = user_id), '') AS mentioned_by
FROM ends GROUP BY user_id
"""

MENTION_GRAPH_TOTALS = f"""
WITH {POSTS}
SELECT (SELECT count(*) FROM (SELECT user_id FROM posts UNION SELECT dst FROM mentioned)) AS users,
    (SELECT count(DISTINCT user_id) FROM posts) AS authors,
    count(DISTINCT src) AS mentioning, count(DISTINCT dst) AS mentioned, count(DISTINCT (src, dst)) AS edges
FROM mentioned
"""

USER_NAMES_LATEST = f"""
WITH {POSTS},
writes AS (
    SELECT user_id, screen_name, line_no, 0 AS place FROM posts
    UNION ALL SELECT dst, name, line_no, place FROM mentioned
)
SELECT user_id, last(screen_name ORDER BY line_no, place) AS screen_name, max(line_no) AS line_no,
    count(DISTINCT screen_name) AS name_count
FROM writes GROUP BY user_id
"""

AUTHOR_RANK = (
    f"WITH RECURSIVE {POSTS},{author_ranks()} SELECT user_id, rank FROM author_ranks"
)

TOPIC_AUTHOR_RANK = f"""
WITH RECURSIVE {ranked_hits_ctes()},
bases AS (
    SELECT topic AS grp, user_id AS id, 1 / count(*) OVER (PARTITION BY topic) AS jump
    FROM full_matches JOIN search_queries USING (query_id) JOIN posts USING (line_no)
    WHERE topic IS NOT NULL AND user_id IN (SELECT unnest([src, dst]) FROM mentioned) GROUP BY topic, user_id
),
edges AS (SELECT DISTINCT unnest((SELECT list(DISTINCT grp) FROM bases)) AS grp, src, dst FROM mentioned),
{RANKS_WITH_GLOBAL_CONVERGENCE}
SELECT grp AS topic, id AS user_id, jump > 0 AS in_base, rank FROM biased_ranks WHERE rank > 0
"""

AUTHOR_KEYWORDS = f"""
WITH {ranked_hits_ctes()},
totals AS (
    SELECT user_id, term, sum(weight) AS weight, count(*) AS posts FROM weights JOIN posts USING (line_no) GROUP BY ALL
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(weight, 6) DESC, term) AS INT) AS position,
    term, weight, posts
FROM totals WHERE weight > 0 QUALIFY position <= 5
"""

POST_REPOST_CASCADES = f"""
WITH {POSTS},
firsts AS (FROM posts QUALIFY line_no = min(line_no) OVER (PARTITION BY post_id)),
reposts AS (
    SELECT line_no, ts, user_id, mentions[1].id AS source_id, substr(text, length(prefix) + 1) AS quoted
    FROM (SELECT *, 'RT @' || mentions[1].name || ': ' AS prefix FROM firsts) WHERE starts_with(text, prefix)
),
timed AS (
    SELECT *, count(*) OVER (
        PARTITION BY source_id, quoted ORDER BY epoch_us(ts) RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING
    ) AS in_hour
    FROM reposts
),
originals AS (SELECT user_id AS source_id, text AS quoted, min(line_no) AS original_line_no FROM firsts GROUP BY ALL)
SELECT min(line_no) AS first_line_no, source_id, original_line_no, count(*) AS reposts,
    count(DISTINCT user_id) AS reposters, min(ts) AS first_ts, max(ts) AS last_ts, max(in_hour) AS peak_reposts
FROM timed LEFT JOIN originals USING (source_id, quoted) GROUP BY source_id, quoted, original_line_no
"""
