"""DuckDB reference queries for the results of the `posts` jobs after all input is processed."""

from linkwake.functions.times import HOUR
from linkwake.plans.shared_sql import POSTS, author_ranks, bucket, ranked_hits_ctes

TRENDING_MENTIONS = f"""
WITH {POSTS},
hourly AS (
    SELECT {bucket("epoch_us(ts)", HOUR)} AS hour_start, dst AS user_id, count(DISTINCT src) AS authors
    FROM mentioned GROUP BY ALL
),
earlier AS (SELECT hour_start + INTERVAL 1 HOUR AS hour_start, user_id, authors AS earlier_authors FROM hourly)
SELECT hour_start, CAST(row_number() OVER (PARTITION BY hour_start ORDER BY authors DESC, user_id) AS INT) AS position,
    user_id, authors, coalesce(earlier_authors, 0) AS previous_authors
FROM hourly LEFT JOIN earlier USING (hour_start, user_id) QUALIFY position <= 10
"""

AUTHOR_RANK_DAILY = f"""
WITH RECURSIVE {POSTS},
dated AS (SELECT line_no, CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day FROM posts),
{author_ranks("SELECT grp, line_no FROM (SELECT DISTINCT day AS grp FROM dated) JOIN dated ON day <= grp")}
SELECT grp AS rank_day, user_id, rank FROM author_ranks
"""

# With multiple micro-batches, the job reports the earliest matching line from the first micro-batch with a match.
SAVED_SEARCH_ALERTS = f"""
WITH {ranked_hits_ctes()}
SELECT query_id, post_id, min(line_no) AS line_no FROM full_matches JOIN posts USING (line_no) GROUP BY ALL
"""

SEARCH_INDEX_UPDATE = f"""
WITH {ranked_hits_ctes()}
SELECT query_id, CAST(position AS INT) AS position, line_no, score FROM hits WHERE position <= 50
"""
