"""DuckDB reference queries for the jobs in `friends`."""

from linkwake.plans.shared_sql import DELTA_RANKS, FRIEND_GRAPH

FRIEND_RANK_FROM_CRAWL = f"""
WITH RECURSIVE {FRIEND_GRAPH},
heads AS (SELECT account_id AS id FROM latest),{DELTA_RANKS}
SELECT id AS account_id, name, seq IS NOT NULL AS fetched, rank
FROM delta_ranks LEFT JOIN latest ON latest.account_id = id
"""

START_PROXIMITY_RANK = f"""
WITH RECURSIVE {FRIEND_GRAPH},
starts AS (
    SELECT account_id, 1 / count(*) OVER () AS jump
    FROM (SELECT DISTINCT account_id FROM start_ids WHERE account_id IS NOT NULL)
),
vertices AS (SELECT account_id AS id, coalesce(jump, 0) AS jump FROM members FULL JOIN starts USING (account_id)),
moves AS (
    SELECT src, dst, 0.85::DOUBLE / count(*) OVER (PARTITION BY src) AS share FROM edges
    UNION ALL SELECT id, id, 0 FROM vertices
),
states(id, jump, rank, moving) AS (
    SELECT id, jump, jump, true FROM vertices
    UNION ALL
    SELECT dst, own_jump, new_rank, sum(abs(new_rank - previous)) OVER () > 0.0001
    FROM (
        SELECT *, received + own_jump * (1 - sum(received) OVER ()) AS new_rank
        FROM (
            SELECT dst, sum(rank * share) AS received,
                max(rank) FILTER (share = 0) AS previous, max(jump) FILTER (share = 0) AS own_jump
            FROM states JOIN moves ON src = id WHERE moving GROUP BY dst
        )
    )
)
SELECT id AS account_id, rank, id IN (SELECT account_id FROM latest) AS fetched FROM states WHERE NOT moving
"""

FRIEND_COMMUNITIES = f"""
WITH RECURSIVE {FRIEND_GRAPH},
voters AS (
    (SELECT src, dst FROM edges INTERSECT SELECT dst, src FROM edges)
    UNION ALL SELECT account_id, account_id FROM latest
),
held(step, id, community_id) AS (
    SELECT 0, account_id, account_id FROM latest
    UNION ALL
    SELECT step + 1, dst, community_id FROM held JOIN voters ON src = id WHERE step < 10
    GROUP BY step, dst, community_id
    QUALIFY row_number() OVER (PARTITION BY dst ORDER BY count(*) DESC, community_id) = 1
)
SELECT id AS account_id, community_id, count(*) OVER (PARTITION BY community_id) AS accounts FROM held WHERE step = 10
"""

FRIEND_TRIANGLES = f"""
WITH {FRIEND_GRAPH},
sides AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
degrees AS (SELECT src AS account_id, count(*) AS degree FROM sides GROUP BY src),
closed AS (
    SELECT a.src AS account_id, count(*) AS pairs
    FROM sides AS a JOIN sides AS b ON a.src = b.src AND a.dst < b.dst
    JOIN sides AS c ON c.src = a.dst AND c.dst = b.dst
    GROUP BY a.src
)
SELECT account_id, coalesce(degree, 0) AS neighbours, coalesce(pairs, 0) AS triangles,
    coalesce(pairs / (degree * (degree - 1) / 2), 0) AS clustering
FROM members LEFT JOIN degrees USING (account_id) LEFT JOIN closed USING (account_id)
"""

FRIEND_SUGGESTIONS = f"""
WITH {FRIEND_GRAPH},
candidates AS (
    SELECT near.src, far.dst, count(*) AS shared_friends
    FROM edges AS near JOIN edges AS far ON far.src = near.dst WHERE far.dst != near.src GROUP BY ALL
)
SELECT src AS account_id,
    CAST(row_number() OVER (PARTITION BY src ORDER BY shared_friends DESC, dst) AS INT) AS position,
    dst AS candidate_id, shared_friends
FROM candidates ANTI JOIN edges USING (src, dst) QUALIFY position <= 10
"""

FRIEND_LIST_MISMATCHES = f"""
WITH {FRIEND_GRAPH}
SELECT src AS account_id, dst AS friend_id, friend.crawl_date < lister.crawl_date AS maybe_stale
FROM (SELECT src, dst FROM edges EXCEPT SELECT dst, src FROM edges)
JOIN latest AS lister ON lister.account_id = src JOIN latest AS friend ON friend.account_id = dst
"""

FRIEND_DEGREE_DISTRIBUTION = f"""
WITH {FRIEND_GRAPH},
degrees AS (
    SELECT 'out' AS direction, count(dst) AS degree FROM latest LEFT JOIN edges ON src = account_id GROUP BY account_id
    UNION ALL SELECT 'in', count(src) FROM members LEFT JOIN edges ON dst = account_id GROUP BY account_id
)
SELECT DISTINCT direction, degree, count(*) OVER (PARTITION BY direction, degree) AS accounts,
    cume_dist() OVER (PARTITION BY direction ORDER BY degree DESC) AS share_at_least
FROM degrees
"""
