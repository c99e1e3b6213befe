"""DuckDB SQL equivalents of the jobs in `links`."""

from linkwake.plans.shared_sql import DELTA_RANKS, number

_FIRST_FIELD, _SECOND_FIELD = (
    number(f"split_part(line, ' ', {position})") for position in (1, 2)
)

PAGES_AND_LINKS = f"""
pages AS (SELECT {_FIRST_FIELD} AS id FROM page_lines WHERE id IS NOT NULL),
links AS (
    SELECT {_FIRST_FIELD} AS src, {_SECOND_FIELD} AS dst FROM link_lines WHERE src IS NOT NULL AND dst IS NOT NULL
)"""


def _bulk_pagerank_ctes(max_iterations: int) -> str:
    """Build the CTEs for bulk PageRank.

    `states` holds the ranks after each iteration. Rows in `moves` with a NULL share carry forward a page's previous
    rank.
    """
    return f"""{PAGES_AND_LINKS},
uniform AS (SELECT 1 / count(DISTINCT id) AS part FROM pages),
moves AS (
    SELECT src, dst, 0.85::DOUBLE / count(*) OVER (PARTITION BY src) AS share FROM links
    UNION ALL SELECT DISTINCT dst, dst, NULL FROM links
),
states(round_no, id, rank, change, moving) AS (
    SELECT DISTINCT 0, id, (SELECT part FROM uniform), NULL::DOUBLE, true FROM pages
    UNION ALL
    SELECT round_no + 1, dst, new_rank, abs(new_rank - previous), bool_or(abs(new_rank - previous) > 0.0001) OVER ()
    FROM (
        SELECT round_no, dst, sum(rank * share) + 0.15::DOUBLE * (SELECT part FROM uniform) AS new_rank,
            max(rank) FILTER (share IS NULL) AS previous
        FROM states JOIN moves ON src = id WHERE moving AND round_no < {max_iterations}
        GROUP BY round_no, dst HAVING count(share) > 0
    )
),
carried_out AS (SELECT 1 AS round_no UNION SELECT round_no + 1 FROM states WHERE moving AND round_no < {max_iterations}),
ranks AS (SELECT id, rank FROM states WHERE round_no = (SELECT max(round_no) FROM carried_out))"""


PAGERANK_BULK = (
    f"WITH RECURSIVE {_bulk_pagerank_ctes(10)} SELECT id AS page_id, rank FROM ranks"
)

PAGERANK_ROUND_TRACE = f"""
WITH RECURSIVE {_bulk_pagerank_ctes(100)}
SELECT round_no, count(id) AS pages, coalesce(sum(rank), 0) AS total_rank,
    count(*) FILTER (change > 0.0001) AS moved, max(change) AS max_change
FROM carried_out LEFT JOIN states USING (round_no) GROUP BY round_no
"""

TOP_PAGE_RANK_SOURCES = f"""
WITH RECURSIVE {_bulk_pagerank_ctes(10)},
leaders AS (SELECT id AS page_id, rank FROM ranks ORDER BY round(rank, 12) DESC, id LIMIT 100),
passed AS (
    SELECT page_id, leaders.rank, src AS source_id, sum(share * ranks.rank) AS contribution
    FROM leaders JOIN moves ON dst = page_id JOIN ranks ON id = src WHERE share IS NOT NULL GROUP BY ALL
)
SELECT page_id, rank,
    CAST(row_number() OVER (PARTITION BY page_id ORDER BY round(contribution, 12) DESC, source_id) AS INT) AS position,
    source_id, contribution
FROM passed QUALIFY position <= 5
"""

PAGERANK_DELTA = f"""
WITH RECURSIVE lists AS (
    SELECT list_transform(string_split(rtrim(line, ' '), ' '), lambda field: {number("field")}) AS ids
    FROM adjacency_lines WHERE list_count(ids) = len(ids)
),
heads AS (SELECT DISTINCT ids[1] AS id FROM lists),
edges AS (SELECT ids[1] AS src, unnest(ids[2:]) AS dst FROM lists),{DELTA_RANKS}
SELECT id AS vertex_id, rank FROM delta_ranks
"""

PAGE_HUBS_AUTHORITIES = f"""
WITH RECURSIVE {PAGES_AND_LINKS},
edges AS (SELECT DISTINCT src, dst FROM links WHERE src != dst),
moves AS (SELECT 0 AS parity, src, dst FROM edges UNION ALL SELECT 1, dst, src FROM edges),
scores(step, id, score) AS (
    SELECT DISTINCT 0, src, 1::DOUBLE FROM edges
    UNION ALL
    SELECT step + 1, dst, sum(score) / sum(sum(score)) OVER ()
    FROM scores JOIN moves ON src = id AND parity = step % 2 WHERE step < 20 GROUP BY step, dst
)
SELECT id AS page_id, sum(if(step = 20, score, 0)) AS hub, sum(if(step = 19, score, 0)) AS authority
FROM scores GROUP BY id
"""

PAGE_LINK_AUDIT = f"""
WITH {PAGES_AND_LINKS},
roles AS (
    SELECT id AS page_id, 'listed' AS role, NULL AS partner FROM pages
    UNION ALL SELECT dst, 'in', src FROM links
    UNION ALL SELECT src, 'out', dst FROM links
)
SELECT page_id, count(*) FILTER (role = 'listed') AS listings,
    count(*) FILTER (role = 'in') AS in_links, count(*) FILTER (role = 'out') AS out_links,
    count(DISTINCT partner) FILTER (role = 'in' AND partner != page_id) AS in_pages,
    count(DISTINCT partner) FILTER (role = 'out' AND partner != page_id) AS out_pages,
    count(*) FILTER (role = 'out' AND partner = page_id) AS self_links
FROM roles GROUP BY page_id
"""

LINK_ADJACENCY_EXPORT = f"""
WITH {PAGES_AND_LINKS}
SELECT src AS page_id, count(*) AS out_degree, src || ' ' || string_agg(dst, ' ' ORDER BY dst) AS line
FROM links GROUP BY src
"""
