"""DuckDB SQL equivalents of the jobs in `search`."""

from linkwake.functions.terms import ASCII_TERM, UNICODE_TERM
from linkwake.plans.shared_sql import author_ranks, ranked_hits_ctes

TERM_IDF = f"WITH {ranked_hits_ctes()} SELECT term, df, idf FROM vocabulary"

TFIDF_INDEX = f"WITH {ranked_hits_ctes()} SELECT line_no, term, tf, weight FROM weights"

SEARCH_WITH_AUTHOR_RANK = f"""
WITH RECURSIVE {ranked_hits_ctes()},{author_ranks()},
answerable AS (SELECT list(query_id) AS ids FROM (SELECT query_id FROM query_terms GROUP BY ALL HAVING min(raw) > 0)),
kept AS (
    SELECT query_id, line_no, coalesce(hits.score, 0) AS score
    FROM (SELECT unnest((SELECT ids FROM answerable)) AS query_id, line_no FROM posts)
    LEFT JOIN hits USING (query_id, line_no)
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY round(coalesce(hits.score, 0), 9) DESC, line_no) <= 50
)
SELECT query_id, CAST(row_number() OVER best_first AS INT) AS position,
    line_no, post_id, score, rank AS author_rank, text
FROM kept JOIN posts USING (line_no) JOIN author_ranks USING (user_id)
WINDOW best_first AS (PARTITION BY query_id ORDER BY round(score, 9) DESC, round(rank, 12) DESC, line_no)
"""

SEARCH_PAGED_EXPORT = f"""
WITH {ranked_hits_ctes()}
SELECT query_id, position, (position - 1) // 10 AS page_no, line_no, CAST(post_id AS VARCHAR) AS post_id, score
FROM hits JOIN posts USING (line_no)
"""

SEARCH_HIT_SUMMARY = f"""
WITH {ranked_hits_ctes()}
SELECT query_id, count(position) AS total_hits,
    coalesce(string_agg(post_id, ',' ORDER BY position) FILTER (position <= 10), '') AS top_post_ids,
    coalesce(max(user_name) FILTER (position = 1), '-') AS best_name
FROM search_queries LEFT JOIN (hits JOIN posts USING (line_no)) USING (query_id) GROUP BY query_id
"""

SEARCH_UNICODE = f"""
WITH {ranked_hits_ctes(UNICODE_TERM)}
SELECT query_id, CAST(position AS INT) AS position, line_no, score FROM hits WHERE position <= 50
"""

SEARCH_MORE_LIKE_THIS = f"""
WITH {ranked_hits_ctes()},
vectors AS (SELECT line_no, post_id, term, weight FROM weights JOIN posts USING (line_no) WHERE weight > 0),
alike AS (
    SELECT query_id, anchor.line_no AS anchor_line_no, other.line_no, sum(anchor.weight * other.weight) AS similarity
    FROM hits JOIN vectors AS anchor USING (line_no) JOIN vectors AS other ON other.term = anchor.term
    WHERE position = 1 AND other.post_id != anchor.post_id GROUP BY ALL
)
SELECT query_id, CAST(row_number() OVER best_first AS INT) AS position, anchor_line_no, line_no, similarity
FROM alike WINDOW best_first AS (PARTITION BY query_id ORDER BY round(similarity, 9) DESC, line_no)
QUALIFY position <= 10
"""

SEARCH_EXPERTS = f"""
WITH RECURSIVE {ranked_hits_ctes()},{author_ranks()},
authors AS (
    SELECT query_id, user_id, count(*) AS hits, sum(score) AS relevance, sum(score) * max(rank) AS expertise
    FROM hits JOIN posts USING (line_no) JOIN author_ranks USING (user_id) GROUP BY ALL
)
SELECT query_id, CAST(row_number() OVER best_first AS INT) AS position, user_id, hits, relevance, expertise
FROM authors WINDOW best_first AS (PARTITION BY query_id ORDER BY round(expertise, 12) DESC, user_id)
QUALIFY position <= 10
"""

JUDGED_PAIRS = """
judged_pairs AS (
    SELECT query_id, line_no, CAST(2 * count(*) FILTER (relevant = 1) > count(*) AS INT) AS label
    FROM search_judgments SEMI JOIN posts USING (line_no) SEMI JOIN search_queries USING (query_id)
    WHERE relevant IS NOT NULL GROUP BY ALL
)"""

SEARCH_QUALITY_REPORT = f"""
WITH {ranked_hits_ctes()},{JUDGED_PAIRS},
found_relevant AS (
    SELECT query_id, line_no, count(*) OVER so_far AS place, avg(label) OVER so_far AS share
    FROM judged_pairs JOIN hits USING (query_id, line_no)
    WINDOW so_far AS (PARTITION BY query_id ORDER BY position) QUALIFY label = 1
)
SELECT query_id, count(*) AS judged, count(*) FILTER (label = 1) AS relevant, count(place) AS found,
    count(*) FILTER (place <= 10) / 10 AS precision_at_10,
    coalesce(sum(share), 0) / nullif(relevant, 0) AS average_precision
FROM judged_pairs LEFT JOIN found_relevant USING (query_id, line_no) GROUP BY query_id
"""

SEARCH_PHRASE_PASSAGES = f"""
WITH {ranked_hits_ctes()},
pairs AS (
    SELECT query_id, line_no, regexp_extract_all(lower(text), '{ASCII_TERM}') AS words,
        regexp_extract_all(lower(query_text), '{ASCII_TERM}') AS phrase
    FROM full_matches JOIN posts USING (line_no) JOIN search_queries USING (query_id)
),
occurrences AS (
    SELECT * FROM (
        SELECT query_id, line_no, phrase, unnest(words) AS word, generate_subscripts(words, 1) AS pos FROM pairs
    )
    WHERE list_contains(phrase, word)
),
passages AS (
    SELECT query_id, line_no, start, max(nearest) - start + 1 AS span
    FROM (
        SELECT query_id, line_no, len(list_distinct(a.phrase)) AS needed, a.pos AS start, b.word, min(b.pos) AS nearest
        FROM occurrences AS a JOIN occurrences AS b USING (query_id, line_no) WHERE b.pos >= a.pos GROUP BY ALL
    )
    GROUP BY query_id, line_no, start HAVING count(*) = max(needed)
    QUALIFY row_number() OVER (PARTITION BY query_id, line_no ORDER BY span, start) = 1
)
SELECT query_id, line_no, CAST(start - 1 AS INT) AS first_pos, CAST(span AS INT) AS span,
    array_to_string(words[greatest(start - 3, 1):start + span + 2], ' ') AS snippet,
    CAST(len(list_filter(words, lambda word, i: words[i:i + len(phrase) - 1] = phrase)) AS INT) AS phrase_hits
FROM passages JOIN pairs USING (query_id, line_no)
"""

TERM_ASSOCIATIONS = f"""
WITH {ranked_hits_ctes()},
held AS (SELECT line_no, term, df, (SELECT count(*) FROM posts) AS n FROM counts JOIN vocabulary USING (term)),
associated AS (
    SELECT a.term, b.term AS related_term, count(*) AS together,
        ln(a.n * together / (a.df * b.df)) / ln(a.n / together) AS score
    FROM held AS a JOIN held AS b ON a.line_no = b.line_no AND a.term != b.term
    GROUP BY a.term, b.term, a.df, b.df, a.n HAVING together >= 5 AND a.n * together > a.df * b.df
)
SELECT term, CAST(row_number() OVER (PARTITION BY term ORDER BY round(score, 9) DESC, related_term) AS INT) AS position,
    related_term, together, score
FROM associated QUALIFY position <= 10
"""
