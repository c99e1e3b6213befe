"""DuckDB reference queries for the exact corpus jobs. They enumerate every word n-gram and need unique document ids."""

import string

_NON_SPACE = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWERCASE_TEXT_SQL = (
    f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)


def _words_sql(table: str, key: str, text_expr: str, pattern: str) -> str:
    return f"""
    SELECT {key}, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
    FROM (SELECT {key}, regexp_extract_all({text_expr}, '{pattern}') AS words FROM {table})"""


def _ngram_sql(key: str, size: int | str) -> str:
    """Return SQL for the n-gram of `size` words starting at each word, truncated at the end of the text."""
    frame = f"ROWS BETWEEN CURRENT ROW AND {size} - 1 FOLLOWING"
    return f"string_agg(word, ' ') OVER (PARTITION BY {key} ORDER BY place {frame})"


NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE words AS ({_words_sql("documents", "doc_id", _LOWERCASE_TEXT_SQL, _NON_SPACE)}),
shingles AS (
    SELECT DISTINCT doc_id, {_ngram_sql("doc_id", 5)} AS shingle FROM words QUALIFY place <= greatest(n_words - 4, 1)),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sharing AS (
    SELECT a.doc_id, b.doc_id AS peer, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id GROUP BY ALL),
links AS (
    SELECT s.doc_id, peer FROM sharing s JOIN sizes a ON a.doc_id = s.doc_id JOIN sizes b ON b.doc_id = peer
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT peer, origin FROM reached JOIN links USING (doc_id) WHERE origin < peer)
SELECT doc_id, n_shingles, component_id, coalesce(n_links, 0) AS n_links
FROM sizes
JOIN (SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
LEFT JOIN (SELECT doc_id, count(*) AS n_links FROM links GROUP BY doc_id) USING (doc_id)
"""

CONTAMINATION_REPORT = f"""
WITH words AS ({_words_sql("documents", "doc_id", _LOWERCASE_TEXT_SQL, _ALPHANUMERIC)}),
items AS (SELECT row_number() OVER () AS item_no, item_id::VARCHAR AS item_id, text FROM benchmark),
item_words AS ({_words_sql("items", "item_no, item_id", _LOWERCASE_TEXT_SQL, _ALPHANUMERIC)}),
windows AS (
    SELECT item_id, least(n_words, 13) AS size, {_ngram_sql("item_no", 13)} AS run
    FROM item_words QUALIFY place <= greatest(n_words - 12, 1)),
sized AS (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM words),
runs AS (SELECT doc_id, place, size, {_ngram_sql("doc_id, size", "size")} AS run FROM sized),
hit AS (SELECT doc_id, item_id, unnest(range(place, place + size)) AS place FROM runs JOIN windows USING (size, run)),
found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256
    FROM documents LEFT JOIN hit USING (doc_id) GROUP BY doc_id),
lengths AS (SELECT doc_id, count(word) AS n_words FROM documents LEFT JOIN words USING (doc_id) GROUP BY doc_id)
SELECT doc_id, n_words, n_hit, n_items, items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM lengths JOIN found USING (doc_id)
"""

REPEATED_PASSAGE_REPORT = f"""
WITH words AS ({_words_sql("documents", "doc_id", "text", _NON_SPACE)}),
windows AS (SELECT doc_id, place, {_ngram_sql("doc_id", 50)} AS run FROM words QUALIFY place <= n_words - 49),
repeats AS (SELECT doc_id, place FROM windows QUALIFY min(doc_id) OVER (PARTITION BY run) < doc_id),
removed AS (SELECT doc_id, unnest(range(place, place + 50)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id),
lengths AS (SELECT doc_id, count(word) AS n_words FROM documents LEFT JOIN words USING (doc_id) GROUP BY doc_id)
SELECT doc_id, n_words, n_words - coalesce(n_kept, 0) AS n_removed, sha256(coalesce(kept_text, '')) AS kept_sha256
FROM lengths LEFT JOIN kept USING (doc_id)
"""
