"""Pieces of the `*_sql` modules.

Those modules state, in plain DuckDB SQL over the input tables, what the jobs beside them return. They make no
attempt to scale; the tests compare each job with its statement.
"""

from linkwake.functions.ids import URI_PREFIX
from linkwake.functions.terms import ASCII_TERM


def number(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN TRY_CAST({text} AS BIGINT) END"


def uri_to_account_id_sql(uri: str) -> str:
    return number(f"replace(substr({uri}, {len(URI_PREFIX) + 1}), '/', '')")


def account_id_to_uri_sql(account: str) -> str:
    return f"('{URI_PREFIX}' || {account})"


def bucket(micros: str, length: int) -> str:
    return f"make_timestamp({micros} - ((({micros}) % {length}) + {length}) % {length})"


def json_object(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN CAST({text} AS JSON) END END"


def json_integer(value: str, path: str) -> str:
    integer = f"TRY_CAST(json_extract_string({value}, '{path}') AS BIGINT)"
    return f"CASE WHEN json_type({value}, '{path}') IN ('BIGINT', 'UBIGINT') THEN {integer} END"


def json_string(value: str, path: str) -> str:
    return f"CASE WHEN json_type({value}, '{path}') = 'VARCHAR' THEN json_extract_string({value}, '{path}') END"


IS_TIMEOUT = "(NOT ok AND coalesce(starts_with(error_msg, 'timed out'), false))"

CLASSIFIED_CALLS = f"""
parsed_calls AS (SELECT DISTINCT *, {json_object("body")} AS answer FROM api_responses),
read_calls AS (
    SELECT *,
        CASE WHEN kind = 'profile' THEN
            {json_string("answer", "$.response[0].first_name")} || ' ' ||
            {json_string("answer", "$.response[0].last_name")}
        END AS name,
        CASE WHEN kind = 'friends' AND json_type(answer, '$.response') = 'ARRAY' THEN
            list_transform(json_extract(answer, '$.response[*]'), lambda item: {json_integer("item", "$")})
        END AS friends
    FROM parsed_calls
),
calls AS (
    SELECT *, CASE
        WHEN status IS NULL THEN 'no_answer'
        WHEN status != 200 THEN 'bad_status'
        WHEN answer IS NULL THEN 'not_json'
        WHEN json_exists(answer, '$.error') THEN 'api_error'
        WHEN name IS NOT NULL OR list_count(friends) = len(friends) THEN 'good'
        ELSE 'bad_shape'
    END AS verdict
    FROM read_calls
)"""

ACCOUNT_RESPONSES = f"""{CLASSIFIED_CALLS},
accounts AS (
    SELECT account_id, count(*) FILTER (verdict = 'good') = 2 AS ok, max(latency_ms) AS latency_ms,
        max(name) AS name, max(friends) AS friends
    FROM (
        SELECT * FROM calls WHERE kind IN ('profile', 'friends')
        QUALIFY call_id = max(call_id) OVER (PARTITION BY account_id, kind)
    )
    GROUP BY account_id
)"""

SUCCESSFUL_FETCHES = """
successes AS (
    SELECT data.id AS account_id, crawl_date, seq, data.name AS name, data.json AS json,
        list_distinct(list_filter(data.friends, lambda friend: friend != data.id)) AS friends
    FROM fetch_log WHERE ok AND data.id IS NOT NULL
)"""

FRIEND_GRAPH = f"""{SUCCESSFUL_FETCHES},
latest AS (
    SELECT * FROM successes QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY crawl_date DESC, seq DESC) = 1
),
edges AS (SELECT account_id AS src, unnest(friends) AS dst FROM latest),
members AS (SELECT account_id FROM latest UNION SELECT dst FROM edges)"""

TYPED_PROFILES = f"""{FRIEND_GRAPH},
profiles AS (
    SELECT account_id, crawl_date, name, CAST(coalesce(len(friends), 0) AS INT) AS friend_count,
        {json_integer("profile", "$.sex")} AS sex,
        {json_integer("profile", "$.country")} AS country,
        {json_integer("profile", "$.city")} AS city,
        {json_integer("profile", "$.counters.followers")} AS followers,
        CASE WHEN regexp_full_match(bdate, '[0-9][0-9]?[.][0-9][0-9]?[.][0-9]{{4}}')
            THEN CAST(right(bdate, 4) AS INT) END AS birth_year
    FROM (SELECT *, {json_object("json")} AS profile, {json_string("profile", "$.bdate")} AS bdate FROM latest)
)"""

UNVISITED_OUTLINKS = f"""
outlinks AS (
    SELECT seq, ts, CAST(place - 1 AS INT) AS friend_pos, {account_id_to_uri_sql("friend")} AS uri
    FROM (
        SELECT seq, ts, unnest(data.friends) AS friend, generate_subscripts(data.friends, 1) AS place
        FROM fetch_log WHERE ok
    )
    WHERE friend IS NOT NULL AND {account_id_to_uri_sql("friend")} NOT IN (SELECT uri FROM visited)
)"""

# Needs heads (id) and edges (src, dst); gives delta_ranks (id, rank).
DELTA_RANKS = """
uniform AS (SELECT 1 / count(*) AS part FROM heads),
shares AS (SELECT src, dst, 0.85::DOUBLE / count(*) OVER (PARTITION BY src) AS share FROM edges),
deltas(step, id, delta) AS (
    SELECT 0, id, (sum(share) - 1) * (SELECT part FROM uniform)
    FROM (SELECT dst AS id, share FROM shares UNION ALL SELECT id, 0.15::DOUBLE FROM heads) GROUP BY id
    UNION ALL
    SELECT step + 1, dst, sum(delta * share) FROM deltas JOIN shares ON src = id WHERE step < 100
    GROUP BY step, dst HAVING abs(sum(delta * share)) > 0.0001 * (SELECT part FROM uniform)
),
delta_ranks AS (SELECT id, sum(delta) + (SELECT part FROM uniform) AS rank FROM deltas GROUP BY id)"""

POSTS = f"""
parsed_lines AS (SELECT *, {json_object("line")} AS post FROM post_lines),
read_lines AS (
    SELECT *,
        {json_integer("post", "$.id")} AS post_id,
        {json_integer("post", "$.user.id")} AS user_id,
        {json_string("post", "$.user.screen_name")} AS screen_name,
        {json_string("post", "$.user.name")} AS user_name,
        {json_string("post", "$.text")} AS text,
        CASE WHEN json_type(post, '$.entities.user_mentions') = 'ARRAY' THEN list_transform(
            json_extract(post, '$.entities.user_mentions[*]'),
            lambda item: {{'id': {json_integer("item", "$.id")}, 'name': {json_string("item", "$.screen_name")}}}
        ) END AS mentions
    FROM parsed_lines
),
judged_lines AS (
    SELECT *, CASE
        WHEN line IS NULL OR line = '' THEN 'blank'
        WHEN post IS NULL THEN 'not_json'
        WHEN post_id IS NOT NULL AND user_id IS NOT NULL AND screen_name IS NOT NULL AND text IS NOT NULL
            AND len(list_filter(mentions, lambda item: item.id IS NULL OR item.name IS NULL)) = 0 THEN 'valid'
        ELSE 'incomplete'
    END AS verdict
    FROM read_lines
),
posts AS (SELECT * FROM judged_lines WHERE verdict = 'valid'),
mentioned AS (
    SELECT line_no, ts, place, user_id AS src, mention.id AS dst, mention.name AS name
    FROM (SELECT *, unnest(mentions) AS mention, generate_subscripts(mentions, 1) AS place FROM posts)
    WHERE mention.id != user_id
)"""

# Needs bases (grp, id, jump) and edges (grp, src, dst); gives biased_ranks (grp, id, rank).
# The groups that stop together are given by the window `together`.
_PERSONALIZED_RANKS_TEMPLATE = """
moves AS (
    SELECT grp, src, dst, 0.9::DOUBLE / count(*) OVER (PARTITION BY grp, src) AS share FROM edges
    UNION ALL
    SELECT DISTINCT grp, id, id, 0 FROM (SELECT grp, unnest([src, dst]) AS id FROM edges)
),
states(step, grp, id, jump, rank, moving) AS (
    SELECT 0, grp, id, coalesce(jump, 0), coalesce(jump, 0), true
    FROM (SELECT grp, src AS id FROM moves WHERE share = 0) LEFT JOIN bases USING (grp, id)
    UNION ALL
    SELECT step + 1, grp, dst, own_jump, received + 0.1::DOUBLE * own_jump,
        bool_or(abs(received + 0.1::DOUBLE * own_jump - previous) > 0.0001) OVER ({together})
    FROM (
        SELECT step, states.grp, dst, sum(rank * share) AS received,
            max(rank) FILTER (share = 0) AS previous, max(jump) FILTER (share = 0) AS own_jump
        FROM states JOIN moves ON moves.grp = states.grp AND src = id WHERE moving GROUP BY ALL
    )
),
biased_ranks AS (SELECT grp, id, jump, rank FROM states WHERE NOT moving)"""

RANKS_WITH_GLOBAL_CONVERGENCE = _PERSONALIZED_RANKS_TEMPLATE.format(together="")


def author_ranks(groups: str = "SELECT 0 AS grp, line_no FROM posts") -> str:
    """author_ranks (grp, user_id, rank), separately over each group of lines."""
    return f"""
grouped_lines AS ({groups}),
edges AS (SELECT DISTINCT grp, src, dst FROM mentioned JOIN grouped_lines USING (line_no)),
bases AS (
    SELECT grp, id, 1 / count(*) OVER (PARTITION BY grp) AS jump
    FROM (SELECT DISTINCT grp, unnest([src, dst]) AS id FROM edges)
),{_PERSONALIZED_RANKS_TEMPLATE.format(together="PARTITION BY grp")},
author_ranks AS (
    SELECT grp, user_id, max(rank) AS rank
    FROM (
        SELECT grp, id AS user_id, rank FROM biased_ranks
        UNION ALL SELECT grp, user_id, 0 FROM posts JOIN grouped_lines USING (line_no)
    )
    GROUP BY ALL
)"""


def ranked_hits_ctes(pattern: str = ASCII_TERM) -> str:
    """posts, vocabulary, weights, query_terms and hits (query_id, line_no, score, position)."""
    return f"""{POSTS},
counts AS (
    SELECT line_no, term, CAST(count(*) AS INT) AS tf
    FROM (SELECT line_no, unnest(regexp_extract_all(lower(text), '{pattern}')) AS term FROM posts) GROUP BY ALL
),
vocabulary AS (
    SELECT term, count(*) AS df, log2((SELECT count(*) FROM posts) / count(*)) AS idf FROM counts GROUP BY term
),
weights AS (
    SELECT line_no, term, tf, coalesce(raw / nullif(sqrt(sum(raw * raw) OVER (PARTITION BY line_no)), 0), 0) AS weight
    FROM (SELECT *, (1 + log2(tf)) * idf AS raw FROM counts JOIN vocabulary USING (term))
),
query_terms AS (
    SELECT query_id, term, coalesce((1 + log2(count(*))) * max(idf), 0) AS raw
    FROM (SELECT query_id, unnest(regexp_extract_all(lower(query_text), '{pattern}')) AS term FROM search_queries)
    LEFT JOIN vocabulary USING (term) GROUP BY ALL
),
hits AS (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, line_no) AS position
    FROM (
        SELECT query_id, line_no, sum(weight * raw / length) AS score
        FROM (SELECT *, sqrt(sum(raw * raw) OVER (PARTITION BY query_id)) AS length FROM query_terms WHERE raw > 0)
        JOIN weights USING (term) GROUP BY ALL
    )
),
full_matches AS (
    SELECT query_id, line_no
    FROM (SELECT *, count(*) OVER (PARTITION BY query_id) AS needed FROM query_terms) JOIN counts USING (term)
    GROUP BY query_id, line_no HAVING count(*) = max(needed)
)"""
