"""Small input tables covering edge cases. All accounts, posts and corrupted texts are synthetic test data."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from linkwake.functions.times import DAY, HOUR, MINUTE, SECOND

MIDNIGHT = 19_800 * DAY
START = MIDNIGHT - HOUR
HOT_ACCOUNT_ID = 7
ACCOUNT_IDS = [HOT_ACCOUNT_ID, -13, 0, 2**63 - 1, 4_000_000_000_123, *range(100, 145)]
WORDS = [
    "kelp",
    "reef",
    "tide",
    "gull",
    "brine",
    "dune",
    "mast",
    "keel",
    "cove",
    "x_1",
    "42",
    "café",
    "море",
    "naïve",
]
WORDS += ["long" * 10]

_TIME = pa.timestamp("us", "UTC")
_LONG = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_PROFILE = pa.struct(
    {"id": _LONG, "name": _TEXT, "friends": pa.list_(_LONG), "json": _TEXT}
)
_LINE_COLUMNS = {"line_no": _LONG, "line": _TEXT}
TABLE_SCHEMAS = {
    "start_ids": {"list_pos": _LONG, "account_id": _LONG},
    "frontier": {"seq": _LONG, "ts": _TIME, "uri": _TEXT},
    "api_responses": {
        "call_id": _LONG,
        "account_id": _LONG,
        "kind": _TEXT,
        "called_at": _TIME,
        "latency_ms": _INT,
        "status": _INT,
        "body": _TEXT,
    },
    "fetch_log": {
        "seq": _LONG,
        "ts": _TIME,
        "uri": _TEXT,
        "crawl_date": _LONG,
        "ok": pa.bool_(),
        "data": _PROFILE,
        "error_msg": _TEXT,
    },
    "visited": {"uri": _TEXT, "crawl_date": _LONG},
    "page_lines": _LINE_COLUMNS,
    "link_lines": _LINE_COLUMNS,
    "adjacency_lines": _LINE_COLUMNS,
    "post_lines": {"line_no": _LONG, "ts": _TIME, "line": _TEXT},
    "search_queries": {"query_id": _LONG, "query_text": _TEXT, "topic": _TEXT},
    "search_judgments": {"query_id": _LONG, "line_no": _LONG, "relevant": _INT},
}

_EDGE_CASE_URIS = [
    "SN://ID101",
    "sn://id/102/",
    "sn://id00103",
    "sn://id-0",
    "sn://id",
    "",
    "sn://id+5",
    "sn://id104 ",
]
_EDGE_CASE_URIS += [
    "sn://id105\n",
    "sn://id1.0",
    "sn://id9223372036854775808",
    "sn://club3",
    "😀n://id106",
    "sn://id١٢",
]
_EDGE_CASE_LINES = [
    None,
    "",
    " 100 101",
    "# 100 101",
    "1.5 100",
    "99999999999999999999 100",
    "100\t101",
    "+100 101",
    "-",
]


def write_part_file(
    folder: Path, table: str, rows: list[tuple], piece: int = 0
) -> None:
    """Write one Parquet part file to a table's directory."""
    path = folder / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(TABLE_SCHEMAS[table], row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(TABLE_SCHEMAS[table])),
        path / f"piece-{piece}.parquet",
    )


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables, leaving any missing from `tables` empty."""
    for table in TABLE_SCHEMAS:
        write_part_file(folder, table, tables.get(table, []))
    return str(folder)


def post(post_id, author_id, text, mentions=(), **user) -> str:
    return json.dumps(
        {
            "id": post_id,
            "text": text,
            "user": {"id": author_id, "screen_name": f"user{author_id}", **user},
            "entities": {
                "user_mentions": [
                    {"id": id_, "screen_name": f"Seen{i % 2}"}
                    for i, id_ in enumerate(mentions)
                ]
            },
        }
    )


def make_skewed_tables() -> dict[str, list[tuple]]:
    """Generate tables where one hot key holds about a third of the rows, unordered by sequence number or time."""
    rng = random.Random(5)
    posts = _number_and_shuffle(rng, _make_post_lines(rng))
    judgments = [
        (rng.randint(0, 9), rng.choice(posts)[0], rng.choice([0, 1, 1, None]))
        for _ in range(300)
    ]
    visited = [f"sn://id{id_}" for id_ in range(100, 145, 6)]
    visited += ["sn://id/101", "sn://id0107", "sn://club3", "sn://id999"]
    return {
        "start_ids": _number_and_shuffle(
            rng, [(id_,) for id_ in [100, 101, None, -13, 555, *[HOT_ACCOUNT_ID] * 18]]
        ),
        "frontier": _number_and_shuffle(
            rng,
            [(_time(rng), _random_uri(rng)) for _ in range(290)] + [(START, None)] * 5,
        ),
        "api_responses": _make_api_responses(rng),
        "fetch_log": _number_and_shuffle(rng, _make_fetch_log_rows(rng)),
        "visited": [
            (uri, rng.choice([1, START - 40 * DAY, START - DAY])) for uri in visited
        ],
        "page_lines": _make_line_rows(
            rng, [*map(str, ACCOUNT_IDS[:40]), "0100", "101 extra field", "900"]
        ),
        "link_lines": _make_line_rows(rng, _make_link_lines(rng)),
        "adjacency_lines": _make_line_rows(rng, _make_adjacency_lines(rng)),
        "post_lines": posts,
        "search_queries": [
            (query_id, *query) for query_id, query in enumerate(_QUERIES, 1)
        ],
        "search_judgments": judgments + judgments[:30] + [(1, -5, 1)],
    }


_QUERIES = [
    ("kelp", "sea"),
    ("REEF, tide!", "sea"),
    ("mast mast keel", "ship"),
    ("kelp unheard", "lost"),
    ("tracked gull", None),
    ("tracked", "all"),
    ("МОРЕ café", None),
    ("solitary", None),
    ("", "none"),
    ("?!", None),
    (None, None),
    ("kelp", None),
]


def _number_and_shuffle(rng, rows):
    row_ids = rng.sample(range(-3, 3 * len(rows)), len(rows))
    numbered_rows = [(row_id, *row) for row_id, row in zip(row_ids, rows)]
    return rng.sample(numbered_rows, len(numbered_rows))


def _make_line_rows(rng, lines):
    return _number_and_shuffle(rng, [(line,) for line in lines + _EDGE_CASE_LINES])


def _random_account_id(rng):
    return HOT_ACCOUNT_ID if rng.random() < 1 / 3 else rng.choice(ACCOUNT_IDS)


def _random_uri(rng):
    return (
        rng.choice(_EDGE_CASE_URIS)
        if rng.random() < 0.12
        else f"sn://id{_random_account_id(rng)}"
    )


def _time(rng):
    """Sample a timestamp from bursts around midnight, often on or adjacent to a window boundary."""
    offset = rng.choice([0, 0, 3 * MINUTE, 58 * MINUTE, HOUR, 2 * HOUR, 5 * HOUR])
    return (
        START
        + offset
        + rng.choice([0, 5, 30, 60, 120]) * SECOND
        + rng.choice([0, 0, 1, -1, rng.randrange(SECOND)])
    )


def _random_friend_ids(rng, account_id):
    return [
        _random_account_id(rng)
        for _ in range(45 if account_id == HOT_ACCOUNT_ID else rng.randrange(8))
    ]


def _make_api_responses(rng):
    bad_bodies = [
        None,
        "",
        "<html>",
        "[]",
        "null",
        '{"response":[1,2',
        '{"response":[1]} x',
        '{"response":{}}',
    ]
    bad_bodies += [
        '{"response":[1,null]}',
        '{"response":[1.0]}',
        '{"response":["1"]}',
        '{"response":[]}',
        "{}",
    ]
    bad_bodies += [
        '{"response":[{"first_name":1,"last_name":"B"}]}',
        '{"response":[1],"error":null}',
    ]
    bad_bodies += [
        '{"error":{"error_code":6}}',
        '{"error":{"error_code":"6"}}',
        '{"response":[9223372036854775808]}',
    ]
    calls = []
    for account_id in ACCOUNT_IDS[:-3] + [HOT_ACCOUNT_ID] * 20 + ACCOUNT_IDS[5:15]:
        called_at = _time(rng)
        for kind in ("profile", "friends", "wall")[
            rng.random() < 0.05 : 2 + (rng.random() < 0.05)
        ]:
            profile = [
                {
                    "first_name": rng.choice(["Ab", " É ", ""]),
                    "last_name": f"Я{account_id}",
                },
                5,
            ]
            body = json.dumps(
                {
                    "response": (
                        profile
                        if kind == "profile"
                        else _random_friend_ids(rng, account_id)
                    )
                }
            )
            latency_ms = (
                1001
                if account_id == 110
                else rng.choice([None, 1000, rng.randrange(900)])
            )
            status = (
                rng.choice([None, 503])
                if rng.random() < 0.05 and account_id != HOT_ACCOUNT_ID
                else 200
            )
            calls.append(
                (
                    account_id,
                    kind,
                    called_at + rng.choice([0, SECOND, SECOND + 1]),
                    latency_ms,
                    status,
                    body,
                )
            )
    for body in bad_bodies:
        calls += [
            (rng.choice(ACCOUNT_IDS[30:]), kind, _time(rng), 5, 200, body)
            for kind in ("profile", "friends")
        ]
    numbered_rows = _number_and_shuffle(rng, calls)
    return numbered_rows + numbered_rows[:25]


def _make_fetch_log_rows(rng):
    errors = [
        "timed out: slow",
        "timed out",
        "Timed out: x",
        "io: timed out",
        " IO : reset",
        ": none",
        "",
        None,
    ]
    profiles = [
        None,
        '{"sex":1,"bdate":"1.2',
        "[1]",
        '{"sex":"1","country":1.0,"city":null,"counters":[1],"bdate":5}',
    ]
    profiles += [
        '{"sex":2,"country":3,"city":-4,"bdate":"1.12.1990","counters":{"followers":8}}',
        '{"bdate":"1.12"}',
    ]
    rows = []
    for _ in range(230):
        account_id = _random_account_id(rng)
        fetched_at = _time(rng)
        arrived_at = fetched_at + rng.choice(
            [0, 0, 0, 0, -SECOND, 10 * MINUTE, 10 * MINUTE + 1, 2 * HOUR]
        )
        if rng.random() < (0.7 if fetched_at < START + MINUTE else 0.2):
            rows.append(
                (
                    arrived_at,
                    _random_uri(rng),
                    fetched_at,
                    False,
                    None,
                    rng.choice(errors),
                )
            )
        else:
            friends = (
                None
                if rng.random() < 0.08
                else _random_friend_ids(rng, account_id) + [None] * (rng.random() < 0.2)
            )
            name = rng.choice(["Ab Cd", "Ab Cd", "ab cd", None])
            data = {
                "id": account_id,
                "name": name,
                "friends": friends,
                "json": rng.choice(profiles),
            }
            rows.append(
                (arrived_at, f"sn://id{account_id}", fetched_at, True, data, None)
            )
    for account_id, friends in [(800, [801]), (802, [802])]:
        rows += [
            (
                START,
                f"sn://id{account_id}",
                START,
                True,
                {"id": account_id, "friends": friends},
                None,
            )
        ]
    rows += [(START, "sn://id803", START, True, None, None)]
    rows += [(START, "sn://id804", START, True, {"friends": [805]}, None)]
    rows += [
        (
            START,
            "sn://id806",
            START,
            False,
            {"id": 806, "name": "Ghost", "friends": [807]},
            "io: late",
        )
    ]
    return rows + [(row[0] + MINUTE, *row[1:]) for row in rows[:25]]


def _make_link_lines(rng):
    links = [
        f"{_random_account_id(rng)} {_random_account_id(rng)}{rng.choice(['', '', ' ', ' 2 nav'])}"
        for _ in range(150)
    ]
    cycle_links = [
        "100 300",
        "300 301",
        "301 302",
        "302 300",
        "101 310",
        "310 310",
        "320 321",
        "321 320",
        "321 102",
    ]
    return (
        links
        + cycle_links
        + [f"{HOT_ACCOUNT_ID} 0100"] * 20
        + ["100  101", "100", "100 x", "103 330"]
    )


def _make_adjacency_lines(rng):
    lines = [
        " ".join(map(str, [src, *_random_friend_ids(rng, src), 600]))
        for src in ACCOUNT_IDS[:25] + [HOT_ACCOUNT_ID, 100]
    ]
    return lines + ["500", "501 501 100  ", "100  101", "100 101 n/a"]


def _make_post_lines(rng):
    lines = []
    for i in range(110):
        words = [
            rng.choice([word, word.upper(), f"#{word}!"])
            for word in rng.choices(WORDS, k=rng.randrange(6))
        ]
        mentions = [_random_account_id(rng) for _ in range(rng.randrange(4))]
        user_fields = rng.choice(
            [
                {},
                {"name": "Ann Example"},
                {"name": 5},
                {"name": None},
                {"screen_name": "Renamed"},
            ]
        )
        lines.append(
            post(
                2**62 + i,
                _random_account_id(rng),
                " ".join(["Tracked", *words, "😀"]),
                mentions,
                **user_fields,
            )
        )
    lines += lines[:8]
    lines += [
        post(1, 900, "tracked solitary"),
        post(2, 901, "tracked", [901]),
        post(3, 902, "tracked " * 900),
    ]
    valid = post(4, 100, "tracked kelp")
    lines += [
        None,
        "",
        " ",
        "reconnecting",
        "{}",
        "[]",
        valid[:-5],
        valid + " x",
        valid + valid,
        f"[{valid}]",
        f" {valid}\n",
    ]
    lines += [
        post("5", 100, "a"),
        post(5.0, 100, "a"),
        post(5, "100", "a"),
        post(5, 100, 7),
        post(5, 100, None),
    ]
    lines += [
        post(5, 100, "a", [None]),
        post(2**63, 100, "a"),
        valid.replace("[]", "[1]"),
        valid.replace("[]", "{}"),
    ]
    return [(_time(rng), line) for line in lines]
