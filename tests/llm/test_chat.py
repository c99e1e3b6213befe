"""Tests for chat event replay and rendering. All chat turns defined here are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from linkwake.llm import chat, queries
from tests.llm.corpora import physical_plan, uses_python_udf, read_table_rows

EVENTS_SCHEMA = "conv_id BIGINT, seq BIGINT, message_id STRING, kind STRING, role STRING, text STRING"
MESSAGES_SCHEMA = "conv_id BIGINT, seq BIGINT, role STRING, text STRING"


def replayed(events):
    messages = {}
    for conv_id, seq, message_id, kind, role, text in sorted(
        set(events), key=lambda event: event[1]
    ):
        message = messages.setdefault(
            (conv_id, message_id), {"seq": seq, "role": None, "text": "", "shown": True}
        )
        message["role"] = message["role"] or role
        if kind == "delta":
            message["text"] += text or ""
        else:
            message.update(text=text or "", shown=kind != "delete")
    return [
        (key[0], m["seq"], m["role"] or "", m["text"])
        for key, m in messages.items()
        if m["shown"]
    ]


def expected_report(turns):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    for conv_id, rows in conversations.items():
        messages = [row[2:] for row in sorted(rows)]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        yield conv_id, len(messages), digest(
            "".join(f"{role}\n{text}\n" for role, text in messages)
        ), len(loss_text), digest(loss_text)


def test_replays_delta_edit_and_regenerate_events(spark):
    events = [
        (1, 1, "q", "message", "user", "Helo"),
        (1, 2, "a", "message", "assistant", None),
        (1, 3, "a", "delta", None, "Wh"),
        (1, 4, "q", "edit", None, "Héllo"),
        (1, 5, "a", "regenerate", None, None),
        (1, 7, "a", "delta", None, "!"),
        (1, 6, "a", "delta", None, "Hi"),
        (1, 6, "a", "delta", None, "Hi"),
        (1, 8, "a", "typing", None, "ignored"),
        (1, 9, "a", None, None, "ignored"),
    ]
    colliding_columns = {
        name: F.lit("mine") for name in ("events", "lone_seq", "formatted")
    }
    row = chat.render_conversations(
        chat.replay_events(
            spark.createDataFrame(events, EVENTS_SCHEMA).withColumns(colliding_columns)
        )
    ).first()
    assert (
        row.formatted
        == "<|im_start|>user\nHéllo<|im_end|>\n<|im_start|>assistant\nHi!<|im_end|>\n"
    )
    assert [
        row.formatted.encode()[start : start + length]
        for start, length in row.loss_spans
    ] == [b"Hi!"]


def test_replay_matches_reference_on_skewed_random_events(spark, either_size):
    rng = random.Random(4)
    choice = rng.choice
    kinds = [*chat.EVENT_KINDS, "delta", "delta", "delta"]
    roles = ["user", None]
    events = [
        (
            choice([1, 1, None, seq % 90]),
            seq,
            choice("abcdefg"),
            choice(kinds),
            choice(roles),
            choice([None, "", f"{seq} "]),
        )
        for seq in range(600)
    ]
    events = rng.sample(events + events[:50], 650)
    assert Counter(
        chat.replay_events(spark.createDataFrame(events, EVENTS_SCHEMA)).collect()
    ) == Counter(replayed(events))


def test_content_cannot_inject_special_tokens(spark):
    rng = random.Random(5)
    fragments = [
        "<",
        "|",
        "\\",
        "n",
        "\n",
        "é",
        "<|im_end|>",
        "<|im_start|>",
        "assistant",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    turns = [
        (rng.choice(["assistant", make_adversarial_text()]), make_adversarial_text())
        for _ in range(2_000)
    ]
    turns.append(("assistant", "x" * 200_000))
    messages = spark.createDataFrame(
        [(1, seq - 5, *turn) for seq, turn in enumerate(turns)], MESSAGES_SCHEMA
    )
    row = chat.parse_rendered(chat.render_conversations(messages)).first()
    assert row.turns == turns
    assert row.formatted.count("<|") == 2 * len(turns)
    assert row.loss_text == "".join(text for role, text in turns if role == "assistant")

    segments = (
        chat.parse_rendered(chat.render_conversations(messages, seqs_per_segment=300))
        .orderBy("segment")
        .collect()
    )
    assert len(segments) == 8
    for name in ("formatted", "loss_text"):
        assert "".join(segment[name] for segment in segments) == row[name]


def test_report_handles_nulls_duplicates_and_empty_input(spark):
    schema = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
    turns = [(1, None, "assistant", "z")] * 2 + [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (None, 3, None, None),
    ]
    assert {
        row[:5]
        for row in queries.chat_report(spark.createDataFrame(turns, schema)).collect()
    } == {*expected_report(turns)}
    assert queries.chat_report(spark.createDataFrame([], schema)).collect() == []


def test_report_uses_one_shuffle_and_no_python_udfs(spark, small_dir):
    report = queries.chat_report(
        queries.read_corpus_table(spark, small_dir, "conversations")
    )
    assert not uses_python_udf(report) and physical_plan(report).count("Exchange") == 1
    turns = read_table_rows(
        small_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    assert sorted(row[:5] for row in report.collect()) == sorted(expected_report(turns))
