import hashlib
import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linkwake.llm import queries
from linkwake.llm.decontamination import find_contamination
from linkwake.llm.window_index import WindowIndex
from linkwake.llm.words import split_words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    lower,
    physical_plan,
    random_words,
    runs,
    read_table_rows,
)

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"
SMALL_VOCAB_STRATEGY = st.sampled_from(["a", "aa", "é"])


def normalize_and_tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def brute_force_contamination(rows, items, window_words=13):
    """Yield (doc_id, n_words, n_hit, item_ids, contaminated) using an inverted index of all benchmark n-grams."""
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = normalize_and_tokenize(text)
        for ngram in runs(words, min(len(words), window_words)) if words else ():
            items_by_ngram[ngram].add(item_id)
    sizes = {len(ngram) for ngram in items_by_ngram}
    for doc_id, text in rows:
        words = normalize_and_tokenize(text)
        matches = [
            (i, ngram)
            for size in sizes
            for i, ngram in enumerate(runs(words, size))
            if ngram in items_by_ngram
        ]
        n_hit = len({i + k for i, ngram in matches for k in range(len(ngram))})
        ids = sorted(
            {
                str(item)
                for _, ngram in matches
                for item in items_by_ngram[ngram]
                if item is not None
            }
        )
        yield doc_id, len(words), n_hit, ids, n_hit > 0 and 20 * n_hit >= len(words)


@pytest.mark.parametrize("automaton_bytes", [10**6, 3_000, 400])
def test_detects_injected_benchmark_items(spark, automaton_bytes):
    rng = random.Random(3)
    passages = [random_words(rng, 30) for _ in range(4)]
    items = [(8 + i, " ".join(words)) for i, words in enumerate(passages)] + [
        (9, "short one"),
        (None, "nameless item"),
    ]
    items += [
        (20, " ".join(passages[0][5:25])),
        (21, None),
        (22, "?!"),
        (23, "one"),
        (23, "one"),
    ]
    texts = [
        ", ".join(words[a:b]).replace("a", "A")
        for words in passages
        for a, b in [(0, 30), (3, 15), (3, 16)]
    ]
    texts += [
        " ".join(passages[1][:13] + ["pad"] * count) for count in (247, 248)
    ] + EDGE_CASE_TEXTS
    texts += [
        "ends short",
        "one begins",
        "someone shorts ones",
        "a NAMELESS-item",
        " ".join(passages[2] + passages[3]),
    ] * 2
    rows = list(enumerate(texts))
    benchmark = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    result = find_contamination(
        documents(spark, rows), benchmark, automaton_bytes=automaton_bytes
    )
    actual = (
        result.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
        .orderBy("doc_id")
        .collect()
    )
    assert actual == list(brute_force_contamination(rows, items))


@given(
    st.lists(st.lists(SMALL_VOCAB_STRATEGY, min_size=1, max_size=30), max_size=5),
    st.lists(st.lists(SMALL_VOCAB_STRATEGY, max_size=40), max_size=5),
    st.integers(1, 13),
)
@settings(deadline=None, database=None, max_examples=500)
def test_window_index_has_no_false_positives_or_negatives(passages, texts, size):
    def to_words(word_lists):
        return split_words(
            pa.array([" ".join(words) for words in word_lists], pa.string())
        )

    texts = texts + [words[1:] for words in passages]
    words = to_words(texts)
    hits = WindowIndex.of(to_words(passages), size).find(words)
    assert {
        (text_id, start - words.bounds[text_id], n)
        for start, _, text_id, passage_ids in zip(*hits)
        for n in passage_ids
    } == {
        (text_id, start, n)
        for n, passage in enumerate(passages)
        for text_id in range(len(texts))
        for start, ngram in enumerate(runs(texts[text_id], min(size, len(passage))))
        if ngram in runs(passage, len(ngram))
    }


def test_finds_every_ngram_of_long_item_in_one_scan(spark):
    words = random_words(random.Random(4), 2_100)
    items = [(1, " ".join(words))]
    rows = list(enumerate(map(" ".join, runs(words, 13))))
    benchmark = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    result = find_contamination(
        documents(spark, rows), benchmark, automaton_bytes=2 * len(items[0][1])
    )
    assert "FileScan" not in physical_plan(result)
    assert result.select("n_hit", "item_ids").collect() == [(13, ["1"])] * len(rows)


def test_hit_spans_use_original_text_offsets(spark):
    # Synthetic question-answer benchmark item.
    benchmark = spark.createDataFrame(
        [("q", "Où est la gare?", "Tout droit")], ["item_id", "question", "answer"]
    )
    text = "😀 Voilà:  Où  EST\nla gare ?! Ça va... tout-droit."
    result = find_contamination(
        documents(spark, [(0, "é" * 9), (1, text)]).coalesce(1),
        benchmark,
        ["question", "answer"],
    )
    assert "Exchange" not in physical_plan(result)
    spans = result.collect()[1].hit_spans
    assert [text[span.start : span.end] for span in spans] == [
        "Où  EST\nla gare",
        "tout-droit",
    ]


def test_handles_empty_input_and_column_name_collisions(spark):
    docs = documents(spark, [(None, "a b")]).withColumns(
        {"n_hit": F.lit("old"), "row": F.lit("mine")}
    )
    empty_benchmark, benchmark = (
        spark.createDataFrame(items, BENCHMARK_SCHEMA) for items in ([], [(1, "a")])
    )
    assert find_contamination(docs, empty_benchmark).collect() == [
        (None, "a b", "mine", 2, 0, [], [], False)
    ]
    assert find_contamination(documents(spark, []), benchmark).collect() == []


def test_contamination_report_matches_reference(spark, medium_dir):
    rows = read_table_rows(medium_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, n_hit, ids, contaminated in brute_force_contamination(
            rows, read_table_rows(medium_dir, "benchmark", "item_id", "text")
        )
    ]
    assert any(row[-1] for row in expected)
    assert sorted(queries.contamination_report(spark, medium_dir).collect()) == sorted(
        expected
    )
