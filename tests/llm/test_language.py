import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkwake.llm import queries
from linkwake.llm.language import identify_language, subword_bag, train_language_model
from tests.llm.corpora import documents, random_words

LABELLED_SCHEMA = "lang STRING, text STRING"
# Synthetic languages with overlapping alphabets.
ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "абвгдежз"}


def random_text(rng, language, n_words=30):
    return " ".join(random_words(rng, n_words, ALPHABETS[language]))


@pytest.fixture(scope="module")
def lessons(spark):
    rng = random.Random(6)
    rows = [
        (language, random_text(rng, language))
        for language in ["aa"] * 300 + ["bb"] * 60 + ["cc"] * 20
    ]
    return spark.createDataFrame(
        rows + rows[:1] * 100 + [(None, "text"), ("dd", None), ("dd", "123")],
        LABELLED_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(lessons):
    return train_language_model(lessons, max_docs=150)


def test_subwords_do_not_cross_word_boundaries():
    assert len(subword_bag("ab")[0]) == len(
        {"a", "b", " a", "ab", "b ", " ab", "ab ", " ab "}
    )
    for ordered, shuffled in zip(subword_bag("ab cde"), subword_bag("CDE,  12 ab!")):
        assert np.array_equal(ordered, shuffled)


def test_classifies_unseen_and_edge_case_texts(spark, model):
    rng = random.Random(7)
    cases = [
        (language, random_text(rng, language))
        for language in ALPHABETS
        for _ in range(10)
    ]
    cases += [
        ("bb", random_text(rng, "aa", 500) + " " + random_text(rng, "bb", 20_000)),
        *cases[:2],
    ]
    cases += [("und", text) for text in (None, "", " 12 ?! 😀")]
    docs = documents(spark, ((None, text) for _, text in cases))
    conflicting_columns = {name: F.lit("mine") for name in ("score", "logits", "row")}
    rows = identify_language(docs.withColumns(conflicting_columns), model).collect()
    assert [(row.lang_pred, row.rejected) for row in rows] == [
        (language, language == "und") for language, _ in cases
    ]
    assert all(0 <= row.score <= 1 and row.logits == row.row == "mine" for row in rows)


def test_rejects_unknown_script(spark, model):
    row = identify_language(
        documents(spark, [(1, "αυτό το κείμενο είναι γραμμένο σε άλλη γλώσσα")]), model
    ).first()
    assert row.rejected and row.lang_pred in ALPHABETS


def test_rejects_indistinguishable_languages(spark):
    rng = random.Random(8)
    rows = [
        (label, random_text(rng, language))
        for label, language in [("x", "aa"), ("y", "aa"), ("z", "cc")] * 200
    ]
    ambiguous_model = train_language_model(spark.createDataFrame(rows, LABELLED_SCHEMA))
    unseen_docs = documents(
        spark, enumerate(random_text(rng, language) for language in ["aa", "cc"] * 50)
    )
    rejected = [
        row.rejected
        for row in identify_language(unseen_docs, ambiguous_model).collect()
    ]
    assert sum(rejected[::2]) >= 40 and sum(rejected[1::2]) <= 2


def test_training_is_independent_of_partitioning(lessons, model):
    assert np.array_equal(
        train_language_model(lessons.repartition(3), max_docs=150).embeddings,
        model.embeddings,
    )


def test_handles_empty_training_and_prediction_inputs(spark, model):
    empty_model = train_language_model(spark.createDataFrame([], LABELLED_SCHEMA))
    assert identify_language(
        documents(spark, [(1, "text")]), empty_model
    ).collect() == [(1, "text", "und", 0.0, True)]
    assert identify_language(documents(spark, []), model).collect() == []


def test_held_out_accuracy(spark, medium_dir):
    docs = queries.read_corpus_table(spark, medium_dir, "documents")
    held_out = (
        queries.language_predictions(spark, medium_dir)
        .filter("held_out")
        .join(docs, "doc_id")
        .collect()
    )
    assert len(held_out) > 200
    assert np.mean([row.lang_pred == row.lang for row in held_out]) >= 0.98
