import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from linkwake.llm import queries
from linkwake.llm.labelled import sample_labels
from linkwake.llm.quality import fit_log_ratios, score_quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    runs,
    read_table_rows,
    words_of,
)

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def base_measures(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngram_counts = Counter(runs(words, 3))
    n_repeated = len(
        {
            i + k
            for i, ngram in enumerate(runs(words, 3))
            if ngram_counts[ngram] > 1
            for k in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def make_trusted_ids_df(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "doc_id BIGINT")


def test_scores_edge_case_rows_without_trusted_documents(spark):
    unique_words = [f"w{i}" for i in range(50)]
    texts = [*EDGE_CASE_TEXTS, "a\n \n \na\na \n<b>&", "x y z", "x y z", "la " * 5]
    texts += [" ".join(unique_words), " ".join(unique_words[1:])]
    texts += [" ".join(unique_words + ["la"] * count) for count in (50, 51)]
    docs = documents(spark, ((None, text) for text in texts)).withColumns(
        {"kept": F.lit("old"), "n_words": F.lit(0)}
    )
    rows = (
        score_quality(docs, fit_log_ratios(docs, make_trusted_ids_df(spark, None)))
        .select(*BASE_COLUMNS, "log_ratio", "kept")
        .collect()
    )
    assert rows == [
        (*metrics, 0.0, not metrics[-1]) for metrics in map(base_measures, texts)
    ]


def test_log_ratio_matches_manual_calculation(spark):
    docs = documents(spark, [(1, "a a"), (2, "b!")])
    ratios = fit_log_ratios(docs, make_trusted_ids_df(spark, 1, 1, 7), prior_count=1)
    trusted, untrusted = score_quality(docs, ratios, min_words=1).collect()
    assert trusted.log_ratio == pytest.approx(
        (2 * math.log(3 / 2) + math.log(2 / 1.5)) / 3
    )
    assert untrusted.log_ratio == pytest.approx(math.log(1 / 1.5))
    assert (trusted.kept, untrusted.kept, untrusted.base_failed) == (True, False, False)


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert (
        score_quality(docs, fit_log_ratios(docs, make_trusted_ids_df(spark))).collect()
        == []
    )


def test_label_sample_is_bounded_and_deterministic(spark):
    labels = spark.range(5_000).toDF("doc_id")
    sample = set(sample_labels(labels, 40).collect())
    assert len(sample) == 40 and sample == set(
        sample_labels(labels.repartition(3), 40).collect()
    )


def test_held_out_accuracy(spark, medium_dir):
    docs, labels = (
        queries.read_corpus_table(spark, medium_dir, table)
        for table in ("documents", "labels")
    )
    scored = score_quality(
        docs, fit_log_ratios(docs, labels.filter("quality = 1 AND doc_id % 2 = 0"))
    )
    held_out = scored.join(labels, "doc_id").filter(
        "NOT base_failed AND (quality = 0 OR doc_id % 2 = 1)"
    )
    pass_rates = dict(
        held_out.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.1


def test_quality_report_matches_reference(spark, small_dir):
    expected = [
        (i, *base_measures(text))
        for i, text in read_table_rows(small_dir, "documents", "doc_id", "text")
    ]
    assert sorted(
        queries.quality_report(spark, small_dir)
        .select("doc_id", *BASE_COLUMNS)
        .collect()
    ) == sorted(expected)
