import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from linkwake.llm import bpe, queries
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_words

CONFLICTING_COLUMNS = [
    "kept",
    "n_words",
    "n_removed",
    "component_id",
    "contaminated",
    "others",
    "row",
    "block",
    "odd.name",
]


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write synthetic tables with one case per stage; return their directory and the expected output texts."""
    rng = random.Random(11)
    data_dir = tmp_path_factory.mktemp("corpus")
    clean, other, unique, item, prefix = (
        " ".join(random_words(rng, count)) for count in (300, 200, 90, 20, 100)
    )
    passage = " ".join(clean.split()[:60])
    texts = [
        clean,
        other,
        "too short",
        clean,
        f"{other} more",
        f"{unique}\n{passage}",
        passage,
        f"{prefix} {item}",
        None,
    ]
    docs = documents(spark, enumerate(texts)).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    docs.selectExpr("doc_id", "1 AS quality").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    documents(spark, [(1, item)]).toDF("item_id", "text").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir), {0: clean, 1: other, 5: f"{unique}\n"}


def test_pipeline_applies_all_stages(spark, planted):
    data_dir, expected_texts = planted
    rows = bpe.decode(
        corpus_pipeline.run(spark, data_dir), queries.load_default_vocabulary()
    ).collect()
    assert {row.doc_id: row.decoded.decode() for row in rows} == expected_texts
    assert all(
        row.n_chars == len(row.text) and row.n_tokens == len(row.token_ids)
        for row in rows
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, planted, tmp_path, monkeypatch, capsys
):
    calls = []

    def drop_nulls(spark, docs, sf_dir):
        calls.append("first")
        return docs.dropna()

    def fail_once_while_writing(spark, docs, sf_dir):
        calls.append("second")
        return docs.filter(
            "doc_id < 3"
            if calls.count("second") > 1
            else "assert_true(doc_id < 3) IS NULL"
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", drop_nulls), ("second", fail_once_while_writing)],
    )
    with pytest.raises(Exception, match="is not true"):
        corpus_pipeline.run(spark, planted[0], str(tmp_path))
    corpus_pipeline.main(["--data", planted[0], "--out", str(tmp_path)])
    assert calls == ["first", "second", "second"]
    assert capsys.readouterr().out.splitlines() == [
        "documents 9",
        "first 8",
        "second 3",
    ]


@pytest.mark.parametrize("empty", [False, True])
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stages_handle_edge_case_rows(side_by_side, planted, name, empty):
    def check(spark, name, empty):
        data_dir, clean_texts = planted
        rows = [
            *enumerate(EDGE_CASE_TEXTS),
            (50, clean_texts[0]),
            (50, clean_texts[0]),
            (None, clean_texts[1]),
        ]
        docs = documents(spark, [] if empty else rows).withColumn(
            "n_chars", F.lit(None).cast("bigint")
        )
        docs = docs.select(
            *(F.lit("mine").alias(column) for column in CONFLICTING_COLUMNS), "*"
        )
        result = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
        assert result.drop("token_ids", "n_tokens").dtypes == docs.dtypes
        actual = result.collect()
        assert all(
            row[column] == "mine" for row in actual for column in CONFLICTING_COLUMNS
        )
        assert {(row.doc_id, row.text) for row in actual} <= set(rows)
        assert len(actual) == (
            0
            if empty
            else {"quality_rules": 3, "jaccard_join": len(rows) - 1}.get(
                name, len(rows)
            )
        )

    side_by_side(check)
