"""Corpus pipeline: quality filtering, near-duplicate removal, substring deduplication, decontamination, tokenization.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. `sf_dir` is the directory
containing the documents, labels and benchmark tables. Every stage except the last preserves its input columns,
regardless of their names, and empty input produces empty output. See the operator docstrings for edge cases.

    python corpus_pipeline.py --data tables --out out/corpus
"""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwake.llm import bpe
from linkwake.llm.batches import columns_except
from linkwake.llm.blocks import shuffle_cleanup
from linkwake.llm.decontamination import find_contamination
from linkwake.llm.jaccard import drop_near_duplicates
from linkwake.llm.quality import fit_log_ratios, score_quality
from linkwake.llm.queries import (
    load_default_vocabulary,
    read_corpus_table,
    read_trusted_ids,
)
from linkwake.llm.substrings import remove_repeated_passages
from linkwake.operators.skew import repartition_small_input
from linkwake.session import build_session
from linkwake.sources.files import list_folder, publish
from linkwake.sources.scratch import output_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, short, repetitive or dissimilar to the trusted documents."""
    nested = _nest_columns(repartition_small_input(docs))
    return _unnest_columns(
        score_quality(
            nested, fit_log_ratios(nested, read_trusted_ids(spark, sf_dir))
        ).filter("kept"),
        docs,
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, with one row per id. Rows with a null id are retained."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and drop documents left with no words.

    `n_chars` is recomputed for modified texts. Rows with null or empty text or a null id pass through unchanged.
    """
    cleaned = remove_repeated_passages(_nest_columns(docs)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(F.col("n_removed") > 0, length).otherwise(
            F.col("others.n_chars")
        )
        cleaned = cleaned.withColumn(
            "others", F.col("others").withField("n_chars", n_chars)
        )
    return _unnest_columns(cleaned, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Null and empty texts are retained."""
    flagged = find_contamination(
        _nest_columns(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _unnest_columns(flagged.filter("NOT contaminated"), docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace the `token_ids` and `n_tokens` columns. Null text produces no tokens."""
    return bpe.encode(docs, load_default_vocabulary()).withColumn(
        "n_tokens", F.size("token_ids").cast("bigint")
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", keep_good_quality),
    ("jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stages in order, writing each output as Parquet under the stage's name and reading it back.

    Outputs are published atomically to `out_dir`, which defaults to a new directory in shared storage. Rerunning
    with the same `out_dir` skips completed stages, so use a new directory when the inputs change.
    """
    output_path = output_folder(spark, out_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if name not in list_folder(spark, output_path):
            publish(
                spark, output_path, partial(_write, stage(spark, docs, sf_dir), name)
            )
        docs = spark.read.parquet(f"{output_path}/{name}")
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run or resume the pipeline and print the document count after each stage."""
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "--data",
        required=True,
        help="the folder with the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--out",
        required=True,
        help="the folder for the stages' results; a stopped run resumes there",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    run(spark, args.data, args.out)
    print("documents", read_corpus_table(spark, args.data, "documents").count())
    for name, _ in STAGES:
        print(name, spark.read.parquet(f"{args.out}/{name}").count())


def _write(rows: DataFrame, name: str, staging: str) -> str:
    with shuffle_cleanup(rows.sparkSession):
        rows.write.parquet(staging)
    return name


def _nest_columns(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct to avoid name collisions with columns added by an operator."""
    return docs.select(
        "doc_id", "text", F.struct(*columns_except(docs, ["text"])).alias("others")
    )


def _unnest_columns(rows: DataFrame, original_df: DataFrame) -> DataFrame:
    return rows.select("others.*", "text").select(*columns_except(original_df))


if __name__ == "__main__":
    main()
