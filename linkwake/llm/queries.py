"""Corpus jobs that run the operators with their production settings on the tables in one directory.

Each job takes (spark, sf_dir) and reports on every row of its table. Large outputs such as token ids and cleaned texts
are returned as SHA-256 digests so that two runs can be compared cheaply; call the operators to get the full outputs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwake.llm import bpe, chat
from linkwake.llm.decontamination import find_contamination
from linkwake.llm.html_text import extract_main_text
from linkwake.llm.jaccard import jaccard_join
from linkwake.llm.language import identify_language, train_language_model
from linkwake.llm.quality import fit_log_ratios, score_quality
from linkwake.llm.sharding import assign_shards
from linkwake.llm.substrings import remove_repeated_passages
from linkwake.llm.toxicity import score_toxicity, train_toxicity_model
from linkwake.operators.skew import repartition_small_input
from linkwake.sources.inputs import table_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SHARDS = 16


def read_corpus_table(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    """Read all columns of the documents, labels, benchmark, pages or conversations table."""
    return spark.read.parquet(table_path(sf_dir, table))


def load_default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual vocabulary from `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    return bpe.Vocabulary.from_rank_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def read_trusted_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ids of documents that raters labelled as high quality."""
    return (
        read_corpus_table(spark, sf_dir, "labels")
        .filter("quality = 1")
        .select("doc_id")
    )


def token_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    return bpe.encode_and_decode(
        _read_texts(spark, sf_dir), load_default_vocabulary(tokenizer_dir)
    ).selectExpr(
        "doc_id",
        "length(token_ids) DIV 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def shard_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's size, checksum and position in one of 16 shards stratified by source.

    The size includes one separator byte. `law` records that shards are balanced by row count. Changing the shard
    count recomputes all assignments, so `grown_shard` is always null.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    doc_metadata = read_corpus_table(spark, sf_dir, "documents").select(
        "doc_id",
        "source",
        (F.length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(doc_metadata, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "INT(NULL) AS grown_shard",
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and link count (5-word shingles, Jaccard threshold 0.8)."""
    return jaccard_join(read_corpus_table(spark, sf_dir, "documents"))


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 13-grams, and which benchmark items match."""
    return find_contamination(
        _read_texts(spark, sf_dir), read_corpus_table(spark, sf_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "BIGINT(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter decision, using highly rated documents as the trusted text."""
    docs = _read_texts(spark, sf_dir)
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored = score_quality(docs, fit_log_ratios(docs, read_trusted_ids(spark, sf_dir)))
    return scored.select("doc_id", *metric_cols, "base_failed", "kept", "log_ratio")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    pages = repartition_small_input(
        read_corpus_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    )
    return extract_main_text(pages).selectExpr(
        "page_id", "url", "text", "BIGINT(length(text)) AS n_chars"
    )


def chat_report(turns: DataFrame) -> DataFrame:
    """Render conversations (conv_id, turn, role, text), then parse them back and hash the turns and the loss text."""
    return chat.parse_rendered(
        chat.render_conversations(chat.replay_events(chat.events_from_turns(turns)))
    ).selectExpr(
        "conv_id",
        "BIGINT(size(turns)) AS n_turns",
        r"sha2(array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), ''), 256) AS turns_sha256",
        "BIGINT(length(loss_text)) AS loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "BIGINT(length(formatted)) AS formatted_chars",
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are `held_out` of training to measure accuracy."""
    held_out = _in_fold(2, of=4)
    model = train_language_model(
        read_corpus_table(spark, sf_dir, "documents").filter(~held_out)
    )
    predictions = identify_language(_read_texts(spark, sf_dir), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity. A fifth of the documents are `held_out` of training to measure accuracy."""
    held_out = _in_fold(0, of=5)
    docs = _read_texts(spark, sf_dir)
    model = train_toxicity_model(
        docs, read_corpus_table(spark, sf_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def repeated_passage_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; report the removed word count and a digest of the rest."""
    cleaned = remove_repeated_passages(
        read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " "
        )
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repartition_small_input(
        read_corpus_table(spark, sf_dir, "documents")
    ).select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of `doc_id` assigns a row to `fold`. Rows with a null id belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
