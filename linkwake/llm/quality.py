"""Quality filtering: heuristic rules, then a likelihood ratio of hashed n-grams between trusted and raw text.

The ratio is the importance weight of Xie, Santurkar, Ma and Liang (2023). Here it is normalized by the number of
n-grams and compared with a fixed threshold instead of being used to resample, so filtering is deterministic.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwake.llm.batches import chunk_slices, segment_sums, with_computed_columns
from linkwake.llm.labelled import sample_labels
from linkwake.llm.words import (
    ALPHANUMERIC_OR_PUNCTUATION,
    Words,
    split_words,
    is_code_point_start,
)

_NGRAM_SIZES = (1, 2)
_REPEAT_WINDOW = 3
# Symbols that are rare in prose but common in menus, tables and markup.
_SYMBOLS = b"#*$%&|<>"
_METRICS_SCHEMA = (
    "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT, "
    "log_ratio DOUBLE"
)


def fit_log_ratios(
    docs: DataFrame,
    trusted_ids: DataFrame,
    num_buckets: int = 1 << 16,
    prior_count: float = 5.0,
    max_trusted_docs: int = 1_000_000,
) -> np.ndarray:
    """Estimate log P(bucket | trusted) - log P(bucket | raw) for each n-gram hash bucket, in one pass over `docs`.

    The n-grams are unigrams and bigrams, where a token is a word or a run of punctuation. The raw multinomial counts
    all documents. The trusted one counts those in `trusted_ids`, downsampled by hash to `max_trusted_docs` if there
    are more. Both are scaled to the size of the trusted text and smoothed by adding `prior_count` to each bucket, so
    buckets with little evidence have ratios near 0. Without any trusted text all ratios are 0. Null ids match nothing,
    and trusted ids are deduplicated.
    """
    trusted = sample_labels(
        trusted_ids.select("doc_id", F.lit(True).alias("trusted")).distinct(),
        max_trusted_docs,
    )
    labelled = (
        docs.select("doc_id", "text")
        .join(trusted, "doc_id", "left")
        .selectExpr("text", "trusted IS NOT NULL")
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros((2, num_buckets), np.int64)
        for batch in batches:
            is_trusted = batch["trusted"].to_numpy(zero_copy_only=False)
            for part in chunk_slices(batch["text"]):
                buckets, text_indices = _hash_ngrams(batch["text"][part], num_buckets)
                raw += np.bincount(buckets, minlength=num_buckets)
                target += np.bincount(
                    buckets[is_trusted[part][text_indices]], minlength=num_buckets
                )
        nonzero = np.flatnonzero(raw)
        yield pa.record_batch(
            {"bucket": nonzero, "raw": raw[nonzero], "target": target[nonzero]}
        )

    partial_counts = labelled.toDF("text", "trusted").mapInArrow(
        count_ngrams, "bucket BIGINT, raw BIGINT, target BIGINT"
    )
    totals = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )
    raw, target = (
        np.bincount(totals["bucket"], totals[name], num_buckets)
        for name in ("raw", "target")
    )
    return np.log(target + prior_count) - np.log(
        raw * target.sum() / max(raw.sum(), 1) + prior_count
    )


def score_quality(
    docs: DataFrame,
    log_ratios: np.ndarray,
    threshold: float = -0.4,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add quality metrics and filter flags to every document, without a shuffle. Words are split on ASCII whitespace.

    - n_words, word_chars: the number of words and of code points in them;
    - n_symbols: the number of characters among `#*$%&|<>`;
    - n_dup_lines: the number of non-blank lines that duplicate an earlier line;
    - n_repeat_words: the number of words covered by a trigram that occurs more than once;
    - log_ratio: the mean of `log_ratios` (see `fit_log_ratios`) over the text's n-grams;
    - base_failed: true if there are fewer than `min_words` words or more than `max_repeat_percent` are repeated;
    - kept: true if the base rules pass and log_ratio is at least `threshold`.

    Ordinary text is about equally likely under both models; the default rejects text whose n-grams are 1.5 times as
    likely in the raw corpus. All metrics are 0 for null or empty text. Long texts are not truncated, identical texts
    get identical results, and empty input gives empty output. Existing columns with the output names are replaced.
    """
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_metrics(chunks: Iterator[pa.Array]) -> Iterator[tuple]:
        for chunk in chunks:
            buckets, text_indices = _hash_ngrams(chunk, len(broadcast_ratios.value))
            totals = np.bincount(
                text_indices, broadcast_ratios.value[buckets], len(chunk)
            )
            yield *_compute_base_metrics(split_words(chunk)), totals / np.maximum(
                np.bincount(text_indices, None, len(chunk)), 1
            )

    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    return (
        with_computed_columns(
            docs.drop("base_failed", "kept"), "text", _METRICS_SCHEMA, compute_metrics
        )
        .withColumn("base_failed", (F.col("n_words") < min_words) | is_repetitive)
        .withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= threshold))
    )


def _hash_ngrams(texts: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and source text index of every n-gram."""
    tokens = split_words(texts, ALPHANUMERIC_OR_PUNCTUATION)
    starts, text_indices = zip(*(tokens.windows(size) for size in _NGRAM_SIZES))
    fingerprints = np.concatenate(
        [tokens.fingerprints(*window_args) for window_args in zip(starts, _NGRAM_SIZES)]
    )
    return (fingerprints % np.uint64(num_buckets)).view(np.int64), np.concatenate(
        text_indices
    )


def _compute_base_metrics(words: Words) -> tuple:
    is_symbol = np.frombuffer(
        words.data.translate(bytes(value in _SYMBOLS for value in range(256))), bool
    )
    return (
        words.counts,
        segment_sums(
            words.in_word & is_code_point_start(words.data), words.byte_bounds
        ),
        segment_sums(is_symbol, words.byte_bounds),
        [
            _count_duplicate_lines(words.data[start:end])
            for start, end in pairwise(words.byte_bounds.tolist())
        ],
        _count_repeated_words(words),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    starts, text_indices = words.windows(_REPEAT_WINDOW)
    per_text_keys = words.fingerprints(starts, _REPEAT_WINDOW) + text_indices.view(
        np.uint64
    )
    _, inverse, occurrences = np.unique(
        per_text_keys, return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[
        starts[occurrences[inverse] > 1][:, None] + np.arange(_REPEAT_WINDOW)
    ] = True
    return segment_sums(is_repeated, words.bounds)
