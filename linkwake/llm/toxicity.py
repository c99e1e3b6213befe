"""Toxicity scoring with two Kneser-Ney word bigram models, one for toxic and one for ordinary (non-toxic) text.

Abuse is typically a few words in a long text, and with two independently estimated models that signal would be lost in
the noise of all other counts. N-grams that are too rare or too evenly distributed to separate the classes therefore get
the same pooled count, and so the same backoff counts, in both models. Only discriminative n-grams are counted by class.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwake.llm.batches import (
    chunk_slices,
    run_starts,
    segment_sums,
    with_computed_columns,
)
from linkwake.llm.blocks import materialize_and_release_shuffles
from linkwake.llm.kneser_ney import SYMBOL_BITS
from linkwake.llm.labelled import sample_labels
from linkwake.llm.pair_model import PairModel, estimate_pair_model, with_log_likelihoods
from linkwake.llm.words import ALPHANUMERIC, split_words
from linkwake.sources.scratch import disposable_scratch, materialize

_COUNT_COLUMNS = ("ordinary", "toxic", "ordinary_docs", "toxic_docs")
_TEXT_INDEX_BITS = 63 - 2 * SYMBOL_BITS
# Reserved symbols that no word hashes to. A bigram starting with _NO_WORD encodes a unigram.
_NO_WORD, _TEXT_START = 0, 1
_SIGNATURE_WORDS = 5
# Per-word log ratios span orders of magnitude, so values beyond this scale are compressed logarithmically.
_RATIO_UNIT = 0.01


@dataclass(frozen=True)
class ToxicityModel(PairModel):
    """Per-class language models and the logistic calibration that maps their per-word log ratio to a probability."""

    slope: float = 0.0
    intercept: float = -1.0


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled_docs: int = 1_000_000,
    max_ngrams: int = 1_000_000,
    min_g_statistic: float = 14.0,
    min_lift: float = 16.0,
) -> ToxicityModel:
    """Train a model on the full text of the documents listed in `labels` (doc_id, toxic as 0 or 1).

    Labels are hash-sampled down to `max_labelled_docs`, and documents with the same label are approximately
    deduplicated. A unigram or bigram is discriminative if toxic documents contain it at least `min_lift` times as often
    as ordinary ones, with a G statistic of at least `min_g_statistic`. The model includes every bigram. Up to
    `max_ngrams` frequent ones are broadcast and the rest are looked up in a table in the shared directory, so that
    limit affects only the cost of scoring.

    Null ids and labels are ignored, and a document with conflicting labels is treated as toxic. With fewer than two
    classes, every text gets the same score.
    """
    doc_labels = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("max(BOOLEAN(toxic)) AS toxic"))
    )
    texts = docs.select("doc_id", "text")
    deduplicated_labels = _deduplicate_by_minhash(
        texts.join(sample_labels(doc_labels, max_labelled_docs), "doc_id")
    )
    examples = texts.join(
        F.broadcast(materialize(deduplicated_labels)), "doc_id"
    ).select("text", "toxic")

    partial_counts = examples.mapInArrow(
        _count_ngrams,
        ", ".join(f"{name} BIGINT" for name in ("ngram", *_COUNT_COLUMNS)),
    )
    with disposable_scratch(docs.sparkSession):
        counts = materialize_and_release_shuffles(
            partial_counts.groupBy("ngram").agg(
                *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
            )
        )
        bigrams = _class_counts(counts, min_g_statistic, min_lift)
        model = ToxicityModel(
            **vars(estimate_pair_model(bigrams, ("ordinary", "toxic"), max_ngrams))
        )

    by_evidence = with_log_likelihoods(examples, model, _extract_bigrams).groupBy(
        F.round(_evidence(), 2).alias("evidence")
    )
    histogram = (
        by_evidence.agg(F.count_if("toxic"), F.count("*")).orderBy("evidence").collect()
    )
    return _calibrate(model, *np.array(histogram, float).T) if histogram else model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add per-word `ordinary_log_likelihood` and `toxic_log_likelihood` and a `score` from 0 to 1 for each full text.

    ASCII case, ASCII punctuation and spacing are ignored. A text that is null or has no words gets log-likelihoods of 0
    and the score for zero evidence. Identical texts get the same score. Only `text` is read, and existing output
    columns are replaced. A model with stored bigrams scans `docs` more than once and joins the scores back to its rows.
    """
    log_odds = model.slope * _evidence() + model.intercept
    with_likelihoods = with_log_likelihoods(docs.drop("score"), model, _extract_bigrams)
    return with_likelihoods.withColumn("score", 1 / (1 + F.exp(-log_odds)))


def _extract_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bigram ending at each word and the offsets that delimit each text's bigrams."""
    words = split_words(texts, ALPHANUMERIC, lower=True)
    hashes = words.fingerprints(np.arange(len(words.starts)), 1) >> np.uint64(
        64 - SYMBOL_BITS
    )
    symbols = np.maximum(hashes.view(np.int64), _TEXT_START + 1)
    previous = np.roll(symbols, 1)
    previous[words.bounds[:-1][words.counts > 0]] = _TEXT_START
    return previous << SYMBOL_BITS | symbols, words.bounds


def _deduplicate_by_minhash(labelled_docs: DataFrame) -> DataFrame:
    """Return (doc_id, toxic) for one document per label and MinHash signature, which most near duplicates share.

    Without deduplication, every n-gram of a heavily duplicated toxic text would appear discriminative.
    """

    def compute_signatures(chunks: Iterator[pa.Array]) -> Iterator[list[np.ndarray]]:
        for chunk in chunks:
            words = split_words(chunk, ALPHANUMERIC, lower=True)
            signatures = words.fingerprints(
                words.bounds[:-1], np.minimum(words.counts, _SIGNATURE_WORDS)
            )
            window_starts, text_indices = words.windows(_SIGNATURE_WORDS)
            np.minimum.at(
                signatures,
                text_indices,
                words.fingerprints(window_starts, _SIGNATURE_WORDS),
            )
            yield [signatures.view(np.int64)]

    with_signatures = with_computed_columns(
        labelled_docs, "text", "signature BIGINT", compute_signatures
    )
    return (
        with_signatures.groupBy("signature", "toxic")
        .agg(F.min("doc_id").alias("doc_id"))
        .drop("signature")
        .distinct()
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-class term and document frequencies of unigrams and bigrams for each chunk of (text, toxic) rows."""
    for batch in batches:
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        for chunk_slice in chunk_slices(batch["text"]):
            bigrams, offsets = _extract_bigrams(batch["text"][chunk_slice])
            ngrams = np.stack([bigrams, bigrams % (1 << SYMBOL_BITS)])
            text_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            packed_keys, term_freqs = np.unique(
                ngrams << _TEXT_INDEX_BITS | text_indices, return_counts=True
            )
            ngrams, toxic = (
                packed_keys >> _TEXT_INDEX_BITS,
                is_toxic[chunk_slice][packed_keys & (1 << _TEXT_INDEX_BITS) - 1],
            )
            run_offsets = np.append(run_starts(ngrams), len(ngrams))
            counts = (
                segment_sums(values, run_offsets)
                for values in (term_freqs * ~toxic, term_freqs * toxic, ~toxic, toxic)
            )
            yield pa.record_batch(
                [ngrams[run_offsets[:-1]], *counts], names=["ngram", *_COUNT_COLUMNS]
            )


def _class_counts(
    counts: DataFrame, min_g_statistic: float, min_lift: float
) -> DataFrame:
    """Return (ngram, frequency, ordinary, toxic) for every bigram, with class counts scaled to the total word count.

    A bigram that is discriminative or ends in a discriminative word has per-class counts. Others use the pooled count.
    """
    is_unigram = F.shiftright("ngram", SYMBOL_BITS) == _NO_WORD
    totals = (
        counts.filter(is_unigram)
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        .first()
        .asDict()
    )
    if all(totals.values()):
        scales = {
            name: (totals["ordinary"] + totals["toxic"]) / totals[name]
            for name in ("ordinary", "toxic")
        }
        is_discriminative = _is_discriminative(
            totals["ordinary_docs"], totals["toxic_docs"], min_g_statistic, min_lift
        )
    else:
        scales, is_discriminative = {"ordinary": 1.0, "toxic": 1.0}, F.lit(False)

    toxic_words = F.broadcast(
        materialize(
            counts.filter(is_unigram & is_discriminative).selectExpr("ngram AS word")
        )
    )
    ends_in_word = F.col("ngram") % (1 << SYMBOL_BITS) == F.col("word")
    bigrams = counts.filter(~is_unigram).join(toxic_words, ends_in_word, "left")
    pooled = F.col("ordinary") + F.col("toxic")
    bigrams = bigrams.withColumns(
        {"telling": is_discriminative | F.col("word").isNotNull(), "frequency": pooled}
    )
    by_class = (
        F.when(F.col("telling"), F.col(n) * scale).otherwise(pooled).alias(n)
        for n, scale in scales.items()
    )
    return bigrams.select("ngram", "frequency", *by_class)


def _is_discriminative(
    ordinary_total: int, toxic_total: int, min_g_statistic: float, min_lift: float
) -> Column:
    """Check the lift and G-test thresholds, using document frequencies so that one repetitive text cannot dominate."""
    ordinary = F.col("ordinary_docs")
    toxic = F.col("toxic_docs")
    ordinary_rate = ordinary / ordinary_total
    toxic_rate = toxic / toxic_total
    rate = (ordinary + toxic) / (ordinary_total + toxic_total)
    log_ratio = toxic * F.zeroifnull(F.ln(toxic_rate / rate)) + ordinary * F.zeroifnull(
        F.ln(ordinary_rate / rate)
    )
    return (toxic_rate >= min_lift * ordinary_rate) & (2 * log_ratio >= min_g_statistic)


def _evidence() -> Column:
    return F.asinh(
        (F.col("toxic_log_likelihood") - F.col("ordinary_log_likelihood")) / _RATIO_UNIT
    )


def _calibrate(
    model: ToxicityModel, evidence: np.ndarray, n_toxic: np.ndarray, n_docs: np.ndarray
) -> ToxicityModel:
    """Fit the logistic calibration to a histogram of evidence values, using the smoothed targets of Platt (1999)."""
    n_ordinary = n_docs - n_toxic
    targets = n_toxic * (n_toxic.sum() + 1) / (n_toxic.sum() + 2) + n_ordinary / (
        n_ordinary.sum() + 2
    )
    features = np.column_stack([evidence, np.ones(len(evidence))])
    # Using a fixed upper bound on the Hessian converges more slowly than Newton's method, but cannot overshoot.
    inverse_hessian_bound = np.linalg.pinv(features.T * n_docs / 4 @ features)
    weights = np.zeros(2)
    for _ in range(2_000):
        weights += (
            inverse_hessian_bound
            @ features.T
            @ (targets - n_docs / (1 + np.exp(-features @ weights)))
        )
    return replace(model, slope=float(weights[0]), intercept=float(weights[1]))
