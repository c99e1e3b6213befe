import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkwake.llm import kneser_ney, queries
from linkwake.llm.toxicity import score_toxicity, train_toxicity_model
from tests.conftest import sample_dir
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_words

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def reference_kneser_ney_probability(ngram, counts):
    """Compute the interpolated Kneser-Ney probability from its recursive definition."""
    if not ngram:
        return 0.5**kneser_ney.SYMBOL_BITS
    lower_order_prob = reference_kneser_ney_probability(
        ngram[1:], Counter(observed[1:] for observed in counts)
    )
    successor_counts = [
        count
        for observed, count in counts.items()
        if observed[:-1] == ngram[:-1] and count
    ]
    if not successor_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - 0.75, 0) + 0.75 * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def test_kneser_ney_probabilities_match_reference_and_sum_to_one():
    def pack_bigrams(bigrams):
        return np.array(
            [context << kneser_ney.SYMBOL_BITS | word for context, word in bigrams]
        )

    rng = random.Random(9)
    observed = sorted({(rng.randrange(8), rng.randrange(12)) for _ in range(50)})
    counts = np.array([[rng.randint(0, 4) for _ in observed] for _ in range(2)])
    levels = kneser_ney.estimate_levels(pack_bigrams(observed), counts)
    for context in range(9):
        bigrams = [(context, word) for word in range(13)]
        for class_counts, probs in zip(
            counts, np.exp(kneser_ney.log_probabilities(levels, pack_bigrams(bigrams)))
        ):
            bigram_counts = +Counter(dict(zip(observed, class_counts)))
            assert probs == pytest.approx(
                [
                    reference_kneser_ney_probability(bigram, bigram_counts)
                    for bigram in bigrams
                ],
                rel=1e-5,
            )
            n_unseen_words = 2**kneser_ney.SYMBOL_BITS - len(bigrams)
            assert probs.sum() + n_unseen_words * probs[-1] == pytest.approx(
                1, rel=1e-5
            )


def test_detects_toxic_phrase_of_benign_words(spark):
    rng = random.Random(12)
    vocabulary = [*random_words(rng, 200), "get", "lost"]

    # The texts are synthetic test data.
    def make_text(toxic):
        return " ".join(
            rng.choices(vocabulary, k=30)
            + (["get", "lost"] if toxic else ["lost", "get"])
        )

    labels = [(i, int(i % 4 == 0)) for i in range(400)]
    docs = documents(spark, ((i, make_text(toxic)) for i, toxic in labels))
    model = train_toxicity_model(
        docs, spark.createDataFrame(labels[:360], LABELS_SCHEMA), max_ngrams=2_000
    )
    assert len(model.levels[-1][0]) <= 2_001
    assert [
        int(row.score >= 0.5) for row in score_toxicity(docs, model).collect()[360:]
    ] == [1, 0, 0, 0] * 10


@pytest.mark.parametrize("max_ngrams", [1, 300])
def test_scores_are_independent_of_ngram_broadcast_limit(
    spark, monkeypatch, as_if_large, max_ngrams
):
    rng = random.Random(13)
    vocabulary = random_words(rng, 80)

    # The texts and insults are synthetic test data.
    def make_text(toxic):
        return " ".join(
            rng.choices(vocabulary, k=30) + [f"zorgwump{rng.randrange(3)}"] * toxic
        )

    def train_and_score(max_ngrams):
        model = train_toxicity_model(
            docs,
            spark.createDataFrame(labels[:160], LABELS_SCHEMA),
            max_ngrams=max_ngrams,
        )
        scored = score_toxicity(docs, model).orderBy("doc_id", "text")
        return np.array(
            scored.select(
                "ordinary_log_likelihood", "toxic_log_likelihood", "score"
            ).collect()
        )

    labels = [(i, int(i % 4 == 0)) for i in range(200)]
    rows = [(i, make_text(toxic)) for i, toxic in labels]
    docs = documents(
        spark, rows + rows[-3:] + [(None, text) for text in EDGE_CASE_TEXTS]
    ).repartition(3)
    # Force multiple blocks, shards and shard replicas to simulate a large corpus.
    for name, value in {
        "BLOCK_BYTES": 5_000,
        "_PAIRS_PER_SHARD": 700,
        "_TEXT_BYTES_PER_TASK": 10_000,
    }.items():
        monkeypatch.setattr(f"linkwake.llm.pair_model.{name}", value)
    assert train_and_score(max_ngrams) == pytest.approx(
        train_and_score(1_000_000), abs=1e-6
    )


def test_detects_insults_case_insensitively_and_at_end_of_long_texts(spark):
    rng = random.Random(10)
    vocabulary = random_words(rng, 300)

    # The insult is a synthetic placeholder.
    def make_text(toxic, n_words=80, suffixes=("", "s", "ish")):
        insults = [
            f"zorgwump{rng.choice(suffixes)}"
            for _ in range(toxic * (1 + n_words // 40))
        ]
        return " ".join(rng.choices(vocabulary, k=n_words) + insults)

    train_rows = [(i, make_text(i % 5 == 0)) for i in range(300)]
    repeated_text = " ".join(random_words(rng, 60, "pqrstu"))
    train_rows += [(i, f"{repeated_text} zorgwump") for i in range(300, 1300, 5)] + [
        (None, "zorgwump"),
        (1, None),
    ]
    labels = [(i, int(i % 5 == 0)) for i in range(1300)] + [
        (None, 1),
        (2, None),
        (0, 0),
        (5, 1),
    ]
    model = train_toxicity_model(
        documents(spark, train_rows), spark.createDataFrame(labels, LABELS_SCHEMA)
    )

    cases = [
        (toxic, make_text(toxic, n_words, ["S!", "ISH,"]))
        for toxic in (0, 1)
        for n_words in (5, 80, 20_000)
    ]
    cases += [(0, text) for text in [repeated_text, *EDGE_CASE_TEXTS]] + cases[:4]
    scored = score_toxicity(
        documents(spark, cases).withColumn("score", F.lit("old")), model
    ).collect()
    assert [int(row.score >= 0.5) for row in scored] == [toxic for toxic, _ in cases]


@pytest.mark.parametrize(
    "labels, toxic", [([], False), ([(1, 0)], False), ([(1, 1)], True)]
)
def test_handles_single_class_or_empty_labels(spark, labels, toxic):
    docs = documents(spark, [(1, "some text"), (2, "other words"), (3, None)])
    model = train_toxicity_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    (score,) = {row.score for row in score_toxicity(docs, model).collect()}
    assert math.isfinite(score) and (score >= 0.5) == toxic
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_held_out_accuracy(spark):
    large_dir = sample_dir("sf0.1")
    labels = queries.read_corpus_table(spark, large_dir, "labels")
    held_out = (
        queries.toxicity_scores(spark, large_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    # Exclude low-quality toxic texts: in the sample, noise has often replaced the words that made them toxic.
    confusion_matrix = Counter(
        held_out.filter("quality = 1 OR toxic = 0")
        .select("toxic", "predicted")
        .collect()
    )
    assert (
        confusion_matrix[1, 1]
        >= 0.9 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]
