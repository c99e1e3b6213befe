import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from linkwake.llm import queries
from linkwake.llm.substrings import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_words,
    runs,
    read_table_rows,
    words_of,
)


def brute_force_substring_dedup(rows, size):
    """Yield (doc_id, word count, removed positions, remaining text) using an index of all n-grams."""
    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in runs(words_of(text), size) if doc_id is not None else ():
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    for doc_id, text in rows:
        words = words_of(text)
        starts = [
            i
            for i, ngram in enumerate(runs(words, size))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed = frozenset(i for start in starts for i in range(start, start + size))
        yield doc_id, len(words), removed, " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def assert_matches_brute_force(spark, rows, size, **options):
    def normalize_row(row):
        removed = frozenset(i for span in row.duplicate_spans for i in range(*span))
        assert len(removed) == row.n_removed
        return row.doc_id, row.n_words, removed, " ".join(words_of(row.text))

    result = remove_repeated_passages(documents(spark, rows), size, **options).collect()
    assert Counter(map(normalize_row, result)) == Counter(
        brute_force_substring_dedup(rows, size)
    )


@pytest.mark.parametrize(
    "size, block_bytes", [(50, 4_000), (50, 10**7), (7, 9_000), (1, 30_000)]
)
def test_matches_brute_force_on_overlapping_passages(side_by_side, size, block_bytes):
    def check(spark, size, block_bytes):
        rng = random.Random(size)
        source = random_words(rng, 1500)

        def sample_span():
            start = rng.randrange(1400)
            return source[start : start + rng.choice([49, 50, 51, 120])] + random_words(
                rng, rng.randint(0, 3)
            )

        texts = [sample_span() + sample_span() + sample_span() for _ in range(60)] + [
            apply_random_edits(rng, source, 9) for _ in range(3)
        ]
        texts += [rng.choices("ab", k=90) for _ in range(10)] + [
            ["la"] * n for n in (49, 50, 51, 300, 700)
        ]
        texts = [
            "".join(word + rng.choice(" \n\t") for word in words) for words in texts
        ] + EDGE_CASE_TEXTS * 2
        rows = [(rng.randrange(-150, 150), text) for text in texts + texts[:5]] + [
            (None, texts[0])
        ] * 2
        assert_matches_brute_force(
            spark, rows + rows[:3], size, block_bytes=block_bytes
        )

    side_by_side(check, as_if_large=True)


def test_removes_duplicate_spanning_factor_boundary(spark):
    rows = [(1, "a b c d"), (2, "c d e"), (3, "x\na b c d e  y\n")]
    result = (
        remove_repeated_passages(documents(spark, rows), 3).filter("doc_id = 3").first()
    )
    assert (result.text, result.duplicate_spans) == ("x\ny\n", [(1, 6)])


@pytest.mark.parametrize("crowded_id", [None, 7])
def test_duplicate_or_null_ids_do_not_skew_partitions(side_by_side, crowded_id):
    def check(spark, crowded_id):
        rng = random.Random(3)
        passage = random_words(rng, 12)
        texts = [" ".join(random_words(rng, 5) + passage) for _ in range(300)]
        rows = [(1, texts[0]), *((crowded_id, text) for text in texts), (9, texts[1])]
        assert_matches_brute_force(spark, rows, 10, block_bytes=2_000)
        result = remove_repeated_passages(documents(spark, rows), 10, block_bytes=2_000)
        assert (
            max(Counter(result.select(F.spark_partition_id()).collect()).values()) < 200
        )

    side_by_side(check, as_if_large=True)


def test_handles_null_text_conflicting_columns_and_empty_input(spark):
    conflicting_columns = {name: F.lit("mine") for name in ("block", "row", "n_words")}
    result = (
        remove_repeated_passages(
            documents(spark, [(1, None)]).withColumns(conflicting_columns)
        )
        .first()
        .asDict()
    )
    assert result == dict(
        doc_id=1,
        block="mine",
        row="mine",
        text=None,
        n_words=0,
        n_removed=0,
        duplicate_spans=[],
    )
    assert_matches_brute_force(spark, [], 50)


def test_repeated_passage_report_matches_brute_force(spark, medium_dir):
    expected = [
        (
            doc_id,
            n_words,
            len(removed),
            hashlib.sha256(deduped_text.encode()).hexdigest(),
        )
        for doc_id, n_words, removed, deduped_text in brute_force_substring_dedup(
            read_table_rows(medium_dir, "documents", "doc_id", "text"), 50
        )
    ]
    assert sorted(
        queries.repeated_passage_report(spark, medium_dir).collect()
    ) == sorted(expected)
