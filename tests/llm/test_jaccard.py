import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkwake.llm import jaccard, metric_join, queries
from linkwake.llm.jaccard import drop_near_duplicates, jaccard_join
from linkwake.llm.voronoi import Geometry
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    lower,
    random_words,
    runs,
    read_table_rows,
    words_of,
)


def shingles(text):
    words = words_of(lower(text))
    return set(runs(words, min(len(words), 5))) if words else set()


def brute_force_components(sets, percent=80):
    """Return (id, size, component, link count) for each set using all-pairs Jaccard similarity."""
    component, links = {i: i for i in sets}, dict.fromkeys(sets, 0)
    for (i, a), (j, b) in combinations(sets.items(), 2):
        if (overlap := len(a & b)) and 100 * overlap >= percent * (
            len(a) + len(b) - overlap
        ):
            links[i] += 1
            links[j] += 1
            low, high = sorted((component[i], component[j]))
            if low != high:
                component = {k: low if c == high else c for k, c in component.items()}
    return sorted((i, len(sets[i]), component[i], links[i]) for i in sets)


def make_near_duplicate_corpus():
    """Generate exact and near duplicates, a chain of overlapping texts, templated pages and unrelated texts."""
    rng = random.Random(1)
    base = random_words(rng, 160)
    template = random_words(rng, 100)
    chain_words = random_words(rng, 400)
    texts = [base] * 20 + [
        apply_random_edits(rng, base, rng.randint(1, 5)) for _ in range(60)
    ]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 6)]
    texts += [template + random_words(rng, rng.randint(5, 30)) for _ in range(40)]
    texts += [random_words(rng, rng.randint(1, 60)) for _ in range(30)]
    texts = (
        [" ".join(words) for words in texts]
        + EDGE_CASE_TEXTS * 2
        + ["ONE", "ÉÉN twee drie"]
    )
    return list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


@pytest.mark.parametrize(
    "percent, count_links", [(80, True), (80, False), (50, True), (100, True)]
)
def test_matches_brute_force_with_small_blocks(side_by_side, percent, count_links):
    def check(spark, percent, count_links):
        rows = make_near_duplicate_corpus()
        result = jaccard_join(
            documents(spark, rows),
            percent / 100,
            5,
            count_links,
            block_bytes=15_000,
            slice_sets=8,
        )
        expected = brute_force_components(
            {i: shingles(text) for i, text in rows}, percent
        )
        assert sorted(result.collect()) == [row[: 3 + count_links] for row in expected]

    side_by_side(check, as_if_large=True)


@pytest.mark.parametrize("slice_sets", [16, 1_000])
def test_recursive_join_matches_brute_force(spark, monkeypatch, slice_sets):
    rng, depths = random.Random(2), []
    sets = {
        i: set(range(start := rng.randrange(400), start + rng.randint(45, 55)))
        for i in range(300)
    }
    rows = [
        ("all", i, 1, len(s), np.array(sorted(s), np.uint64).tobytes())
        for i, s in sets.items()
    ]
    members = spark.createDataFrame(
        rows,
        "region STRING, set_id BIGINT, copies BIGINT, size BIGINT, elements BINARY",
    )
    original = metric_join._place_around_pivots
    monkeypatch.setattr(
        metric_join,
        "_place_around_pivots",
        lambda *args: depths.append(args[2]) or original(*args),
    )
    links = (
        metric_join.join_regions(members, Geometry(Fraction(4, 5)), slice_sets)
        .groupBy("set_id")
        .sum("links")
    )
    assert dict(links.collect()) == {
        i: count for i, _, _, count in brute_force_components(sets) if count
    }
    assert len(depths) >= 3 if slice_sets == 16 else not depths


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(104)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:84])), (3, " ".join(words[21:]))]
    assert sorted(jaccard_join(documents(spark, rows)).collect()) == [
        (1, 100, 1, 1),
        (2, 80, 1, 1),
        (3, 79, 3, 0),
    ]


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    rows = [
        (None, "a b"),
        (None, "a b"),
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (3, "a b"),
        (3, "z"),
    ]
    rows += [(4, None), (5, None)]
    docs = documents(spark, rows).withColumns(
        {name: F.lit("mine") for name in ("component_id", "row", "place")}
    )
    expected = [
        (None, "a b"),
        (None, "a b"),
        (1, "a b"),
        (3, "z"),
        (4, None),
        (5, None),
    ]
    assert drop_near_duplicates(docs).orderBy("doc_id").collect() == [
        row + ("mine",) * 3 for row in expected
    ]


def test_skewed_id_is_deduplicated_before_block_processing(
    spark, as_if_large, monkeypatch
):
    counts, original = [], jaccard._profiles
    monkeypatch.setattr(
        jaccard,
        "_profiles",
        lambda docs, *args: counts.append(docs.count()) or original(docs, *args),
    )
    rows = [(5, f"text {n:03}") for n in range(200)] + [
        (9, "Text 199"),
        (2, "text 000"),
    ]
    assert sorted(jaccard_join(documents(spark, rows)).collect()) == [
        (2, 1, 2, 0),
        (5, 1, 5, 1),
        (9, 1, 5, 1),
    ]
    assert counts == [3]


def test_handles_empty_input(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


def test_near_duplicate_components_match_brute_force(spark, small_dir):
    sets = {
        doc_id: shingles(text)
        for doc_id, text in read_table_rows(small_dir, "documents", "doc_id", "text")
    }
    assert sorted(
        queries.near_duplicate_components(spark, small_dir).collect()
    ) == brute_force_components(sets)
