"""Test that models beat simple baselines on held-out data. Posts generated here are synthetic."""

import math
import random
import statistics
from collections import Counter, defaultdict

import pytest

from linkwake.operators.models.friendships import build_link_examples
from linkwake.plans import models
from linkwake.plans.search_sql import JUDGED_PAIRS, SEARCH_PAGED_EXPORT, TFIDF_INDEX
from linkwake.plans.shared_sql import FRIEND_GRAPH, POSTS
from tests import brute_force, made_up
from tests.comparing import sql_rows


def post_lines(texts):
    return [
        (line_no, made_up.START, made_up.post(line_no, 1, text))
        for line_no, text in enumerate(texts)
    ]


def transform_friends(fetch_log, transform):
    """Return the fetch log with `transform(account, friends)` applied to each profile's friend list."""
    return [
        (
            (
                *row[:5],
                row[5] | {"friends": transform(row[5]["id"], row[5]["friends"] or [])},
                row[6],
            )
            if row[5] and "id" in row[5]
            else row
        )
        for row in fetch_log
    ]


def test_relevance_model_beats_mean_baseline_and_scores_unjudged_hits(
    spark, medium_dir, tmp_path
):
    rows = models.search_relevance_model(spark, medium_dir, str(tmp_path)).collect()
    assert sorted(row[:3] for row in rows) == sql_rows(
        medium_dir, f"WITH {POSTS},{JUDGED_PAIRS} FROM judged_pairs"
    )
    assert all(
        0 < row.probability < 1 and row.held_out == (row.line_no % 5 == 0)
        for row in rows
    )
    mean_label = statistics.mean(row.label for row in rows if not row.held_out)

    def log_loss(predict):
        return -sum(
            math.log(predict(row) if row.label else 1 - predict(row))
            for row in rows
            if row.held_out
        )

    assert log_loss(lambda row: row.probability) <= 0.9 * log_loss(
        lambda row: mean_label
    )

    judged = {(row.query_id, row.line_no): row.probability for row in rows}
    reranked = models.search_by_relevance(
        spark, medium_dir, model_dir=str(tmp_path), count=10**6
    ).collect()
    scored = {(row.query_id, row.line_no): row.probability for row in reranked}
    assert sorted(scored) == sql_rows(
        medium_dir, f"SELECT query_id, line_no FROM ({SEARCH_PAGED_EXPORT})"
    )
    assert all(
        scored[pair] == pytest.approx(judged[pair])
        for pair in judged.keys() & scored.keys()
    )


def test_held_out_labels_do_not_leak_into_relevance_model(spark, odd_dir, tmp_path):
    tables = made_up.make_skewed_tables()
    tables["search_judgments"] = [
        (query_id, line_no, label if line_no % 5 or label is None else 1 - label)
        for query_id, line_no, label in tables["search_judgments"]
    ]
    original, perturbed = (
        {
            (row.query_id, row.line_no): row.probability
            for row in models.search_relevance_model(spark, path).collect()
        }
        for path in (odd_dir, made_up.write_tables(tmp_path, tables))
    )
    assert original and original == pytest.approx(perturbed)


def test_topics_are_more_cohesive_than_an_arbitrary_grouping(
    spark, medium_dir, tmp_path
):
    clusters = dict(
        models.post_topic_clusters(spark, medium_dir, str(tmp_path)).collect()
    )
    weights = [
        (line_no, term, weight)
        for line_no, term, _, weight in sql_rows(medium_dir, TFIDF_INDEX)
        if weight > 0
    ]

    def cohesion(get_cluster):
        cluster_sums = defaultdict(Counter)
        for line_no, term, weight in weights:
            cluster_sums[get_cluster(line_no)][term] += weight
        return sum(math.hypot(*vector.values()) for vector in cluster_sums.values())

    assert {line for line, cluster in clusters.items() if cluster is not None} == {
        line for line, _, _ in weights
    }
    assert cohesion(clusters.get) >= 1.3 * cohesion(lambda line_no: line_no % 8)
    report = spark.read.parquet(str(tmp_path / "topics")).collect()
    assert {row.cluster_id: row.posts for row in report} == {
        n: list(clusters.values()).count(n) for n in range(8)
    }
    assert all(row.leading_terms for row in report)


def test_eight_distinct_texts_fill_all_clusters_and_duplicates_share_a_cluster(
    spark, tmp_path
):
    texts = [f"tracked kelp{' kelp' * repeats} reef" for repeats in range(8)]
    data_dir = made_up.write_tables(
        tmp_path, {"post_lines": post_lines(texts * 3 + ["tracked"])}
    )
    clusters = [
        cluster
        for _, cluster in sorted(models.post_topic_clusters(spark, data_dir).collect())
    ]
    assert sorted(clusters[:8]) == list(range(8))
    assert clusters == clusters[:8] * 3 + [None]


@pytest.mark.parametrize("reposts", [0, 5_000])
def test_latent_search_finds_related_posts_without_term_overlap(
    spark, tmp_path, reposts
):
    rng = random.Random(6)
    topic_terms = [
        [f"{topic}{i}" for i in range(12)] for topic in ("sea", "hill", "town")
    ]
    texts = [
        " ".join(rng.sample(topic_terms[line_no % 3], 4)) for line_no in range(300)
    ]
    lines = post_lines(texts + ["", "?!"] + [texts[2]] * reposts)
    queries = [
        (0, "sea3", None),
        (1, "HILL7 unheard", None),
        (2, "unheard", None),
        (3, None, None),
    ]
    data_dir = made_up.write_tables(
        tmp_path, {"post_lines": lines, "search_queries": queries}
    )
    rows = models.search_latent_semantic(
        spark, data_dir, dimensions=3, count=100
    ).collect()
    assert sorted((row.query_id, row.line_no) for row in rows) == [
        (q, n) for q in (0, 1) for n in range(q, 300, 3)
    ]
    assert all(
        row.shares_term == (("sea3", "hill7")[row.query_id] in lines[row.line_no][2])
        for row in rows
    )


def test_friend_count_model_beats_median_baseline(spark, medium_dir):
    rows = models.crawl_yield_model(spark, medium_dir).collect()
    assert sorted(row[:1] for row in rows) == sql_rows(
        medium_dir, f"WITH {FRIEND_GRAPH} FROM members"
    )
    assert all(0 <= row.predicted_friends < math.inf for row in rows)
    fetched = [row for row in rows if row.friend_count is not None]
    median = statistics.median(row.friend_count for row in fetched if not row.held_out)
    error = sum(
        abs(row.friend_count - row.predicted_friends) for row in fetched if row.held_out
    )
    assert error <= 0.7 * sum(
        abs(row.friend_count - median) for row in fetched if row.held_out
    )


def test_held_out_friend_lists_do_not_leak_into_friend_count_model(
    spark, odd_dir, tmp_path
):
    log = transform_friends(
        made_up.make_skewed_tables()["fetch_log"],
        lambda id_, ids: ids if id_ % 5 else ids + made_up.ACCOUNT_IDS[5:20],
    )
    original, perturbed = (
        {
            row.account_id: row.predicted_friends
            for row in models.crawl_yield_model(spark, path).collect()
        }
        for path in (odd_dir, made_up.write_tables(tmp_path, {"fetch_log": log}))
    )
    assert original == pytest.approx(
        {account: perturbed[account] for account in original}
    )


def test_link_model_recovers_held_out_friendships(spark, medium_dir):
    edges = set(sql_rows(medium_dir, f"WITH {FRIEND_GRAPH} FROM edges"))
    held_out = {(src, dst) for src, dst in edges if str(src)[-1] == str(dst)[-1]}
    train_edges = edges - held_out
    rows = models.friend_link_model(spark, medium_dir).collect()
    by_account = defaultdict(list)
    for row in rows:
        pair = row.account_id, row.candidate_id
        assert (
            pair[0] != pair[1]
            and pair not in train_edges
            and row.hidden == (pair in held_out)
            and 0 < row.score < 1
        )
        by_account[row.account_id].append((-row.score, row.candidate_id, row.position))
    assert all(
        [row[2] for row in sorted(top_k)] == list(range(1, 11))[: len(top_k)]
        for top_k in by_account.values()
    )
    suggested = brute_force.top_two_hop_candidates(train_edges, 10)
    baseline = sum(
        (account, candidate) in held_out
        for account in suggested
        for candidate in suggested[account]
    )
    assert sum(row.hidden for row in rows) >= 0.9 * baseline


def test_sampling_keeps_and_reweights_all_examples_of_sampled_accounts(
    spark, medium_dir
):
    edges_df = spark.createDataFrame(
        sql_rows(medium_dir, f"WITH {FRIEND_GRAPH} FROM edges"),
        "src BIGINT, dst BIGINT",
    )
    full, sample = (
        build_link_examples(edges_df, max_paths).drop("allocation").collect()
        for max_paths in (10**9, 40_000)
    )
    accounts = {row.account_id for row in sample}
    assert 0 < len(sample) < len(full) / 2
    assert {row[:-1] for row in sample} == {
        row[:-1] for row in full if row.account_id in accounts
    }
    assert sum(row.weight for row in sample) == pytest.approx(len(full), rel=0.25)


def test_held_out_friendships_do_not_leak_into_link_model(spark, odd_dir, tmp_path):
    def drop_held_out_friends(account, friends):
        return [friend for friend in friends if str(friend)[-1] != str(account)[-1]]

    log = transform_friends(
        made_up.make_skewed_tables()["fetch_log"], drop_held_out_friends
    )
    original, perturbed = (
        {
            (row.account_id, row.position): row.score
            for row in models.friend_link_model(spark, path).collect()
        }
        for path in (odd_dir, made_up.write_tables(tmp_path, {"fetch_log": log}))
    )
    assert original and original == pytest.approx(perturbed)


@pytest.mark.parametrize(
    "job",
    [
        models.search_relevance_model,
        models.post_topic_clusters,
        models.search_latent_semantic,
        models.crawl_yield_model,
        models.friend_link_model,
    ],
)
def test_empty_training_data_returns_no_rows(spark, job, empty_dir):
    assert job(spark, empty_dir).collect() == []
