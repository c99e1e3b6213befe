"""Physical plan tests for properties that do not affect results but matter at scale."""

import re

from pyspark.sql import functions as F

from linkwake.operators.crawl.profiles import get_latest_profiles
from linkwake.operators.graph.messaging import open_graph
from linkwake.operators.ordering import top_per_group
from linkwake.operators.text.store import SearchStore
from linkwake.plans.fetch_log import profile_name_history
from linkwake.plans.posts import read_posts
from linkwake.plans.search import build_search_store
from linkwake.plans.search_sql import SEARCH_WITH_AUTHOR_RANK
from linkwake.sources.inputs import read_lines, read_table
from linkwake.sources.scratch import checkpoint
from linkwake.sources.tables import HistoryTable
from tests.comparing import assert_matches_sql


def get_query_plan(df, capsys, mode="simple"):
    df.explain(mode)
    return capsys.readouterr().out


def test_graph_iteration_shuffles_only_messages(spark, capsys):
    edges = spark.range(60_000).selectExpr("id % 900 AS src", "id % 777 AS dst")
    with open_graph(edges) as graph:

        def iterate(state):
            return (
                graph.send(state, rank=F.col("rank"))
                .groupBy("id")
                .agg(F.sum("rank").alias("rank"))
            )

        cached_shuffles = get_query_plan(graph.lists.select("*"), capsys).count(
            "Exchange"
        )
        state = checkpoint(iterate(spark.range(900).withColumn("rank", F.lit(1.0))))
        assert (
            get_query_plan(iterate(state), capsys).count("Exchange")
            == cached_shuffles + 1
        )


def test_top_per_group_applies_partial_limit_before_shuffle(spark, capsys):
    df = spark.range(100).selectExpr("id % 3 AS key", "id")
    plan = get_query_plan(top_per_group(df, ["key"], ["id"], 5), capsys)
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_post_json_fields_are_parsed_once(spark, small_dir, capsys):
    plan = get_query_plan(
        read_posts(spark, small_dir).filter("user_id > 0 AND text != ''"), capsys
    )
    assert (
        len(
            re.findall(
                r"from_json\(StructField\(items,ArrayType\(StructType\(StructField\(id,",
                plan,
            )
        )
        == 1
    )


def test_unused_profile_fields_are_pruned(spark, small_dir, capsys):
    friend_lists = get_latest_profiles(
        read_table(spark, small_dir, "fetch_log"), "friends"
    )
    assert "data:struct<id:bigint,friends:array<bigint>>" in get_query_plan(
        friend_lists, capsys, "formatted"
    )
    history_plan = get_query_plan(
        profile_name_history(spark, small_dir), capsys, "formatted"
    )
    assert (
        "data:struct<id:bigint,name:string>" in history_plan
        and "IsNotNull(data.id)" in history_plan
    )


def test_history_lookback_reads_only_parts_within_margin(spark, tmp_path, capsys):
    history = HistoryTable(spark, str(tmp_path), "ts TIMESTAMP", "ts")
    for name, start in {"far": -50, "near": 88, "current": 100, "later": 101}.items():
        history.append(
            spark.range(start, start + 10, numPartitions=1).selectExpr(
                "timestamp_micros(id) AS ts"
            ),
            name,
        )
    assert history.earlier_rows_near("current", margin=2) is None
    df = history.earlier_rows_near("current", margin=4)
    assert len(df.inputFiles()) == 1 and sorted(
        df.select(F.unix_micros("ts")).collect()
    ) == [(96,), (97,)]
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(ts",
        get_query_plan(df, capsys, "formatted"),
    )


def test_graph_uses_multiple_partitions_when_configured(spark, as_if_large):
    with open_graph(spark.range(20).selectExpr("id % 15 AS src", "id AS dst")) as graph:
        assert graph.lists.select(F.spark_partition_id()).distinct().count() == 3


def test_unnumbered_lines_use_single_scan_without_shuffle(spark, tmp_path, capsys):
    (tmp_path / "links").write_text("1 2\n")
    plan = get_query_plan(read_lines(spark, str(tmp_path), numbered=False), capsys)
    assert plan.count("FileScan text") == 1 and "Exchange" not in plan


def test_search_store_prunes_partitions_and_pushes_down_filters(
    spark, small_dir, tmp_path, capsys
):
    build_search_store(
        read_table(spark, small_dir, "post_lines"), str(tmp_path), rows_per_bucket=100
    )
    store = SearchStore(spark, str(tmp_path))
    queries = read_table(spark, small_dir, "search_queries")
    results = store.answer(queries)
    assert_matches_sql(results, small_dir, SEARCH_WITH_AUTHOR_RANK)
    plan = get_query_plan(store.hits(queries), capsys, "formatted") + get_query_plan(
        results, capsys, "formatted"
    )
    for table, key in {
        "postings": "term",
        "documents": "line_no",
        "author_ranks": "user_id",
    }.items():
        assert re.search(
            rf"/{table}\]\nPartitionFilters: \[.*bucket.*\nPushedFilters: .*In\({key}, ",
            plan,
        )
