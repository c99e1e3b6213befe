"""Batch jobs over the crawled friend graph."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwake.functions.times import DAY, bucket_start
from linkwake.operators.crawl.friend_graph import (
    FriendGraph,
    degree_distribution,
    find_unreciprocated_friendships,
)
from linkwake.operators.crawl.profiles import FETCH_ORDER, get_latest_profiles
from linkwake.operators.graph.communities import (
    count_triangles,
    mutual_edges,
    propagate_labels,
)
from linkwake.operators.graph.components import connected_components
from linkwake.operators.graph.cores import core_numbers
from linkwake.operators.graph.link_text import format_adjacency_line
from linkwake.operators.graph.pagerank import delta_pagerank, random_walk_with_restart
from linkwake.operators.graph.stationary import stationary_pagerank
from linkwake.operators.graph.traversal import estimate_reach
from linkwake.operators.graph.two_hop import build_two_hop_graph
from linkwake.operators.ordering import running_sum, with_running
from linkwake.operators.skew import skew_join
from linkwake.sources.inputs import read_table
from linkwake.sources.scratch import materialize, output_folder, write_table
from linkwake.sources.tables import KeyedTable, VersionedTable, keep_latest_by_key


def friend_rank_from_crawl(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the friend lists as adjacency text, run delta PageRank and write the ranks with account names."""
    folder = output_folder(spark, out_dir)
    graph = _load_friend_graph(spark, data_dir, "name")
    graph.lists.select(format_adjacency_line("account_id", "friends")).write.text(
        f"{folder}/adjacency"
    )
    ranks = delta_pagerank(graph.fetched(), graph.edges()).withColumnRenamed(
        "id", "account_id"
    )
    ranks_with_names = ranks.join(
        graph.lists.selectExpr("account_id", "name", "true AS fetched"),
        "account_id",
        "left",
    )
    accounts = ranks_with_names.selectExpr(
        "account_id", "name", "fetched IS NOT NULL AS fetched", "rank"
    )
    return write_table(accounts, f"{folder}/ranks")


class FriendRankStore:
    """Stores friend lists and their converged ranks in a folder, updated incrementally from new fetch log rows."""

    def __init__(self, spark: SparkSession, folder: str):
        lists_schema = (
            "account_id BIGINT, crawl_date BIGINT, seq BIGINT, friends ARRAY<BIGINT>"
        )
        self.lists = KeyedTable(
            spark,
            f"{folder}/friend_lists",
            lists_schema,
            keep_latest_by_key(["account_id"], FETCH_ORDER),
        )
        self.ranks = VersionedTable(
            spark, f"{folder}/ranks", "id BIGINT, rank DOUBLE, score DOUBLE"
        )

    def refresh(
        self, fetch_log: DataFrame, version_name: str | None = None
    ) -> DataFrame:
        """Upsert log rows into the friend lists and recompute PageRank, warm-starting from the previous scores.

        Reprocessing rows is safe. A refresh with a `version_name` runs once; later calls return the stored result.
        """
        if (
            version_name
            and (existing_ranks := self.ranks.named(version_name)) is not None
        ):
            return existing_ranks
        self.lists.upsert(
            get_latest_profiles(fetch_log, "friends"),
            version_name or uuid4().hex,
            unique=True,
        )
        graph = FriendGraph(self.lists.compact())
        start_scores = self.ranks.read() if self.ranks.exists() else None
        return self.ranks.replace(
            stationary_pagerank(
                graph.accounts(), graph.edges(), start_scores=start_scores
            ),
            version_name,
        )


def friend_rank_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return account ranks before and after an incremental refresh with the last day of the log.

    This initialises a `FriendRankStore` in `out_dir`, to which later days can be added.
    """
    store = FriendRankStore(spark, output_folder(spark, out_dir))
    fetch_log = read_table(spark, data_dir, "fetch_log")
    last_day = (
        fetch_log.agg(F.unix_micros(bucket_start(F.max("ts"), DAY))).first()[0] or 0
    )
    is_new = F.col("ts") >= F.timestamp_micros(F.lit(last_day))
    old_ranks = store.refresh(
        fetch_log.filter(~is_new), f"before-{last_day}"
    ).selectExpr("id", "rank AS old_rank")
    new_ranks = store.refresh(fetch_log.filter(is_new)).selectExpr(
        "id", "rank AS new_rank"
    )
    return old_ranks.join(new_ranks, "id", "full").withColumnRenamed("id", "account_id")


def start_proximity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by proximity to the seed accounts (personalised PageRank), to focus the crawl around them."""
    graph = _load_friend_graph(spark, data_dir)
    seeds = (
        read_table(spark, data_dir, "start_ids").selectExpr("account_id AS id").dropna()
    )
    return (
        random_walk_with_restart(seeds, graph.edges())
        .join(graph.accounts(), "id", "full")
        .selectExpr(
            "id AS account_id",
            "coalesce(rank, 0) AS rank",
            "friend_count IS NOT NULL AS fetched",
        )
    )


def friend_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the friend graph, to identify isolated parts of the network."""
    graph = _load_friend_graph(spark, data_dir)
    return connected_components(graph.accounts(), graph.edges()).toDF(
        "account_id", "component_id", "accounts"
    )


def friend_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities by label propagation over mutual friendships."""
    graph = _load_friend_graph(spark, data_dir)
    labels = propagate_labels(graph.fetched(), materialize(mutual_edges(graph.edges())))
    sizes = materialize(labels.groupBy("label").agg(F.count("*").alias("accounts")))
    return skew_join(labels, sizes, "label").selectExpr(
        "id AS account_id", "label AS community_id", "accounts"
    )


def friend_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's triangle count and local clustering coefficient."""
    graph = _load_friend_graph(spark, data_dir)
    counts = (
        graph.fetched()
        .join(count_triangles(graph.edges()), "id", "full")
        .fillna(0, ["neighbours", "triangles"])
    )
    return counts.selectExpr(
        "id AS account_id",
        "neighbours",
        "triangles",
        "if(neighbours < 2, 0, 2 * triangles / neighbours / (neighbours - 1)) AS clustering",
    )


def friend_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-core decomposition and return each account's core number and the size of that core."""
    graph = _load_friend_graph(spark, data_dir)
    cores = materialize(
        graph.fetched()
        .join(core_numbers(graph.edges()), "id", "full")
        .fillna({"core": 0})
    )
    sizes = with_running(
        cores.groupBy("core").count(),
        [F.desc("core")],
        core_accounts=running_sum(F.col("count")),
    )
    return skew_join(cores, materialize(sizes), "core").selectExpr(
        "id AS account_id", "INT(core)", "core_accounts"
    )


def friend_suggestions(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Recommend friends of friends for each crawled account, ranked by number of shared friends."""
    suggestions = build_two_hop_graph(_load_friend_graph(spark, data_dir).edges()).best(
        count, score=F.col("shared_friends")
    )
    return suggestions.select(
        "account_id", "position", "candidate_id", "shared_friends"
    )


def friend_list_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unreciprocated friendships between fetched accounts and flag those that may be due to a stale fetch."""
    return find_unreciprocated_friendships(_load_friend_graph(spark, data_dir))


def friend_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the out-degree and in-degree distributions of the friend graph."""
    return degree_distribution(_load_friend_graph(spark, data_dir))


def friend_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many accounts are reachable from each account within one, two and three hops."""
    graph = _load_friend_graph(spark, data_dir)
    reach = graph.fetched().join(estimate_reach(graph.edges(), steps=3), "id", "left")
    return reach.fillna(0).withColumnRenamed("id", "account_id")


def _load_friend_graph(
    spark: SparkSession, data_dir: str, *columns: str
) -> FriendGraph:
    return FriendGraph.from_log(read_table(spark, data_dir, "fetch_log"), *columns)
