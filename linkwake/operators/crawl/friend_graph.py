"""The friend graph, built from every fetched account and the accounts on its latest friend list."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwake.operators.crawl.profiles import get_latest_profiles
from linkwake.operators.ordering import running_sum, with_running
from linkwake.operators.skew import skew_join
from linkwake.sources.scratch import materialize


@dataclass(frozen=True)
class FriendGraph:
    """Views over materialized adjacency lists, one row (account_id, crawl_date, friends, ...) per fetched account."""

    lists: DataFrame

    @classmethod
    def from_log(cls, fetch_log: DataFrame, *extra_columns: str) -> "FriendGraph":
        """Build the graph from each account's latest successful fetch, also keeping the profile's `extra_columns`."""
        return cls(
            materialize(get_latest_profiles(fetch_log, "friends", *extra_columns))
        )

    def edges(self) -> DataFrame:
        """Return distinct (src, dst) edges where src lists dst as a friend. There are no self-loops."""
        return self.lists.select(
            F.col("account_id").alias("src"), F.explode("friends").alias("dst")
        )

    def fetched(self) -> DataFrame:
        """Return the `id` of every successfully fetched account."""
        return self.lists.select(F.col("account_id").alias("id"))

    def accounts(self) -> DataFrame:
        """Return (id, friend_count, listed_by) for every account. `friend_count` is null for unfetched accounts."""
        vertex_ids = F.posexplode(
            F.array_prepend("friends", F.col("account_id"))
        ).alias("place", "id")
        return (
            self.lists.withColumn("size", F.size("friends"))
            .select("size", vertex_ids)
            .groupBy("id")
            .agg(
                F.expr("max(if(place = 0, size, NULL)) AS friend_count"),
                F.expr("count_if(place > 0) AS listed_by"),
            )
        )


def find_unreciprocated_friendships(graph: FriendGraph) -> DataFrame:
    """Return (account_id, friend_id, maybe_stale) for edges to a fetched friend that have no reverse edge."""
    edges = graph.lists.select(
        "account_id", "crawl_date", F.explode("friends").alias("friend_id")
    )
    # A pair with only one edge is unreciprocated, and max() then simply returns that edge's values.
    unreciprocated = (
        edges.groupBy(
            F.least("account_id", "friend_id"), F.greatest("account_id", "friend_id")
        )
        .agg(
            F.count("*").alias("sides"),
            *(F.max(name).alias(name) for name in edges.columns)
        )
        .filter("sides = 1")
        .select(*edges.columns)
    )
    friends = graph.lists.selectExpr(
        "account_id AS friend_id", "crawl_date AS friend_crawl_date"
    )
    return skew_join(unreciprocated, friends, "friend_id", keys_like=edges).selectExpr(
        "account_id", "friend_id", "friend_crawl_date < crawl_date AS maybe_stale"
    )


def degree_distribution(graph: FriendGraph) -> DataFrame:
    """Return the out-degree and in-degree distributions as (direction, degree, accounts, share_at_least)."""
    counts = materialize(
        graph.accounts()
        .selectExpr(
            "stack(2, 'out', CAST(friend_count AS BIGINT), 'in', listed_by) AS (direction, degree)"
        )
        .filter("degree IS NOT NULL")
        .groupBy("direction", "degree")
        .agg(F.count("*").alias("accounts"))
    )
    totals = counts.groupBy("direction").agg(F.sum("accounts").alias("total"))
    cumulative = with_running(
        counts,
        [F.desc("degree")],
        ["direction"],
        at_least=running_sum(F.col("accounts")),
    )
    return cumulative.join(F.broadcast(totals), "direction").selectExpr(
        "direction", "degree", "accounts", "at_least / total AS share_at_least"
    )
