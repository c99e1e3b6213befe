"""Exact top-k friends of friends per account, without enumerating every path through a hub.

An account with high in-degree and out-degree produces (in-degree x out-degree) paths, so these hubs are handled
separately. Accounts that link to the same set of hubs form a group (the `circle` column), and the hubs' adjacency lists
are merged and ranked once per circle. A candidate reachable only through hubs can be in an account's top k only if it
is near the top of that ranking, so each account reads just a prefix of it. Paths through non-hub friends are
enumerated, and the hubs' contribution to those candidates is looked up.

Non-hub paths are shuffled to their source account as whole adjacency lists, then exploded and counted there.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwake.operators.ordering import top_per_group, with_position
from linkwake.operators.skew import hot_key_rows, skew_join, split_hot_keys
from linkwake.sources.scratch import materialize, materialize_with_metrics

# shared_friends counts the paths to a candidate. allocation weights each by 1 / the intermediate account's out-degree.
PATH_METRICS = ("shared_friends", "allocation")
HUB_PATH_THRESHOLD = 1_000_000

# Shuffling an adjacency list of this size to an account is cheaper than looking up all its candidates in its circle.
_LOW_DEGREE_THRESHOLD = 200
# Adjacency lists are small in a shuffle but large once exploded, so size partitions by path count rather than bytes.
_PATHS_PER_TASK = 500_000


@dataclass(frozen=True)
class TwoHopGraph:
    """Edges split into non-hub adjacency lists and merged hub adjacency lists; see `build_two_hop_graph`."""

    edges: DataFrame  # src, dst, and the circle of src if it links to a hub
    degrees: DataFrame  # id, size (out-degree), listed_by (in-degree)
    ordinary_lists: DataFrame  # dst, onward
    tasks: int  # number of partitions for non-hub paths
    circle_members: DataFrame | None = None  # src, circle, size
    circle_candidates: DataFrame | None = None  # circle, candidate_id, *PATH_METRICS

    def best(
        self, k: int, score: Column, attributes: DataFrame | None = None
    ) -> DataFrame:
        """Return each account's top `k` candidates and their `position`, ranked by `score` descending, then id."""
        scored = self.contenders(k, score, attributes).withColumn("score", score)
        return top_per_group(
            scored, ["account_id"], [F.desc("score"), "candidate_id"], k
        )

    def contenders(
        self, k: int, score: Column, attributes: DataFrame | None = None
    ) -> DataFrame:
        """Return (account_id, candidate_id, *PATH_METRICS, *attributes) for a superset of each account's top `k`.

        A candidate is two hops away and is neither the account nor a direct friend. `score` may use the path metrics,
        in which it must be non-decreasing, and the columns of `attributes`, which is keyed by candidate_id.
        """
        # Derive the path count per candidate from the degrees, so the paths are enumerated only once.
        path_counts = self.ordinary_lists.join(
            self.degrees.withColumnRenamed("id", "dst"), "dst"
        ).selectExpr("explode(onward) AS candidate_id", "listed_by AS rows")
        candidates = self._counted(self.edges.filter("circle IS NULL"))
        if self.circle_members is not None:
            hub_candidates = materialize(self._leading_in_circles(k, score, attributes))
            path_counts = path_counts.union(
                hub_candidates.select("candidate_id", F.lit(1))
            )
            member_candidates = self._counted(
                self.edges.filter("circle IS NOT NULL"), hub_candidates
            )
            candidates = candidates.unionByName(
                self._with_hub_paths(member_candidates, path_counts)
            )
        if attributes is not None:
            candidates = skew_join(
                candidates, attributes, "candidate_id", key_sizes=path_counts
            )
        return candidates.drop("listed", "circle")

    def _counted(
        self, edges: DataFrame, hub_candidates: DataFrame | None = None
    ) -> DataFrame:
        """Compute non-hub path metrics for the candidates of the sources in `edges`, plus any `hub_candidates`."""
        hops = skew_join(edges, self.ordinary_lists, "dst", "left").withColumn(
            "listed", F.lit(True)
        )
        if hub_candidates is not None:
            hops = hops.unionByName(
                hub_candidates.withColumnRenamed("candidate_id", "dst"),
                allowMissingColumns=True,
            )
        # An account with a very high out-degree has too many paths for one task.
        regular_hops, skewed_hops = split_hot_keys(hops, ["src"], keys_like=edges)
        candidates = _count_paths(regular_hops.repartition(self.tasks, "src"))
        return (
            candidates
            if skewed_hops is None
            else candidates.union(_count_paths(skewed_hops))
        )

    def _leading_in_circles(
        self, k: int, score: Column, attributes: DataFrame | None
    ) -> DataFrame:
        """Return each member's top circle candidates, with enough extra to exclude itself and all direct friends."""
        candidates = self.circle_candidates
        if attributes is not None:
            candidates = skew_join(candidates, attributes, "candidate_id")
        scored = candidates.select("circle", "candidate_id", score.alias("score"))
        ranking = with_position(
            scored, [F.desc("score"), "candidate_id"], by=["circle"]
        ).drop("score")
        positions = F.explode(F.sequence(F.lit(1), F.col("size") + k + 1)).alias(
            "position"
        )
        member_positions = self.circle_members.select("src", "circle", positions)
        return skew_join(member_positions, ranking, ["circle", "position"]).drop(
            "position"
        )

    def _with_hub_paths(
        self, candidates: DataFrame, path_counts: DataFrame
    ) -> DataFrame:
        hub_metrics = self.circle_candidates.select(
            "circle", "candidate_id", F.struct(*PATH_METRICS).alias("via_hubs")
        )
        totals = {
            name: F.col(name) + F.zeroifnull(F.col("via_hubs")[name])
            for name in PATH_METRICS
        }
        joined = skew_join(
            candidates,
            hub_metrics,
            ["circle", "candidate_id"],
            "left",
            key_sizes=path_counts,
        )
        return joined.withColumns(totals).drop("via_hubs")


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Return (id, size, listed_by): the out-degree and in-degree of every account in `edges`."""
    endpoints = edges.select(F.posexplode(F.array("src", "dst")).alias("end", "id"))
    return endpoints.groupBy("id").agg(
        F.expr("count_if(end = 0) AS size"), F.expr("count_if(end = 1) AS listed_by")
    )


def find_all_candidates(
    first_hops: DataFrame, edges: DataFrame, degrees: DataFrame
) -> DataFrame:
    """Return (account_id, candidate_id, *PATH_METRICS) for every candidate of the sources in `first_hops`.

    This enumerates all their paths, including those through hubs, so it is best suited to a sample of accounts.
    """
    friends = skew_join(first_hops, degrees.selectExpr("id AS dst", "size"), "dst")
    return (
        skew_join(
            edges, friends.selectExpr("src AS account_id", "dst AS src", "size"), "src"
        )
        .filter("account_id != dst")
        .groupBy("account_id", F.col("dst").alias("candidate_id"))
        .agg(
            F.count("*").alias("shared_friends"),
            F.sum(1 / F.col("size")).alias("allocation"),
        )
        .join(
            first_hops.toDF("account_id", "candidate_id"),
            ["account_id", "candidate_id"],
            "left_anti",
        )
    )


def build_two_hop_graph(
    edges: DataFrame, hub_paths: int = HUB_PATH_THRESHOLD
) -> TwoHopGraph:
    """Build a `TwoHopGraph` from distinct edges without self-loops.

    An account is a hub if more than `hub_paths` paths pass through it and its out-degree exceeds
    `_LOW_DEGREE_THRESHOLD`, or if its adjacency list is too large for one row.
    """
    edges = materialize(edges.select("src", "dst").hint("rebalance"))
    degree = F.col("size").cast("double")
    paths = degree * F.col("listed_by")
    is_hub = ((paths > hub_paths) & (degree > _LOW_DEGREE_THRESHOLD)) | (
        degree > hot_key_rows(edges.sparkSession)
    )
    exploded_rows = F.sum(F.when(is_hub, degree).otherwise(degree + paths))
    degrees, metrics = materialize_with_metrics(
        compute_degrees(edges), hubs=F.count_if(is_hub), rows=exploded_rows
    )
    num_tasks = max(
        int(metrics["rows"] or 0) // _PATHS_PER_TASK + 1,
        edges.sparkSession.sparkContext.defaultParallelism,
    )
    hubs = degrees.filter(is_hub).selectExpr("id AS src", "size")
    non_hub_edges = skew_join(edges, hubs, "src", "left_anti")
    non_hub_lists = materialize(
        non_hub_edges.groupBy("src").agg(F.collect_list("dst")).toDF("dst", "onward")
    )
    if not metrics["hubs"]:
        return TwoHopGraph(
            edges.withColumn("circle", F.lit(None).cast("bigint")),
            degrees,
            non_hub_lists,
            num_tasks,
        )

    members = _group_accounts_by_hubs(edges, degrees, hubs)
    circle_hubs = members.filter("src = circle").select(
        "circle", F.explode("hubs").alias("src")
    )
    circle_candidates = materialize(
        skew_join(edges, skew_join(circle_hubs, hubs, "src"), "src")
        .groupBy("circle", F.col("dst").alias("candidate_id"))
        .agg(
            F.count("*").alias("shared_friends"),
            F.sum(1 / F.col("size")).alias("allocation"),
        )
    )
    edges = skew_join(edges, members.select("src", "circle"), "src", "left")
    return TwoHopGraph(
        materialize(edges),
        degrees,
        non_hub_lists,
        num_tasks,
        members.drop("hubs"),
        circle_candidates,
    )


def _count_paths(hops: DataFrame) -> DataFrame:
    """Aggregate (src, circle, dst, listed, onward) into path metrics for dst and onward, excluding direct friends."""
    exploded = hops.selectExpr(
        "src",
        "circle",
        "listed",
        "1 / array_size(onward) AS share",
        "posexplode(concat(array(dst), coalesce(onward, array()))) AS (place, candidate_id)",
    )
    return (
        exploded.filter("src != candidate_id")
        .groupBy(F.col("src").alias("account_id"), "circle", "candidate_id")
        .agg(
            F.expr("max(if(place = 0, listed, NULL)) AS listed"),
            F.expr("count_if(place > 0) AS shared_friends"),
            F.expr("sum(if(place > 0, share, 0)) AS allocation"),
        )
        .filter("listed IS NULL")
    )


def _group_accounts_by_hubs(
    edges: DataFrame, degrees: DataFrame, hubs: DataFrame
) -> DataFrame:
    """Return (src, size, hubs, circle) for accounts that link to a hub. A circle's ID is its smallest member ID."""
    hub_sets = materialize(
        skew_join(edges, hubs.selectExpr("src AS dst"), "dst", "left_semi")
        .groupBy("src")
        .agg(F.sort_array(F.collect_list("dst")).alias("hubs"))
        .join(degrees.selectExpr("id AS src", "size"), "src")
    )
    return materialize(
        skew_join(
            hub_sets, hub_sets.groupBy("hubs").agg(F.min("src").alias("circle")), "hubs"
        )
    )
