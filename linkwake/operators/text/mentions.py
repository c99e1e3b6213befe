"""Mention graph statistics and PageRank. Each edge points from an author to another user they mention."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwake.operators.graph.messaging import edge_endpoints
from linkwake.operators.graph.pagerank import personalized_pagerank, pagerank_by_group
from linkwake.operators.ordering import concat_sorted_values
from linkwake.operators.skew import skew_join
from linkwake.sources.scratch import materialize, materialize_with_count

# PageRank damping factor: the probability of following a mention edge rather than teleporting.
AUTHOR_DAMPING = 0.9


def other_users_mentioned() -> Column:
    """Return the distinct user IDs mentioned in a post, excluding self-mentions."""
    return F.array_except("mentions.id", F.array("user_id"))


def mention_links(posts: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one (src, dst, *columns) row per post and mentioned user, excluding self-mentions.

    A post that mentions no other user yields a row with a null dst, so that every author is included.
    """
    return posts.select(
        F.col("user_id").alias("src"),
        F.explode_outer(other_users_mentioned()).alias("dst"),
        *columns
    )


def mention_statistics(posts: DataFrame) -> DataFrame:
    """Return the mention count, post count, and first and last timestamps per author and mentioned user."""
    mentions = posts.withColumn("ids", F.sort_array("mentions.id")).selectExpr(
        "user_id AS source_id",
        "ts",
        "inline(transform(ids, (id, i) -> struct(id AS target_id, NOT (id <=> get(ids, i - 1)) AS first_in_post)))",
    )
    return (
        mentions.filter("source_id != target_id")
        .groupBy("source_id", "target_id")
        .agg(
            F.count("*").alias("mentions"),
            F.count_if("first_in_post").alias("posts"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def in_link_sets(posts: DataFrame) -> DataFrame:
    """Return each non-isolated user's in-degree, out-degree, and the comma-separated IDs of users who mention them."""
    edges = materialize(mention_links(posts).dropna().distinct())
    incoming = concat_sorted_values(edges, "dst", "src", ",").toDF(
        "user_id", "in_degree", "mentioned_by"
    )
    outgoing = edges.groupBy(F.col("src").alias("user_id")).agg(
        F.count("*").alias("out_degree")
    )
    return (
        incoming.join(outgoing, "user_id", "full")
        .fillna({"in_degree": 0, "out_degree": 0, "mentioned_by": ""})
        .select("user_id", "in_degree", "out_degree", "mentioned_by")
    )


def graph_totals(posts: DataFrame) -> DataFrame:
    """Return one row with counts of users, authors, mentioning users, mentioned users and distinct edges."""
    endpoints = (
        mention_links(posts)
        .distinct()
        .select("dst", F.posexplode(F.array("src", "dst")).alias("end", "id"))
    )
    users = (
        endpoints.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            F.expr("bool_or(end = 0) AS writes"),
            F.expr("count_if(end = 0 AND dst IS NOT NULL) AS out_degree"),
            F.expr("bool_or(end = 1) AS is_mentioned"),
        )
    )
    return users.selectExpr(
        "count(*) AS users",
        "count_if(writes) AS authors",
        "count_if(out_degree > 0) AS mentioning",
        "count_if(is_mentioned) AS mentioned",
        "coalesce(sum(out_degree), 0) AS edges",
    )


def latest_user_names(posts: DataFrame) -> DataFrame:
    """Return the latest screen name in file order for each author or mentioned user.

    Also includes the line it last appeared on and the user's number of distinct screen names.
    """
    author = F.struct(F.col("user_id").alias("id"), "screen_name")
    post_users = F.concat(
        F.array(author),
        F.filter("mentions", lambda mention: mention["id"] != F.col("user_id")),
    )
    last_seen_by_name = (
        posts.select("line_no", F.posexplode(post_users).alias("place", "user"))
        .groupBy(F.col("user.id").alias("user_id"), "user.screen_name")
        .agg(F.max(F.struct("line_no", "place")).alias("written"))
    )
    return last_seen_by_name.groupBy("user_id").agg(
        F.max_by("screen_name", "written").alias("screen_name"),
        F.max("written.line_no").alias("line_no"),
        F.count("*").alias("name_count"),
    )


def rank_authors(links: DataFrame) -> DataFrame:
    """Run PageRank on the distinct edges from `mention_links` and return (user_id, rank). Isolated users get rank 0."""
    links = materialize(links.select("src", "dst").distinct())
    edges = links.dropna()
    users, user_count = materialize_with_count(edge_endpoints(edges).distinct())
    ranks = personalized_pagerank(
        users.withColumn("weight", F.lit(1 / max(user_count, 1))), edges, AUTHOR_DAMPING
    )
    default_ranks = links.filter("dst IS NULL").select("src", F.lit(0.0))
    return (
        ranks.selectExpr("id AS user_id", "rank")
        .union(default_ranks)
        .groupBy("user_id")
        .agg(F.max("rank").alias("rank"))
    )


def first_seen_dates(links: DataFrame) -> DataFrame:
    """Return the first-seen date of each edge and user as (src, dst, day). User rows have a null dst.

    `links` is the output of `mention_links` with a `day` column.
    """
    edges_and_users = links.selectExpr(
        "stack(3, src, dst, src, NULL, dst, NULL) AS (src, dst)", "day"
    ).filter("src IS NOT NULL")
    return edges_and_users.groupBy("src", "dst").agg(F.min("day").alias("day"))


def rank_authors_by_day(graph: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return (rank_day, user_id, rank), equivalent to `rank_authors` on a snapshot of the graph as of each day.

    `graph` is the output of `first_seen_dates`.
    """
    snapshots = graph.withColumn("rank_day", F.explode(F.lit(list(days)))).filter(
        "day <= rank_day"
    )
    ranks = pagerank_by_group(
        snapshots.dropna(), "rank_day", AUTHOR_DAMPING
    ).withColumnRenamed("id", "user_id")
    default_ranks = snapshots.filter("dst IS NULL").select(
        "rank_day", "src", F.lit(0.0)
    )
    return (
        ranks.union(default_ranks)
        .groupBy("rank_day", "user_id")
        .agg(F.max("rank").alias("rank"))
    )


def rank_authors_by_topic(links: DataFrame, topic_authors: DataFrame) -> DataFrame:
    """Run topic-sensitive PageRank and return (topic, user_id, in_base, rank).

    Each topic's teleport set consists of its `topic_authors` (topic, user_id) that have at least one edge.
    """
    edges = materialize(links.select("src", "dst").dropna().distinct())
    candidates = topic_authors.select("topic", F.col("user_id").alias("id")).distinct()
    teleport_set = materialize(
        candidates.join(edge_endpoints(edges).distinct(), "id", "left_semi")
    )
    weights = teleport_set.groupBy("topic").agg((1 / F.count("*")).alias("weight"))
    ranks = personalized_pagerank(
        skew_join(teleport_set, weights, "topic"), edges, AUTHOR_DAMPING, by=["topic"]
    )
    return ranks.filter("rank > 0").selectExpr(
        "topic", "id AS user_id", "weight IS NOT NULL AS in_base", "rank"
    )
