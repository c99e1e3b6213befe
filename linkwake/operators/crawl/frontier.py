"""Crawl frontier analysis: queue contents, crawl candidates and queue wait times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwake.functions.fetches import is_success, is_timeout
from linkwake.functions.ids import account_uri, parse_account_id
from linkwake.functions.times import DAY, HOUR, bucket_start, floor_div
from linkwake.operators.ordering import (
    RunningAggregate,
    preceding_max,
    with_position,
    with_running,
)
from linkwake.operators.skew import skew_join


def outlinks(fetch_log: DataFrame) -> DataFrame:
    """Return (seq, ts, friend_pos, uri) for every friend of every fetched profile, including duplicates."""
    friends = fetch_log.filter("ok").select(
        "seq", "ts", F.posexplode("data.friends").alias("friend_pos", "friend_id")
    )
    return (
        friends.filter("friend_id IS NOT NULL")
        .withColumn("uri", account_uri("friend_id"))
        .drop("friend_id")
    )


def visited_accounts(visited: DataFrame) -> DataFrame:
    """Return the distinct `account_id` values parsed from visited URIs, canonical or not."""
    return (
        visited.select(parse_account_id("uri").alias("account_id")).dropna().distinct()
    )


def count_entries_per_uri(frontier: DataFrame) -> DataFrame:
    """Return (uri, entries) with the number of frontier entries for each non-null URI."""
    return (
        frontier.filter("uri IS NOT NULL")
        .groupBy("uri")
        .agg(F.count("*").alias("entries"))
    )


def first_entry_per_account(frontier: DataFrame) -> DataFrame:
    """Return (account_id, uri, seq) with the canonical URI and earliest `seq` of each queued account."""
    per_uri = frontier.groupBy("uri").agg(F.min("seq").alias("seq"))
    per_account = (
        per_uri.groupBy(parse_account_id("uri").alias("account_id"))
        .agg(F.min("seq").alias("seq"))
        .dropna()
    )
    return per_account.select(
        "account_id", account_uri("account_id").alias("uri"), "seq"
    )


def audit_uris(frontier: DataFrame, visited: DataFrame) -> DataFrame:
    """Parse the account of each queued URI and classify the URI as canonical, variant or malformed.

    `missed_visit` flags URIs that the visited check misses because the account was visited under a different URI.
    """
    account_id = F.col("account_id")
    uri_form = (
        F.when(account_id.isNull(), "malformed")
        .when(F.col("uri") == account_uri(account_id), "canonical")
        .otherwise("variant")
    )
    # Use a malformed URI as its own join key to avoid skew on a null account ID.
    join_key = F.coalesce(account_uri(parse_account_id("uri")), "uri")
    visited_keys = (
        visited.select(join_key.alias("identity"))
        .distinct()
        .withColumn("account_visited", F.lit(True))
    )
    return (
        count_entries_per_uri(frontier)
        .join(visited.select("uri", F.lit(True).alias("uri_visited")), "uri", "left")
        .withColumns({"account_id": parse_account_id("uri"), "identity": join_key})
        .join(visited_keys, "identity", "left")
        .select(
            "uri",
            "entries",
            "account_id",
            uri_form.alias("form"),
            F.expr("account_visited IS NOT NULL AND uri_visited IS NULL").alias(
                "missed_visit"
            ),
        )
    )


def backlog(
    friend_edges: DataFrame, fetch_log: DataFrame, visited: DataFrame
) -> DataFrame:
    """Return (account_id, referrers, position) for discovered but uncrawled accounts, ranked by most referrers."""
    attempted_id = F.when(~is_timeout(), parse_account_id("uri"))
    fetched_id = F.when(is_success(), F.col("data.id"))
    crawled = fetch_log.select(F.explode(F.array(attempted_id, fetched_id))).union(
        visited.select(parse_account_id("uri"))
    )
    pending = (
        friend_edges.select(
            F.col("dst").alias("account_id"), F.lit(False).alias("crawled")
        )
        .union(crawled.withColumn("crawled", F.lit(True)))
        .groupBy("account_id")
        .agg(F.count("*").alias("referrers"), F.bool_or("crawled").alias("crawled"))
        .filter("NOT crawled")
        .drop("crawled")
    )
    return with_position(pending, [F.desc("referrers"), "account_id"])


def find_timed_out_uris(fetch_log: DataFrame) -> DataFrame:
    """Return (uri, attempts, last_attempt) for URIs with timeouts that no other result has followed."""
    timeouts = fetch_log.filter(is_timeout())
    attempts = timeouts.groupBy("uri", "crawl_date").agg(F.max("seq").alias("seq"))
    last_results = (
        fetch_log.filter(~is_timeout())
        .groupBy("uri")
        .agg(F.max("seq").alias("last_result"))
    )
    return (
        skew_join(attempts, last_results, "uri", "left", keys_like=timeouts)
        .filter("uri IS NOT NULL AND (last_result IS NULL OR seq > last_result)")
        .groupBy("uri")
        .agg(F.count("*").alias("attempts"), F.max("crawl_date").alias("last_attempt"))
    )


def find_accounts_to_recrawl(
    visited: DataFrame, fetch_log: DataFrame, max_age_days: int = 30
) -> DataFrame:
    """Return (account_id, last_crawl_date, age_days) for accounts whose last crawl is older than `max_age_days`.

    Age is measured relative to the latest fetch in the log.
    """
    reference_time = F.lit(fetch_log.agg(F.max("crawl_date")).first()[0]).cast("bigint")
    age_us = reference_time - F.col("last_crawl_date")
    return (
        visited.select("uri", "crawl_date")
        .union(fetch_log.filter(~is_timeout()).select("uri", "crawl_date"))
        .groupBy(parse_account_id("uri").alias("account_id"))
        .agg(F.max("crawl_date").alias("last_crawl_date"))
        .filter(F.col("account_id").isNotNull() & (age_us > max_age_days * DAY))
        .withColumn("age_days", floor_div(age_us, DAY))
    )


def compute_queue_wait_times(fetch_log: DataFrame, frontier: DataFrame) -> DataFrame:
    """Return (fetch_seq, frontier_seq, wait_us) from an as-of join of each fetch to its URI's latest frontier entry.

    Entries and fetches are unioned into one timeline per URI, which avoids a many-to-many join.
    """
    timeline = frontier.selectExpr(
        "uri", "unix_micros(ts) AS at", "false AS is_fetch", "seq"
    ).union(fetch_log.selectExpr("uri", "crawl_date", "true", "seq"))
    latest_entry = preceding_max(F.when(~F.col("is_fetch"), F.struct("at", "seq")))
    return (
        with_running(
            timeline.filter("uri IS NOT NULL"),
            ["at", "is_fetch", "seq"],
            by=["uri"],
            entry=latest_entry,
        )
        .filter("is_fetch")
        .selectExpr(
            "seq AS fetch_seq", "entry.seq AS frontier_seq", "at - entry.at AS wait_us"
        )
    )


def hourly_uri_sketches(frontier: DataFrame, precision: int = 14) -> DataFrame:
    """Return (hour_start, entries, sketch) with hourly HyperLogLog URI sketches (0.8% standard error by default)."""
    # Hash the URI first: the sketch ignores empty strings, which must be counted like any other URI here.
    sketch = F.hll_sketch_agg(F.xxhash64("uri"), precision)
    by_hour = frontier.filter("uri IS NOT NULL").groupBy(
        bucket_start("ts", HOUR).alias("hour_start")
    )
    return by_hour.agg(F.count("*").alias("entries"), sketch.alias("sketch"))


def estimate_distinct_uris(sketches: DataFrame) -> DataFrame:
    """Estimate hourly and cumulative distinct URIs from the sketches as (hour_start, entries, uris, uris_so_far)."""
    merged = with_running(
        sketches,
        ["hour_start"],
        so_far=RunningAggregate(F.col("sketch"), F.hll_union_agg, F.hll_union),
    )
    return merged.select(
        "hour_start",
        "entries",
        F.hll_sketch_estimate("sketch").alias("uris"),
        F.hll_sketch_estimate("so_far").alias("uris_so_far"),
    )
