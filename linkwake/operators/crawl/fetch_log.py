"""Crawl health metrics computed from the fetch log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkwake.functions.fetches import error_class, is_success, is_timeout
from linkwake.functions.ids import parse_account_id
from linkwake.functions.times import HOUR, MINUTE, bucket_start, utc_date
from linkwake.operators.crawl.frontier import visited_accounts
from linkwake.operators.ordering import preceding_max, running_sum, with_running


def deduplicate_deliveries(fetch_log: DataFrame) -> DataFrame:
    """Keep the first delivery of each record with all its columns, adding `crawl_day` and delivery count `copies`."""
    records = fetch_log.groupBy("uri", "crawl_date", "ok", "data", "error_msg").agg(
        F.min("seq").alias("seq"),
        F.min_by("ts", "seq").alias("ts"),
        F.count("*").alias("copies"),
    )
    return records.select(
        *fetch_log.columns,
        "copies",
        utc_date(F.timestamp_micros("crawl_date")).alias("crawl_day"),
    )


def error_breakdown(fetch_log: DataFrame) -> DataFrame:
    """Compute the error count, distinct URI count and share of the hour's fetches per hour and error class."""
    hour_start = bucket_start("ts", HOUR).alias("hour_start")
    errors = (
        fetch_log.filter("NOT ok")
        .groupBy(hour_start, error_class().alias("error_class"))
        .agg(F.count("*").alias("errors"), F.count_distinct("uri").alias("uris"))
    )
    totals = fetch_log.groupBy(hour_start).agg(F.count("*").alias("fetches"))
    return (
        errors.join(totals, "hour_start")
        .withColumn("share", F.col("errors") / F.col("fetches"))
        .drop("fetches")
    )


def refetch_stats(fetch_log: DataFrame, visited: DataFrame) -> DataFrame:
    """Count first fetches, refetches and fetches of already visited accounts per hour, with the redundant share."""
    fetches = (
        fetch_log.filter(~is_timeout())
        .select(parse_account_id("uri").alias("account_id"), "crawl_date")
        .dropna()
    )
    hourly = fetches.groupBy(
        "account_id", _crawl_bucket("crawl_date", HOUR).alias("hour_start")
    ).agg(F.count_distinct("crawl_date").alias("fetches"))
    # Pre-aggregation leaves one row per account and hour, regardless of how often the account was fetched.
    is_first_hour = F.col("hour_start") == F.min("hour_start").over(
        Window.partitionBy("account_id")
    )
    is_visited = F.col("known").isNotNull()
    fetch_counts = (
        hourly.withColumn("first", is_first_hour.cast("bigint"))
        .join(
            visited_accounts(visited).withColumn("known", F.lit(True)),
            "account_id",
            "left",
        )
        .groupBy("hour_start")
        .agg(
            F.sum(F.when(is_visited, 0).otherwise(F.col("first"))).alias(
                "first_fetches"
            ),
            F.sum(
                F.when(is_visited, 0).otherwise(F.col("fetches") - F.col("first"))
            ).alias("repeat_fetches"),
            F.sum(F.when(is_visited, F.col("fetches")).otherwise(0)).alias(
                "known_fetches"
            ),
        )
    )
    redundant_fetches = F.col("repeat_fetches") + F.col("known_fetches")
    return fetch_counts.withColumn(
        "waste", redundant_fetches / (redundant_fetches + F.col("first_fetches"))
    )


def discovery_curve(fetch_log: DataFrame) -> DataFrame:
    """Count newly discovered and newly fetched accounts per minute, with running totals and the resulting backlog."""
    account_ids = F.concat(F.array("data.id"), F.coalesce("data.friends", F.array()))
    accounts = (
        fetch_log.filter(is_success())
        .select("crawl_date", F.posexplode(account_ids).alias("place", "account_id"))
        .filter("account_id IS NOT NULL")
        .groupBy("account_id")
        .agg(
            F.expr("min(crawl_date) AS discovered_at"),
            F.expr("min(if(place = 0, crawl_date, NULL)) AS fetched_at"),
        )
    )
    per_minute = (
        accounts.selectExpr(
            "stack(2, false, discovered_at, true, fetched_at) AS (is_fetch, at)"
        )
        .filter("at IS NOT NULL")
        .groupBy(_crawl_bucket("at", MINUTE).alias("window_start"))
        .agg(
            F.count_if(~F.col("is_fetch")).alias("discovered"),
            F.count_if("is_fetch").alias("fetched"),
        )
    )
    running_totals = {
        f"{name}_total": running_sum(F.col(name)) for name in ("discovered", "fetched")
    }
    curve = with_running(per_minute, ["window_start"], **running_totals)
    return curve.withColumn(
        "backlog", F.col("discovered_total") - F.col("fetched_total")
    )


def sessionize_activity(intervals: DataFrame, max_gap_us: int) -> DataFrame:
    """Merge activity intervals into sessions separated by gaps longer than `max_gap_us` microseconds.

    `intervals` has (first_ts, last_ts, fetches, errors). Intervals must not overlap or contain such a gap themselves.
    """
    with_previous = with_running(
        intervals, ["first_ts"], previous_ts=preceding_max(F.col("last_ts"))
    )
    gap_us = F.unix_micros("first_ts") - F.unix_micros("previous_ts")
    with_gaps = with_previous.withColumn(
        "stall_us", F.when(gap_us > max_gap_us, gap_us)
    )
    sessionized = with_running(
        with_gaps,
        ["first_ts"],
        spell=running_sum(F.col("stall_us").isNotNull().cast("bigint")),
    )
    return (
        sessionized.groupBy("spell")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("fetches").alias("fetches"),
            F.sum("errors").alias("errors"),
            F.max("stall_us").alias("stall_us"),
        )
        .drop("spell")
    )


def _crawl_bucket(micros_column: str, bucket_size_us: int) -> Column:
    return bucket_start(F.timestamp_micros(micros_column), bucket_size_us)
