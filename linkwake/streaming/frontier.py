"""Streaming jobs that monitor, deduplicate and requeue frontier entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwake.functions.times import HOUR, MINUTE, bucket_start
from linkwake.operators.crawl.frontier import (
    first_entry_per_account,
    outlinks,
    visited_accounts,
)
from linkwake.operators.crawl.stores import Frontier, fingerprint, with_crawl_date
from linkwake.operators.ordering import top_per_group
from linkwake.operators.skew import lookup_join
from linkwake.sources.tables import AppendTable, KeyedTable, keep_latest_by_key
from linkwake.streaming.job import DEFAULT_STREAM_OPTIONS, StreamJob, StreamOptions
from linkwake.streaming.windows import WindowRanking

REQUEUE_SLIDE = 15 * MINUTE


def frontier_rate_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    window: str = "5 seconds",
) -> DataFrame:
    """Count new frontier entries per tumbling window."""
    with StreamJob(spark, data_dir, out_dir, options) as job:
        by_window = job.limit_lateness(job.stream("frontier")).groupBy(
            F.window("ts", window)
        )
        rates = job.keep_windows("rates", by_window.agg(F.count("*").alias("entries")))
        return job.result(rates.read)


def crawl_date_lookup_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Enrich each frontier entry with its URI's last crawl date from the current visited store, or 0 if unvisited."""
    with StreamJob(spark, data_dir, out_dir, options) as job:
        crawl_dates = AppendTable(
            spark, job.path("crawl_dates"), "seq BIGINT, uri STRING, crawl_date BIGINT"
        )
        job.each_batch(
            "lookup",
            job.stream("frontier").select("seq", "uri"),
            lambda entries, batch_name: crawl_dates.append(
                with_crawl_date(entries, job.table("visited")), batch_name
            ),
        )
        return job.result(crawl_dates.read)


def frontier_dedup_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Deduplicate frontier entries by account ID, regardless of URI format, and drop visited accounts.

    Visited and previously emitted accounts are stored in one compacted ID column, the only state a micro-batch
    reads. The visited table is upserted into it once per run, and only if it has changed.
    """
    with StreamJob(spark, data_dir, out_dir, options) as job:
        queue = AppendTable(
            spark, job.path("queue"), "account_id BIGINT, uri STRING, seq BIGINT"
        )
        seen_ids = KeyedTable(
            spark,
            job.path("known"),
            "account_id BIGINT",
            keep_latest_by_key(["account_id"]),
        )
        visited = job.table("visited").select("uri")
        seen_ids.upsert(
            visited_accounts(visited), f"visited-{fingerprint(visited)}", unique=True
        )

        def deduplicate_batch(entries: DataFrame, batch_name: str) -> None:
            unseen = lookup_join(
                first_entry_per_account(entries),
                seen_ids.read_unmerged(),
                "account_id",
                "left_anti",
            )
            seen_ids.upsert(
                queue.append(unseen, batch_name).select("account_id"),
                batch_name,
                unique=True,
            )

        job.each_batch(
            "dedup", job.stream("frontier").select("seq", "uri"), deduplicate_batch
        )
        return job.result(queue.read)


def frontier_heavy_uris_approx(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    share: float = 0.01,
) -> DataFrame:
    """Find heavy hitters: every URI with at least `share` of an hour's entries, and none with less than half of that.

    The state is one fixed-size frequent-items sketch per hour. Its count error is below `share / 5` of the hourly
    total, so a threshold of `0.75 * share` separates the two groups.
    """
    top_k = F.expr(
        f"approx_top_k(uri, {round(2 / share)}, {round(20 / share)}) AS leading"
    )
    with StreamJob(spark, data_dir, out_dir, options) as job:
        by_hour = (
            job.limit_lateness(job.stream("frontier"))
            .filter("uri IS NOT NULL")
            .groupBy(F.window("ts", "1 hour"))
        )
        hourly_top_k = job.keep_windows(
            "leading_uris", by_hour.agg(F.count("*").alias("total"), top_k)
        )

        def read_heavy_hitters() -> DataFrame:
            counts = hourly_top_k.read().select(
                "window_start", "total", F.inline("leading").alias("uri", "entries")
            )
            heavy_hitters = counts.filter(
                F.col("entries") >= 0.75 * share * F.col("total")
            )
            return heavy_hitters.selectExpr(
                "window_start AS hour_start", "uri", "entries", "total"
            )

        return job.result(read_heavy_hitters)


def requeue_top_outlinks_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    count: int = 100,
    grace_minutes: int = 0,
    end_of_input: bool = False,
) -> DataFrame:
    """Enqueue the unvisited URIs most often linked from fetched profiles in each one-hour sliding window.

    A window's URIs are enqueued once event time is `grace_minutes` past the window's end. Open windows are deferred
    to a later run, unless `end_of_input` is set or there is no `out_dir` to resume from. If late data moves a URI
    into a closed window's top `count`, it is enqueued at that point. Each URI is enqueued at most once per window.
    """

    def rank_outlinks(partial_counts: DataFrame) -> DataFrame:
        totals = partial_counts.groupBy("window_start", "uri").agg(
            F.sum("refs").alias("refs")
        )
        return top_per_group(totals, ["window_start"], [F.desc("refs"), "uri"], count)

    def filter_closed_windows(top_outlinks: DataFrame) -> DataFrame:
        stream_time = (
            top_outlinks.agg(F.unix_micros(F.max("window_start"))).first()[0] or 0
        )
        return top_outlinks.filter(
            F.unix_micros("window_start") + HOUR + grace_minutes * MINUTE <= stream_time
        )

    with StreamJob(spark, data_dir, out_dir, options) as job:
        ranking = WindowRanking(
            spark,
            job.path("top_outlinks"),
            partial_schema="uri STRING, refs BIGINT",
            ranked_schema="position INT, uri STRING, refs BIGINT",
            rank=rank_outlinks,
            offsets=range(0, HOUR, REQUEUE_SLIDE),
        )
        frontier = Frontier(spark, job.path("frontier"))

        def enqueue_outlinks(ranked_links: DataFrame) -> None:
            requests = ranked_links.selectExpr(
                "window_start", "position AS place", "uri"
            )
            frontier.enqueue_new(requests, "top_outlinks", key=["window_start", "uri"])

        def update_ranking(links: DataFrame, batch_name: str) -> None:
            slot = bucket_start("ts", REQUEUE_SLIDE).alias("slot")
            counts = links.groupBy(slot, "uri").agg(F.count("*").alias("refs"))
            ranking.update(
                lookup_join(
                    counts, job.table("visited").select("uri"), "uri", "left_anti"
                ),
                batch_name,
            )
            if options.interval:
                enqueue_outlinks(filter_closed_windows(ranking.read()))

        job.each_batch(
            "count",
            outlinks(job.stream("fetch_log")).select("ts", "uri"),
            update_ranking,
        )
        top_outlinks = job.result(ranking.read)
    enqueue_outlinks(
        top_outlinks
        if end_of_input or not out_dir
        else filter_closed_windows(top_outlinks)
    )
    return top_outlinks
