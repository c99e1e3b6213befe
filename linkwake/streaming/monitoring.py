"""Streaming jobs that monitor the fetch log."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwake.functions.fetches import is_timeout, escape_line_breaks
from linkwake.functions.times import MINUTE, SECOND, bucket_start
from linkwake.operators.crawl.fetch_log import sessionize_activity
from linkwake.operators.ordering import running_sum, top_per_group, with_running
from linkwake.streaming.job import DEFAULT_STREAM_OPTIONS, StreamJob, StreamOptions
from linkwake.streaming.windows import WindowRanking


def monitor_fetch_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    window: str = "30 seconds",
) -> DataFrame:
    """Maintain three outputs: fetch counts per window, text files of all URIs, and per-minute URIs by fetch count.

    The per-minute report lists up to ten URIs for each distinct count. Returns the union of the two count reports.
    """

    def limit_uris_per_count(counts: DataFrame) -> DataFrame:
        return top_per_group(counts, ["window_start", "fetches"], ["uri"], 10)

    with StreamJob(spark, data_dir, out_dir, options) as job:
        job.refuse_late_limit()
        fetches = job.stream("fetch_log")
        totals = job.keep_windows(
            "totals",
            fetches.groupBy(F.window("ts", window)).agg(F.count("*").alias("fetches")),
        )
        job.append_files(
            "uris",
            fetches.select(escape_line_breaks(F.col("uri")).alias("uri")),
            "text",
        )
        uris_by_count = _rank_uris_per_minute(
            job, "uris_by_count", fetches, limit_uris_per_count
        )

        def read_reports() -> DataFrame:
            totals_df = totals.read().selectExpr(
                "'total' AS report", "window_start", "STRING(NULL) AS uri", "fetches"
            )
            return totals_df.union(
                uris_by_count.read().selectExpr(
                    "'uri'", "window_start", "uri", "fetches"
                )
            )

        return job.result(read_reports)


def top_uris_per_minute_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    count: int = 10,
) -> DataFrame:
    """Return the `count` most frequently fetched URIs for each minute."""

    def rank_by_fetch_count(counts: DataFrame) -> DataFrame:
        return top_per_group(
            counts, ["window_start"], [F.desc("fetches"), "uri"], count
        )

    with StreamJob(spark, data_dir, out_dir, options) as job:
        ranking = _rank_uris_per_minute(
            job, "top_uris", job.stream("fetch_log"), rank_by_fetch_count
        )
        return job.result(ranking.read)


def count_total_fetched_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    view: str = "fetched_uris",
) -> DataFrame:
    """Count fetches per second with a running total, and publish the fetched URIs as a single-column table.

    The table can be queried through the temporary view named `view` during and after the run.
    """
    with StreamJob(spark, data_dir, out_dir, options) as job:
        job.refuse_late_limit()
        fetches = job.stream("fetch_log")
        job.append_files("fetched_uris", fetches.select("uri"))
        by_second = fetches.groupBy(F.window("ts", "1 second"))
        counts = job.keep_windows(
            "counts", by_second.agg(F.count("*").alias("fetches"))
        )
        return job.result(
            lambda: with_running(
                counts.read(),
                ["window_start"],
                total_fetched=running_sum(F.col("fetches")),
            ),
            views={
                view: lambda: spark.read.schema("uri STRING").parquet(
                    job.path("fetched_uris")
                )
            },
        )


def fetch_error_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    min_fetches: int = 10,
) -> DataFrame:
    """Return an alert for each one-minute sliding window with at least `min_fetches` and an error rate above 50%.

    Alerts are derived from the stored counts at read time, so late-arriving successes can clear an alert.
    """
    with StreamJob(spark, data_dir, out_dir, options) as job:
        by_window = job.limit_lateness(job.stream("fetch_log")).groupBy(
            F.window("ts", "1 minute", "30 seconds")
        )
        counts = job.keep_windows(
            "counts",
            by_window.agg(
                F.count("*").alias("fetches"),
                F.count_if(~F.col("ok")).alias("errors"),
                F.count_if(is_timeout()).alias("timeouts"),
            ),
        )
        should_alert = (F.col("fetches") >= min_fetches) & (
            2 * F.col("errors") > F.col("fetches")
        )
        return job.result(lambda: counts.read().filter(should_alert))


def crawl_stalls_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    max_gap_seconds: int = 60,
) -> DataFrame:
    """Sessionize the fetch stream and report how long the crawler was stalled before each session.

    A session window without a grouping key would send every row through one task. A tumbling window of
    `max_gap_seconds` cannot contain a whole stall, so the stream only needs each window's first and last timestamps
    to merge the windows into sessions.
    """
    with StreamJob(spark, data_dir, out_dir, options) as job:
        by_window = job.limit_lateness(job.stream("fetch_log")).groupBy(
            F.window("ts", f"{max_gap_seconds} seconds")
        )
        window_stats = job.keep_windows(
            "activity",
            by_window.agg(
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
                F.count("*").alias("fetches"),
                F.count_if(~F.col("ok")).alias("errors"),
            ),
        )
        return job.result(
            lambda: sessionize_activity(window_stats.read(), max_gap_seconds * SECOND)
        )


def fetch_late_arrivals_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    max_delay_minutes: int = 10,
) -> DataFrame:
    """Count fetches per minute of event time, and copy late-arriving records to a side output."""
    delay_us = F.unix_micros("ts") - F.col("crawl_date")
    is_late = delay_us > max_delay_minutes * MINUTE
    with StreamJob(spark, data_dir, out_dir, options) as job:
        job.refuse_late_limit()
        fetches = job.stream("fetch_log")
        job.append_files("late_rows", fetches.filter(is_late))
        timestamped_fetches = fetches.withColumn(
            "fetched_at", F.timestamp_micros("crawl_date")
        )
        counts = job.keep_windows(
            "counts",
            timestamped_fetches.groupBy(F.window("fetched_at", "1 minute")).agg(
                F.count_if(~is_late).alias("on_time"),
                F.count_if(is_late).alias("late"),
                F.max(delay_us).alias("max_delay_us"),
            ),
        )
        return job.result(counts.read)


def _rank_uris_per_minute(
    job: StreamJob,
    name: str,
    fetches: DataFrame,
    rank_fn: Callable[[DataFrame], DataFrame],
) -> WindowRanking:
    """Start a query that maintains a ranking by applying `rank_fn` to each minute's (window_start, uri, fetches)."""
    ranking = WindowRanking(
        job.spark,
        job.path(name),
        partial_schema="uri STRING, fetches BIGINT",
        ranked_schema="position INT, uri STRING, fetches BIGINT",
        rank=lambda counts: rank_fn(
            counts.groupBy("window_start", "uri").agg(F.sum("fetches").alias("fetches"))
        ),
    )

    def update_ranking(batch_df: DataFrame, batch_name: str) -> None:
        ranking.update(
            batch_df.groupBy("slot", "uri").agg(F.count("*").alias("fetches")),
            batch_name,
        )

    job.each_batch(
        name,
        fetches.select(bucket_start("ts", MINUTE).alias("slot"), "uri"),
        update_ranking,
    )
    return ranking
