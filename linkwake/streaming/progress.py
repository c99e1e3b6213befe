"""Streaming jobs that track crawl progress from the frontier and the fetch log.

Both sources feed a single query, so they are consumed concurrently and the target table has only one writer.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwake.functions.fetches import is_timeout
from linkwake.functions.ids import parse_account_id
from linkwake.functions.times import MINUTE, bucket_start
from linkwake.operators.crawl.throughput import fetch_lag
from linkwake.sources.tables import KeyedTable, aggregate_by_key, keep_latest_by_key
from linkwake.streaming.job import DEFAULT_STREAM_OPTIONS, StreamJob, StreamOptions

_ACCOUNT_STATE_SCHEMA = (
    "account_id BIGINT, entries BIGINT, first_queued TIMESTAMP, results BIGINT, "
    "deciding STRUCT<crawl_date BIGINT, seq BIGINT, ok BOOLEAN>, visited_date BIGINT"
)
_LAG_SCHEMA = (
    "window_start TIMESTAMP, queued BIGINT, fetched BIGINT, mb_per_second DOUBLE, lag_entries BIGINT, "
    "lag_minutes BIGINT"
)


def crawl_state_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    view: str = "crawl_state",
) -> DataFrame:
    """Maintain a table of each account's crawl state, queryable as `view` while the streams run.

    An account is 'fetched' or 'failed' according to its latest non-timeout result. Without one, it is 'known' if it
    was previously visited, otherwise 'timed_out' if it has any results, otherwise 'waiting'.
    """
    with StreamJob(spark, data_dir, out_dir, options) as job:
        accounts = KeyedTable(
            spark, job.path("accounts"), _ACCOUNT_STATE_SCHEMA, _merge_account_state
        )
        empty_df = accounts.read_unmerged().limit(0)

        def upsert_batch(batch_df: DataFrame, batch_id: str) -> None:
            updates = (
                batch_df.withColumn("account_id", parse_account_id("uri"))
                .drop("uri")
                .filter("account_id IS NOT NULL")
            )
            accounts.upsert(
                updates.unionByName(empty_df, allowMissingColumns=True), batch_id
            )

        def read_states() -> DataFrame:
            return accounts.read().selectExpr(
                "account_id",
                """CASE WHEN deciding.ok THEN 'fetched' WHEN NOT deciding.ok THEN 'failed'
                    WHEN visited_date IS NOT NULL THEN 'known' WHEN results > 0 THEN 'timed_out' ELSE 'waiting'
                END AS state""",
                "coalesce(entries, 0) AS entries",
                "coalesce(results, 0) AS results",
                "first_queued",
                "coalesce(deciding.crawl_date, visited_date) AS last_crawl_date",
            )

        upsert_batch(
            job.table("visited").withColumnRenamed("crawl_date", "visited_date"),
            "initial",
        )
        queued = job.stream("frontier").selectExpr(
            "uri", "1L AS entries", "ts AS first_queued"
        )
        non_timeout_result = F.when(
            ~is_timeout(), F.struct("crawl_date", "seq", "ok")
        ).alias("deciding")
        fetched = job.stream("fetch_log").select(
            "uri", F.expr("1L AS results"), non_timeout_result
        )
        job.each_batch(
            "state", queued.unionByName(fetched, allowMissingColumns=True), upsert_batch
        )
        return job.result(read_states, views={view: read_states})


def crawl_lag_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    view: str = "crawl_lag",
) -> DataFrame:
    """Track the enqueue rate, fetch throughput and fetch lag behind the frontier in one-minute windows.

    A window is published to `view` once a later window has data, and is updated when late-arriving rows change it.
    The returned DataFrame also includes the last window, which is still open.
    """
    with StreamJob(spark, data_dir, out_dir, options) as job:
        counts_schema = "window_start TIMESTAMP, queued BIGINT, fetched BIGINT"
        counts = KeyedTable(
            spark,
            job.path("counts"),
            counts_schema,
            aggregate_by_key(["window_start"], F.sum),
        )
        published = KeyedTable(
            spark,
            job.path("published"),
            _LAG_SCHEMA,
            keep_latest_by_key(["window_start"]),
        )

        def process_batch(batch_df: DataFrame, batch_id: str) -> None:
            counts.upsert(batch_df, batch_id)
            open_window_start = (
                counts.read_unmerged()
                .agg(F.unix_micros(F.max("window_start")))
                .first()[0]
            )
            closed_windows = fetch_lag(counts.read()).filter(
                F.unix_micros("window_start") < open_window_start
            )
            published.upsert(
                closed_windows.subtract(published.read()), batch_id, unique=True
            )

        minute = bucket_start("ts", MINUTE).alias("window_start")
        queued = job.stream("frontier").select(
            minute, F.lit(1).alias("queued"), F.lit(0).alias("fetched")
        )
        job.each_batch(
            "lag",
            queued.union(job.stream("fetch_log").select(minute, F.lit(0), F.lit(1))),
            process_batch,
        )
        return job.result(
            lambda: fetch_lag(counts.read()), views={view: published.read}
        )


def _merge_account_state(rows: DataFrame) -> DataFrame:
    agg_funcs = {"entries": F.sum, "first_queued": F.min, "results": F.sum}
    agg_exprs = (
        agg_funcs.get(name, F.max)(name).alias(name)
        for name in rows.columns
        if name != "account_id"
    )
    return rows.groupBy("account_id").agg(*agg_exprs)
