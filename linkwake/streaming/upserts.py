"""Streaming jobs that upsert fetch log records into keyed tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwake.operators.crawl.profiles import FETCH_ORDER, parse_profiles
from linkwake.operators.crawl.stores import VisitedStore
from linkwake.sources.sinks import Sink, TableSink, write_to_sink
from linkwake.sources.tables import KeyedTable, keep_latest_by_key, nullable_schema
from linkwake.streaming.job import DEFAULT_STREAM_OPTIONS, StreamJob, StreamOptions

PROFILE_TABLE_SCHEMA = (
    "account_id BIGINT, crawl_date BIGINT, seq BIGINT, name STRING, friend_count INT, "
    "sex BIGINT, country BIGINT, city BIGINT, followers BIGINT, birth_year INT"
)


def visited_upsert_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Upsert fetch results into the visited store (last write wins per uri), including errors but not timeouts.

    Returns the store's contents with each uri's state: 'inserted', 'updated' or 'kept'.
    """
    with StreamJob(spark, data_dir, out_dir, options) as job:
        store = VisitedStore(spark, job.path("visited"))
        store.start_from(job.table("visited"))
        job.each_batch("mark", job.stream("fetch_log").drop("ts", "data"), store.mark)
    previously_visited = job.table("visited").select(
        "uri", F.lit(True).alias("was_visited")
    )
    state = (
        F.when(F.col("seq").isNull(), "kept")
        .when(F.col("was_visited"), "updated")
        .otherwise("inserted")
    )
    return (
        store.compact()
        .join(previously_visited, "uri", "left")
        .select("uri", "crawl_date", state.alias("state"))
    )


def result_summary(fetches: DataFrame) -> DataFrame:
    """Select the fetch result columns stored by default, omitting the friend list and the raw profile."""
    return fetches.select("uri", "seq", "crawl_date", "ok", "data.name", "error_msg")


def fetch_store_sink_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    sink: Sink | None = None,
    to_stored: Callable[[DataFrame], DataFrame] = result_summary,
) -> DataFrame:
    """Write every fetch result to `sink`, keyed by uri, and return the latest stored result for each uri.

    `to_stored` maps each result to exactly one stored row. It must preserve uri (the key) and seq (the version).
    """
    with StreamJob(spark, data_dir, out_dir, options) as job:
        records = to_stored(job.stream("fetch_log"))
        store = sink or TableSink(
            spark,
            job.path("results"),
            nullable_schema(records),
            key=["uri"],
            version=["seq"],
        )
        job.each_batch(
            "store",
            records,
            lambda batch_df, batch_id: write_to_sink(store, batch_df, batch_id),
        )
    return store.read()


def profile_table_merge_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain a table of each account's latest profile. Older records and later fetch errors never overwrite it."""
    with StreamJob(spark, data_dir, out_dir, options) as job:
        profiles = KeyedTable(
            spark,
            job.path("profiles"),
            PROFILE_TABLE_SCHEMA,
            keep_latest_by_key(["account_id"], FETCH_ORDER),
        )
        job.each_batch(
            "merge",
            job.stream("fetch_log").select(*FETCH_ORDER, "ok", "data"),
            lambda batch_df, batch_id: profiles.upsert(
                parse_profiles(batch_df), batch_id, unique=True
            ),
        )
    return profiles.compact().drop("seq")
