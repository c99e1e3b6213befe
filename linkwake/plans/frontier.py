"""Batch jobs that audit the frontier and decide what to crawl next."""

from pyspark.sql import DataFrame, SparkSession

from linkwake.operators.bloom import build_bloom_filter, filter_definitely_new
from linkwake.operators.crawl import frontier
from linkwake.operators.crawl.friend_graph import FriendGraph
from linkwake.operators.crawl.stores import Frontier
from linkwake.operators.crawl.throughput import throughput_by_interval
from linkwake.sources.inputs import read_table
from linkwake.sources.scratch import materialize, output_folder, write_table


def frontier_uri_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve queued URIs to accounts, flagging malformed URIs and non-canonical ones that bypass the visited check."""
    return frontier.audit_uris(
        read_table(spark, data_dir, "frontier"), read_table(spark, data_dir, "visited")
    )


def frontier_throughput_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure frontier throughput every 100 entries, in entries and megabytes per second."""
    return throughput_by_interval(read_table(spark, data_dir, "frontier"))


def frontier_backlog_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank discovered but uncrawled accounts by the number of crawled accounts that link to them."""
    fetch_log = read_table(spark, data_dir, "fetch_log")
    return frontier.backlog(
        FriendGraph.from_log(fetch_log).edges(),
        fetch_log,
        read_table(spark, data_dir, "visited"),
    )


def timed_out_retry_queue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Requeue URIs from timed-out batches. A rerun requeues a URI only if it has timed out again."""
    timed_out_uris = materialize(
        frontier.find_timed_out_uris(read_table(spark, data_dir, "fetch_log"))
    )
    queue = Frontier(spark, f"{output_folder(spark, out_dir)}/frontier")
    queue.enqueue_new(
        timed_out_uris.select("last_attempt", "uri"),
        "retry",
        key=["last_attempt", "uri"],
    )
    return timed_out_uris


def recrawl_due(
    spark: SparkSession, data_dir: str, max_age_days: int = 30
) -> DataFrame:
    """Return the accounts whose last crawl is older than `max_age_days`."""
    visited = read_table(spark, data_dir, "visited")
    fetch_log = read_table(spark, data_dir, "fetch_log")
    return frontier.find_accounts_to_recrawl(visited, fetch_log, max_age_days)


def queue_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fetch's queue wait time with an as-of join to the last time its URI was enqueued."""
    return frontier.compute_queue_wait_times(
        read_table(spark, data_dir, "fetch_log"),
        read_table(spark, data_dir, "frontier"),
    )


def visited_filter_approx(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drop all visited URIs from the frontier using a stored Bloom filter. False positives may also drop new URIs."""
    bloom_filter = build_bloom_filter(read_table(spark, data_dir, "visited"), "uri")
    stored_filter = write_table(
        bloom_filter, f"{output_folder(spark, out_dir)}/visited_filter"
    )
    return filter_definitely_new(
        frontier.count_entries_per_uri(read_table(spark, data_dir, "frontier")),
        "uri",
        stored_filter,
    )


def frontier_distinct_uris_approx(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate hourly and cumulative distinct counts of queued URIs from stored hourly sketches."""
    sketches = frontier.hourly_uri_sketches(read_table(spark, data_dir, "frontier"))
    return frontier.estimate_distinct_uris(
        write_table(sketches, f"{output_folder(spark, out_dir)}/uri_sketches")
    )
