"""Batch jobs over the fetch log: archiving, crawl health metrics and profile history."""

from pyspark.sql import DataFrame, SparkSession

from linkwake.operators.crawl import fetch_log, profiles
from linkwake.sources import schemas
from linkwake.sources.inputs import read_table
from linkwake.sources.scratch import output_folder
from linkwake.sources.tables import DailyTable


def open_fetch_archive(spark: SparkSession, out_dir: str) -> DailyTable:
    """Open the archive table that `fetch_log_compaction` writes under `out_dir`."""
    return DailyTable(
        spark,
        f"{out_dir}/archive",
        f"{schemas.FETCH_LOG_SCHEMA}, copies BIGINT, crawl_day DATE",
        "crawl_day",
    )


def fetch_log_compaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the log into an archive partitioned by day. A rerun overwrites the partitions it covers."""
    archive = open_fetch_archive(spark, output_folder(spark, out_dir))
    archive.replace_days(
        fetch_log.deduplicate_deliveries(read_table(spark, data_dir, "fetch_log"))
    )
    return archive.read().select("seq", "uri", "crawl_day", "copies")


def fetch_error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate failed fetches by hour and error class."""
    return fetch_log.error_breakdown(read_table(spark, data_dir, "fetch_log"))


def repeat_fetch_waste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly share of fetches spent on previously crawled accounts."""
    return fetch_log.refetch_stats(
        read_table(spark, data_dir, "fetch_log"), read_table(spark, data_dir, "visited")
    )


def crawl_discovery_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts discovered and fetched per minute, and track the backlog size."""
    return fetch_log.discovery_curve(read_table(spark, data_dir, "fetch_log"))


def profile_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's name history with validity intervals (SCD Type 2)."""
    return profiles.name_history(read_table(spark, data_dir, "fetch_log"))


def friend_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the friends added and removed between consecutive fetches of each account."""
    return profiles.friend_changes(read_table(spark, data_dir, "fetch_log"))


def profile_audience_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate crawled profiles by location, sex and birth decade, including all subtotals."""
    return profiles.audience_report(
        profiles.parse_profiles(read_table(spark, data_dir, "fetch_log"))
    )
