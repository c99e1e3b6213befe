"""Batch jobs that seed a crawl, fetch a fixed list of accounts and validate API responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwake.functions.fetches import format_fetch_result
from linkwake.functions.ids import account_uri
from linkwake.operators.crawl.answers import (
    TIME_LIMIT_MS,
    AnswerSource,
    combine_answers,
    get_latest_answers,
    validate_answers,
    latency_quantiles,
    prepare_answers,
    make_replay_source,
)
from linkwake.operators.crawl.best_first import BestFirstCrawl
from linkwake.operators.crawl.fetching import BATCH_SIZE, fetch_entries, assign_batches
from linkwake.operators.crawl.stores import Frontier
from linkwake.operators.crawl.throughput import REPORT_EVERY
from linkwake.operators.crawl.timeouts import (
    find_slow_entries,
    timeouts_by_account,
    timeout_losses,
)
from linkwake.operators.graph.traversal import breadth_first_levels
from linkwake.sources.inputs import read_table
from linkwake.sources.quarantine import write_with_quarantine
from linkwake.sources.scratch import materialize, output_folder


def inject_start_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the seed accounts to a stored copy of the frontier, then count the entries per URI."""
    frontier = Frontier(spark, f"{output_folder(spark, out_dir)}/frontier")
    frontier.start_from(read_table(spark, data_dir, "frontier"))
    injected = frontier.inject(read_table(spark, data_dir, "start_ids"))
    entries = frontier.read().selectExpr("uri", "1 AS entries", "0 AS injected")
    counts = entries.union(injected.selectExpr("uri", "0 AS entries", "1 AS injected"))
    return counts.groupBy("uri").agg(
        F.sum("entries").alias("entries"), F.sum("injected").alias("injected")
    )


def batch_fetch_profiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    answers: AnswerSource | None = None,
    batch_size: int = 20,
) -> DataFrame:
    """Fetch every seed account with no timeout and write one human-readable line per result.

    Pass `answers` to use another response source instead of the recorded API calls.
    """
    accounts = read_table(spark, data_dir, "start_ids").filter("account_id IS NOT NULL")
    entries = assign_batches(accounts, ["list_pos"], batch_size).withColumn(
        "uri", account_uri("account_id")
    )
    source = answers or make_replay_source(read_table(spark, data_dir, "api_responses"))
    results = materialize(fetch_entries(entries, source))
    results.select(format_fetch_result()).write.text(
        f"{output_folder(spark, out_dir)}/profiles"
    )
    friends = F.array_join(F.col("data.friends").cast("array<string>"), ",")
    return results.select(
        "list_pos",
        "batch_no",
        "uri",
        "ok",
        "data.name",
        friends.alias("friends"),
        "error_msg",
    )


def crawl_depth_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl breadth-first from the seed accounts and return each account's depth and parent."""
    results = combine_answers(
        get_latest_answers(read_table(spark, data_dir, "api_responses"))
    )
    fetched = materialize(
        results.filter("data IS NOT NULL").select("account_id", "data.friends")
    )
    levels = breadth_first_levels(
        read_table(spark, data_dir, "start_ids")
        .selectExpr("account_id AS id")
        .dropna(),
        fetched.selectExpr("account_id AS src", "explode(friends) AS dst"),
    )
    return levels.join(
        fetched.selectExpr("account_id AS id", "true AS ok"), "id", "left"
    ).selectExpr("id AS account_id", "depth", "ok IS NOT NULL AS ok", "found_by")


def crawl_best_first(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    budget: int | None = None,
    answers: AnswerSource | None = None,
    report_every: int = REPORT_EVERY,
) -> DataFrame:
    """Crawl from the seed accounts with a fetch budget per round, prioritising accounts with the highest in-degree.

    Pass `answers` to use another response source instead of the recorded API calls. See `BestFirstCrawl`.
    """
    source = answers or prepare_answers(read_table(spark, data_dir, "api_responses"))
    crawl = BestFirstCrawl(spark, output_folder(spark, out_dir), source, report_every)
    return crawl.run(read_table(spark, data_dir, "start_ids"), budget)


def api_call_verdicts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify recorded API calls by status, error field and response schema, and quarantine the invalid ones."""
    columns = ["call_id", "account_id", "kind", "verdict", "error_code"]
    is_valid = F.col("verdict") == "good"
    # Deduplicate after dropping the bodies of valid calls, which make up most of the data volume.
    classified_calls = validate_answers(read_table(spark, data_dir, "api_responses"))
    calls = classified_calls.select(
        *columns, F.when(~is_valid, F.col("body")).alias("body")
    ).distinct()
    result = write_with_quarantine(
        calls,
        is_valid,
        f"{output_folder(spark, out_dir)}/calls",
        columns,
        [*columns, "body"],
    )
    return result.accepted.union(result.quarantined.drop("body"))


def api_latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles by call kind and hour, to help tune the fetch timeout."""
    return latency_quantiles(read_table(spark, data_dir, "api_responses"))


def fetch_timeout_culprits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose slow responses cause frontier batches to time out, so they can be fetched separately."""
    frontier = read_table(spark, data_dir, "frontier")
    slow_entries = find_slow_entries(
        frontier, read_table(spark, data_dir, "api_responses"), TIME_LIMIT_MS
    )
    return timeouts_by_account(slow_entries, frontier.count(), BATCH_SIZE)


def fetch_batch_tradeoff(
    spark: SparkSession,
    data_dir: str,
    batch_sizes: Sequence[int] = (1, 10, 20, 30, 60),
    time_limits_ms: Sequence[int] = (500, 1000, 2000),
) -> DataFrame:
    """Compute the fraction of the frontier that would time out for each combination of batch size and time limit."""
    frontier = read_table(spark, data_dir, "frontier")
    slow_entries = find_slow_entries(
        frontier, read_table(spark, data_dir, "api_responses"), min(time_limits_ms)
    )
    return timeout_losses(slow_entries, frontier.count(), batch_sizes, time_limits_ms)
