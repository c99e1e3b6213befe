"""Crawler stages: inject seed accounts, fetch the frontier, and parse the results into new frontier entries."""

import logging
import math
import time
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwake.functions.fetches import is_timeout, outcome
from linkwake.functions.ids import parse_account_id
from linkwake.operators.crawl.answers import (
    AnswerSource,
    make_materialized_source,
    prepare_answers,
)
from linkwake.operators.crawl.fetching import BATCH_SIZE, fetch_entries, assign_batches
from linkwake.operators.crawl.frontier import outlinks
from linkwake.operators.crawl.live import Client, fetch_live
from linkwake.operators.crawl.queue_fetcher import (
    BATCHES_PER_STEP,
    QueueFetcher,
    batches_per_replay_step,
)
from linkwake.operators.crawl.stores import CrawlStore, Frontier, filter_unvisited
from linkwake.operators.crawl.throughput import REPORT_EVERY, ThroughputMeter
from linkwake.sources.inputs import read_table
from linkwake.sources.scratch import materialize_with_count
from linkwake.sources.tables import AppendTable
from linkwake.streaming.job import DEFAULT_STREAM_OPTIONS, StreamJob, StreamOptions

log = logging.getLogger(__name__)

_MAX_JOINED_STEPS = 20


def fetch_frontier_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    answers: AnswerSource | None = None,
    batches_per_step: int | None = None,
) -> DataFrame:
    """Fetch the frontier in batches of 30 with a one-second timeout, log every result and mark the URIs as visited.

    Returns every fetched entry with its batch number and outcome. `answers` overrides the recorded API responses.
    The stream only stores incoming entries; `QueueFetcher` batches them by seq, so arrival order does not matter.
    `batches_per_step` defaults to 30,000, or more for very large sets of recorded responses; see
    `batches_per_replay_step`.
    """
    with StreamJob(spark, data_dir, out_dir, options) as job:
        store = CrawlStore(spark, job.folder)
        store.visited.start_from(job.table("visited"))
        arrivals = AppendTable(spark, job.path("arrivals"), "seq BIGINT, uri STRING")
        fetcher = _build_fetcher(job, arrivals, store, answers, batches_per_step)

        def ingest_batch(entries: DataFrame, batch_name: str) -> None:
            arrivals.append(entries, batch_name)
            if options.interval:
                fetcher.catch_up()

        job.each_batch(
            "fetch", job.stream("frontier").select("seq", "uri"), ingest_batch
        )
    fetcher.catch_up()
    results = store.fetch_log.read().select(
        "seq",
        "uri",
        outcome().alias("outcome"),
        "data.name",
        F.array_size("data.friends").alias("friend_count"),
    )
    return _with_account_id(results.join(fetcher.batch_numbers(), "seq")).select(
        "seq", "uri", "batch_no", "account_id", "outcome", "name", "friend_count"
    )


def parse_fetch_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Extract friend URIs from fetch results and append the unvisited ones to a frontier."""
    with StreamJob(spark, data_dir, out_dir, options) as job:
        frontier = Frontier(spark, job.path("frontier"))
        outlinks_table = _start_parsing(
            job, job.stream("fetch_log"), lambda: job.table("visited"), frontier
        )
    return outlinks_table.read()


def run_crawl(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    answers: AnswerSource | None = None,
    inject: bool = False,
    fetch: bool = False,
    parse: bool = False,
    batches_per_step: int | None = None,
) -> CrawlStore:
    """Run the selected stages on the crawl in `out_dir`, which is initialized from the frontier and visited tables.

    The stages run sequentially. With a trigger interval, fetching and parsing keep running and consume each other's
    output. See `fetch_frontier_stream` for `answers` and `batches_per_step`.
    """
    start_time = time.perf_counter()
    with StreamJob(spark, data_dir, out_dir, options) as job:
        store = CrawlStore(spark, job.folder)
        store.frontier.start_from(job.table("frontier"))
        store.visited.start_from(job.table("visited"))
        if inject:
            store.frontier.inject(job.table("start_ids"))
        if fetch:
            fetcher = _build_fetcher(
                job, store.frontier, store, answers, batches_per_step
            )
            fetcher.catch_up()
            if options.interval:
                # The fetcher reads whole frontier parts itself; the stream only signals that a new part is available.
                job.each_batch(
                    "fetch", store.frontier.stream(), lambda *_: fetcher.catch_up()
                )
        if parse:
            results = store.fetch_log.stream(options.files_per_batch)
            _start_parsing(job, results, store.visited.read_unmerged, store.frontier)
    log.info("crawl took %.0f ms", (time.perf_counter() - start_time) * 1000)
    return store


def crawl_inject_and_fetch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inject: bool = True,
    fetch: bool = True,
) -> DataFrame:
    """Inject the seed accounts, fetch the whole frontier, and compare the visited store with its initial state."""
    store = run_crawl(spark, data_dir, out_dir, inject=inject, fetch=fetch)
    visit_counts = (
        store.fetch_log.read()
        .filter(~is_timeout())
        .groupBy("uri")
        .agg(F.count("*").alias("marks"))
    )
    previously_visited = read_table(spark, data_dir, "visited").select(
        "uri", F.lit(True).alias("was_visited")
    )
    return (
        store.visited.compact()
        .join(previously_visited, "uri", "left")
        .join(visit_counts, "uri", "left")
        .selectExpr(
            "uri",
            "was_visited IS NOT NULL AS was_visited",
            "coalesce(marks, 0) AS marks",
            "if(marks IS NULL, crawl_date, NULL) AS kept_date",
        )
    )


def crawl_feedback_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    answers: AnswerSource | None = None,
) -> DataFrame:
    """Crawl from the seed accounts, feeding outlinks back into the frontier until no unvisited friends remain."""
    with StreamJob(spark, data_dir, out_dir, options) as job:
        source = answers or prepare_answers(job.table("api_responses"))
        store = CrawlStore(spark, job.folder)
        store.visited.start_from(job.table("visited"))
        injected = store.frontier.inject(job.table("start_ids"))

        def crawl_batch(entries: DataFrame, batch_name: str) -> None:
            if entries.isEmpty():
                # Even an empty append creates a file that triggers another micro-batch, so the loop would never end.
                return
            links = (
                outlinks(
                    store.record(partial(fetch_entries, entries, source), batch_name)
                )
                .select("uri")
                .distinct()
            )
            store.frontier.enqueue(
                filter_unvisited(links, store.visited.read_unmerged()), batch_name
            )

        frontier = _with_account_id(store.frontier.stream(options.files_per_batch))
        job.each_batch("crawl", frontier, crawl_batch, self_feeding=True)

    fetched = store.fetch_log.read().join(
        injected.select("seq", F.lit(True).alias("injected")), "seq", "left"
    )
    return fetched.groupBy("uri").agg(
        F.expr("count(injected) > 0 AS injected"),
        F.max_by("ok", "seq").alias("ok"),
        F.max_by(F.array_size("data.friends"), "seq").alias("friend_count"),
    )


def fetch_live_service(
    spark: SparkSession,
    data_dir: str,
    connect: Callable[[], Client],
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    concurrency: int = BATCH_SIZE,
    entries_per_step: int = REPORT_EVERY,
    join_within_seconds: float = 30,
) -> DataFrame:
    """Fetch the frontier from a live service using the caller's client and return the fetch log.

    At most `concurrency` requests are in flight, split across the cluster's cores; each core's batch has a one-second
    timeout. After each step of `entries_per_step` entries, results are logged and marked as visited exactly once, and
    throughput is reported. To amortize the fixed cost of a write, as many steps as recent timings suggest will fit in
    `join_within_seconds` (at most 20) are fetched and written together; throughput is still reported per step.
    Restarting after an interruption repeats the requests of one write.
    """
    with StreamJob(spark, data_dir, out_dir, options) as job:
        store = CrawlStore(spark, job.folder)
        meter = ThroughputMeter(every=entries_per_step)
        num_cores = spark.sparkContext.defaultParallelism

        def fetch_in_steps(entries: DataFrame, batch_name: str) -> None:
            batched_entries, entry_count = materialize_with_count(
                assign_batches(entries, ["seq"], entries_per_step)
            )
            # Each fetch log part is named after the last step it contains.
            prefix = f"{batch_name}-step-"
            first_step = 0
            steps_per_write = 1
            if logged_parts := [
                name for name in store.fetch_log.parts() if name.startswith(prefix)
            ]:
                # The previous run may have stopped after logging this part but before marking it as visited.
                store.visited.mark(
                    store.fetch_log.part(logged_parts[-1]), logged_parts[-1]
                )
                first_step = int(logged_parts[-1].removeprefix(prefix)) + 1
                meter.skip(min(first_step * entries_per_step, entry_count))
            while (
                size := min(
                    steps_per_write * entries_per_step,
                    entry_count - first_step * entries_per_step,
                )
            ) > 0:
                start_time = time.perf_counter()
                last_step = first_step + math.ceil(size / entries_per_step) - 1
                chunk = batched_entries.filter(
                    F.col("batch_no").between(first_step, last_step)
                )
                fetch = partial(
                    fetch_live, chunk, connect, concurrency, parallelism=num_cores
                )
                meter.add_results(store.record(fetch, f"{prefix}{last_step}"), size)
                target_steps = int(
                    steps_per_write
                    * join_within_seconds
                    / (time.perf_counter() - start_time)
                )
                first_step = last_step + 1
                steps_per_write = min(max(target_steps, 1), _MAX_JOINED_STEPS)

        job.each_batch(
            "live", job.stream("frontier").select("seq", "uri"), fetch_in_steps
        )
    return store.fetch_log.read()


def _with_account_id(entries: DataFrame) -> DataFrame:
    return entries.withColumn("account_id", parse_account_id("uri"))


def _build_fetcher(
    job: StreamJob,
    queue: AppendTable,
    store: CrawlStore,
    answers: AnswerSource | None,
    batches_per_step: int | None,
) -> QueueFetcher:
    if answers:
        source = make_materialized_source(answers)
        default_step_size = BATCHES_PER_STEP
    else:
        source = prepare_answers(job.table("api_responses"))
        default_step_size = batches_per_replay_step(source.count)
    return QueueFetcher(
        queue, job.path("batches"), store, source, batches_per_step or default_step_size
    )


def _start_parsing(
    job: StreamJob,
    results: DataFrame,
    read_visited: Callable[[], DataFrame],
    frontier: Frontier,
) -> AppendTable:
    table = AppendTable(
        job.spark, job.path("outlinks"), "seq BIGINT, friend_pos INT, uri STRING"
    )

    def parse_batch(links: DataFrame, batch_name: str) -> None:
        frontier.enqueue(
            table.append(filter_unvisited(links, read_visited()), batch_name),
            batch_name,
            ["seq", "friend_pos"],
        )

    job.each_batch("parse", outlinks(results).drop("ts"), parse_batch)
    return table
