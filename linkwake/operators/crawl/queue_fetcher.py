"""Fetch a persisted queue in deterministic batches that depend only on `seq`, not on arrival time."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwake.functions.ids import parse_account_id
from linkwake.functions.times import floor_div
from linkwake.operators.crawl.answers import TIME_LIMIT_MS, AnswerSource
from linkwake.operators.crawl.fetching import BATCH_SIZE, fetch_entries, assign_batches
from linkwake.operators.crawl.stores import CrawlStore
from linkwake.operators.crawl.throughput import ThroughputMeter
from linkwake.sources.scratch import disposable_scratch
from linkwake.sources.tables import AppendTable

BATCHES_PER_STEP = 30_000

_ENTRIES_PER_ANSWER = 8


class _QueueSnapshot(NamedTuple):
    """Identifies the entries pending when the queue had `queue_parts` parts, batched starting at `first_batch`."""

    queue_parts: int
    first_batch: int


class _FetchStep(NamedTuple):
    """Identifies the results of the batches from the end of the previous step up to `end_batch` (exclusive)."""

    end_batch: int
    last_seq: int


class QueueFetcher:
    """Splits a queue into batches of 30 and fetches the full ones; a trailing partial batch stays pending.

    Results are logged, marked visited and reported in steps of `batches_per_step`, so an interruption loses at most
    one step. An entry that arrives after a higher seq was fetched shifts every later batch. The affected steps are
    then rolled back in the fetch log and the visited store, and refetched. This never happens with a `Frontier`.

    Progress is recovered entirely from the part names of the queue snapshots and the fetch log.
    """

    def __init__(
        self,
        queue: AppendTable,
        path: str,
        store: CrawlStore,
        source: AnswerSource,
        batches_per_step: int = BATCHES_PER_STEP,
    ):
        self._queue = queue
        self._store = store
        self._source = source
        self._batches_per_step = batches_per_step
        self._cuts = AppendTable(
            queue.spark,
            path,
            "seq BIGINT, uri STRING, account_id BIGINT, batch_no BIGINT",
        )
        self._meter = ThroughputMeter()

    def catch_up(self) -> None:
        """Fetch every full batch currently pending in the queue."""
        paths = list(self._queue.parts().values())
        snapshot = _get_latest_progress(self._cuts, _QueueSnapshot)
        if len(paths) > (snapshot.queue_parts if snapshot else 0):
            with disposable_scratch(self._queue.spark):
                snapshot = self._cut_again(paths, snapshot)
        if last_step := _get_latest_progress(self._store.fetch_log, _FetchStep):
            # The previous run may have been interrupted between writing the fetch log and the visited store.
            self._store.visited.mark(
                self._store.fetch_log.part(_format_part_name(last_step)),
                _format_part_name(last_step),
            )
        if snapshot:
            self._fetch(snapshot, last_step.end_batch if last_step else 0)

    def batch_numbers(self) -> DataFrame:
        """Return (seq, batch_no) for every entry. Late arrivals can only move an entry to a later batch."""
        return self._cuts.read().groupBy("seq").agg(F.max("batch_no").alias("batch_no"))

    def _cut_again(
        self, paths: list[str], previous: _QueueSnapshot | None
    ) -> _QueueSnapshot:
        new_entries = self._queue.read_paths(
            paths[previous.queue_parts if previous else 0 :]
        )
        self._withdraw_steps_behind(new_entries)
        last_step = _get_latest_progress(self._store.fetch_log, _FetchStep)
        snapshot = _QueueSnapshot(len(paths), last_step.end_batch if last_step else 0)
        if previous and previous.first_batch <= snapshot.first_batch:
            entries = new_entries.select("seq", "uri").union(
                self._cuts.part(_format_part_name(previous)).select("seq", "uri")
            )
        else:
            entries = self._queue.read_paths(paths).select("seq", "uri")
        pending = (
            entries.filter(F.col("seq") > last_step.last_seq) if last_step else entries
        )
        batched = assign_batches(pending, ["seq"], BATCH_SIZE, snapshot.first_batch)
        self._cuts.append(
            batched.withColumn("account_id", parse_account_id("uri")),
            _format_part_name(snapshot),
        )
        return snapshot

    def _withdraw_steps_behind(self, new_entries: DataFrame) -> None:
        steps = _parse_part_names(self._store.fetch_log, _FetchStep)
        min_seq = new_entries.agg(F.min("seq")).first()[0] if steps else None
        if min_seq is not None and min_seq <= steps[-1].last_seq:
            self._store.rewind(
                _format_part_name(
                    next(step for step in steps if min_seq <= step.last_seq)
                )
            )

    def _fetch(self, snapshot: _QueueSnapshot, next_batch: int) -> None:
        entries = self._cuts.part(_format_part_name(snapshot))
        batch_no = F.col("batch_no")
        to_fetch = entries.filter(
            batch_no.between(
                next_batch, snapshot.first_batch + entries.count() // BATCH_SIZE - 1
            )
        )
        step_ends = to_fetch.groupBy(floor_div(batch_no, self._batches_per_step)).agg(
            F.max(batch_no) + 1, F.max("seq")
        )
        for _, end_batch, last_seq in sorted(step_ends.collect()):
            batches = entries.filter(batch_no.between(next_batch, end_batch - 1))
            with disposable_scratch(self._queue.spark):
                fetch = partial(fetch_entries, batches, self._source, TIME_LIMIT_MS)
                self._store.record(
                    fetch, _format_part_name(_FetchStep(end_batch, last_seq))
                )
            self._meter.add((end_batch - next_batch) * BATCH_SIZE)
            next_batch = end_batch


def batches_per_replay_step(account_count: int) -> int:
    """Return the number of batches per step for replaying the recorded responses of `account_count` accounts.

    Each step scans all recorded responses and writes a profile and a visited record per distinct account; further
    entries for the same account cost little. A fixed step size would incur this overhead more often as the crawl grows.
    """
    return max(BATCHES_PER_STEP, account_count * _ENTRIES_PER_ANSWER // BATCH_SIZE)


def _format_part_name(progress: _QueueSnapshot | _FetchStep) -> str:
    return "@".join(map(str, progress))


def _parse_part_names[Progress: (_QueueSnapshot, _FetchStep)](
    table: AppendTable, progress_type: type[Progress]
) -> list[Progress]:
    return [progress_type(*map(int, name.split("@"))) for name in table.parts()]


def _get_latest_progress[Progress: (_QueueSnapshot, _FetchStep)](
    table: AppendTable, progress_type: type[Progress]
) -> Progress | None:
    return next(reversed(_parse_part_names(table, progress_type)), None)
