"""Fetch from a live API. Tasks only make the calls; Spark validates the responses the same way as recorded ones."""

import math
import threading
import time
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import batched

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkwake.functions.ids import parse_account_id
from linkwake.operators.crawl.answers import (
    CALL_KINDS,
    TIME_LIMIT_MS,
    combine_wide_answers,
)
from linkwake.operators.crawl.fetching import BATCH_SIZE, to_fetch_results
from linkwake.sources.scratch import materialize

# Makes one API call: (account_id, kind) -> (status, body). It must be thread-safe and should set its own
# socket timeout, since an abandoned call cannot be interrupted.
Client = Callable[[int, str], tuple[int, str]]

_ATTEMPTS_SCHEMA = (
    "seq BIGINT, uri STRING, account_id BIGINT, crawl_date BIGINT, timed_out BOOLEAN, "
    "profile_status INT, profile_body STRING, profile_failure STRING, "
    "friends_status INT, friends_body STRING, friends_failure STRING"
)
_NO_ANSWER = (None, None, None)
# Limits how many responses a task buffers before yielding them to Spark.
_ENTRIES_PER_BLOCK = 2_000


def fetch_live(
    entries: DataFrame,
    connect: Callable[[], Client],
    concurrency: int = BATCH_SIZE,
    time_limit_ms: int = TIME_LIMIT_MS,
    parallelism: int = 1,
) -> DataFrame:
    """Fetch (seq, uri) entries with at most `concurrency` URIs in flight across the cluster.

    Concurrency is split across `parallelism` tasks, with the task count adjusted so each gets 1 to 30 slots. Each task
    calls `connect` once and processes its partition in batches, fetching the URIs of a batch concurrently. A batch that
    exceeds the time limit times out as a whole; an exception fails only the affected URI.
    """
    num_tasks = max(min(concurrency, parallelism), math.ceil(concurrency / BATCH_SIZE))
    schema = StructType.fromDDL(_ATTEMPTS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_size = len(
            range(TaskContext.get().partitionId() % num_tasks, concurrency, num_tasks)
        )
        caller = _BatchCaller(connect(), batch_size, time_limit_ms / 1000)
        rows = (
            row
            for record_batch in record_batches
            for row in zip(*record_batch.to_pydict().values())
        )
        try:
            for block in batched(rows, _ENTRIES_PER_BLOCK // batch_size * batch_size):
                seqs, uris, accounts = zip(*block)
                yield pa.record_batch(
                    [seqs, uris, accounts, *zip(*caller.attempt(accounts))],
                    schema=arrow_schema,
                )
        finally:
            caller.close()

    # Partition by seq so that a heavily duplicated URI does not skew one task. Entries are spread evenly over the
    # concurrency slots, so a task with a smaller batch size does not become a straggler.
    partition_id = F.pmod(F.hash("seq"), F.lit(concurrency)) % num_tasks
    partitioned = entries.select(
        "seq", "uri", parse_account_id("uri").alias("account_id")
    ).repartitionById(num_tasks, partition_id)
    attempts = materialize(partitioned.mapInArrow(fetch_partition, schema))
    error_msg = F.coalesce(F.least("profile_failure", "friends_failure"), "error_msg")
    combined = combine_wide_answers(attempts).withColumn("error_msg", error_msg)
    results = to_fetch_results(combined, F.col("timed_out"), F.col("crawl_date"))
    return results.drop("timed_out", "profile_failure", "friends_failure")


class _BatchCaller:
    """Runs batches sequentially, making the API calls within each batch concurrently.

    Waking a thread costs more than a fast call, so a worker that dequeues a call schedules at most one more worker for
    the pending calls, and the worker that completes a batch starts the next. The task's main thread only enforces the
    deadline.
    """

    def __init__(self, client: Client, batch_size: int, time_limit_s: float):
        self._client = client
        self._batch_size = batch_size
        self._time_limit = time_limit_s
        self._threads = batch_size * len(CALL_KINDS)
        self._pool = ThreadPoolExecutor(self._threads)
        self._lock = threading.Lock()
        self._finished = threading.Condition(self._lock)
        self._waiting: deque[tuple[int, str]] = deque()
        self._summoned = False

    def attempt(self, accounts: Sequence[int | None]) -> list[tuple]:
        """Fetch each account and return its crawl_date, timed_out, and the status, body and failure of both calls."""
        with self._lock:
            self._batches, self._attempts = batched(accounts, self._batch_size), []
            self._open_batch()
            while self._batch:
                self._summon()
                self._finished.wait(self._deadline - time.monotonic())
                if self._batch and time.monotonic() >= self._deadline:
                    # Replace the pool so that hung calls do not starve the next batch of threads.
                    self.close()
                    self._pool, self._summoned = (
                        ThreadPoolExecutor(self._threads),
                        False,
                    )
                    self._end_batch(timed_out=True)
                    self._open_batch()
            return self._attempts

    def close(self) -> None:
        self._pool.shutdown(wait=False, cancel_futures=True)

    def _open_batch(self) -> None:
        """Advance to the next batch that has calls to make, leaving `_batch` empty if there is none."""
        while True:
            self._batch, self._answers = next(self._batches, ()), {}
            self._waiting = deque(
                [
                    (account, kind)
                    for account in set(self._batch) - {None}
                    for kind in CALL_KINDS
                ]
            )
            self._calls, self._deadline = (
                len(self._waiting),
                time.monotonic() + self._time_limit,
            )
            if self._waiting:
                return
            if not self._batch:
                self._finished.notify()
                return
            self._end_batch(timed_out=False)

    def _end_batch(self, timed_out: bool) -> None:
        metadata = (time.time_ns() // 1000, timed_out)
        responses = {} if timed_out else self._answers
        self._attempts += [
            metadata
            + responses.get((account, "profile"), _NO_ANSWER)
            + responses.get((account, "friends"), _NO_ANSWER)
            for account in self._batch
        ]

    def _summon(self) -> None:
        if self._waiting and not self._summoned:
            self._summoned = True
            self._pool.submit(self._make_calls)

    def _make_calls(self) -> None:
        with self._lock:
            self._summoned = False
            while self._waiting:
                call, responses = self._waiting.popleft(), self._answers
                self._summon()
                responses[call] = self._call_unlocked(*call)
                if responses is self._answers and len(responses) == self._calls:
                    self._end_batch(timed_out=time.monotonic() >= self._deadline)
                    self._open_batch()

    def _call_unlocked(
        self, account_id: int, kind: str
    ) -> tuple[int | None, str | None, str | None]:
        self._lock.release()
        try:
            status, body = self._client(account_id, kind)
            return status, body, None
        except Exception as error:
            return None, None, f"{type(error).__name__}: {error}"
        finally:
            self._lock.acquire()
