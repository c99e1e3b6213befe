"""Throughput metrics, measured while a job runs or computed afterwards from recorded arrival times."""

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwake.functions.times import MINUTE, SECOND, floor_div
from linkwake.operators.ordering import (
    RunningAggregate,
    running_sum,
    with_position,
    with_running,
)

MEGABYTE = 1024 * 1024
REPORT_EVERY = 50_000
RECORD_BYTES = 200

log = logging.getLogger(__name__)


class ThroughputMeter:
    """Reports throughput since the last report each time the record count crosses a multiple of `every`.

    MB/s is estimated assuming `record_bytes` per record.
    """

    def __init__(
        self,
        every: int = 1,
        record_bytes: int = RECORD_BYTES,
        report: Callable[[str], object] = log.info,
        clock: Callable[[], float] = time.perf_counter,
    ):
        self._every = every
        self._record_bytes = record_bytes
        self._report = report
        self._clock = clock
        self._total = self._reported_total = 0
        self._reported_at = clock()

    def skip(self, count: int) -> None:
        """Add `count` records processed by an earlier run to the total without affecting the rate."""
        self._total += count
        self._reported_total += count

    def add(self, count: int, seconds_ago: float = 0.0) -> None:
        """Add `count` records, the last of which completed `seconds_ago` seconds ago."""
        self._total += count
        if self._total // self._every == self._reported_total // self._every:
            return
        now = self._clock() - seconds_ago
        rate = (self._total - self._reported_total) / max(
            now - self._reported_at, 1 / SECOND
        )
        self._report(
            f"{self._total} results, {rate:.0f} per second, {rate * self._record_bytes / MEGABYTE:.3f} MB/s"
        )
        self._reported_total, self._reported_at = self._total, now

    def add_results(self, results: DataFrame, count: int) -> None:
        """Add `count` fetch results, reporting at each multiple of `every` with timings taken from `crawl_date`."""
        end_offsets = [
            *range(self._every - self._total % self._every, count, self._every),
            count,
        ]
        if len(end_offsets) == 1:
            self.add(count)
            return
        dates = results.agg(
            F.percentile_approx("crawl_date", [end / count for end in end_offsets])
        ).first()[0]
        for start, end, date in zip([0, *end_offsets], end_offsets, dates):
            self.add(end - start, seconds_ago=(dates[-1] - date) / SECOND)


def throughput_by_interval(
    entries: DataFrame, every: int = 100, entry_bytes: int = 32
) -> DataFrame:
    """Compute the arrival rate of (seq, ts) rows between each `every`-th row and the next, in timestamp order."""
    boundaries = with_position(entries.select("seq", "ts"), ["ts", "seq"]).filter(
        F.col("position") % every == 0
    )
    # Each boundary row closes one interval and opens the next.
    interval_end = F.explode(F.array("position", F.col("position") + every)).alias(
        "received"
    )
    elapsed = F.unix_micros(F.max("ts")) - F.unix_micros(F.min("ts"))
    rate = F.try_divide(F.lit(every), F.col("elapsed_us") / SECOND)
    return (
        boundaries.select(interval_end, "ts")
        .groupBy("received")
        .agg(
            F.max("ts").alias("ts"),
            elapsed.alias("elapsed_us"),
            F.count("*").alias("ends"),
        )
        .filter("ends = 2")
        .drop("ends")
        .withColumns(
            {"rows_per_second": rate, "mb_per_second": rate * entry_bytes / MEGABYTE}
        )
    )


def fetch_lag(minute_counts: DataFrame) -> DataFrame:
    """Add throughput and lag columns to per-minute (window_start, queued, fetched) counts.

    `lag_entries` is the backlog: cumulative queued minus cumulative fetched. Assuming FIFO order, `lag_minutes` is the
    age of the oldest pending entry, which was queued when cumulative inflow first exceeded the current total outflow.
    """
    running_totals = {
        f"all_{name}": running_sum(F.col(name)) for name in ("queued", "fetched")
    }
    unpivoted = with_running(
        minute_counts, ["window_start"], **running_totals
    ).selectExpr(
        "*", "stack(2, all_queued, true, all_fetched, false) AS (level, is_inflow)"
    )
    # Sorted by descending cumulative count, an outflow row is preceded by exactly the inflow rows that exceed it.
    oldest_pending = RunningAggregate(
        F.when(F.col("is_inflow"), F.col("window_start")), F.min, F.least
    )
    matched = with_running(
        unpivoted, [F.desc("level"), "is_inflow", "window_start"], oldest=oldest_pending
    )
    backlog = F.col("all_queued") - F.col("all_fetched")
    age_minutes = floor_div(
        F.unix_micros("window_start") - F.unix_micros("oldest"), MINUTE
    )
    return matched.filter("NOT is_inflow").select(
        *minute_counts.columns,
        (F.col("fetched") * RECORD_BYTES / MEGABYTE / 60).alias("mb_per_second"),
        backlog.alias("lag_entries"),
        F.when(backlog > 0, age_minutes).otherwise(0).alias("lag_minutes"),
    )
