"""Fetch queued URIs and build fetch log records from the results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwake.functions.fetches import TIMEOUT_PREFIX
from linkwake.functions.times import floor_div
from linkwake.operators.crawl.answers import AnswerSource
from linkwake.operators.ordering import with_position
from linkwake.operators.skew import keyed_join
from linkwake.sources.scratch import materialize

BATCH_SIZE = 30


def assign_batches(
    df: DataFrame, order_by: Sequence[str], batch_size: int, first_batch_no: int = 0
) -> DataFrame:
    """Add `batch_no`, grouping the ordered rows into batches of `batch_size`. The last batch may be smaller."""
    batch_no = floor_div(F.col("position") - 1, batch_size) + first_batch_no
    return with_position(df, order_by).withColumn("batch_no", batch_no).drop("position")


def fetch_entries(
    entries: DataFrame, source: AnswerSource, time_limit_ms: int | None = None
) -> DataFrame:
    """Fetch entries by `account_id` (null if malformed), adding the log's ts, crawl_date, ok, data and error_msg.

    Each account is requested once, even if it is queued repeatedly. With a time limit, entries need a `batch_no`, and
    one slow response times out its whole batch. The results are then read twice; see `make_materialized_source`.
    """
    results = source(entries.select("account_id").dropna().distinct())
    if time_limit_ms is None:
        return to_fetch_results(
            keyed_join(entries, results, "account_id", "left"), timed_out=F.lit(False)
        )

    # Materializing gives Spark size statistics, so it broadcasts the few slow rows instead of shuffling the entries.
    slow_accounts = materialize(
        results.filter(F.col("latency_ms") > time_limit_ms).select("account_id")
    )
    slow_entries = keyed_join(entries, slow_accounts, "account_id", "left_semi")
    slow_batches = materialize(slow_entries.select("batch_no").distinct())
    # Flag batches before joining the profiles, so the wide rows are never shuffled by batch.
    flagged = entries.join(
        slow_batches.withColumn("timed_out", F.lit(True)), "batch_no", "left"
    )
    joined = keyed_join(flagged, results, "account_id", "left", keys_like=entries)
    return to_fetch_results(joined, timed_out=F.col("timed_out").isNotNull()).drop(
        "timed_out"
    )


def to_fetch_results(
    df: DataFrame, timed_out: Column, crawl_date: Column | None = None
) -> DataFrame:
    """Convert rows with (account_id, data, error_msg) to fetch results. `crawl_date` defaults to the current time."""
    ok = ~timed_out & F.col("data").isNotNull()
    error_msg = (
        F.when(timed_out, f"{TIMEOUT_PREFIX}: the batch ran over its time limit")
        .when(F.col("account_id").isNull(), "bad uri: not an account")
        .when(~ok, F.coalesce("error_msg", F.lit("no answer: the account is unknown")))
    )
    return df.withColumns(
        {
            "ts": F.current_timestamp(),
            "crawl_date": (
                F.unix_micros(F.current_timestamp())
                if crawl_date is None
                else crawl_date
            ),
            "ok": ok,
            "data": F.when(ok, F.col("data")),
            "error_msg": error_msg,
        }
    ).drop("latency_ms")
