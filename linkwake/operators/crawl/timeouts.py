"""Impact analysis of the fetcher's batch timeout, based on the queue and the recorded latencies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkwake.functions.ids import parse_account_id
from linkwake.functions.times import floor_div
from linkwake.operators.crawl.answers import get_latest_answers
from linkwake.operators.ordering import with_position
from linkwake.operators.skew import skew_join


def find_slow_entries(
    frontier: DataFrame, calls: DataFrame, time_limit_ms: int
) -> DataFrame:
    """Return (account_id, position, latency_ms) for queue entries whose slowest response exceeds the time limit."""
    latencies = (
        get_latest_answers(calls)
        .groupBy("account_id")
        .agg(F.max("latency_ms").alias("latency_ms"))
    )
    queue = with_position(
        frontier.select("seq", parse_account_id("uri").alias("account_id")), ["seq"]
    ).drop("seq")
    return skew_join(
        queue, latencies.filter(F.col("latency_ms") > time_limit_ms), "account_id"
    )


def timeouts_by_account(
    slow_entries: DataFrame, entry_count: int, batch_size: int
) -> DataFrame:
    """Count each slow account's entries in full batches, the batch timeouts it causes, and those it alone causes."""
    batch_no = floor_div(F.col("position") - 1, batch_size).alias("batch_no")
    per_batch = (
        slow_entries.filter(F.col("position") <= entry_count - entry_count % batch_size)
        .groupBy(batch_no, "account_id", "latency_ms")
        .agg(F.count("*").alias("entries"))
        .withColumn("alone", F.count("*").over(Window.partitionBy("batch_no")) == 1)
    )
    return per_batch.groupBy("account_id", "latency_ms").agg(
        F.sum("entries").alias("entries"),
        F.count("*").alias("batches"),
        F.count_if("alone").alias("batches_alone"),
    )


def timeout_losses(
    slow_entries: DataFrame,
    entry_count: int,
    batch_sizes: Sequence[int],
    limits_ms: Sequence[int],
) -> DataFrame:
    """Count the timed-out batches and their share of the queue for each combination of batch size and time limit."""
    batch_size = F.col("batch_size")
    batch_latencies = (
        slow_entries.withColumn("batch_size", F.explode(F.lit(list(batch_sizes))))
        .filter(F.col("position") <= entry_count - entry_count % batch_size)
        .groupBy("batch_size", F.expr("(position - 1) DIV batch_size"))
        .agg(F.max("latency_ms").alias("latency_ms"))
    )
    # Add a null-latency row per batch size so that combinations with no timeouts still appear in the result.
    placeholders = slow_entries.sparkSession.range(1).select(
        F.explode(F.lit(list(batch_sizes))).alias("batch_size")
    )
    return (
        batch_latencies.select("batch_size", "latency_ms")
        .unionByName(placeholders, allowMissingColumns=True)
        .withColumn("time_limit_ms", F.explode(F.lit(list(limits_ms))))
        .groupBy("batch_size", "time_limit_ms")
        .agg(F.expr("count_if(latency_ms > time_limit_ms) AS lost_batches"))
        .withColumn(
            "lost_share", F.col("lost_batches") * batch_size / max(entry_count, 1)
        )
    )
