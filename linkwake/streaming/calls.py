"""Join the streams of profile and friends API calls.

Spark's stream-stream outer join requires a watermark, which drops late calls and delays the most recent ones. Instead,
calls are stored in a history table, and each micro-batch is joined to the rows close to its time range.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwake.functions.times import SECOND
from linkwake.operators.crawl.answers import CALL_KINDS, validate_answers, pair_calls
from linkwake.sources.tables import AppendTable, HistoryTable
from linkwake.streaming.job import DEFAULT_STREAM_OPTIONS, StreamJob, StreamOptions

CALLS_SCHEMA = (
    "call_id BIGINT, account_id BIGINT, kind STRING, called_at TIMESTAMP, good BOOLEAN"
)
PAIRS_SCHEMA = (
    "account_id BIGINT, profile_call_id BIGINT, friends_call_id BIGINT, ok BOOLEAN"
)


def api_call_pairing_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Pair each account's profile and friends calls made within a second of each other, retaining unmatched calls."""
    with StreamJob(spark, data_dir, out_dir, options) as job:
        calls_table = HistoryTable(spark, job.path("calls"), CALLS_SCHEMA, "called_at")
        pairs_table = AppendTable(spark, job.path("pairs"), PAIRS_SCHEMA)

        def process_batch(batch_df: DataFrame, batch_id: str) -> None:
            new_calls_df = calls_table.append(batch_df.distinct(), batch_id)
            pairs_table.append(
                _new_pairs(
                    new_calls_df, calls_table.earlier_rows_near(batch_id, SECOND)
                ),
                batch_id,
            )

        validated_df = validate_answers(
            job.stream("api_responses").filter(F.col("kind").isin(*CALL_KINDS))
        )
        calls_df = validated_df.selectExpr(
            "call_id", "account_id", "kind", "called_at", "verdict = 'good' AS good"
        )
        job.each_batch("pair", calls_df, process_batch)
        return job.result(
            lambda: _with_unmatched_calls(pairs_table.read(), calls_table.read())
        )


def _with_unmatched_calls(pairs_df: DataFrame, calls_df: DataFrame) -> DataFrame:
    matched_df = pairs_df.select(
        F.explode(F.array("profile_call_id", "friends_call_id")).alias("call_id")
    ).distinct()
    unmatched_df = calls_df.join(matched_df, "call_id", "left_anti").distinct()
    call_id_cols = (
        F.when(F.col("kind") == kind, F.col("call_id")) for kind in CALL_KINDS
    )
    return pairs_df.union(
        unmatched_df.select("account_id", *call_id_cols, F.lit(False))
    )


def _new_pairs(new_calls_df: DataFrame, history_df: DataFrame | None) -> DataFrame:
    """Return the pairs that include at least one previously unseen call."""
    if history_df is None:
        return pair_calls(new_calls_df, new_calls_df, SECOND)
    history_df = history_df.distinct()
    unseen_df = new_calls_df.join(history_df, "call_id", "left_anti")
    return pair_calls(unseen_df, unseen_df.unionByName(history_df), SECOND).union(
        pair_calls(history_df, unseen_df, SECOND)
    )
