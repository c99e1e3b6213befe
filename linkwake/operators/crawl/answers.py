"""Validate responses from the social network's API and combine them into profiles.

Fetching an account takes two API calls, one of kind 'profile' and one of kind 'friends'.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwake.functions.strict_json import (
    json_integer,
    json_integer_array,
    get_json_variant,
    json_string,
    with_json_object,
)
from linkwake.functions.times import HOUR, SECOND, bucket_start, floor_div
from linkwake.operators.skew import fits_broadcast, skew_join
from linkwake.sources.scratch import (
    checkpoint_by_key,
    materialize,
    materialize_with_count,
)

CALL_KINDS = ("profile", "friends")
TIME_LIMIT_MS = 1000

# Any callable that maps distinct (account_id) rows to their results, in the format returned by `combine_answers`.
# Accounts with no response may be omitted, and accounts that were not requested are ignored.
AnswerSource = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class PreparedAnswers:
    """A source that returns precomputed results for all `count` accounts, regardless of which are requested."""

    results: DataFrame
    count: int

    def __call__(self, accounts: DataFrame) -> DataFrame:
        return self.results


def make_replay_source(calls: DataFrame) -> AnswerSource:
    """Create a source that replays recorded calls, validating only those of the requested accounts."""
    return lambda accounts: combine_answers(
        get_latest_answers(calls).join(accounts, "account_id", "left_semi")
    )


def prepare_answers(calls: DataFrame) -> PreparedAnswers:
    """Precompute results for all recorded accounts, for crawls that will request most of them.

    Results too large to broadcast are partitioned by account, so that no crawl step has to shuffle them.
    """
    results, count = materialize_with_count(combine_answers(get_latest_answers(calls)))
    if not fits_broadcast(results):
        results = checkpoint_by_key(results, "account_id", count)
    return PreparedAnswers(results, count)


def make_materialized_source(source: AnswerSource) -> AnswerSource:
    """Wrap a source to materialize its results, so a plan can read them twice without repeating the requests."""
    return lambda accounts: materialize(source(accounts))


def get_latest_answers(calls: DataFrame) -> DataFrame:
    """Return the latest recorded call for each account and kind, whether or not it succeeded.

    Grouping by account alone keeps both kinds in the same partition, so combining them needs no second shuffle.
    """
    call = F.struct("kind", "latency_ms", "status", "body")
    last_calls = F.array(
        *(
            F.max_by(call, F.when(F.col("kind") == kind, F.col("call_id")))
            for kind in CALL_KINDS
        )
    )
    accounts = calls.groupBy("account_id").agg(
        F.array_compact(last_calls).alias("last_calls")
    )
    return accounts.select("account_id", F.inline("last_calls"))


def validate_answers(calls: DataFrame) -> DataFrame:
    """Add `verdict` and `error_code`, and extract `name` and raw `profile`, or `friends`, from valid responses."""
    error = F.col("answer.error")
    response = F.col("answer.response")
    first_name, last_name = (
        json_string(get_json_variant(response, f"$[0].{name}"))
        for name in ("first_name", "last_name")
    )
    parsed = with_json_object(
        calls, "body", "error VARIANT, response VARIANT", "answer"
    ).withColumns(
        {
            "name": F.when(
                F.col("kind") == "profile", F.concat(first_name, F.lit(" "), last_name)
            ),
            "friends": F.when(F.col("kind") == "friends", json_integer_array(response)),
        }
    )
    verdict = (
        F.when(F.col("status").isNull(), "no_answer")
        .when(F.col("status") != 200, "bad_status")
        .when(~F.col("is_json_object"), "not_json")
        .when(error.isNotNull(), "api_error")
        .when(F.col("name").isNotNull() | F.col("friends").isNotNull(), "good")
        .otherwise("bad_shape")
    )
    is_valid = F.col("verdict") == "good"
    return parsed.withColumn("verdict", verdict).select(
        *calls.columns,
        "verdict",
        F.when(
            F.col("verdict") == "api_error",
            json_integer(get_json_variant(error, "$.error_code")),
        ).alias("error_code"),
        F.when(is_valid, F.col("name")).alias("name"),
        F.when(is_valid, F.col("friends")).alias("friends"),
        F.when(
            is_valid & (F.col("kind") == "profile"),
            F.get_json_object("body", "$.response[0]"),
        ).alias("profile"),
    )


def combine_answers(responses: DataFrame, key: str = "account_id") -> DataFrame:
    """Merge each fetch's responses into (key, latency_ms, data, error_msg). `data` is null unless both are valid."""
    validated = validate_answers(responses)

    def value_for_kind(kind: str, value: Column) -> Column:
        return F.any_value(F.when(F.col("kind") == kind, value), True)

    combined = validated.groupBy(key).agg(
        F.max("latency_ms").alias("latency_ms"),
        F.struct(
            F.max("account_id").alias("id"),
            value_for_kind("profile", F.col("name")).alias("name"),
            value_for_kind("friends", F.col("friends")).alias("friends"),
            value_for_kind("profile", F.col("profile")).alias("json"),
        ).alias("found"),
        F.min(_failure_reason()).alias("reason"),
    )
    return combined.select(key, "latency_ms", *_data_or_error())


def combine_wide_answers(fetches: DataFrame) -> DataFrame:
    """Shuffle-free variant of `combine_answers` for wide rows that hold an `account_id` and both responses.

    Replaces the `<kind>_status` and `<kind>_body` columns with `data` and `error_msg`.
    """
    df = fetches
    for kind in CALL_KINDS:
        calls = df.withColumnsRenamed(
            {f"{kind}_status": "status", f"{kind}_body": "body"}
        )
        response = F.struct(
            "name", "friends", "profile", _failure_reason().alias("reason")
        ).alias(f"of_{kind}")
        passthrough_columns = calls.drop("status", "body").columns
        df = validate_answers(calls.withColumn("kind", F.lit(kind))).select(
            *passthrough_columns, response
        )
    payload = F.expr(
        "struct(account_id AS id, of_profile.name, of_friends.friends, of_profile.profile AS json)"
    )
    combined = df.withColumns(
        {"found": payload, "reason": F.least("of_profile.reason", "of_friends.reason")}
    )
    return combined.select("*", *_data_or_error()).drop(
        "of_profile", "of_friends", "found", "reason"
    )


def _failure_reason() -> Column:
    """Build the error message for a response that failed validation; null for valid responses."""
    reason = F.concat_ws(
        " ",
        F.concat(F.replace("verdict", F.lit("_"), F.lit(" ")), F.lit(":")),
        "kind",
        F.concat(F.lit("status "), "status"),
        F.concat(F.lit("code "), "error_code"),
    )
    return F.when(F.col("verdict") != "good", reason)


def _data_or_error() -> tuple[Column, Column]:
    is_complete = F.col("found.name").isNotNull() & F.col("found.friends").isNotNull()
    return (
        F.when(is_complete, F.col("found")).alias("data"),
        F.when(
            ~is_complete,
            F.coalesce("reason", F.lit("no answer: one of the two calls is missing")),
        ).alias("error_msg"),
    )


def pair_calls(
    left: DataFrame, right: DataFrame, tolerance_us: int = SECOND
) -> DataFrame:
    """Join profile calls in `left` to the same account's friends calls in `right`, at most `tolerance_us` apart.

    Both inputs have (call_id, account_id, kind, called_at, good). The join key is account and time bucket, so the
    calls of a hot account are only compared with those in the same or adjacent buckets.
    """
    called_at_us = F.unix_micros("called_at")
    bucket = floor_div(called_at_us, tolerance_us)

    def select_calls(calls: DataFrame, kind: str, buckets: Column) -> DataFrame:
        call = F.struct("call_id", "good", called_at_us.alias("at"))
        return calls.filter(F.col("kind") == kind).select(
            "account_id", buckets.alias("slot"), call.alias(kind)
        )

    profile_calls = select_calls(
        left, "profile", F.explode(F.sequence(bucket - 1, bucket + 1))
    )
    return (
        skew_join(
            profile_calls,
            select_calls(right, "friends", bucket),
            ["account_id", "slot"],
        )
        .filter(F.abs(F.col("profile.at") - F.col("friends.at")) <= tolerance_us)
        .selectExpr(
            "account_id",
            "profile.call_id AS profile_call_id",
            "friends.call_id AS friends_call_id",
            "profile.good AND friends.good AS ok",
        )
    )


def latency_quantiles(
    calls: DataFrame, slow_threshold_ms: int = TIME_LIMIT_MS
) -> DataFrame:
    """Compute exact call counts and approximate latency percentiles per kind and hour.

    The percentiles come from a mergeable sketch with a rank error of 0.0001.
    """
    latencies = (
        calls.filter("latency_ms IS NOT NULL")
        .select("call_id", "kind", "called_at", "latency_ms")
        .distinct()
    )
    hourly = latencies.groupBy(
        "kind", bucket_start("called_at", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("calls"),
        F.count_if(F.col("latency_ms") > slow_threshold_ms).alias("slow_calls"),
        F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], 10_000).alias("quantiles"),
    )
    percentiles = {
        name: F.col("quantiles")[i]
        for i, name in enumerate(("p50_ms", "p95_ms", "p99_ms"))
    }
    return hourly.withColumns(percentiles).drop("quantiles")
