"""Group reposts into cascades and link them to their original posts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwake.functions.times import HOUR
from linkwake.operators.ordering import running_sum, with_running
from linkwake.sources.scratch import materialize

_CASCADE_KEYS = ["source_id", "quoted"]


def repost_cascades(posts: DataFrame, window_micros: int = HOUR) -> DataFrame:
    """Return the original post's line number and repost statistics for each quoted author and text.

    A repost starts with `RT @name: `, where name is its first mention. Posts are deduplicated by post_id.
    `peak_reposts` is the maximum repost count in any sliding window of `window_micros` microseconds. Texts are
    replaced by SHA-256 digests before the shuffle.
    """
    source_user = F.get("mentions", 0)
    prefix = F.concat(F.lit("RT @"), source_user["screen_name"], F.lit(": "))
    quoted_text = F.when(
        F.col("text").startswith(prefix), F.substr("text", F.length(prefix) + 1)
    )
    summary = F.struct(
        "line_no",
        "ts",
        "user_id",
        F.unhex(F.sha2("text", 256)).alias("whole"),
        source_user["id"].alias("source_id"),
        F.unhex(F.sha2(quoted_text, 256)).alias("quoted"),
    )
    deduplicated = materialize(
        posts.groupBy("post_id")
        .agg(F.min_by(summary, "line_no").alias("post"))
        .select("post.*")
    )
    reposts = deduplicated.filter("quoted IS NOT NULL")

    totals = reposts.groupBy(*_CASCADE_KEYS).agg(
        F.min("line_no").alias("first_line_no"),
        F.count("*").alias("reposts"),
        F.count_distinct("user_id").alias("reposters"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    originals = deduplicated.groupBy(
        F.col("user_id").alias("source_id"), F.col("whole").alias("quoted")
    ).agg(F.min("line_no").alias("original_line_no"))
    joined = totals.join(
        _peak_repost_counts(reposts, window_micros), _CASCADE_KEYS
    ).join(originals, _CASCADE_KEYS, "left")
    return joined.select(
        "first_line_no",
        "source_id",
        "original_line_no",
        "reposts",
        "reposters",
        "first_ts",
        "last_ts",
        "peak_reposts",
    )


def _peak_repost_counts(reposts: DataFrame, window_micros: int) -> DataFrame:
    """Return each cascade's maximum repost count in any sliding window.

    Each repost emits +1 at its timestamp and -1 one window later; the peak is the maximum running sum.
    """
    deltas = reposts.selectExpr(
        *_CASCADE_KEYS,
        f"stack(2, unix_micros(ts), 1, unix_micros(ts) + {window_micros}, -1) AS (at, change)",
    )
    net_deltas = deltas.groupBy(*_CASCADE_KEYS, "at").agg(
        F.sum("change").alias("change")
    )
    window_counts = with_running(
        net_deltas,
        ["at"],
        _CASCADE_KEYS,
        keys_like=deltas,
        inside=running_sum(F.col("change")),
    )
    return window_counts.groupBy(*_CASCADE_KEYS).agg(
        F.max("inside").alias("peak_reposts")
    )
