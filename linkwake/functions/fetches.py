"""Column expressions for classifying and formatting fetch log rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMEOUT_PREFIX = "timed out"


def is_timeout() -> Column:
    """Return whether the row's entire batch timed out, so its URI does not count as attempted. Never null."""
    return ~F.col("ok") & F.coalesce(
        F.col("error_msg").startswith(TIMEOUT_PREFIX), F.lit(False)
    )


def is_success() -> Column:
    """Return whether the fetch succeeded and returned an account profile."""
    return F.col("ok") & F.col("data.id").isNotNull()


def outcome() -> Column:
    """Classify the fetch as 'ok', 'timed_out' or 'error'."""
    return F.when(F.col("ok"), "ok").when(is_timeout(), "timed_out").otherwise("error")


def friend_list() -> Column:
    """Return a profile's distinct friend ids, excluding nulls and its own id. A null array becomes empty."""
    friend_ids = F.array_except("data.friends", F.array("data.id", F.lit(None)))
    return F.coalesce(friend_ids, F.array().cast("array<bigint>"))


def error_class() -> Column:
    """Return the lowercased error message up to its first colon, or 'unknown' if that is null or empty."""
    label = F.lower(F.trim(F.substring_index("error_msg", ":", 1)))
    return F.when(label != "", label).otherwise("unknown")


def format_fetch_result() -> Column:
    """Format a fetch result as one line: name, URI, friends and raw profile on success, or URI and error on failure."""
    profile = F.concat_ws(
        " ", "data.name", "uri", F.col("data.friends").cast("string"), "data.json"
    )
    failure = F.concat_ws(" ", F.lit("failed"), "uri", "error_msg")
    return escape_line_breaks(F.when(F.col("ok"), profile).otherwise(failure))


def escape_line_breaks(text: Column) -> Column:
    """Percent-encode line breaks so the value occupies exactly one line in a text file."""
    return F.replace(
        F.replace(text, F.lit("\n"), F.lit("%0A")), F.lit("\r"), F.lit("%0D")
    )
