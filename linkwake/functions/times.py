"""Time bucketing in UTC, independent of the session time zone. Durations are in microseconds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def floor_div(value: Column, divisor: int) -> Column:
    """Perform floor division, exact for all 64-bit values."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def bucket_start(ts: Column | str, bucket_micros: int) -> Column:
    """Return the start of the epoch-aligned bucket containing a timestamp."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(bucket_micros)))


def add_micros(ts: Column | str, micros: Column | int) -> Column:
    """Add an exact number of microseconds to a timestamp."""
    return F.timestamp_micros(F.unix_micros(ts) + micros)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), DAY).cast("int"))
