"""Parsing and formatting of numeric ids and account URIs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

URI_PREFIX = "sn://id"


def parse_number(text: Column) -> Column:
    """Parse an optional minus sign and ASCII digits as BIGINT. Overflow, whitespace or any other input yields null."""
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))


def account_uri(account_id: Column | str) -> Column:
    """Return the canonical URI of an account."""
    return F.concat(F.lit(URI_PREFIX), account_id)


def parse_account_id(uri: Column | str) -> Column:
    """Extract the account id from a possibly non-canonical URI, or return null if the URI is malformed.

    The prefix is skipped by length and slashes are ignored, so `SN://ID/007/` resolves to account 7.
    """
    return parse_number(
        F.replace(F.substr(uri, F.lit(len(URI_PREFIX) + 1)), F.lit("/"))
    )
