"""Account profiles and friend lists derived from the fetch log: current state and change history."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwake.functions.fetches import friend_list, is_success
from linkwake.functions.strict_json import (
    json_integer,
    get_json_variant,
    json_string,
    with_json_object,
)
from linkwake.operators.ordering import preceding_max, running_sum, with_running
from linkwake.sources.scratch import materialize_with_metrics

# Sort key for an account's fetches; the last fetch is the current one.
FETCH_ORDER = ("crawl_date", "seq")

_PROFILE_JSON_SCHEMA = (
    "sex VARIANT, country VARIANT, city VARIANT, bdate VARIANT, counters VARIANT"
)
_FULL_BIRTH_DATE = r"\A[0-9]{1,2}\.[0-9]{1,2}\.([0-9]{4})\z"


def successes(fetch_log: DataFrame) -> DataFrame:
    """Return (account_id, crawl_date, seq, name, friends, json) per successful fetch; `friends` is the friend list."""
    return fetch_log.filter(is_success()).select(
        F.col("data.id").alias("account_id"),
        *FETCH_ORDER,
        "data.name",
        friend_list().alias("friends"),
        "data.json",
    )


def get_latest_profiles(fetch_log: DataFrame, *columns: str) -> DataFrame:
    """Return (account_id, crawl_date, seq, *columns) for each account's latest successful fetch.

    Other columns are not read.
    """
    latest = F.max_by(F.struct(*FETCH_ORDER, *columns), F.struct(*FETCH_ORDER)).alias(
        "latest"
    )
    return (
        successes(fetch_log)
        .groupBy("account_id")
        .agg(latest)
        .select("account_id", "latest.*")
    )


def parse_profiles(fetch_log: DataFrame) -> DataFrame:
    """Parse each account's latest profile JSON into typed columns; values of an unexpected type or format are null."""
    latest_profiles = get_latest_profiles(fetch_log, "name", "friends", "json")
    raw = F.col("raw")
    return with_json_object(
        latest_profiles, "json", _PROFILE_JSON_SCHEMA, "raw"
    ).select(
        "account_id",
        *FETCH_ORDER,
        "name",
        F.size("friends").alias("friend_count"),
        *(json_integer(raw[name]).alias(name) for name in ("sex", "country", "city")),
        json_integer(get_json_variant(raw["counters"], "$.followers")).alias(
            "followers"
        ),
        F.regexp_extract(json_string(raw["bdate"]), _FULL_BIRTH_DATE, 1)
        .try_cast("int")
        .alias("birth_year"),
    )


def audience_report(profiles: DataFrame) -> DataFrame:
    """Aggregate `parse_profiles` output by country, city, sex and birth decade, with subtotals labelled 'all'.

    The median is exact. It is computed from a histogram of follower counts, which has far fewer rows than the input.
    """
    decade = (F.col("birth_year") - F.col("birth_year") % 10).alias("birth_decade")
    histogram, metrics = materialize_with_metrics(
        profiles.groupBy("country", "city", "sex", decade, "followers").agg(
            F.count("*").alias("size"), F.sum("friend_count").alias("friends")
        ),
        total=F.sum("size"),
    )
    dimensions = ["country", "city", "sex", "birth_decade"]
    groupings = product(
        [[], ["country"], ["country", "city"]], [[], ["sex"]], [[], ["birth_decade"]]
    )

    def format_label(dimension: str) -> Column:
        value = F.coalesce(F.col(dimension).cast("string"), F.lit("unknown"))
        return (
            F.when(F.grouping(dimension) == 1, "all").otherwise(value).alias(dimension)
        )

    groups = histogram.groupingSets(
        [location + sex + age for location, sex, age in groupings], *dimensions
    ).agg(
        F.struct(*map(format_label, dimensions)).alias("labels"),
        F.sum("size").alias("accounts"),
        (F.sum("size") / (metrics["total"] or 1)).alias("share"),
        (F.sum("friends") / F.sum("size")).alias("mean_friends"),
        F.percentile("followers", 0.5, F.col("size")).alias("median_followers"),
    )
    return groups.select(
        "labels.*", "accounts", "share", "mean_friends", "median_followers"
    )


def name_history(fetch_log: DataFrame) -> DataFrame:
    """Return one row per account and run of consecutive fetches with the same name, with its validity period (SCD2)."""
    fetches = successes(fetch_log).select("account_id", *FETCH_ORDER, "name")
    previous_fetch = preceding_max(F.struct(*FETCH_ORDER, "name"))
    lagged = with_running(fetches, FETCH_ORDER, ["account_id"], before=previous_fetch)
    flagged = lagged.withColumn(
        "begins", F.expr("before IS NULL OR NOT (name <=> before.name)")
    ).drop("before")
    version = running_sum(F.col("begins").cast("bigint"))
    versioned = with_running(
        flagged, FETCH_ORDER, ["account_id"], keys_like=fetches, number=version
    )
    # The fetch that opens a version also closes the previous one, so emit a row for each.
    exploded = versioned.withColumn(
        "ends", F.explode(F.expr("if(begins AND number > 1, array(0, 1), array(0))"))
    )
    return exploded.groupBy(
        "account_id", (F.col("number") - F.col("ends")).cast("int").alias("version")
    ).agg(
        F.expr("max(if(ends = 0, name, NULL)) AS name"),
        F.expr("min(crawl_date) AS valid_from"),
        F.expr("max(if(ends = 1, crawl_date, NULL)) AS valid_to"),
        F.expr("count_if(ends = 0) AS fetches"),
    )


def friend_changes(fetch_log: DataFrame) -> DataFrame:
    """Return the friends 'added' and 'removed' between an account's consecutive fetches that have a friends array."""
    fetches = successes(fetch_log.filter("data.friends IS NOT NULL")).select(
        "account_id", *FETCH_ORDER, "friends"
    )
    previous_fetch = preceding_max(F.struct(*FETCH_ORDER, "friends"))
    differences = F.create_map(
        F.lit("added"),
        F.array_except("friends", "before.friends"),
        F.lit("removed"),
        F.array_except("before.friends", "friends"),
    )
    return (
        with_running(fetches, FETCH_ORDER, ["account_id"], before=previous_fetch)
        .select(
            "account_id",
            "seq",
            "crawl_date",
            F.explode(differences).alias("change", "ids"),
        )
        .select(
            "account_id",
            "seq",
            "crawl_date",
            F.explode("ids").alias("friend_id"),
            "change",
        )
    )
