"""Crawl state tables: the frontier, the fetch log and the visited store."""

import logging
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwake.functions.fetches import is_timeout
from linkwake.functions.ids import account_uri
from linkwake.operators.ordering import with_position
from linkwake.operators.skew import skew_join
from linkwake.sources import schemas
from linkwake.sources.tables import (
    AppendTable,
    KeyedTable,
    keep_latest_by_key,
    nullable_schema,
)

log = logging.getLogger(__name__)


class Frontier(AppendTable):
    """The queue of URIs to fetch, ordered by `seq`."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, schemas.FRONTIER_SCHEMA)

    def start_from(self, entries: DataFrame) -> None:
        """Initialize the frontier from an existing queue. Repeated calls have no effect."""
        self.append(entries, "initial")

    def enqueue(
        self, uris: DataFrame, name: str, order_by: Sequence[str] = ("uri",)
    ) -> DataFrame:
        """Append each row's `uri` to the end of the queue and return the resulting entries. Idempotent per `name`."""
        if existing_part := self.part(name):
            return existing_part
        numbered = with_position(
            uris.select(*dict.fromkeys(["uri", *order_by])), order_by
        )
        seq = F.col("position") + self._last_seq()
        return self.append(
            numbered.select(seq.alias("seq"), F.current_timestamp().alias("ts"), "uri"),
            name,
        )

    def enqueue_new(self, requests: DataFrame, reason: str, key: Sequence[str]) -> None:
        """Enqueue the requests whose `key` has never been enqueued for `reason`, ordered by all their columns.

        New requests are first written to a staging table next to the frontier. Requests that an interrupted run
        staged but did not enqueue are enqueued as well.
        """
        staging = AppendTable(
            self.spark, f"{self.path}_{reason}", nullable_schema(requests)
        )
        staging.append(
            requests.join(staging.read(), list(key), "left_anti"),
            f"{reason}-{uuid4().hex}",
        )
        enqueued_parts = self.parts()
        for name, path in staging.parts().items():
            if name not in enqueued_parts:
                self.enqueue(staging.read_paths([path]), name, requests.columns)

    def inject(self, start_ids: DataFrame) -> DataFrame:
        """Enqueue the seed accounts in list order. Idempotent for the same list.

        Rows without an id are counted and written to a quarantine table next to the frontier.
        """
        seeds = start_ids.filter("account_id IS NOT NULL").select(
            "list_pos", account_uri("account_id").alias("uri")
        )
        name = f"inject-{fingerprint(seeds)}"
        quarantine = AppendTable(
            self.spark, f"{self.path}_quarantine", nullable_schema(start_ids)
        )
        invalid_rows = quarantine.append(start_ids.filter("account_id IS NULL"), name)
        log.info(
            "set aside %d start rows without an id in %s",
            invalid_rows.count(),
            quarantine.path,
        )
        return self.enqueue(seeds, name, ["list_pos"])

    def _last_seq(self) -> int:
        for path in reversed(self.parts().values()):
            max_seq = self.read_paths([path]).agg(F.max("seq")).first()[0]
            if max_seq is not None:
                return max_seq
        return 0


class VisitedStore(KeyedTable):
    """The last crawl date of every crawled URI. Upserts keep the row with the highest fetch log `seq`."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            "uri STRING, crawl_date BIGINT, seq BIGINT",
            keep_latest_by_key(["uri"], ["seq"]),
        )

    def start_from(self, visited: DataFrame) -> None:
        """Initialize from an existing store, once. Imported rows have a null seq, so any later write replaces them."""
        self.upsert(
            visited.withColumn("seq", F.lit(None).cast("bigint")),
            "initial",
            unique=True,
        )

    def mark(self, results: DataFrame, name: str) -> None:
        """Mark fetched URIs as visited. Idempotent per `name`. Errors count as visits; timeouts do not."""
        self.upsert(
            results.filter(F.col("uri").isNotNull() & ~is_timeout()).select(
                "uri", "crawl_date", "seq"
            ),
            name,
        )


class CrawlStore:
    """The state tables of a single crawl, stored under one directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.frontier = Frontier(spark, f"{folder}/frontier")
        self.fetch_log = AppendTable(
            spark, f"{folder}/fetch_log", schemas.FETCH_LOG_SCHEMA
        )
        self.visited = VisitedStore(spark, f"{folder}/visited")

    def record(self, fetch: Callable[[], DataFrame], name: str) -> DataFrame:
        """Log the results of `fetch`, mark them visited and return the logged rows. Idempotent per `name`.

        A retry after an interruption updates the visited store from the logged results instead of refetching them.
        """
        logged = self.fetch_log.part(name) or self.fetch_log.append(fetch(), name)
        self.visited.mark(logged, name)
        return logged

    def rewind(self, name: str) -> None:
        """Roll back part `name` and all later parts in the visited store and the fetch log."""
        self.visited.rewind(name)
        self.fetch_log.rewind(name)


def filter_unvisited(df: DataFrame, visited: DataFrame) -> DataFrame:
    """Return the rows whose `uri` has no exact string match in `visited`."""
    return skew_join(df, visited.select("uri"), "uri", "left_anti")


def with_crawl_date(df: DataFrame, visited: DataFrame) -> DataFrame:
    """Add each URI's `crawl_date` from `visited`, defaulting to 0."""
    return skew_join(df, visited.select("uri", "crawl_date"), "uri", "left").fillna(
        {"crawl_date": 0}
    )


def fingerprint(df: DataFrame) -> str:
    """Return a short hex hash of the rows that is independent of row order."""
    hash_sum = F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))
    return df.agg(F.hex(F.xxhash64(F.count("*"), hash_sum))).first()[0].lower()
