"""A best-first crawl that prioritizes the accounts with the most referrers."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwake.functions.ids import account_uri
from linkwake.operators.crawl.answers import AnswerSource
from linkwake.operators.crawl.fetching import fetch_entries
from linkwake.operators.crawl.throughput import REPORT_EVERY, ThroughputMeter
from linkwake.operators.ordering import with_position
from linkwake.sources import schemas
from linkwake.sources.scratch import materialize
from linkwake.sources.tables import AppendTable


class BestFirstCrawl:
    """A resumable crawl that checkpoints its rounds and fetch log to `folder`.

    Each round's accounts are written before they are fetched. Results are logged and throughput is reported whenever
    the total fetch count reaches a multiple of `report_every`. Remaining results are flushed at the end of each round.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        source: AnswerSource,
        report_every: int = REPORT_EVERY,
    ):
        rounds_schema = "seq BIGINT, account_id BIGINT, round_no INT, referrers BIGINT"
        self.rounds = AppendTable(spark, f"{folder}/rounds", rounds_schema)
        self.fetch_log = AppendTable(
            spark, f"{folder}/fetch_log", schemas.FETCH_LOG_SCHEMA
        )
        self._source, self._step = source, report_every
        self._meter = ThroughputMeter(report_every)

    def run(self, seeds: DataFrame, budget: int | None = None) -> DataFrame:
        """Crawl from `seeds` until the frontier is empty and return (account_id, round_no, referrers, ok).

        Each round after the first fetches up to `budget` accounts, which defaults to the number of seed accounts.
        """
        if budget is not None and budget < 1:
            raise ValueError("the budget must allow at least one fetch per round")
        crawl_state = (
            seeds.select("account_id")
            .dropna()
            .selectExpr("*", "0L AS referrers", "false AS fetched")
        )
        num_fetched = 0
        for round_no in count():
            part_name = f"round-{round_no}"
            if not (scheduled := self.rounds.part(part_name)):
                agg_exprs = [
                    F.sum("referrers").alias("referrers"),
                    F.max("fetched").alias("fetched"),
                ]
                crawl_state = materialize(
                    crawl_state.groupBy("account_id").agg(*agg_exprs)
                )
                ranked = with_position(
                    crawl_state.filter("NOT fetched"),
                    [F.desc("referrers"), "account_id"],
                )
                top_accounts = (
                    ranked.filter(F.col("position") <= budget) if round_no else ranked
                )
                round_columns = {
                    "seq": F.col("position") + num_fetched,
                    "round_no": F.lit(round_no),
                }
                scheduled = self.rounds.append(
                    top_accounts.withColumns(round_columns), part_name
                )
            if not (round_size := scheduled.count()):
                crawl_results = self.rounds.read().join(self.fetch_log.read(), "seq")
                return crawl_results.select("account_id", "round_no", "referrers", "ok")

            results = self._fetch(scheduled, num_fetched, num_fetched + round_size)
            outlinks = results.filter("ok").selectExpr(
                "explode(array_distinct(data.friends))", "1L", "false"
            )
            crawl_state = crawl_state.union(outlinks).union(
                scheduled.selectExpr("account_id", "0L", "true")
            )
            budget = budget or round_size
            num_fetched = num_fetched + round_size

    def _fetch(
        self, scheduled: DataFrame, num_fetched: int, last_seq: int
    ) -> DataFrame:
        part_names = []
        while num_fetched < last_seq:
            chunk_end = min(
                num_fetched + self._step - num_fetched % self._step, last_seq
            )
            part_names.append(f"until-{chunk_end}")
            if part_names[-1] in self.fetch_log.parts():
                self._meter.skip(chunk_end - num_fetched)
            else:
                entries = scheduled.filter(
                    F.col("seq").between(num_fetched + 1, chunk_end)
                )
                results = fetch_entries(
                    entries.withColumn("uri", account_uri("account_id")), self._source
                )
                self.fetch_log.append(results, part_names[-1])
                self._meter.add(chunk_end - num_fetched)
            num_fetched = chunk_end
        paths = self.fetch_log.parts()
        return self.fetch_log.read_paths([paths[name] for name in part_names])
