"""Streaming jobs over posts: trending mentions, daily author ranks, search alerts and incremental indexing."""

from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwake.functions.terms import term_counts
from linkwake.functions.times import HOUR, bucket_start, utc_date
from linkwake.operators.ordering import top_per_group
from linkwake.operators.skew import lookup_join
from linkwake.operators.text.index import TermIndex, document_frequencies
from linkwake.operators.text.mentions import (
    first_seen_dates,
    mention_links,
    rank_authors_by_day,
)
from linkwake.operators.text.posts import parse_valid_posts
from linkwake.operators.text.search import top_hits, match_all_terms, search
from linkwake.sources.scratch import materialize
from linkwake.sources.tables import (
    AppendTable,
    DailyTable,
    KeyedTable,
    aggregate_by_key,
    keep_latest_by_key,
)
from linkwake.streaming.job import DEFAULT_STREAM_OPTIONS, StreamJob, StreamOptions
from linkwake.streaming.windows import WindowRanking

# Limit the days ranked together, because the ranking loop holds one copy of the graph per day.
_DAYS_PER_LOOP = 32


def trending_mentions_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    count: int = 10,
) -> DataFrame:
    """Return the users mentioned by the most distinct authors in each hour, with their previous hour's count."""

    def rank_mentioned_users(links: DataFrame) -> DataFrame:
        by_user = links.distinct().groupBy(
            "window_start", F.col("dst").alias("user_id")
        )
        is_current = F.col("offset") == 0
        counts = by_user.agg(
            F.count_if(is_current).alias("authors"),
            F.count_if(~is_current).alias("previous_authors"),
        )
        return top_per_group(
            counts.filter("authors > 0"),
            ["window_start"],
            [F.desc("authors"), "user_id"],
            count,
        )

    with StreamJob(spark, data_dir, out_dir, options) as job:
        ranking = WindowRanking(
            spark,
            job.path("trends"),
            partial_schema="src BIGINT, dst BIGINT",
            ranked_schema="position INT, user_id BIGINT, authors BIGINT, previous_authors BIGINT",
            rank=rank_mentioned_users,
            offsets=(-HOUR, 0),
        )
        links = mention_links(
            parse_valid_posts(job.stream("post_lines")),
            bucket_start("ts", HOUR).alias("slot"),
        ).dropna()
        job.each_batch(
            "trends",
            links,
            lambda batch_df, batch_name: ranking.update(
                batch_df.distinct(), batch_name
            ),
        )
        return job.result(
            lambda: ranking.read().withColumnRenamed("window_start", "hour_start")
        )


def author_rank_daily_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Update the mention graph incrementally and publish end-of-day snapshots of the author ranks.

    The graph stores the first-seen date of every user and edge. Each micro-batch recomputes ranks only for days that
    are new or whose graph has changed, and processes those days together.
    """
    with StreamJob(spark, data_dir, out_dir, options) as job:
        keep_earliest_day = aggregate_by_key(["src", "dst"], F.min)
        graph = KeyedTable(
            spark,
            job.path("graph"),
            "src BIGINT, dst BIGINT, day DATE",
            keep_earliest_day,
        )
        days = KeyedTable(
            spark, job.path("days"), "day DATE", keep_latest_by_key(["day"])
        )
        ranks = DailyTable(
            spark,
            job.path("ranks"),
            "user_id BIGINT, rank DOUBLE, rank_day DATE",
            "rank_day",
        )
        changelog = AppendTable(spark, job.path("due_days"), "day DATE")

        def update_ranks(links: DataFrame, batch_name: str) -> None:
            links = materialize(links.distinct())
            # Write the changed days first, because a replay cannot recompute them once the graph has been updated.
            changed_days = changelog.append(
                _find_changed_days(links, graph.read_unmerged(), days.read_unmerged()),
                batch_name,
            )
            graph.upsert(first_seen_dates(links), batch_name, unique=True)
            days.upsert(changed_days, batch_name, unique=True)
            for day_chunk in batched(
                sorted(day for (day,) in changed_days.collect()), _DAYS_PER_LOOP
            ):
                ranks.replace_days(
                    rank_authors_by_day(graph.read(), day_chunk),
                    f"{batch_name}-from-{day_chunk[0]}",
                )

        links = mention_links(
            parse_valid_posts(job.stream("post_lines")), utc_date("ts").alias("day")
        )
        job.each_batch("rank", links, update_ranks)
        return job.result(lambda: ranks.read().select("rank_day", "user_id", "rank"))


def _find_changed_days(
    links: DataFrame, graph: DataFrame, known_days: DataFrame
) -> DataFrame:
    """Return the new days in `links`, plus the known days whose graph snapshot gains a user or an edge."""
    # The graph has no self-loops, so (src, src) can serve as the join key for a user row.
    incoming, stored = (
        df.withColumn("dst", F.coalesce("dst", "src"))
        for df in (first_seen_dates(links), graph)
    )
    changed_ranges = (
        lookup_join(
            incoming,
            stored.withColumnRenamed("day", "stored_day"),
            ["src", "dst"],
            "left",
        )
        .groupBy("src", "dst", "day")
        .agg(F.min("stored_day").alias("stored_day"))
        .filter("stored_day IS NULL OR day < stored_day")
        .select("day", "stored_day")
        .distinct()
    )
    known_days_array = F.lit([day for (day,) in known_days.distinct().collect()]).cast(
        "array<date>"
    )
    in_range = "known >= day AND (stored_day IS NULL OR known < stored_day)"
    affected_days = changed_ranges.withColumn(
        "known", F.explode(known_days_array)
    ).filter(in_range)
    return (
        links.select("day")
        .subtract(known_days)
        .union(affected_days.select("known"))
        .distinct()
    )


def saved_search_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Emit an alert when a post contains all terms of a saved search, deduplicated by (query_id, post_id)."""
    key_cols = ["query_id", "post_id"]
    with StreamJob(spark, data_dir, out_dir, options) as job:
        alerts = AppendTable(
            spark, job.path("alerts"), "query_id BIGINT, post_id BIGINT, line_no BIGINT"
        )

        def emit_alerts(posts: DataFrame, batch_name: str) -> None:
            matches = match_all_terms(posts, job.table("search_queries").drop("topic"))
            first_matches = matches.groupBy(*key_cols).agg(
                F.min("line_no").alias("line_no")
            )
            alerts.append(
                lookup_join(
                    first_matches,
                    alerts.read().select(*key_cols),
                    key_cols,
                    "left_anti",
                ),
                batch_name,
            )

        job.each_batch(
            "alert",
            parse_valid_posts(job.stream("post_lines")).select(
                "line_no", "post_id", "text"
            ),
            emit_alerts,
        )
        return job.result(alerts.read)


class IncrementalIndex:
    """A persistent term index that adds new documents without reindexing existing ones.

    Only counts are stored. Term weights depend on the whole corpus, so they are computed at read time.
    """

    def __init__(self, spark: SparkSession, path: str):
        documents_schema = (
            "line_no BIGINT, term_counts ARRAY<STRUCT<term STRING, tf INT>>"
        )
        self._documents = AppendTable(spark, f"{path}/term_counts", documents_schema)
        sum_by_term = aggregate_by_key(["term"], F.sum)
        self._frequencies = KeyedTable(
            spark, f"{path}/frequencies", "term STRING, df BIGINT", sum_by_term
        )
        self._size = KeyedTable(
            spark, f"{path}/size", "documents BIGINT", aggregate_by_key([], F.sum)
        )

    def add(self, documents: DataFrame, name: str) -> None:
        """Index (line_no, text) rows. Idempotent for a given batch `name`."""
        new_docs = self._documents.append(
            documents.select("line_no", term_counts("text").alias("term_counts")), name
        )
        self._frequencies.upsert(
            document_frequencies(self._postings(new_docs)), name, unique=True
        )
        self._size.upsert(
            new_docs.agg(F.count("*").alias("documents")), name, unique=True
        )

    def read(self) -> TermIndex:
        """Return the current index, equivalent to a full rebuild over all documents."""
        documents = self._documents.read()
        size = self._size.read().first()
        return TermIndex.from_counts(
            documents.select("line_no"),
            self._postings(documents),
            self._frequencies.read(),
            size[0] if size else 0,
        )

    @staticmethod
    def _postings(documents: DataFrame) -> DataFrame:
        return documents.select("line_no", F.inline("term_counts"))


def search_index_update_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    count: int = 50,
) -> DataFrame:
    """Add incoming posts to a persistent index, then run the saved searches against it after all input is processed."""
    with StreamJob(spark, data_dir, out_dir, options) as job:
        index = IncrementalIndex(spark, job.path("index"))
        job.each_batch(
            "index",
            parse_valid_posts(job.stream("post_lines")).select("line_no", "text"),
            index.add,
        )
    return top_hits(search(index.read(), job.table("search_queries")), count)
