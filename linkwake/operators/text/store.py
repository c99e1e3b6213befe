"""A persistent search index, bucketed so that a query reads only the terms, posts and authors it needs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwake.operators.ordering import top_per_group
from linkwake.operators.skew import skew_join
from linkwake.operators.text.index import TermIndex, count_postings
from linkwake.operators.text.mentions import mention_links, rank_authors
from linkwake.operators.text.search import (
    RANK_DECIMALS,
    top_hits,
    hit_order,
    query_terms,
    build_unit_vectors,
)
from linkwake.sources.buckets import ROWS_PER_BUCKET, BucketedTable
from linkwake.sources.scratch import materialize, materialize_with_count

_STORED_FIRST_LINES = 1_000

log = logging.getLogger(__name__)


class SearchStore:
    """Stores the vocabulary, normalised term weights, texts and author ranks of a post corpus in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        def open_table(name: str, schema: str) -> BucketedTable:
            return BucketedTable(
                spark, f"{folder}/{name}", schema, key=schema.split()[0]
            )

        self.vocabulary = open_table("vocabulary", "term STRING, df BIGINT, idf DOUBLE")
        self.postings = open_table(
            "postings", "term STRING, line_no BIGINT, weight DOUBLE"
        )
        self.documents = open_table(
            "documents", "line_no BIGINT, post_id BIGINT, user_id BIGINT, text STRING"
        )
        self.author_ranks = open_table("author_ranks", "user_id BIGINT, rank DOUBLE")
        self._spark = spark
        self._first_lines_path = f"{folder}/first_lines"

    def build(self, posts: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> None:
        """Index valid posts and rank their authors."""
        index = TermIndex.build(posts)
        self.vocabulary.write(
            index.vocabulary, index.vocabulary.count(), rows_per_bucket
        )
        self.postings.write(
            index.weights().filter("weight > 0"),
            count_postings(index.vocabulary),
            rows_per_bucket,
        )
        self.documents.write(posts, index.documents.count(), rows_per_bucket)
        index.documents.orderBy("line_no").limit(_STORED_FIRST_LINES).write.parquet(
            self._first_lines_path
        )
        ranks, user_count = materialize_with_count(rank_authors(mention_links(posts)))
        self.author_ranks.write(ranks, user_count, rows_per_bucket)
        log.info("ranked %d users", user_count)

    def hits(self, queries: DataFrame) -> DataFrame:
        """Return (query_id, line_no, score) for all hits, skipping queries with out-of-vocabulary or zero-IDF terms."""
        term_freqs = query_terms(queries)
        vectors = build_unit_vectors(
            self.vocabulary.narrowed_to(term_freqs), term_freqs, strict=True
        )
        matches = skew_join(
            self.postings.narrowed_to(vectors),
            vectors.withColumnRenamed("weight", "wanted"),
            "term",
        )
        return matches.groupBy("query_id", "line_no").agg(
            F.expr("sum(weight * wanted) AS score")
        )

    def answer(self, queries: DataFrame, count: int = 50) -> DataFrame:
        """Return the top documents for each query with hits, including zero scores and ordering ties by author rank."""
        # Zero-score documents sort by line_no, so only the first `count` documents can ever pad a short result list.
        padding = F.when(
            F.col("position") == 1, F.lit(self._first_lines(count))
        ).otherwise(F.array())
        candidates = top_hits(self.hits(queries), count).select(
            "query_id",
            "score",
            F.posexplode(F.concat(F.array("line_no"), padding)).alias(
                "filler", "line_no"
            ),
        )
        scored = candidates.groupBy("query_id", "line_no").agg(
            F.expr("max(if(filler = 0, score, 0)) AS score")
        )
        top_results = materialize(top_hits(scored, count))

        enriched_results = top_results.join(
            self.documents.narrowed_to(top_results), "line_no"
        )
        ranks = self.author_ranks.narrowed_to(enriched_results).withColumnRenamed(
            "rank", "author_rank"
        )
        by_score, by_line = hit_order()
        order = [by_score, F.round("author_rank", RANK_DECIMALS).desc(), by_line]
        return top_per_group(
            enriched_results.join(ranks, "user_id"), ["query_id"], order, count
        ).select(
            "query_id", "position", "line_no", "post_id", "score", "author_rank", "text"
        )

    def _first_lines(self, count: int) -> list[int]:
        stored_lines = self._spark.read.schema("line_no BIGINT").parquet(
            self._first_lines_path
        )
        lines = (
            stored_lines
            if count <= _STORED_FIRST_LINES
            else self.documents.read().select("line_no")
        )
        return [line_no for (line_no,) in lines.orderBy("line_no").take(count)]
