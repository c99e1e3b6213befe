"""Phrase matching and shortest-passage extraction using a persisted positional index."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkwake.functions.terms import terms
from linkwake.operators.skew import lookup_join, skew_join
from linkwake.sources.buckets import ROWS_PER_BUCKET, BucketedTable
from linkwake.sources.scratch import materialize, materialize_with_metrics

# Both expressions read `found`: each query term's offsets in the document (`positions`) and in the query (`places`).
# Scan the occurrences in document order. The shortest passage ending at an occurrence starts at the minimum of the
# terms' most recent positions.
_SHORTEST_PASSAGE_SQL = """
aggregate(
    sort_array(flatten(transform(found, (term, slot) -> transform(term.positions, at -> struct(at, slot))))),
    struct(array_repeat(-1, size(found)) AS latest, CAST(NULL AS STRUCT<span INT, first_pos INT>) AS best),
    (state, seen) -> transform(
        array(transform(state.latest, (at, slot) -> if(slot = seen.slot, seen.at, at))),
        latest -> struct(
            latest,
            least(
                state.best,
                if(
                    array_min(latest) >= 0,
                    struct(seen.at - array_min(latest) + 1 AS span, array_min(latest) AS first_pos),
                    NULL
                )
            ) AS best
        )
    )[0],
    state -> state.best
)"""
# Subtract each term's query offset from its document positions, then intersect to get the phrase start positions.
_PHRASE_HITS_SQL = """
size(aggregate(
    flatten(transform(found, term -> transform(term.places, place -> transform(term.positions, at -> at - place)))),
    CAST(NULL AS ARRAY<INT>),
    (starts, own) -> coalesce(array_intersect(starts, own), own)
))"""


class PassageStore:
    """A positional index and the tokenized documents, stored as bucketed tables in one directory."""

    def __init__(self, spark: SparkSession, folder: str):
        positions_schema = "term STRING, line_no BIGINT, positions ARRAY<INT>"
        self.positions = BucketedTable(
            spark, f"{folder}/positions", positions_schema, "term"
        )
        self.documents = BucketedTable(
            spark, f"{folder}/terms", "line_no BIGINT, terms ARRAY<STRING>", "line_no"
        )

    def build(
        self, documents: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET
    ) -> None:
        """Index (line_no, text) rows."""
        tokenized, metrics = materialize_with_metrics(
            documents.select("line_no", terms("text").alias("terms")),
            rows=F.count("*"),
            terms=F.sum(F.size("terms")),
        )
        self.documents.write(tokenized, metrics["rows"], rows_per_bucket)
        self.positions.write(
            _positions_by_term(tokenized, "line_no"),
            metrics["terms"] or 0,
            rows_per_bucket,
        )

    def answer(self, queries: DataFrame, context_size: int = 3) -> DataFrame:
        """Return (query_id, line_no, first_pos, span, snippet, phrase_hits) for documents containing all query terms.

        The passage is the shortest span containing every query term, with ties broken by earliest position. The
        snippet adds `context_size` terms on either side. `phrase_hits` counts exact matches of the whole query.
        """
        query_window = Window.partitionBy("query_id")
        query_terms = _positions_by_term(
            queries.withColumn("terms", terms("query_text")), "query_id"
        )
        query_terms = materialize(
            query_terms.toDF("query_id", "term", "places").withColumn(
                "needed", F.count("*").over(query_window)
            )
        )
        matches = materialize(
            skew_join(self.positions.narrowed_to(query_terms), query_terms, "term")
            .groupBy("query_id", "line_no", "needed")
            .agg(F.collect_list(F.struct("positions", "places")).alias("found"))
            .filter("size(found) = needed")
            .selectExpr(
                "query_id",
                "line_no",
                f"{_SHORTEST_PASSAGE_SQL} AS passage",
                f"{_PHRASE_HITS_SQL} AS phrase_hits",
            )
        )
        first_pos = F.col("passage.first_pos")
        span = F.col("passage.span")
        start = F.greatest(first_pos - context_size, F.lit(0))
        snippet = F.array_join(
            F.slice("terms", start + 1, first_pos + span + context_size - start), " "
        )
        return lookup_join(
            matches, self.documents.narrowed_to(matches), "line_no"
        ).select(
            "query_id",
            "line_no",
            first_pos,
            span,
            snippet.alias("snippet"),
            "phrase_hits",
        )


def _positions_by_term(tokenized: DataFrame, key: str) -> DataFrame:
    occurrences = tokenized.select(key, F.posexplode("terms").alias("position", "term"))
    return occurrences.groupBy(key, "term").agg(
        F.sort_array(F.collect_list("position")).alias("positions")
    )
