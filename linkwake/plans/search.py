"""Batch jobs that index posts and run saved searches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwake.functions.terms import UNICODE_TERM
from linkwake.operators.text import search
from linkwake.operators.text.associations import find_associated_terms
from linkwake.operators.text.index import TermIndex, write_by_term
from linkwake.operators.text.mentions import mention_links, rank_authors
from linkwake.operators.text.passages import PassageStore
from linkwake.operators.text.store import SearchStore
from linkwake.plans.posts import read_posts, store_posts
from linkwake.sources.buckets import ROWS_PER_BUCKET
from linkwake.sources.inputs import read_table
from linkwake.sources.scratch import output_folder
from linkwake.sources.tables import AppendTable, VersionedTable

PAGED_HITS_SCHEMA = "query_id BIGINT, position BIGINT, page_no BIGINT, line_no BIGINT, post_id STRING, score DOUBLE"


def term_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post vocabulary with each term's document frequency and inverse document frequency."""
    return TermIndex.build(read_posts(spark, data_dir)).vocabulary


def tfidf_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a length-normalised TF-IDF weight for each term in each post, laid out for lookup by term."""
    weights = TermIndex.build(read_posts(spark, data_dir)).weights()
    return write_by_term(weights, f"{output_folder(spark, out_dir)}/weights")


def build_search_store(
    lines: DataFrame, store_dir: str, rows_per_bucket: int = ROWS_PER_BUCKET
) -> None:
    """Parse (line_no, line) JSON posts and write the posts, index and author ranks for `query_search_store`."""
    posts = store_posts(lines, f"{store_dir}/posts").accepted
    SearchStore(lines.sparkSession, store_dir).build(posts, rows_per_bucket)


def query_search_store(
    store_dir: str, queries: DataFrame, count: int = 50
) -> DataFrame:
    """Return the top posts for each (query_id, query_text) from a stored index, breaking ties by author rank."""
    return SearchStore(queries.sparkSession, store_dir).answer(queries, count)


def search_with_author_rank(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and store the index and author ranks from raw posts, then return each saved search's top 50 posts."""
    folder = output_folder(spark, out_dir)
    build_search_store(read_table(spark, data_dir, "post_lines"), folder)
    return query_search_store(folder, _queries(spark, data_dir))


def search_paged_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pages_per_step: int = 10_000,
    on_step: Callable[[DataFrame, str], object] | None = None,
) -> DataFrame:
    """Export all hits for each saved search in ranked order, ten per page.

    The hits are materialized once. Each step then publishes the next `pages_per_step` pages of all searches as a
    part whose name records the end offset, so an interrupted export resumes at the next page.

    `on_step` receives each step's rows and part name with at-least-once delivery. A step is marked as delivered
    after the callback returns; if interrupted before then, the next run retries with the same rows and part name.
    """
    folder = output_folder(spark, out_dir)
    hits_table = VersionedTable(spark, f"{folder}/hits", PAGED_HITS_SCHEMA)
    if not hits_table.exists():
        index = TermIndex.build(read_posts(spark, data_dir), "post_id")
        hits_table.replace(
            search.paginate_hits(index, _queries(spark, data_dir)).sortWithinPartitions(
                "query_id", "position"
            )
        )
    hits = hits_table.read()
    page_count = hits.agg(F.zeroifnull(F.max("page_no") + 1)).first()[0]
    export_table = AppendTable(spark, f"{folder}/export", PAGED_HITS_SCHEMA)
    receipts_table = AppendTable(spark, f"{folder}/receipts", "hits BIGINT")

    def deliver_part(part_name: str) -> None:
        if on_step and part_name not in receipts_table.parts():
            on_step(export_table.part(part_name), part_name)
            receipts_table.append(
                export_table.part(part_name).agg(F.count("*").alias("hits")), part_name
            )

    next_page = 0
    for part_name in export_table.parts():
        deliver_part(part_name)
        next_page = int(part_name.removeprefix("until-"))
    for start_page in range(next_page, page_count, pages_per_step):
        end_page = start_page + pages_per_step
        export_table.append(
            hits.filter(F.col("page_no").between(start_page, end_page - 1)),
            f"until-{end_page}",
        )
        deliver_part(f"until-{end_page}")
    return export_table.read()


def search_hit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hit count, top ten post IDs and top hit's author name for each saved search."""
    index = TermIndex.build(read_posts(spark, data_dir), "post_id", "user_name")
    return search.summarize_hits(index, _queries(spark, data_dir))


def search_unicode(spark: SparkSession, data_dir: str, count: int = 50) -> DataFrame:
    """Search with Unicode-aware tokenization so that Cyrillic and accented queries match whole words."""
    index = TermIndex.build(read_posts(spark, data_dir), pattern=UNICODE_TERM)
    return search.top_hits(search.search(index, _queries(spark, data_dir)), count)


def search_more_like_this(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten other posts most similar to each saved search's top hit."""
    index = TermIndex.build(read_posts(spark, data_dir), "post_id")
    return search.find_similar_to_top_hit(index, _queries(spark, data_dir))


def search_experts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten authors for each saved search, scored by text relevance times author rank."""
    index = TermIndex.build(read_posts(spark, data_dir), "user_id", "mentions")
    return search.top_authors(
        index, rank_authors(mention_links(index.documents)), _queries(spark, data_dir)
    )


def search_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each query's text search ranking against rater labels."""
    index = TermIndex.build(read_posts(spark, data_dir))
    queries = _queries(spark, data_dir)
    labels = search.majority_vote_labels(
        read_table(spark, data_dir, "search_judgments"), index.documents, queries
    )
    return search.evaluate_ranking(search.search(index, queries), labels)


def search_phrase_passages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a positional index of the posts and return each saved search's phrase matches and shortest passages."""
    store = PassageStore(spark, output_folder(spark, out_dir))
    store.build(read_posts(spark, data_dir))
    return store.answer(_queries(spark, data_dir))


def term_associations(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the most strongly associated terms for each term in the posts, for use in query expansion."""
    return find_associated_terms(TermIndex.build(read_posts(spark, data_dir)), count)


def _queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_queries")
