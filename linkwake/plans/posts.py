"""Batch jobs that ingest posts and profile their authors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwake.operators.text import mentions
from linkwake.operators.text.index import TermIndex
from linkwake.operators.text.posts import parse_posts, parse_valid_posts
from linkwake.operators.text.reposts import repost_cascades
from linkwake.operators.text.search import leading_terms, match_all_terms
from linkwake.sources.inputs import read_table
from linkwake.sources.quarantine import QuarantineResult, write_with_quarantine
from linkwake.sources.scratch import materialize, output_folder


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse `post_lines` and return the valid posts."""
    return parse_valid_posts(read_table(spark, data_dir, "post_lines"))


def store_posts(lines: DataFrame, path: str) -> QuarantineResult:
    """Write valid lines to a typed table and quarantine invalid lines unchanged, with their validation verdict."""
    parsed = parse_posts(lines)
    data_columns = parsed.drop("line", "verdict").columns
    return write_with_quarantine(
        parsed,
        F.col("verdict") == "valid",
        path,
        data_columns,
        [*lines.columns, "verdict"],
    )


def post_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate and store raw post lines, and return the validation result for each line."""
    result = store_posts(
        read_table(spark, data_dir, "post_lines"),
        f"{output_folder(spark, out_dir)}/posts",
    )
    valid_posts = result.accepted.selectExpr(
        "line_no",
        "'valid' AS verdict",
        "post_id",
        "user_id",
        "screen_name",
        "text",
        "size(mentions) AS mentions",
    )
    return valid_posts.unionByName(
        result.quarantined.select("line_no", "verdict"), allowMissingColumns=True
    )


def mention_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mention graph's edges with mention counts and first and last timestamps."""
    return mentions.mention_statistics(read_posts(spark, data_dir))


def mention_in_link_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each user in the mention graph, return the set of users who mention them."""
    return mentions.in_link_sets(read_posts(spark, data_dir))


def mention_graph_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mention graph's users and edges to sanity-check a dataset before ranking."""
    return mentions.graph_totals(read_posts(spark, data_dir))


def user_names_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest screen name for each author and mentioned user."""
    return mentions.latest_user_names(read_posts(spark, data_dir))


def author_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users by PageRank over the mention graph."""
    return mentions.rank_authors(mentions.mention_links(read_posts(spark, data_dir)))


def topic_author_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run topic-sensitive PageRank for each saved search topic, teleporting only to users who post about it."""
    posts = materialize(
        read_posts(spark, data_dir).select("line_no", "user_id", "text", "mentions")
    )
    queries = read_table(spark, data_dir, "search_queries").filter("topic IS NOT NULL")
    topic_authors = match_all_terms(posts.drop("mentions"), queries)
    return mentions.rank_authors_by_topic(mentions.mention_links(posts), topic_authors)


def author_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's top five terms by total TF-IDF weight across their posts."""
    index = TermIndex.build(read_posts(spark, data_dir), "user_id")
    return leading_terms(index, index.documents, by="user_id")


def post_repost_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match reposts to their original posts and measure the reach and speed of each cascade."""
    return repost_cascades(read_posts(spark, data_dir))
