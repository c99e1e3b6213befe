"""Batch jobs that rank and audit link graphs read from text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwake.operators.graph import link_text
from linkwake.operators.graph.components import strong_components
from linkwake.operators.graph.hits import hubs_and_authorities
from linkwake.operators.graph.link_reports import audit_links, top_rank_contributors
from linkwake.operators.graph.messaging import edge_endpoints
from linkwake.operators.graph.pagerank import bulk_pagerank, delta_pagerank
from linkwake.operators.graph.stationary import stationary_pagerank
from linkwake.sources.inputs import read_lines, read_table, table_path
from linkwake.sources.quarantine import write_with_quarantine
from linkwake.sources.scratch import materialize, output_folder
from linkwake.sources.tables import VersionedTable


def rank_page_files(
    spark: SparkSession,
    pages_path: str | None,
    links_path: str,
    out_dir: str | None = None,
    page_count: int | None = None,
    iterations: int = 10,
) -> DataFrame:
    """Run bulk PageRank on a page file and a link file, and write `id rank` lines to `out_dir`/ranks.

    Invalid lines are quarantined and counted. `page_count` defaults to the number of listed pages.
    Without a page file, page IDs range from 1 to `page_count`.
    """
    folder = output_folder(spark, out_dir)
    if pages_path:
        page_lines = read_lines(spark, pages_path, numbered=False)
        pages = _quarantine_invalid_lines(
            link_text.parse_page_lines(page_lines), folder, "page_lines"
        )
    elif page_count:
        pages = spark.range(1, page_count + 1)
    else:
        raise ValueError("give a page file or a page count")
    links = _quarantine_invalid_lines(
        link_text.parse_link_lines(read_lines(spark, links_path, numbered=False)),
        folder,
        "link_lines",
    )
    ranks = bulk_pagerank(pages, links, iterations, page_count).ranks
    link_text.write_rank_text(ranks, f"{folder}/ranks")
    return ranks.toDF("page_id", "rank")


def rank_adjacency_file(
    spark: SparkSession, path: str, out_dir: str | None = None, iterations: int = 100
) -> DataFrame:
    """Run delta PageRank on an adjacency list file. Invalid lines are quarantined and counted."""
    parsed = link_text.parse_adjacency_lines(read_lines(spark, path, numbered=False))
    adjacency = _quarantine_invalid_lines(
        parsed, output_folder(spark, out_dir), "adjacency_lines"
    )
    edges = adjacency.selectExpr("id AS src", "explode(targets) AS dst")
    return delta_pagerank(adjacency, edges, iterations).toDF("vertex_id", "rank")


def pagerank_bulk(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run up to ten iterations of bulk PageRank and write the ranks as text."""
    return rank_page_files(
        spark,
        table_path(data_dir, "page_lines"),
        table_path(data_dir, "link_lines"),
        out_dir,
    )


def pagerank_delta(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run delta PageRank on the adjacency lists, propagating updates only from vertices that are still changing."""
    return rank_adjacency_file(spark, table_path(data_dir, "adjacency_lines"), out_dir)


def pagerank_round_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace bulk PageRank convergence: page count, total rank and unconverged page count per iteration."""
    iteration_stats = bulk_pagerank(
        _read_pages(spark, data_dir),
        _materialize_links(spark, data_dir),
        max_iterations=100,
    ).iterations
    schema = (
        "round_no INT, pages BIGINT, total_rank DOUBLE, moved BIGINT, max_change DOUBLE"
    )
    return spark.createDataFrame(iteration_stats, schema)


def pagerank_converged(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute PageRank to within 0.1%, preserving all pages and total rank. Resumes from a checkpoint if present."""
    folder = output_folder(spark, out_dir)
    checkpoint = VersionedTable(spark, f"{folder}/progress", "id BIGINT, score DOUBLE")
    links = _materialize_links(spark, data_dir)
    ranks = stationary_pagerank(
        _read_pages(spark, data_dir).union(edge_endpoints(links)),
        links,
        start_scores=checkpoint.read() if checkpoint.exists() else None,
        save_progress=checkpoint.replace,
    )
    ranks_table = VersionedTable(
        spark, f"{folder}/ranks", "page_id BIGINT, rank DOUBLE"
    )
    return ranks_table.replace(ranks.withColumnRenamed("id", "page_id"))


def pagerank_top_approx(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Return the approximate top pages, stopping early once every rank's relative error is bounded by 9%."""
    links = _materialize_links(spark, data_dir)
    ranks = stationary_pagerank(
        _read_pages(spark, data_dir).union(edge_endpoints(links)),
        links,
        relative_error=0.09,
    )
    return (
        ranks.selectExpr("id AS page_id", "rank")
        .orderBy(F.desc("rank"), "page_id")
        .limit(count)
    )


def top_page_rank_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five rank contributors for each of the 100 highest-ranked pages."""
    links = _materialize_links(spark, data_dir)
    return top_rank_contributors(
        bulk_pagerank(_read_pages(spark, data_dir), links).ranks, links
    )


def page_hubs_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute HITS hub and authority scores for the pages in the link graph."""
    return hubs_and_authorities(_read_links(spark, data_dir)).withColumnRenamed(
        "id", "page_id"
    )


def link_strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly connected components and flag those that are rank sinks."""
    return strong_components(_read_links(spark, data_dir)).toDF(
        "page_id", "component_id", "pages", "rank_sink"
    )


def page_link_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count each page's listings and links to identify unlisted, dangling and unlinked pages."""
    folder = output_folder(spark, out_dir)
    pages = _quarantine_invalid_lines(
        link_text.parse_page_lines(read_table(spark, data_dir, "page_lines")),
        folder,
        "page_lines",
    )
    links = _quarantine_invalid_lines(
        link_text.parse_link_lines(read_table(spark, data_dir, "link_lines")),
        folder,
        "link_lines",
    )
    return audit_links(pages, links)


def link_adjacency_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the links as adjacency lists, one line per source page, in the delta PageRank input format."""
    folder = output_folder(spark, out_dir)
    links = _quarantine_invalid_lines(
        link_text.parse_link_lines(read_table(spark, data_dir, "link_lines")),
        folder,
        "link_lines",
    )
    adjacency = materialize(link_text.links_to_adjacency_lines(links))
    adjacency.select("line").write.text(f"{folder}/adjacency")
    return adjacency


def _quarantine_invalid_lines(
    parsed: DataFrame, folder: str, table_name: str
) -> DataFrame:
    """Quarantine invalid lines with their table name and line_no, and return the parsed fields of valid lines."""
    data_columns = parsed.drop("line_no", "line", "valid").columns
    tagged_lines = parsed.withColumn("table", F.lit(table_name))
    return write_with_quarantine(
        tagged_lines,
        F.col("valid"),
        f"{folder}/{table_name}",
        data_columns,
        ["table", "line_no", "line"],
    ).accepted


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        link_text.parse_page_lines(read_table(spark, data_dir, "page_lines"))
        .filter("valid")
        .select("id")
    )


def _read_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        link_text.parse_link_lines(read_table(spark, data_dir, "link_lines"))
        .filter("valid")
        .select("src", "dst")
    )


def _materialize_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(_read_links(spark, data_dir))
