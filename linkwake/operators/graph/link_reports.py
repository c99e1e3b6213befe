"""Link graph audit and PageRank contribution reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwake.operators.graph.pagerank import DAMPING
from linkwake.operators.ordering import top_per_group
from linkwake.sources.scratch import materialize

# Ranks are compared at this precision so that floating-point summation order cannot affect tie-breaking.
RANK_DECIMALS = 12

_AUDIT_COUNTS = (
    "listings",
    "in_links",
    "out_links",
    "in_pages",
    "out_pages",
    "self_links",
)


def audit_links(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Count page list occurrences, links and distinct neighbours for every page in `pages` or `links`."""
    link_counts = links.groupBy("src", "dst").agg(F.count("*").alias("links"))
    endpoints = link_counts.select(
        "*", F.posexplode(F.array("src", "dst")).alias("is_target", "page_id")
    ).selectExpr(
        "page_id",
        "is_target * links AS in_links",
        "(1 - is_target) * links AS out_links",
        "if(src != dst, is_target, 0) AS in_pages",
        "if(src != dst, 1 - is_target, 0) AS out_pages",
        "if(src = dst, is_target * links, 0) AS self_links",
    )
    return (
        endpoints.unionByName(
            pages.selectExpr("id AS page_id", "1 AS listings"), allowMissingColumns=True
        )
        .groupBy("page_id")
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _AUDIT_COUNTS))
    )


def top_rank_contributors(
    ranks: DataFrame,
    links: DataFrame,
    max_pages: int = 100,
    max_sources: int = 5,
    damping: float = DAMPING,
) -> DataFrame:
    """For each of the top `max_pages` pages, return the `max_sources` ranked pages that contribute the most rank."""
    top_pages = (
        ranks.orderBy(F.round("rank", RANK_DECIMALS).desc(), "id")
        .limit(max_pages)
        .toDF("dst", "page_rank")
    )
    incoming = materialize(
        links.join(F.broadcast(top_pages), "dst")
        .groupBy("src", "dst", "page_rank")
        .agg(F.count("*").alias("links"))
    )
    out_degrees = links.groupBy("src").count()
    # A source occurs at most once per top page, so these joins have no hot keys.
    contributions = (
        incoming.join(out_degrees, "src")
        .join(ranks.toDF("src", "source_rank"), "src")
        .select(
            F.col("dst").alias("page_id"),
            F.col("page_rank").alias("rank"),
            F.col("src").alias("source_id"),
            (damping * F.col("source_rank") * F.col("links") / F.col("count")).alias(
                "contribution"
            ),
        )
    )
    order_by = [F.round("contribution", RANK_DECIMALS).desc(), "source_id"]
    return top_per_group(contributions, ["page_id"], order_by, max_sources).select(
        "page_id", "rank", "position", "source_id", "contribution"
    )
