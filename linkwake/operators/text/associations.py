"""Find terms that co-occur in documents more often than expected by chance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwake.operators.ordering import top_per_group
from linkwake.operators.text.index import TermIndex, join_by_term
from linkwake.operators.text.search import SCORE_DECIMALS
from linkwake.sources.scratch import materialize_with_metrics

_TERMS_PER_BLOCK = 64
_PAIRS_PER_TASK = 20_000_000


def find_associated_terms(
    index: TermIndex, top_k: int = 10, min_cooccurrences: int = 5
) -> DataFrame:
    """Find each term's `top_k` related terms by normalized pointwise mutual information (NPMI).

    Returns (term, position, related_term, together, score). Two terms are associated if they co-occur in at least
    `min_cooccurrences` documents, and more often than expected under independence. Documents are not sampled or
    truncated. Before pairs are generated, terms that are too rare to qualify or occur in every document are
    dropped, and documents with the same remaining terms are grouped so their pairs are generated only once.
    """
    document_count = index.documents.count()
    eligible_terms = index.vocabulary.filter(
        F.col("df").between(min_cooccurrences, document_count - 1)
    ).select("term", "df")
    term_sets, metrics = materialize_with_metrics(
        join_by_term(index.postings, eligible_terms, index.vocabulary)
        .groupBy("line_no")
        .agg(F.sort_array(F.collect_list(F.struct("term", "df"))).alias("terms"))
        .groupBy("terms")
        .agg(F.count("*").alias("documents")),
        pairs=F.sum(F.size("terms") ** 2 / 2),
    )
    # Size partitions by pair count rather than bytes, and spread a long document's pairs across them in blocks.
    num_cores = term_sets.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(int(metrics["pairs"] or 0) // _PAIRS_PER_TASK, num_cores)
    blocks = term_sets.selectExpr(
        "*", f"explode(sequence(1, size(terms), {_TERMS_PER_BLOCK})) AS first"
    )
    pairs = (
        blocks.repartition(num_partitions, "terms", "first")
        .selectExpr(
            "*", f"posexplode(slice(terms, first, {_TERMS_PER_BLOCK})) AS (place, one)"
        )
        .selectExpr(
            "documents",
            "one.*",
            "inline(slice(terms, first + place + 1, size(terms))) AS (other, other_df)",
        )
        .groupBy("term", "df", "other", "other_df")
        .agg(F.sum("documents").alias("together"))
    )

    observed = F.col("together").cast("decimal(19)") * document_count
    expected = F.col("df").cast("decimal(19)") * F.col("other_df")
    npmi = F.ln(observed.cast("double") / expected.cast("double")) / F.ln(
        document_count / F.col("together")
    )
    associations = pairs.filter(
        (F.col("together") >= min_cooccurrences) & (observed > expected)
    ).select(
        F.expr("stack(2, term, other, other, term) AS (term, related_term)"),
        "together",
        npmi.alias("score"),
    )
    order_by = [F.round("score", SCORE_DECIMALS).desc(), "related_term"]
    return top_per_group(associations, ["term"], order_by, top_k).select(
        "term", "position", "related_term", "together", "score"
    )
