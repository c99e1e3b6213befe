"""Sparse document-term matrix stored as a DataFrame, with join-based matrix multiplication.

The other operand is also a DataFrame, with one column per dimension, so neither the vocabulary nor the documents
need to fit in memory.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwake.operators.text.index import TermIndex, join_by_term, count_postings
from linkwake.session import fixed_shuffle_partitions


@dataclass(frozen=True)
class TermMatrix:
    """L2-normalized document vectors, stored as non-zero (line_no, term, weight) entries."""

    entries: DataFrame
    vocabulary: DataFrame

    def per_document(
        self, term_vectors: DataFrame, dimensions: Sequence[str]
    ) -> DataFrame:
        """Return the weighted sum of term vectors for each document as (line_no, *dimensions)."""
        joined = join_by_term(self.entries, term_vectors, self.vocabulary)
        return joined.groupBy("line_no").agg(*weighted_sums(dimensions))

    def per_term(
        self, document_vectors: DataFrame, dimensions: Sequence[str]
    ) -> DataFrame:
        """Return the weighted sum of document vectors for each term as (term, *dimensions)."""
        joined = self.entries.join(document_vectors.hint("merge"), "line_no")
        return joined.groupBy("term").agg(*weighted_sums(dimensions))


@contextmanager
def open_term_matrix(index: TermIndex) -> Iterator[TermMatrix]:
    """Yield the cached matrix, partitioned by document, and unpersist it on exit.

    Materialize any result that is needed after the context exits.
    """
    with fixed_shuffle_partitions(
        index.postings.sparkSession, count_postings(index.vocabulary)
    ):
        entries = index.weights().filter("weight > 0").drop("tf").persist()
        try:
            yield TermMatrix(entries, index.vocabulary)
        finally:
            entries.unpersist()


def weighted_sums(dimensions: Sequence[str]) -> list[Column]:
    """Build one sum aggregate per dimension, weighted by the `weight` column."""
    return [F.expr(f"sum(weight * {name}) AS {name}") for name in dimensions]
