"""TF-IDF inverted index."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkwake.functions.terms import (
    ASCII_TERM,
    inverse_document_frequency,
    term_counts,
    tf_weight,
)
from linkwake.operators.skew import fits_broadcast, skew_join
from linkwake.sources.scratch import materialize, materialize_with_count, write_table

# Limits on the number and byte length of the terms that `join_by_term` broadcasts.
_MAX_COMMON_TERMS = 1_000_000
_MAX_COMMON_BYTES = 32


@dataclass(frozen=True)
class TermIndex:
    """Raw term frequencies, plus the IDF values and document norms needed to compute TF-IDF weights.

    Storing them separately lets a search read only the postings of its query terms, and lets new documents be added
    without rewriting existing postings.
    """

    documents: DataFrame  # line_no and any metadata columns retained by the caller
    postings: DataFrame  # line_no, term, tf
    vocabulary: DataFrame  # term, df, idf
    stored_lengths: DataFrame | None = None
    pattern: str = ASCII_TERM

    @classmethod
    def build(
        cls, documents: DataFrame, *metadata_cols: str, pattern: str = ASCII_TERM
    ) -> "TermIndex":
        """Index (line_no, text) rows in one pass over the text, retaining `metadata_cols` in `documents`."""
        tokenized = documents.select(
            "line_no", *metadata_cols, term_counts("text", pattern).alias("term_counts")
        )
        materialized, document_count = materialize_with_count(tokenized)
        postings = materialized.select("line_no", F.inline("term_counts"))
        frequencies = document_frequencies(postings)
        return cls.from_counts(
            materialized.drop("term_counts"),
            postings,
            frequencies,
            document_count,
            pattern,
        )

    @classmethod
    def from_counts(
        cls,
        documents: DataFrame,
        postings: DataFrame,
        frequencies: DataFrame,
        document_count: int,
        pattern: str = ASCII_TERM,
    ) -> "TermIndex":
        """Build an index from stored postings and (term, df) document frequencies, computing each term's IDF."""
        idf = inverse_document_frequency(F.col("df"), document_count)
        return cls(
            documents,
            postings,
            materialize(frequencies.withColumn("idf", idf)),
            pattern=pattern,
        )

    def lengths(self) -> DataFrame:
        """Return the L2 norm of each document's raw weight vector as (line_no, length)."""
        if self.stored_lengths is not None:
            return self.stored_lengths
        norm = F.sqrt(_squared_norm()).alias("length")
        return _raw_weights(self.postings, self.vocabulary).groupBy("line_no").agg(norm)

    def weights(self) -> DataFrame:
        """Return (line_no, term, tf, weight) with weights L2-normalized per document. Zero vectors remain zero.

        The output is partitioned and sorted by document.
        """
        norm = F.sqrt(_squared_norm().over(Window.partitionBy("line_no")))
        weight = F.zeroifnull(F.try_divide("raw_weight", norm))
        return (
            _raw_weights(self.postings, self.vocabulary)
            .withColumn("weight", weight)
            .drop("raw_weight")
        )


def document_frequencies(postings: DataFrame) -> DataFrame:
    """Return the number of documents containing each term as (term, df)."""
    return postings.groupBy("term").agg(F.count("*").alias("df"))


def count_postings(vocabulary: DataFrame) -> int:
    """Count postings by summing document frequencies, which avoids scanning the postings."""
    return vocabulary.agg(F.sum("df")).first()[0] or 0


def write_by_term(postings: DataFrame, path: str) -> DataFrame:
    """Write postings sorted by term so that lookups can skip other terms' row groups.

    line_no is part of the range partition key, which spreads a very common term over several files.
    """
    return write_table(
        postings.repartitionByRange("term", "line_no").sortWithinPartitions(
            "term", "line_no"
        ),
        path,
    )


def join_by_term(
    postings: DataFrame, table: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Join postings to a table with one row per term.

    A large vocabulary is mostly rare terms, while a few common terms account for most postings. Table rows for
    common terms are broadcast, so only the postings of rare terms are shuffled.
    """
    if fits_broadcast(table):
        return postings.join(table, "term")
    min_doc_freq = 1 + count_postings(vocabulary) / _MAX_COMMON_TERMS
    is_common = (F.col("df") > min_doc_freq) & (
        F.octet_length("term") <= _MAX_COMMON_BYTES
    )
    common_terms = F.broadcast(vocabulary.filter(is_common).select("term"))
    common_joined = postings.join(
        F.broadcast(table.join(common_terms, "term", "left_semi")), "term"
    )
    return common_joined.unionByName(
        skew_join(postings.join(common_terms, "term", "left_anti"), table, "term")
    )


def _raw_weights(postings: DataFrame, vocabulary: DataFrame) -> DataFrame:
    return join_by_term(postings, vocabulary.select("term", "idf"), vocabulary).select(
        "line_no", "term", "tf", (tf_weight("tf") * F.col("idf")).alias("raw_weight")
    )


def _squared_norm() -> Column:
    return F.sum(F.col("raw_weight") * F.col("raw_weight"))
