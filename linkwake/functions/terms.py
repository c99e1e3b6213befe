"""Text tokenization and TF-IDF weighting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkwake.functions.arrays import evaluate_once

# Patterns that match a single term in lowercased text.
ASCII_TERM = "[a-z0-9_]+"
UNICODE_TERM = r"[\p{L}\p{Nd}_]+"


def terms(text: Column | str, pattern: str = ASCII_TERM) -> Column:
    """Tokenize text into lowercase terms, preserving order and duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(pattern), 0)


def term_counts(text: Column | str, pattern: str = ASCII_TERM) -> Column:
    """Return an array of (term, tf) structs, one per distinct term.

    The sorted terms are run-length encoded within each row to avoid shuffling tokens.
    """

    def run_length_encode(sorted_terms: Column) -> Column:
        def encode_run(end: Column, prev_end: Column) -> Column:
            return F.struct(
                sorted_terms[end].alias("term"),
                (end - F.coalesce(prev_end, F.lit(-1))).alias("tf"),
            )

        run_ends = F.transform(
            sorted_terms,
            lambda term, i: F.when(~term.eqNullSafe(F.get(sorted_terms, i + 1)), i),
        )
        return evaluate_once(
            F.array_compact(run_ends),
            lambda ends: F.transform(
                ends, lambda end, i: encode_run(end, F.get(ends, i - 1))
            ),
        )

    return evaluate_once(F.sort_array(terms(text, pattern)), run_length_encode)


def tf_weight(tf: Column | str) -> Column:
    """Return the sublinear term frequency weight, 1 + log2(tf), which dampens repeated occurrences."""
    return 1 + F.log2(tf)


def inverse_document_frequency(doc_freq: Column, document_count: int) -> Column:
    """Return log2(document_count / doc_freq), which is exactly 0 for a term that appears in every document."""
    return F.log2(F.lit(document_count) / doc_freq)
