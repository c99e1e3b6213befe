"""Per-class interpolated Kneser-Ney language models over a shared n-gram table.

Each n-gram is packed into an integer with `SYMBOL_BITS` bits per word, with the predicted word last. A model is a list
of levels, one per n-gram order starting from unigrams. Each level is a tuple of plain arrays: n-grams, discounted
counts, contexts, context totals and backoff weights.
"""

import numpy as np

from linkwake.llm.batches import run_starts

SYMBOL_BITS = 22
DISCOUNT = 0.75

_SENTINEL_KEY = np.iinfo(np.int64).max

Level = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]
# Sorted contexts, with per-class sums of their raw and discounted counts.
ContextSums = tuple[np.ndarray, np.ndarray, np.ndarray]


def estimate_levels(
    ngrams: np.ndarray,
    class_counts: np.ndarray,
    context_sums: ContextSums | None = None,
    continuations: tuple[np.ndarray, np.ndarray] | None = None,
) -> list[Level]:
    """Estimate the unigram and bigram levels from sorted bigrams and their counts, one row per class.

    Unigrams use continuation counts: the number of distinct preceding words in each class. If `ngrams` is a subset of
    the bigrams, `continuations` (sorted words, counts) and `context_sums` must be provided for the full set.
    """
    if continuations is None:
        words, inverse = np.unique(_ngram_suffix(ngrams, 1), return_inverse=True)
        continuations = words, np.stack(
            [np.bincount(inverse, counts > 0, len(words)) for counts in class_counts]
        )
    return [
        _build_level(*continuations),
        _build_level(ngrams, class_counts, context_sums),
    ]


def log_probabilities(levels: list[Level], ngrams: np.ndarray) -> np.ndarray:
    """Return log P(last word | preceding words) for each n-gram, one row per class."""
    probabilities = np.full((1, len(ngrams)), 0.5**SYMBOL_BITS)
    for order, (known_ngrams, discounted, contexts, totals, backoff) in enumerate(
        levels, 1
    ):
        suffixes, inverse = np.unique(_ngram_suffix(ngrams, order), return_inverse=True)
        context_indices = _lookup_indices(contexts, suffixes >> SYMBOL_BITS)
        discounted_probs = discounted.take(
            _lookup_indices(known_ngrams, suffixes), axis=1
        ) / totals.take(context_indices, axis=1)
        probabilities = (
            discounted_probs.take(inverse, axis=1)
            + backoff.take(context_indices[inverse], axis=1) * probabilities
        )
    return np.log(probabilities)


def may_have_missing_count(levels: list[Level], bigrams: np.ndarray) -> np.ndarray:
    """Return a mask of bigrams whose count may be missing from `levels`: the context is known but the bigram is not."""
    known_bigrams, _, contexts, *_ = levels[-1]
    return (_lookup_indices(known_bigrams, bigrams) < 0) & (
        _lookup_indices(contexts, bigrams >> SYMBOL_BITS) >= 0
    )


def log_gains(
    levels: list[Level], bigrams: np.ndarray, class_counts: np.ndarray
) -> np.ndarray:
    """Return the increase in `log_probabilities` from including the counts of sorted bigrams missing from `levels`."""
    unigram_level, (_, _, *context_arrays) = levels
    updated_levels = [
        unigram_level,
        (*_build_discounted_entries(bigrams, class_counts), *context_arrays),
    ]
    return log_probabilities(updated_levels, bigrams) - log_probabilities(
        levels, bigrams
    )


def _build_level(
    ngrams: np.ndarray, counts: np.ndarray, context_sums: ContextSums | None = None
) -> Level:
    """Build one model level. Each table ends with a sentinel entry for unseen keys: zero count and full backoff."""
    if context_sums is None:
        starts = run_starts(ngrams >> SYMBOL_BITS)
        sums = (
            np.add.reduceat(values, starts, axis=1)
            for values in (counts, np.maximum(counts - DISCOUNT, 0))
        )
        context_sums = ngrams[starts] >> SYMBOL_BITS, *sums
    contexts, totals, discounted_totals = context_sums
    totals = np.maximum(totals, DISCOUNT)
    return (
        *_build_discounted_entries(ngrams, counts),
        np.append(contexts, _SENTINEL_KEY),
        _pad_with_unseen(totals, 1),
        _pad_with_unseen(1 - discounted_totals / totals, 1),
    )


def _build_discounted_entries(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.append(ngrams, _SENTINEL_KEY), _pad_with_unseen(
        np.maximum(counts - DISCOUNT, 0), 0
    )


def _pad_with_unseen(values: np.ndarray, fill_value: int) -> np.ndarray:
    return np.pad(
        values.astype(np.float32), [(0, 0), (0, 1)], constant_values=fill_value
    )


def _lookup_indices(keys: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    """Return the index of each query key, or -1 (the sentinel entry) if it is not found."""
    indices = np.searchsorted(keys, query_keys)
    return np.where(keys[indices] == query_keys, indices, -1)


def _ngram_suffix(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & (1 << SYMBOL_BITS * order) - 1
