"""Cross-document passage deduplication using relative Lempel-Ziv parsing (Kuruppu, Puglisi, Zobel 2010).

Each document is factorized against all text with a smaller id. To avoid an all-pairs comparison, an index sends each
block of documents only the reference blocks that can produce a long factor:

1. A window's minimizer is the smallest fingerprint of its shorter word n-grams. Equal windows have equal minimizers,
   and adjacent windows usually share one, so counting minimizers cheaply prunes most of the corpus.
2. Text that may occur in another block is split into reference blocks, which are short spans of a document.
3. The index maps each of their windows to the earliest reference block containing it, which is routed to every block
   where the window recurs.
4. Each document is parsed greedily against those reference blocks and the earlier documents in its own block.

Fingerprints only identify candidate factor starts. Matches are verified word by word before anything is removed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkwake.llm.batches import (
    build_struct_lists,
    merge_spans,
    columns_except,
    with_computed_columns,
)
from linkwake.llm.blocks import (
    BLOCK_BYTES,
    Blocks,
    CountFn,
    materialize_and_release_shuffles,
)
from linkwake.llm.words import Words, split_words
from linkwake.operators.skew import skew_join

_WINDOWS_PER_REFERENCE = 512
_REFERENCE_SCHEMA = "block INT, doc_id BIGINT, first_word BIGINT, text STRING"
_RESULT_SCHEMA = "text STRING, n_words BIGINT, n_removed BIGINT, duplicate_spans ARRAY<STRUCT<first_word BIGINT, end_word BIGINT>>"


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove from `text` every sequence of `min_words` words that also occurs in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared exactly. Matching uses the original input, so the earliest
    document keeps a passage and repeats within one document are preserved. A passage is removed with its trailing
    whitespace; the rest of the text is unchanged. Adds `n_words` (before removal), `n_removed` and `duplicate_spans`
    (zero-based, half-open word ranges), replacing any columns with those names. `block_bytes` limits the work per task
    and does not affect the result.

    A null text stays null and has no words. Long texts are not truncated. Every row is returned; rows that share an id
    are not deduplicated against each other, and rows with a null id are excluded from matching. Empty input returns an
    empty result.
    """
    if min_words < 1:
        raise ValueError("a passage needs at least one word")
    blocks = Blocks.sized_for(docs, block_bytes, split_ids=True)
    references = materialize_and_release_shuffles(
        _build_reference_blocks(docs, blocks, min_words)
    )
    routed_references = materialize_and_release_shuffles(
        _route_references(references, min_words)
    )

    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    passthrough = F.struct(*columns_except(docs, result_schema.names)).alias("row")
    # Rows with a null id need no references and can go to any block. The partition id spreads out their duplicates.
    fallback_block = blocks.number_by(F.spark_partition_id(), F.col("text"))
    block_id = (
        F.when(F.col("doc_id").isNull(), fallback_block)
        .otherwise(blocks.number)
        .alias("block")
    )
    assigned = docs.select(
        block_id, F.col("doc_id").cast("bigint"), "text", passthrough
    )

    def deduplicate(block: pa.Table, block_references: pa.Table) -> pa.Table:
        return _deduplicate_block(block, block_references, min_words)

    cogrouped = assigned.groupBy("block").cogroup(routed_references.groupBy("block"))
    return cogrouped.applyInArrow(
        deduplicate, StructType([assigned.schema["row"], *result_schema])
    ).select("row.*", *result_schema.names)


def _build_reference_blocks(
    docs: DataFrame, blocks: Blocks, window_words: int
) -> DataFrame:
    """Extract text spans covering each block's first occurrence of every window that may also occur in another."""

    def compute_unique_minimizers(block: pa.Table) -> np.ndarray:
        words = split_words(block["text"])
        return pc.unique(
            _compute_minimizers(words, words.windows(window_words)[0], window_words)
        ).to_numpy()

    def extract_references(block: pa.Table, get_counts: CountFn) -> pa.Table:
        block = block.sort_by("doc_id")
        words = split_words(block["text"])
        window_starts, text_indices = words.windows(window_words)
        minimizers = pc.dictionary_encode(
            _compute_minimizers(words, window_starts, window_words)
        )
        local_counts, global_counts = get_counts(minimizers.dictionary.to_numpy())
        shared = np.flatnonzero(
            (global_counts > local_counts)[minimizers.indices.to_numpy()]
        )
        first_seen = np.sort(
            shared[
                np.unique(
                    words.fingerprints(window_starts[shared], window_words),
                    return_index=True,
                )[1]
            ]
        )

        reference_ids = (
            text_indices[first_seen]
            + window_starts[first_seen] // _WINDOWS_PER_REFERENCE
        )
        starts, ends, _ = merge_spans(
            window_starts[first_seen],
            window_starts[first_seen] + window_words,
            reference_ids,
        )
        text_indices = np.searchsorted(words.bounds, starts, "right") - 1
        texts = [
            words.data[start:end]
            for start, end in zip(words.starts[starts], words.ends[ends - 1])
        ]
        return pa.table(
            {
                "block": block["block"].take(text_indices),
                "doc_id": block["doc_id"].take(text_indices),
                "first_word": starts - words.bounds[text_indices],
                "text": pa.array(texts, pa.binary()).view(pa.string()),
            }
        )

    return blocks.apply_with_counts(
        docs, compute_unique_minimizers, extract_references, _REFERENCE_SCHEMA
    )


def _compute_minimizers(
    words: Words, window_starts: np.ndarray, window_words: int
) -> np.ndarray:
    """Return the smallest n-gram fingerprint in each window, where n is three fifths of the window length."""
    ngram_size = max(window_words * 3 // 5, 1)
    minima = words.fingerprints(
        np.arange(len(words.starts) - ngram_size + 1), ngram_size
    )
    covered = 1
    while step := min(covered, window_words - ngram_size + 1 - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima[window_starts]


def _route_references(references: DataFrame, window_words: int) -> DataFrame:
    """Return (block, doc_id, text), pairing each block with the reference blocks where its windows first occur."""

    def fingerprint_windows(chunks: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        for chunk in chunks:
            words = split_words(chunk)
            window_starts, text_indices = words.windows(window_words)
            offsets = np.searchsorted(text_indices, np.arange(len(chunk) + 1)).astype(
                np.int32
            )
            yield [
                pa.ListArray.from_arrays(
                    offsets,
                    words.fingerprints(window_starts, window_words).view(np.int64),
                )
            ]

    index = with_computed_columns(
        references, "text", "windows ARRAY<BIGINT>", fingerprint_windows
    ).select(F.explode("windows").alias("window"), "block", "doc_id", "first_word")
    # Blocks emit only first occurrences, so even the most frequent window has about one row per block.
    earliest_first = (
        Window.partitionBy("window")
        .orderBy("doc_id", "first_word")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    routes = (
        index.withColumns(
            {
                f"source_{name}": F.first(name).over(earliest_first)
                for name in ("doc_id", "first_word")
            }
        )
        .filter("source_doc_id < doc_id")
        .selectExpr(
            "block", "source_doc_id AS doc_id", "source_first_word AS first_word"
        )
        .distinct()
    )
    return skew_join(
        materialize_and_release_shuffles(routes),
        references.drop("block"),
        ["doc_id", "first_word"],
    ).drop("first_word")


def _deduplicate_block(
    block: pa.Table, references: pa.Table, window_words: int
) -> pa.Table:
    texts = pa.chunked_array(
        [*block["text"].chunks, *references["text"].chunks], block["text"].type
    )
    ids = pa.chunked_array(
        [*block["doc_id"].chunks, *references["doc_id"].chunks], pa.int64()
    )
    words = split_words(texts)
    factors = np.fromiter(
        _find_long_factors(words, ids, len(block), window_words),
        np.dtype((np.int64, 3)),
    )
    starts, ends, text_indices = merge_spans(*factors.T)

    next_word_starts = np.append(words.starts, len(words.data))[ends]
    byte_starts = words.starts[starts]
    byte_ends = np.minimum(next_word_starts, words.byte_bounds[text_indices + 1])
    offsets = words.byte_bounds[: len(block) + 1].copy()
    retained_bytes = b"".join(
        words.data[start:end]
        for start, end in zip([0, *byte_ends], [*byte_starts, offsets[-1]])
    )
    offsets[1:] -= np.cumsum(
        np.bincount(text_indices, byte_ends - byte_starts, len(block)), dtype=np.int64
    )
    cleaned = pa.LargeStringArray.from_buffers(
        len(block), pa.py_buffer(offsets), pa.py_buffer(retained_bytes)
    )

    text_starts = words.bounds[text_indices]
    return pa.table(
        {
            "row": block["row"],
            "text": pc.if_else(
                block["text"].is_valid(), cleaned.cast(block["text"].type), None
            ),
            "n_words": words.counts[: len(block)],
            "n_removed": np.bincount(text_indices, ends - starts, len(block)).astype(
                np.int64
            ),
            "duplicate_spans": build_struct_lists(
                text_indices,
                len(block),
                first_word=starts - text_starts,
                end_word=ends - text_starts,
            ),
        }
    )


def _find_long_factors(
    words: Words, ids: pa.ChunkedArray, n_targets: int, window_words: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (start word, end word, text index) for factors of at least `window_words` in the first `n_targets` texts.

    A factor's source is the earliest text containing its first window, and it extends as far as the two texts match.
    Words where no long factor starts are literals. A plain greedy parse would resume at the factor's end and miss a
    repeat that spans that boundary, so parsing resumes at the first window that crosses it.
    """
    window_starts, text_indices = words.windows(window_words)
    doc_ids = ids.fill_null(0).to_numpy()
    id_order = np.flatnonzero(ids.is_valid().to_numpy()[text_indices])
    id_order = id_order[np.argsort(doc_ids[text_indices[id_order]], kind="stable")]
    _, first_seen, inverse = np.unique(
        words.fingerprints(window_starts[id_order], window_words),
        return_index=True,
        return_inverse=True,
    )
    sources = np.arange(len(window_starts))
    sources[id_order] = id_order[first_seen[inverse]]
    seeds = np.flatnonzero(
        (text_indices < n_targets)
        & (doc_ids[text_indices[sources]] < doc_ids[text_indices])
    )

    codes = words.codes()
    seed_starts = window_starts[seeds]
    next_seed = 0
    while next_seed < len(seeds):
        seed = seeds[next_seed]
        start = window_starts[seed]
        source_start = window_starts[sources[seed]]
        text_index = text_indices[seed]
        source_end = words.bounds[text_indices[sources[seed]] + 1]
        length = _common_prefix_length(
            codes[start : words.bounds[text_index + 1]], codes[source_start:source_end]
        )
        if length >= window_words:
            yield start, start + length, text_index
        next_seed = seed_starts.searchsorted(start + max(length - window_words, 0) + 1)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the length of the longest common prefix, in time proportional to that length."""
    limit = min(len(left), len(right))
    start = 0
    step = 256
    while start < limit:
        end = min(start + step, limit)
        mismatches = left[start:end] != right[start:end]
        if mismatches[first_mismatch := mismatches.argmax()]:
            return start + first_mismatch
        start, step = end, 2 * step
    return limit
