"""Detect benchmark contamination in training documents using an Aho-Corasick automaton; see `window_index`."""

import math
import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwake.llm.batches import (
    build_struct_lists,
    merge_spans,
    columns_except,
    with_computed_columns,
)
from linkwake.llm.window_index import WindowIndex
from linkwake.llm.words import ALPHANUMERIC, split_words, is_code_point_start
from linkwake.sources.scratch import materialize, materialize_with_metrics

# An automaton uses up to about 50 bytes of memory per byte of indexed benchmark items.
AUTOMATON_BYTES = 6 << 20

_WINDOWS_PER_PASSAGE = 1_000
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SPANS_TYPE = (
    "ARRAY<STRUCT<first_word BIGINT, end_word BIGINT, start BIGINT, end BIGINT>>"
)
_OUTPUT_COLUMNS = ["n_words", "n_hit", "hit_spans", "item_ids", "contaminated"]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = 13,
    min_hit_percent: int = 5,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with a benchmark (item_id plus `fields`, such as question and answer).

    Both inputs are normalised the same way: A-Z is lowercased, and words are runs of letters, digits and non-ASCII
    characters. A window is an n-gram of `window_words` words from a field, or the whole field if it is shorter.
    Adds the following columns, replacing any with the same name:

    - n_words, the word count, and n_hit, the number of words covered by a matching window;
    - hit_spans, the matches as zero-based half-open ranges, in words and in code points of the original text;
    - item_ids, the ids of the matched items, as sorted strings;
    - contaminated, whether there is a match and matched words make up at least `min_hit_percent` of the text.

    The corpus is scanned once without a shuffle. The size of the items is checked against `automaton_bytes` before
    the automaton is broadcast. A larger benchmark is sharded across several automata, with one pass per shard.

    Null and blank texts have no words in either input. Long texts are not truncated, and rows are evaluated
    independently. Items that share an id count as one. An item with a null id still matches but is omitted from
    item_ids. An empty benchmark matches nothing, and an empty corpus returns no rows.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    passages, metrics = materialize_with_metrics(
        _build_passages(benchmark, fields, window_words),
        size=F.sum(F.octet_length(F.concat_ws(" ", "passage", "item_id"))),
    )
    num_shards = math.ceil((metrics["size"] or 1) / automaton_bytes)
    scanned = docs.select(F.struct(*columns_except(docs, _OUTPUT_COLUMNS)).alias("row"))
    for shard_id in range(num_shards):
        shard = passages.filter(
            F.pmod(F.xxhash64("passage", "item_id"), F.lit(num_shards)) == shard_id
        )
        scanned = (
            _scan_next_automaton(scanned, shard, window_words)
            if shard_id
            else _scan(scanned, shard, window_words)
        )

    n_hit = F.expr(
        "aggregate(hit_spans, 0L, (total, span) -> total + span.end_word - span.first_word)"
    )
    contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= min_hit_percent * F.col("n_words")
    )
    return (
        scanned.withColumn("n_hit", n_hit)
        .withColumn("contaminated", contaminated)
        .select("row.*", *_OUTPUT_COLUMNS)
    )


def _build_passages(
    benchmark: DataFrame, fields: Sequence[str], window_words: int
) -> DataFrame:
    """Return distinct, normalised (item_id, passage) rows. Long fields are chunked so each window is in one passage."""
    lowercased = F.translate("field", string.ascii_uppercase, string.ascii_lowercase)
    stride = _WINDOWS_PER_PASSAGE
    return (
        benchmark.select(
            F.col("item_id").cast("string"), F.explode(F.array(*fields)).alias("field")
        )
        .select(
            "item_id",
            F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0).alias("words"),
        )
        .filter("size(words) > 0")
        .selectExpr(
            "*",
            f"explode(sequence(1, greatest(size(words) - {window_words} + 1, 1), {stride})) AS first",
        )
        .selectExpr(
            "item_id",
            f"array_join(slice(words, first, {stride + window_words - 1}), ' ') AS passage",
        )
        .distinct()
    )


def _scan(docs: DataFrame, passages: DataFrame, window_words: int) -> DataFrame:
    table = (
        passages.groupBy("passage")
        .agg(F.collect_list("item_id").alias("items"))
        .toArrow()
    )
    index = WindowIndex.of(split_words(table["passage"], ALPHANUMERIC), window_words)
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        (tuple(index), table["items"].to_pylist())
    )

    def scan_chunks(chunks: Iterator[pa.Array]) -> Iterator[tuple]:
        index_fields, item_ids_by_passage = broadcast_index.value
        return (
            _find_hits(chunk, WindowIndex(*index_fields), item_ids_by_passage)
            for chunk in chunks
        )

    return with_computed_columns(
        docs,
        "row.text",
        f"n_words BIGINT, hit_spans {_SPANS_TYPE}, item_ids ARRAY<STRING>",
        scan_chunks,
    )


def _find_hits(
    texts: pa.Array, index: WindowIndex, item_ids_by_passage: list[list[str]]
) -> tuple:
    words = split_words(texts, ALPHANUMERIC, lower=True)
    hits = index.find(words)

    matched_item_ids = [set() for _ in range(len(texts))]
    for doc_index, passages in set(zip(hits.owners.tolist(), hits.passages)):
        matched_item_ids[doc_index].update(
            *(item_ids_by_passage[passage] for passage in passages)
        )

    starts, ends, doc_indices = merge_spans(hits.firsts, hits.ends, hits.owners)
    continuation_byte_offsets = np.flatnonzero(~is_code_point_start(words.data))

    def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_byte_offsets, byte_offsets)

    doc_offsets = to_code_point_offsets(words.byte_bounds[doc_indices])
    spans = build_struct_lists(
        doc_indices,
        len(texts),
        first_word=starts - words.bounds[doc_indices],
        end_word=ends - words.bounds[doc_indices],
        start=to_code_point_offsets(words.starts[starts]) - doc_offsets,
        end=to_code_point_offsets(words.ends[ends - 1]) - doc_offsets,
    )
    return words.counts, spans, [sorted(ids) for ids in matched_item_ids]


def _scan_next_automaton(
    scanned: DataFrame, passages: DataFrame, window_words: int
) -> DataFrame:
    """Merge in another automaton's hits. Rows are materialized first so each task holds one automaton at a time."""
    previous_results = materialize(
        scanned.selectExpr(
            "row", "hit_spans AS earlier_spans", "item_ids AS earlier_items"
        )
    )
    return _scan(previous_results, passages, window_words).select(
        "row",
        "n_words",
        _merge_hit_spans(F.concat("earlier_spans", "hit_spans")).alias("hit_spans"),
        F.sort_array(F.array_union("earlier_items", "item_ids")).alias("item_ids"),
    )


def _merge_hit_spans(spans: Column) -> Column:
    def merge_or_append(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended_span = last.withField(
            "end_word", F.greatest(last.end_word, span.end_word)
        )
        extended_span = extended_span.withField("end", F.greatest(last.end, span.end))
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended_span)
        return F.when(span.first_word <= last.end_word, merged).otherwise(
            F.array_append(acc, span)
        )

    return F.aggregate(
        F.sort_array(spans), F.array().cast(_SPANS_TYPE), merge_or_append
    )
