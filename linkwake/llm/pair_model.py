"""Kneser-Ney bigram models too large for one machine, and likelihood scoring of texts under them.

Per-word statistics, whose size is bounded by the number of symbols, are broadcast along with the most frequent word
pairs. All other pairs are stored in shards. Each block of texts is first scored against the broadcast data, then
sends its lookup misses to their shards, one packet per shard. Each shard responds with the log-likelihood gain that
its counts contribute to each text.
"""

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwake.llm.batches import (
    chunk_slices,
    run_starts,
    segment_sums,
    with_computed_columns,
)
from linkwake.llm.blocks import (
    BLOCK_BYTES,
    Blocks,
    shuffle_cleanup,
    materialize_and_release_shuffles,
)
from linkwake.llm.kneser_ney import (
    DISCOUNT,
    SYMBOL_BITS,
    Level,
    estimate_levels,
    log_gains,
    log_probabilities,
    may_have_missing_count,
)
from linkwake.sources.scratch import output_folder, write_table

_PAIRS_PER_SHARD = 400_000
_TEXT_BYTES_PER_TASK = 24 << 20
# Gains are shuffled as fixed-point integers so sums are order-independent. The unit is finer than the model's float32.
_GAIN_UNIT = 2.0**-28
# Each block has one header packet, with its texts' `digests` and, in `data`, their lengths and partial sums.
_PACKET_SCHEMA = "shard INT, block BIGINT, digests ARRAY<BINARY>, data BINARY"

# Returns the word pairs of a batch of texts, and the offsets that delimit each text's pairs.
PairExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class PairModel:
    """A bigram model with broadcast `levels`, read by tasks via `load_levels`, and the other pairs in packed `shards`."""

    classes: Sequence[str]
    levels: list[Level]
    load_levels: Callable[[], list[Level]]
    shards: DataFrame | None = None
    shard_count: int = 0


def estimate_pair_model(
    pairs: DataFrame, classes: Sequence[str], max_broadcast: int
) -> PairModel:
    """Estimate per-class models from all `pairs` (ngram, frequency, and a count for each class).

    Up to `max_broadcast` frequent pairs are held in memory. The rest are written to the application's shared folder.
    """
    min_frequency, num_rare = _find_frequency_cutoff(pairs, max_broadcast)
    is_frequent = F.col("frequency") >= min_frequency
    contexts, sums = _collect_sorted_arrays(
        pairs.groupBy(F.shiftright("ngram", SYMBOL_BITS).alias("context")).agg(
            *(F.sum(name) for name in classes),
            *(F.sum(F.greatest(F.col(name) - DISCOUNT, F.lit(0))) for name in classes),
        )
    )
    by_word = pairs.groupBy((F.col("ngram") % (1 << SYMBOL_BITS)).alias("word"))
    continuations = _collect_sorted_arrays(
        by_word.agg(*(F.count_if(F.col(name) > 0) for name in classes))
    )
    frequent_pairs = _collect_sorted_arrays(
        pairs.filter(is_frequent).select("ngram", *classes)
    )
    levels = estimate_levels(
        *frequent_pairs, (contexts, *np.split(sums, 2)), continuations
    )
    model = PairModel(classes, levels, _broadcast_levels(pairs.sparkSession, levels))
    if not num_rare:
        return model

    def pack_shard(rows: pa.Table) -> pa.Table:
        ngrams, counts = _to_sorted_arrays(rows.drop_columns("shard"))
        data = _compress_rows(np.diff(ngrams, prepend=0), *counts.view(np.int64))
        return pa.table({"shard": rows["shard"][:1], "data": [data]})

    spark = pairs.sparkSession
    num_shards = math.ceil(num_rare / _PAIRS_PER_SHARD)
    shard_id = (
        (F.col("ngram") + F.shiftright("ngram", SYMBOL_BITS))
        % (1 << SYMBOL_BITS)
        % num_shards
    ).cast("int")
    rare_pairs = pairs.filter(~is_frequent).select(
        shard_id.alias("shard"), "ngram", *(F.col(n).cast("double") for n in classes)
    )
    packed = rare_pairs.groupBy("shard").applyInArrow(
        pack_shard, "shard INT, data BINARY"
    )
    with shuffle_cleanup(spark):
        return replace(
            model,
            shards=write_table(packed, output_folder(spark, None)),
            shard_count=num_shards,
        )


def with_log_likelihoods(
    docs: DataFrame, model: PairModel, extract_pairs: PairExtractor
) -> DataFrame:
    """Add `<class>_log_likelihood` for each class: the mean over the pairs of `text`, or 0 if it has none."""
    output_columns = [f"{name}_log_likelihood" for name in model.classes]
    load_levels = model.load_levels

    def score_chunks(chunks: Iterator[pa.Array]) -> Iterator[list[np.ndarray]]:
        levels = load_levels()
        for chunk in chunks:
            pairs, offsets = extract_pairs(chunk)
            lengths = np.maximum(np.diff(offsets), 1)
            yield [
                segment_sums(log_probs, offsets) / lengths
                for log_probs in log_probabilities(levels, pairs)
            ]

    if model.shards is None:
        return with_computed_columns(
            docs,
            "text",
            ", ".join(f"{name} DOUBLE" for name in output_columns),
            score_chunks,
        )
    keyed = docs.drop(*output_columns).withColumn(
        "_digest", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    )
    scores = _score_with_shards(
        keyed.select("_digest", "text"), model, extract_pairs, output_columns
    )
    return keyed.join(
        materialize_and_release_shuffles(scores.dropDuplicates(["_digest"])),
        "_digest",
        "left",
    ).drop("_digest")


def _score_with_shards(
    texts: DataFrame,
    model: PairModel,
    extract_pairs: PairExtractor,
    output_columns: Sequence[str],
) -> DataFrame:
    """Return (_digest, log-likelihoods) for each row of (_digest, text), without shuffling the texts themselves."""
    load_levels = model.load_levels
    num_shards = model.shard_count
    num_fields = 1 + len(output_columns)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = load_levels()
        blocks = (
            batch[part]
            for batch in batches
            for part in chunk_slices(batch["text"], BLOCK_BYTES)
        )
        for block_id, block in enumerate(blocks, TaskContext.get().partitionId() << 32):
            pairs, offsets = extract_pairs(block["text"])
            unique_pairs, inverse = np.unique(pairs, return_inverse=True)
            sums = np.stack(
                [
                    segment_sums(log_probs[inverse], offsets)
                    for log_probs in log_probabilities(levels, unique_pairs)
                ]
            )
            digests = block["_digest"].to_pylist()
            header_data = _compress_rows(np.diff(offsets), *sums.view(np.int64))
            packets = [
                (
                    int.from_bytes(digests[0]) % num_shards,
                    block_id,
                    digests,
                    header_data,
                )
            ]

            needs_lookup = may_have_missing_count(levels, unique_pairs)[inverse]
            pairs = pairs[needs_lookup]
            text_indices = np.repeat(np.arange(len(block)), np.diff(offsets))[
                needs_lookup
            ]
            shard_ids = (
                (pairs + (pairs >> SYMBOL_BITS)) % (1 << SYMBOL_BITS) % num_shards
            )
            order = np.argsort(shard_ids << 2 * SYMBOL_BITS | pairs)
            for start, end in pairwise([*run_starts(shard_ids[order]), len(order)]):
                part = order[start:end]
                packets.append(
                    (
                        shard_ids[part[0]],
                        block_id,
                        None,
                        _compress_rows(
                            np.diff(pairs[part], prepend=0), text_indices[part]
                        ),
                    )
                )
            yield from _packet_table(packets).to_batches()

    def look_up_gains(requests: pa.Table, shard: pa.Table) -> pa.Table:
        shard_data = _decompress_rows(
            (
                shard["data"][0].as_py()
                if len(shard)
                else _compress_rows(*np.zeros((num_fields, 0), np.int64))
            ),
            num_fields,
        )
        ngrams = np.cumsum(shard_data[0])
        gains = np.rint(
            log_gains(load_levels(), ngrams, shard_data[1:].view(float)) / _GAIN_UNIT
        )
        ngrams = np.append(ngrams, np.iinfo(np.int64).max)
        packets = []
        for packet in requests.to_pylist():
            data = packet["data"]
            if packet["digests"] is None:
                deltas, text_indices = _decompress_rows(data, 2)
                pairs = np.cumsum(deltas)
                positions = np.searchsorted(ngrams, pairs)
                found = ngrams[positions] == pairs
                text_indices, inverse = np.unique(
                    text_indices[found], return_inverse=True
                )
                text_gains = (
                    np.bincount(inverse, row[positions[found]]).astype(np.int64)
                    for row in gains
                )
                data = _compress_rows(np.diff(text_indices, prepend=0), *text_gains)
            packets.append((packet["shard"], packet["block"], packet["digests"], data))
        return _packet_table(packets)

    def aggregate_scores(packets: pa.Table) -> pa.Table:
        (header,) = packets.filter(packets["digests"].is_valid()).to_pylist()
        partials = _decompress_rows(header["data"], num_fields)
        gains = np.zeros_like(partials[1:])
        for data in packets.filter(packets["digests"].is_null())["data"].to_pylist():
            response = _decompress_rows(data, num_fields)
            gains[:, np.cumsum(response[0])] += response[1:]
        means = (partials[1:].view(float) + gains * _GAIN_UNIT) / np.maximum(
            partials[0], 1
        )
        return pa.table([header["digests"], *means], names=["_digest", *output_columns])

    # Replicate shards in proportion to the input size, so tasks don't grow and packets don't shrink with the corpus.
    total_bytes = (
        texts.agg(
            F.sum(F.zeroifnull(F.octet_length("text")).cast("bigint") + 1)
        ).first()[0]
        or 1
    )
    replicas = Blocks(math.ceil(total_bytes / (num_shards * _TEXT_BYTES_PER_TASK)))
    shards = model.shards.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(replicas.count - 1)))
    )
    # Sort so that a retried task produces the same blocks.
    requests = texts.sortWithinPartitions("_digest").mapInArrow(
        build_requests, _PACKET_SCHEMA
    )
    requests = requests.withColumn("copy", replicas.number_by(F.col("block")))
    responses = (
        requests.groupBy("shard", "copy")
        .cogroup(shards.groupBy("shard", "copy"))
        .applyInArrow(look_up_gains, _PACKET_SCHEMA)
    )
    schema = ", ".join(
        ["_digest BINARY", *(f"{name} DOUBLE" for name in output_columns)]
    )
    return responses.groupBy("block").applyInArrow(aggregate_scores, schema)


def _find_frequency_cutoff(pairs: DataFrame, limit: int) -> tuple[int, int]:
    """Return the lowest frequency cutoff that keeps at most `limit` pairs, and the number of pairs below it."""
    cutoff, num_below = 0, 0
    for frequency, num_pairs in sorted(
        pairs.groupBy("frequency").count().collect(), reverse=True
    ):
        limit -= num_pairs
        if limit < 0:
            cutoff = max(cutoff, frequency + 1)
            num_below = num_below + num_pairs
    return cutoff, num_below


def _broadcast_levels(
    spark: SparkSession, levels: list[Level]
) -> Callable[[], list[Level]]:
    """Broadcast the levels and return a loader. They are compressed because every executor keeps a copy on disk."""
    data = pickle.dumps(levels)
    size = len(data)
    broadcast_data = spark.sparkContext.broadcast(
        pa.compress(data, "zstd", asbytes=True)
    )
    return lambda: pickle.loads(pa.decompress(broadcast_data.value, size, "zstd"))


def _collect_sorted_arrays(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    with shuffle_cleanup(df.sparkSession):
        # Shuffle cleanup only applies to DataFrames created while the setting is active, hence the select.
        return _to_sorted_arrays(df.select("*").toArrow())


def _to_sorted_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Sort ascending by the first column and return it, along with the other columns stacked as rows of one array."""
    keys, *values = (column.to_numpy() for column in table.columns)
    order = np.argsort(keys)
    return keys[order], np.stack([column[order] for column in values])


def _packet_table(packets: Sequence[tuple]) -> pa.Table:
    types = {
        "shard": pa.int32(),
        "block": pa.int64(),
        "digests": pa.list_(pa.binary()),
        "data": pa.binary(),
    }
    return pa.Table.from_struct_array(pa.array(packets, pa.struct(types)))


def _compress_rows(*rows: np.ndarray) -> bytes:
    """Compress equal-length rows of 64-bit integers, first grouping their bytes by significance (byte stream split)."""
    byte_planes = (
        np.stack(rows, dtype="<i8")
        .view(np.uint8)
        .reshape(len(rows), len(rows[0]), 8)
        .transpose(0, 2, 1)
    )
    return len(rows[0]).to_bytes(4) + pa.compress(
        byte_planes.tobytes(), "zstd", asbytes=True
    )


def _decompress_rows(data: bytes, num_rows: int) -> np.ndarray:
    length = int.from_bytes(data[:4])
    byte_planes = np.frombuffer(
        pa.decompress(data[4:], 8 * num_rows * length, "zstd"), np.uint8
    ).reshape(num_rows, 8, length)
    return np.frombuffer(byte_planes.transpose(0, 2, 1).tobytes(), "<i8").reshape(
        num_rows, length
    )
