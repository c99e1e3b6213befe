"""Compute corpus-wide fingerprint counts and join them back to the source documents.

Emitting a row per word n-gram would shuffle many times the corpus size, and frequent n-grams would cause skew.
Instead, documents are hash-partitioned into blocks of a few megabytes. Each block pre-aggregates its fingerprints
and sends each distinct one to its reducer, truncated to four bytes and packed into arrays. Reducers return totals
only for fingerprints seen in multiple blocks. Even a hot fingerprint costs only one entry per block.

There are as many reducers as blocks. Beyond a few thousand blocks, the packets for each reducer become too small, so
they are routed through relays, one per (sender group, receiver group) pair, as in a blocked matrix transpose.
"""

import math
from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwake.llm.batches import run_starts
from linkwake.session import overridden
from linkwake.sources.scratch import materialize

BLOCK_BYTES = 6 << 20

_MIN_BLOCK_BYTES = 256 << 10
_ROW_OVERHEAD_BYTES = 64
_TEXT_BYTES_PER_PACKET = 1_500
# `receiver` is a group id before a relay and `sender` is one after it. `lanes` holds each entry's index in that group.
_PACKET_SCHEMA = "receiver INT, sender INT, lanes ARRAY<SMALLINT>, tails ARRAY<INT>, counts ARRAY<INT>"
_MAX_COUNT = np.iinfo(np.int32).max

# Maps a block's fingerprints to their (block-local, corpus-wide) occurrence counts.
CountFn = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Blocks:
    """Hash partitioning of documents into `count` blocks by `doc_id`, to distribute sources and duplicates evenly.

    With `split_ids`, the text is also hashed, so rows that share an id can be spread across blocks.
    """

    count: int
    group_size: int = 1
    split_ids: bool = False

    @classmethod
    def sized_for(
        cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES, split_ids: bool = False
    ) -> "Blocks":
        """Choose a block count that targets `block_bytes` of text per block and uses every core if the data allows."""
        row_bytes = (
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
            + _ROW_OVERHEAD_BYTES
        )
        total_bytes = docs.agg(F.sum(row_bytes)).first()[0] or 1
        min_blocks = min(
            docs.sparkSession.sparkContext.defaultParallelism,
            total_bytes // _MIN_BLOCK_BYTES,
        )
        count = max(math.ceil(total_bytes / block_bytes), min_blocks)
        return cls(
            count,
            math.isqrt(count) if count * _TEXT_BYTES_PER_PACKET > block_bytes else 1,
            split_ids,
        )

    @property
    def number(self) -> Column:
        """The `block` id of each document."""
        doc_id = F.col("doc_id").cast("bigint")
        return (
            self.number_by(doc_id, F.col("text"))
            if self.split_ids
            else self.number_by(doc_id)
        )

    def number_by(self, *keys: Column) -> Column:
        """Assign a `block` id by hashing the keys."""
        return F.pmod(F.xxhash64(*keys), F.lit(self.count)).cast("int").alias("block")

    def apply_with_counts(
        self,
        docs: DataFrame,
        fingerprint_fn: Callable[[pa.Table], np.ndarray],
        finalize_fn: Callable[[pa.Table, CountFn], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count the fingerprints of every block (block, doc_id, text), then call `finalize_fn` on each with the counts.

        Rows with a null id are excluded. Fingerprints that collide after truncation are counted together, so counts
        may be overestimated but never underestimated. Every block sees the same global count.
        """

        def emit_local_counts(block: pa.Table) -> pa.Table:
            keys, counts = np.unique(
                self._keys(fingerprint_fn(block)), return_counts=True
            )
            return self._send(block["block"][0].as_py(), keys >> 32, keys, counts)

        def reduce_counts(packets: pa.Table) -> pa.Table:
            senders, tails, counts = self._receive(packets)
            _, inverse, block_counts = np.unique(
                tails, return_inverse=True, return_counts=True
            )
            totals = np.minimum(np.bincount(inverse, counts), _MAX_COUNT)
            shared = block_counts[inverse] > 1
            return self._send(
                packets["receiver"][0].as_py(),
                senders[shared],
                tails[shared],
                totals[inverse[shared]],
            )

        def finalize_block(block: pa.Table, packets: pa.Table) -> pa.Table:
            def get_counts(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                keys, inverse, local_counts = np.unique(
                    self._keys(fingerprints), return_inverse=True, return_counts=True
                )
                senders, tails, totals = self._receive(packets)
                global_counts = local_counts.copy()
                global_counts[
                    np.searchsorted(keys, senders.astype(np.int64) << 32 | tails)
                ] = totals
                return local_counts[inverse], global_counts[inverse]

            return finalize_fn(block, get_counts)

        blocks_df = docs.filter(F.col("doc_id").isNotNull()).select(
            self.number, F.col("doc_id").cast("bigint"), "text"
        )
        local_counts_df = blocks_df.groupBy("block").applyInArrow(
            emit_local_counts, _PACKET_SCHEMA
        )
        totals_df = (
            self._relayed(local_counts_df)
            .groupBy("receiver")
            .applyInArrow(reduce_counts, _PACKET_SCHEMA)
        )
        cogrouped = (
            blocks_df.toDF(*blocks_df.columns)
            .groupBy("block")
            .cogroup(self._relayed(totals_df).groupBy("receiver"))
        )
        return cogrouped.applyInArrow(finalize_block, schema)

    def _keys(self, fingerprints: np.ndarray) -> np.ndarray:
        """Build 64-bit keys from the reducer id (high half) and the fingerprint's low 32 bits, called its tail."""
        signed = fingerprints.view(np.int64)
        return (signed >> 32) % self.count << 32 | signed & 0xFFFFFFFF

    def _send(
        self, sender: int, receivers: np.ndarray, tails: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        groups, lanes = np.divmod(receivers, self.group_size)
        return _pack_packets(
            sender, groups, lanes if self.group_size > 1 else None, tails, counts
        )

    def _receive(self, packets: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Unpack packets into (senders, tails, counts) arrays, ordered by sender."""
        groups, lanes, tails, counts = _unpack_packets(packets)
        return (
            groups * self.group_size + lanes if self.group_size > 1 else groups,
            tails.view(np.uint32),
            counts,
        )

    def _relayed(self, packets: DataFrame) -> DataFrame:
        """Regroup packets keyed by (sender, receiver group) into packets keyed by (sender group, receiver)."""
        group_size = self.group_size

        def relay(incoming: pa.Table) -> pa.Table:
            entries = _unpack_packets(incoming)
            receiver_order = np.argsort(entries[1], kind="stable")
            senders, lanes, tails, counts = (
                values[receiver_order] for values in entries
            )
            receivers = incoming["receiver"][0].as_py() * group_size + lanes.astype(
                np.int32
            )
            return _pack_packets(
                senders[0] // group_size, receivers, senders % group_size, tails, counts
            )

        if group_size == 1:
            return packets
        grouped = packets.withColumn(
            "senders", F.expr(f"sender DIV {group_size}")
        ).groupBy("receiver", "senders")
        return grouped.applyInArrow(relay, _PACKET_SCHEMA)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable shuffle file cleanup after each write, since the files are as large as the corpus."""
    return overridden(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}
    )


def materialize_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its upstream shuffle files."""
    with shuffle_cleanup(df.sparkSession):
        return materialize(df)


def _pack_packets(
    sender: int,
    receivers: np.ndarray,
    lanes: np.ndarray | None,
    tails: np.ndarray,
    counts: np.ndarray,
) -> pa.Table:
    """Build one packet for each run of consecutive entries with the same receiver."""
    starts = run_starts(receivers)
    to_list_array = partial(
        pa.ListArray.from_arrays, np.append(starts, len(receivers)).astype(np.int32)
    )
    null_lanes = pa.nulls(len(starts), pa.list_(pa.int16()))
    return pa.table(
        {
            "receiver": receivers[starts].astype(np.int32),
            "sender": np.full(len(starts), sender, np.int32),
            "lanes": (
                null_lanes if lanes is None else to_list_array(lanes.astype(np.int16))
            ),
            "tails": to_list_array(tails.astype(np.int32)),
            "counts": to_list_array(counts.astype(np.int32)),
        }
    )


def _unpack_packets(packets: pa.Table) -> tuple[np.ndarray, ...]:
    packets = packets.sort_by("sender")
    senders = np.repeat(
        packets["sender"].to_numpy(), pc.list_value_length(packets["tails"]).to_numpy()
    )
    return senders, *(
        pc.list_flatten(packets[name]).to_numpy()
        for name in ("lanes", "tails", "counts")
    )
