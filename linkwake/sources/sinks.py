"""Pluggable sinks for keyed records."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, Row, SparkSession

from linkwake.sources.tables import KeyedTable, keep_latest_by_key


class Sink(Protocol):
    """A store written in batches, each with the lifecycle: open, write, flush, close.

    A batch may be replayed with the same ID after a restart, and batches may arrive out of order.
    """

    def open(self, batch_id: str) -> None: ...

    def write(self, df: DataFrame) -> None: ...

    def flush(self) -> None:
        """Make everything written since `open` durable."""

    def close(self) -> None:
        """Release resources. Called even if the batch failed."""

    def read(self) -> DataFrame:
        """Read the store's current contents."""


def write_to_sink(sink: Sink, df: DataFrame, batch_id: str) -> None:
    """Open the sink, write and flush one batch, then close the sink."""
    sink.open(batch_id)
    with closing(sink):
        sink.write(df)
        sink.flush()


class TableSink:
    """Upserts into a keyed Parquet table, keeping the row with the highest `version` for each key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        version: Sequence[str],
    ):
        self._table = KeyedTable(spark, path, schema, keep_latest_by_key(key, version))
        self._delivery = ""
        self._pending: list[DataFrame] = []

    def open(self, batch_id: str) -> None:
        self._delivery = batch_id

    def write(self, df: DataFrame) -> None:
        self._pending.append(df)

    def flush(self) -> None:
        if self._pending:
            self._table.upsert(
                reduce(lambda left, right: left.unionByName(right), self._pending),
                self._delivery,
            )

    def close(self) -> None:
        self._pending.clear()

    def read(self) -> DataFrame:
        return self._table.read()


class StoreClient(Protocol):
    """A connection to an external key-value store. `put` must keep the row with the higher version."""

    def put(self, row: Row) -> None: ...

    def flush(self) -> None: ...

    def close(self) -> None: ...


class ClientSink:
    """Writes to an external store from the executors, with one connection and one flush per partition."""

    def __init__(
        self, connect: Callable[[], StoreClient], read: Callable[[], DataFrame]
    ):
        self._connect = connect
        self.read = read

    def open(self, batch_id: str) -> None:
        """No-op: each task opens its own connection."""

    def write(self, df: DataFrame) -> None:
        connect = self._connect

        def write_partition(partition: Iterator[Row]) -> None:
            with closing(connect()) as client:
                for row in partition:
                    client.put(row)
                client.flush()

        df.foreachPartition(write_partition)

    def flush(self) -> None:
        """No-op: every task has flushed by the time `write` returns."""

    def close(self) -> None:
        """No-op: each task closes its own connection."""
