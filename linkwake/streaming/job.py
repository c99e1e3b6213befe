"""Lifecycle management for checkpointed streaming queries that can be stopped and resumed."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from linkwake.session import overridden
from linkwake.sources.inputs import read_table, stream_table
from linkwake.sources.scratch import disposable_scratch, output_folder
from linkwake.sources.tables import KeyedTable, keep_latest_by_key, nullable_schema

# Receives a micro-batch and a batch name that is stable across replays.
BatchHandler = Callable[[DataFrame, str], object]
# Reads the current contents of stored tables on each call.
Reader = Callable[[], DataFrame]

_POLL_SECONDS = 1


@dataclass(frozen=True)
class StreamOptions:
    """Source, trigger and state options for a streaming job. By default it processes all available input and stops.

    files_per_batch: maximum number of input files per micro-batch.
    interval: processing-time trigger interval (e.g. "30 seconds"). If set, the queries run until stopped.
    late_limit: watermark delay (e.g. "1 day") that bounds windowed aggregation state by dropping rows that arrive
        later. If unset, all late rows are counted. Jobs reject it if it would make their outputs inconsistent.
    source: returns the stream for a given input table name, overriding the default file source.
    on_update: called with a monitoring job's current result whenever its queries have processed new rows.
    state_partitions: number of state store partitions for windowed aggregations, which keep one row per window.
        Cannot be changed once a checkpoint exists.
    """

    files_per_batch: int | None = None
    interval: str | None = None
    late_limit: str | None = None
    source: Callable[[SparkSession, str], DataFrame] | None = None
    on_update: Callable[[DataFrame], object] | None = None
    state_partitions: int = 4


DEFAULT_STREAM_OPTIONS = StreamOptions()


class StreamJob:
    """Manages a job's streaming queries. As a context manager, it awaits their termination on exit."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None,
        options: StreamOptions,
    ):
        self.spark = spark
        self.folder = output_folder(spark, out_dir)
        self.options = options
        self._data_dir = data_dir
        self._queries: list[StreamingQuery] = []

    def __enter__(self) -> "StreamJob":
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        try:
            if exc_type is None:
                self.wait()
        finally:
            while self._queries:
                self._queries.pop().stop()

    def wait(self, on_progress: Callable[[], object] | None = None) -> None:
        """Block until all started queries terminate, polling each in turn so that any failure is raised promptly."""
        last_offsets = None
        while not all(
            [query.awaitTermination(_POLL_SECONDS) for query in self._queries]
        ):
            if on_progress and (offsets := self._offsets()) != last_offsets:
                last_offsets = offsets
                on_progress()

    def result(
        self, read_result: Reader, views: Mapping[str, Reader] | None = None
    ) -> DataFrame:
        """Wait for the queries to terminate and return `read_result()`.

        While waiting, pass intermediate results to `on_update` and refresh the session's temporary `views`.
        """

        def refresh_views() -> None:
            for name, read_view in (views or {}).items():
                read_view().createOrReplaceTempView(name)

        def publish_update() -> None:
            refresh_views()
            if self.options.on_update:
                with disposable_scratch(self.spark):
                    self.options.on_update(read_result())

        self.wait(publish_update if views or self.options.on_update else None)
        refresh_views()
        return read_result()

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str) -> DataFrame:
        """Read the current contents of an input table as a batch DataFrame."""
        return read_table(self.spark, self._data_dir, name)

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a streaming DataFrame."""
        if self.options.source:
            return self.options.source(self.spark, name)
        return stream_table(
            self.spark, self._data_dir, name, self.options.files_per_batch
        )

    def limit_lateness(self, stream: DataFrame, event_time: str = "ts") -> DataFrame:
        """Apply the job's watermark, if it has one."""
        return (
            stream.withWatermark(event_time, self.options.late_limit)
            if self.options.late_limit
            else stream
        )

    def refuse_late_limit(self) -> None:
        """Raise if `late_limit` is set. Used by jobs where a watermark would drop rows that another output keeps."""
        if self.options.late_limit:
            raise ValueError(
                "this job takes no late_limit: its outputs would disagree about the late rows"
            )

    def each_batch(
        self,
        name: str,
        stream: DataFrame,
        handler: BatchHandler,
        mode: str = "append",
        self_feeding: bool = False,
    ) -> None:
        """Start a `foreachBatch` query that calls `handler` on each micro-batch.

        A `self_feeding` query appends to its own source, so it is caught up only when a batch produces no new input.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with disposable_scratch(self.spark):
                handler(batch_df, f"{name}-{batch_id}")

        self._start(
            name,
            stream.writeStream.outputMode(mode).foreachBatch(process_batch),
            self_feeding,
        )

    def append_files(
        self, name: str, stream: DataFrame, file_format: str = "parquet"
    ) -> None:
        """Start a query that writes every row exactly once to the directory `name`."""
        self._start(
            name, stream.writeStream.format(file_format).option("path", self.path(name))
        )

    def keep_windows(self, name: str, aggregates: DataFrame) -> KeyedTable:
        """Start a query that upserts aggregates grouped by `window` into the table `name`, keyed by window_start."""
        rows = aggregates.selectExpr("window.start AS window_start", "*").drop("window")
        table = KeyedTable(
            self.spark,
            self.path(name),
            nullable_schema(rows),
            keep_latest_by_key(["window_start"]),
        )

        def upsert_batch(updates: DataFrame, batch_name: str) -> None:
            if table.has_applied(batch_name):
                # Spark commits the aggregation state only when the batch is consumed, so force a no-op write.
                updates.write.format("noop").mode("append").save()
            else:
                table.upsert(updates, batch_name, unique=True)

        with overridden(
            self.spark, {"spark.sql.shuffle.partitions": self.options.state_partitions}
        ):
            self.each_batch(name, rows, upsert_batch, mode="update")
        return table

    def _offsets(self) -> list[str]:
        """Return the latest end offset of each source across all queries."""
        reports = filter(None, (query.lastProgress for query in self._queries))
        return [source.endOffset for report in reports for source in report.sources]

    def _start(
        self, name: str, writer: DataStreamWriter, self_feeding: bool = False
    ) -> None:
        if self.options.interval:
            writer = writer.trigger(processingTime=self.options.interval)
        elif not self_feeding:
            writer = writer.trigger(availableNow=True)
        query = writer.option(
            "checkpointLocation", self.path(f"checkpoints/{name}")
        ).start()
        self._queries.append(query)
        if self_feeding and not self.options.interval:
            query.processAllAvailable()
            query.stop()
