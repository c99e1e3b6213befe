"""Parquet tables with idempotent writes, so a restarted job does not duplicate data.

A table is a folder of parts named `<number>-<name>`. Each part is immutable and committed atomically.
Writing under an existing name does nothing, which makes a replayed micro-batch a no-op.
Superseded parts stay on disk for active readers until the owner's retention policy removes them.
Each table supports only one writer at a time.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import takewhile
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkwake.sources.files import folder_bytes, list_folder, make_folder, publish
from linkwake.sources.inputs import stream_files

MergeFunction = Callable[[DataFrame], DataFrame]


class _PartTimeRange(NamedTuple):
    first: int
    last: int
    path: str


class AppendTable:
    """An append-only table made up of named parts."""

    _REWIND = "rewind-"

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)

    def parts(self) -> dict[str, str]:
        """Return a mapping of part names to paths, oldest first."""
        parts: dict[str, str] = {}
        for entry in list_folder(self.spark, self.path):
            name = entry.split("-", 1)[1]
            if name.startswith(self._REWIND):
                parts = _entries_before(parts, name.removeprefix(self._REWIND))
            else:
                parts[name] = f"{self.path}/{entry}"
        return parts

    def next_number(self) -> int:
        """Return the sequence number for the next part."""
        return max(
            (
                int(entry.split("-")[0]) + 1
                for entry in list_folder(self.spark, self.path)
            ),
            default=0,
        )

    def append(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write `df` as the part `name` unless it already exists, and return the stored part."""

        def write_part(staging_path: str) -> str:
            df.to(self.schema).write.parquet(
                staging_path, partitionBy=list(partition_by) or None
            )
            return _next_part_folder(self, name)

        return self.read_paths(
            [self.parts().get(name) or publish(self.spark, self.path, write_part)]
        )

    def rewind(self, name: str) -> None:
        """Roll back the part `name`, if it exists, and all later parts. Streaming readers do not see the rollback."""
        if name in self.parts():
            make_folder(
                self.spark,
                f"{self.path}/{_next_part_folder(self, self._REWIND + name)}",
            )

    def part(self, name: str) -> DataFrame | None:
        """Read the part `name`, or return None if it does not exist."""
        path = self.parts().get(name)
        return self.read_paths([path]) if path else None

    def read(self) -> DataFrame:
        """Read all rows."""
        return self.read_paths(list(self.parts().values()))

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream all rows, including those appended while the query runs."""
        make_folder(self.spark, self.path)
        return stream_files(self.spark, self.path, self.schema, files_per_batch)

    def read_paths(self, paths: Sequence[str]) -> DataFrame:
        """Read the parts at the given paths."""
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(*paths)


class HistoryTable:
    """An append-only table whose part names end with the min and max timestamps of their rows.

    A lookback from a part reads only the parts close to its time range, regardless of the size of the history.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, time_col: str):
        self._table = AppendTable(spark, path, schema)
        self._time = time_col

    def append(self, df: DataFrame, name: str) -> DataFrame:
        """Write `df` as the part `name` unless it already exists, and return the stored part."""

        def write_part(staging_path: str) -> str:
            bounds = Observation()
            micros = F.unix_micros(self._time)
            observed_df = df.to(self._table.schema).observe(
                bounds, F.min(micros).alias("from"), F.max(micros).alias("to")
            )
            observed_df.write.parquet(staging_path)
            return _next_part_folder(
                self._table, f"{name}@{bounds.get['from'] or 0}@{bounds.get['to'] or 0}"
            )

        existing = self._spans().get(name)
        return self._table.read_paths(
            [
                (
                    existing.path
                    if existing
                    else publish(self._table.spark, self._table.path, write_part)
                )
            ]
        )

    def earlier_rows_near(self, name: str, margin: int) -> DataFrame | None:
        """Read rows from earlier parts within `margin` microseconds of a part's time range; None if no part overlaps."""
        time_ranges = self._spans()
        start_us = time_ranges[name].first - margin
        end_us = time_ranges[name].last + margin
        paths = [
            part.path
            for part in _entries_before(time_ranges, name).values()
            if part.first <= end_us and part.last >= start_us
        ]
        if not paths:
            return None
        start_ts, end_ts = (
            F.timestamp_micros(F.lit(micros)) for micros in (start_us, end_us)
        )
        return self._table.read_paths(paths).filter(
            F.col(self._time).between(start_ts, end_ts)
        )

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._table.read()

    def _spans(self) -> dict[str, _PartTimeRange]:
        parsed_parts = (
            (part_name.split("@"), path)
            for part_name, path in self._table.parts().items()
        )
        return {
            name: _PartTimeRange(int(first), int(last), path)
            for (name, first, last), path in parsed_parts
        }


class VersionedTable:
    """A table in which each write stores a full snapshot as a new version."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._versions = AppendTable(spark, path, schema)

    def exists(self) -> bool:
        return bool(self._versions.parts())

    def replace(self, df: DataFrame, name: str | None = None) -> DataFrame:
        """Write a new version and return it. Pass a `name` to look it up later with `named`."""
        return self._versions.append(df, name or uuid4().hex)

    def named(self, name: str) -> DataFrame | None:
        """Read the version stored under `name`, or return None if it does not exist."""
        return self._versions.part(name)

    def read(self) -> DataFrame:
        """Read the latest version, or return an empty DataFrame if there is none."""
        return self._versions.read_paths(list(self._versions.parts().values())[-1:])


class DailyTable:
    """A date-partitioned table with dynamic partition overwrite: a write replaces only the dates it contains."""

    def __init__(self, spark: SparkSession, path: str, schema: str, date_col: str):
        self._versions = AppendTable(spark, path, schema)
        self._day = date_col

    def replace_days(self, df: DataFrame, name: str | None = None) -> None:
        """Write a new version of each date partition in `df`. Passing a `name` makes the write idempotent."""
        self._versions.append(df, name or uuid4().hex, partition_by=[self._day])

    def read(self) -> DataFrame:
        """Read the latest version of each date partition."""
        latest_dfs = [self._versions.read_paths([])]
        seen_days: set[str] = set()
        for path in reversed(self._versions.parts().values()):
            days = {
                entry.split("=")[1] for entry in list_folder(self._versions.spark, path)
            } - seen_days
            if days:
                latest_dfs.append(
                    self._versions.read_paths([path]).filter(
                        F.col(self._day).isin(sorted(days))
                    )
                )
            seen_days |= days
        return reduce(lambda left, right: left.unionByName(right), latest_dfs)


class KeyedTable:
    """A merge-on-read table with one row per key that supports upserts.

    An upsert writes only its own rows, and reads merge the live parts. Compaction rewrites a part only once the
    later parts total half its size, so write cost scales with the changes rather than the table size. `merge_fn`
    reduces rows to one per key; the `_write` column gives it the write order.
    """

    COMPACT_AFTER = 32
    _MERGED = "merged-"

    def __init__(
        self, spark: SparkSession, path: str, schema: str, merge_fn: MergeFunction
    ):
        self._writes = AppendTable(spark, path, f"{schema}, _write BIGINT")
        self._merge = merge_fn

    def has_applied(self, name: str) -> bool:
        return name in self._writes.parts()

    def upsert(self, df: DataFrame, name: str, unique: bool = False) -> None:
        """Upsert `df` once per `name`. Set `unique` to skip a shuffle if `df` already has one row per key."""
        updates_df = df.withColumn("_write", F.lit(self._writes.next_number()))
        self._writes.append(updates_df if unique else self._merge(updates_df), name)
        if len(self._live_paths()) > self.COMPACT_AFTER:
            self.compact()

    def rewind(self, name: str) -> None:
        """Roll back the upsert `name` and all later ones. Parts superseded by compaction must still exist."""
        self._writes.rewind(name)

    def compact(self) -> DataFrame:
        """Merge the parts eligible for compaction into one, and return the table."""
        paths = self._live_paths()
        sizes = [folder_bytes(self._writes.spark, path) for path in paths]
        for index, size in enumerate(sizes[:-1]):
            if size <= 2 * sum(sizes[index + 1 :]):
                merged_df = self._merge(self._writes.read_paths(paths[index:]))
                self._writes.append(merged_df, f"{self._MERGED}{index}-{uuid4().hex}")
                break
        return self.read()

    def read(self) -> DataFrame:
        """Read the table, merged to one row per key."""
        paths = self._live_paths()
        df = self._writes.read_paths(paths)
        return (self._merge(df) if len(paths) > 1 else df).drop("_write")

    def read_unmerged(self) -> DataFrame:
        """Read the live parts without a shuffle. Keys may be duplicated, which is fine for existence checks."""
        return self._writes.read_paths(self._live_paths()).drop("_write")

    def _live_paths(self) -> list[str]:
        paths: list[str] = []
        for name, path in self._writes.parts().items():
            if name.startswith(self._MERGED):
                del paths[int(name.split("-")[1]) :]
            paths.append(path)
        return paths


def keep_latest_by_key(
    key_cols: Sequence[str], order_cols: Sequence[str] = ()
) -> MergeFunction:
    """Return a merge function that keeps each key's row with the highest `order_cols`; ties go to the latest write."""

    def merge(df: DataFrame) -> DataFrame:
        value_struct = F.struct(*(name for name in df.columns if name not in key_cols))
        latest_values = F.max_by(value_struct, F.struct(*order_cols, "_write")).alias(
            "_winner"
        )
        return df.groupBy(*key_cols).agg(latest_values).select(*key_cols, "_winner.*")

    return merge


def aggregate_by_key(
    key_cols: Sequence[str], agg_fn: Callable[[str], Column]
) -> MergeFunction:
    """Return a merge function that aggregates non-key columns per key. `agg_fn` must be associative, like sum or min."""

    def merge(df: DataFrame) -> DataFrame:
        agg_exprs = (
            agg_fn(name).alias(name)
            for name in df.columns
            if name not in (*key_cols, "_write")
        )
        return df.groupBy(*key_cols).agg(*agg_exprs, F.max("_write").alias("_write"))

    return merge


def nullable_schema(df: DataFrame) -> str:
    """Return the schema of `df` as a DDL string with every column nullable."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes)


def _next_part_folder(table: AppendTable, name: str) -> str:
    return f"{table.next_number():09d}-{name}"


def _entries_before(entries: dict, name: str) -> dict:
    return dict(takewhile(lambda item: item[0] != name, entries.items()))
