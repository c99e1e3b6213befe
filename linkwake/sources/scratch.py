"""Materialize and checkpoint intermediate results on shared storage so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import PurePosixPath
from typing import Any
from urllib.parse import urlparse
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkwake.session import fixed_shuffle_partitions
from linkwake.sources.files import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Small enough for a task to sort in memory, even with wide rows.
_KEYED_ROWS_PER_TASK = 250_000

_disposable_folder: ContextVar[str | None] = ContextVar(
    "disposable_folder", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`. Only a local session may leave that unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        # Spark checkpoints to its own subfolder, which it usually creates at application startup.
        if current_dir is None or PurePosixPath(
            urlparse(current_dir).path
        ).parent != PurePosixPath(urlparse(configured_dir).path):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="linkwake-"))
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return a job's output folder: `out_dir` if given, otherwise a unique path under the shared folder."""
    return (
        out_dir.rstrip("/") if out_dir else f"{shared_folder(spark)}/job-{uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to a scratch table and read them back, so they are computed only once.

    Downstream plans benefit from column pruning and use the table's actual size to choose a join strategy.
    """
    spark = rows.sparkSession
    path = f"{_disposable_folder.get() or shared_folder(spark)}/scratch-{uuid4().hex}"
    return write_table(rows, path)


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize rows and compute aggregate metrics in the same pass."""
    return _store_with_metrics(materialize, rows, aggregates)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize rows and return them with their row count."""
    stored_df, metrics = materialize_with_metrics(rows, rows=F.count("*"))
    return stored_df, metrics["rows"]


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails rather than overwriting an existing table."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of an iteration's state, preserving its partitioning for the next join."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint rows and compute aggregate metrics in the same pass, so a convergence check needs no extra job."""
    return _store_with_metrics(checkpoint, rows, aggregates)


def checkpoint_by_key(rows: DataFrame, key: str, row_count: int) -> DataFrame:
    """Checkpoint `row_count` rows partitioned and sorted by `key`, so joins on it shuffle only the other side."""
    with fixed_shuffle_partitions(rows.sparkSession, row_count, _KEYED_ROWS_PER_TASK):
        return checkpoint(rows.repartition(key).sortWithinPartitions(key))


@contextmanager
def disposable_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect scratch tables created in this context to a temporary folder that is deleted on exit."""
    folder = f"{shared_folder(spark)}/disposable-{uuid4().hex}"
    token = _disposable_folder.set(folder)
    try:
        yield
    finally:
        _disposable_folder.reset(token)
        file_system, path = resolve_hadoop_path(spark, folder)
        file_system.delete(path, True)


def _store_with_metrics(
    store_fn: Callable[[DataFrame], DataFrame],
    rows: DataFrame,
    aggregates: Mapping[str, Column],
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    stored_df = store_fn(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return stored_df, observation.get
