"""Spark session configuration. Jobs never create a session; they use the one passed in by the caller."""

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Unlike the default INT96, this type has min/max statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Lets Spark clean up the checkpoints of completed graph iterations.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative jobs and micro-batches reuse more plans than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}

LOOP_ROWS_SETTING = "spark.linkwake.loopRowsPerTask"

_MIN_ROWS_PER_TASK = 25_000
_MAX_ROWS_PER_TASK = 16_000_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("linkwake").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def overridden(
    spark: SparkSession, settings: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def fixed_shuffle_partitions(
    spark: SparkSession, row_count: int, max_rows_per_task: int = _MAX_ROWS_PER_TASK
) -> AbstractContextManager[None]:
    """Temporarily disable AQE and set the shuffle partition count for iterating over `row_count` cached rows.

    Resizing partitions at runtime would break the co-partitioning of the iteration state with the cached rows.
    """
    num_tasks = (
        row_count // int(spark.conf.get(LOOP_ROWS_SETTING, str(_MIN_ROWS_PER_TASK))) + 1
    )
    parallelism = min(
        num_tasks,
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    num_partitions = max(parallelism, math.ceil(row_count / max_rows_per_task))
    return overridden(
        spark,
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.shuffle.partitions": num_partitions,
        },
    )
