"""Skew-aware joins that keep tasks balanced when one key accounts for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwake.sources.scratch import materialize_with_count

HOT_KEY_SETTING = "spark.linkwake.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 250_000

# Caps the broadcast list of hot keys. Any key past the cap has under 1/100,000 of the rows and is not split.
_MAX_HOT_KEYS = 100_000
_SAMPLES_PER_HOT_KEY = 100
_STORED_BYTES_PER_ROW = 16
_MIN_BYTES_PER_TASK = 256 * 1024
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is considered hot and split across tasks."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def split_hot_keys(
    rows: DataFrame, keys: Sequence[str], keys_like: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split `rows` into (regular rows, hot-key rows). The second element is None if there are no hot keys.

    See `skew_join` for `keys_like`.
    """
    hot_keys = _find_hot_keys(rows if keys_like is None else keys_like, keys)
    if hot_keys is None:
        return rows, None
    is_hot = F.xxhash64(*keys) == F.col("_key_hash")
    return rows.join(F.broadcast(hot_keys), is_hot, "left_anti"), rows.join(
        F.broadcast(hot_keys), is_hot, "left_semi"
    )


def lookup_join(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` without hot keys to a `table` that may be far larger; `how` is inner, left, left_semi or left_anti.

    When only `rows` is under Spark's broadcast threshold, as with a micro-batch and a large store, a semi join
    filters the table during the scan to avoid shuffling it.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not fits_broadcast(table) and fits_broadcast(rows):
        table = table.join(rows.select(*keys).distinct(), keys, "left_semi")
    return rows.join(table, keys, how)


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
    key_sizes: DataFrame | None = None,
) -> DataFrame:
    """Join like `lookup_join`, salting any hot keys in `rows`. Join keys must have the same types on both sides.

    A table under Spark's broadcast threshold is joined directly. Otherwise each hot key's rows are distributed over
    as many salts as needed, and the matching table rows are replicated for every salt. Detecting hot keys takes a
    pass over `rows`; if they are expensive to compute, pass a cheaper DataFrame with the same keys as `keys_like`.
    Alternatively, pass `key_sizes` with precomputed counts in a `rows` column for some or all of the key columns.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(table):
        return rows.join(table, keys, how)
    if key_sizes is None:
        skew_cols, hot_keys = keys, _find_hot_keys(
            rows if keys_like is None else keys_like, keys
        )
    else:
        skew_cols = key_sizes.drop("rows").columns
        hot_keys = _select_hot_keys(key_sizes, skew_cols)
    if hot_keys is None:
        return lookup_join(rows, table, keys, how)

    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.withColumn("_key_hash", F.xxhash64(*skew_cols)).join(
            F.broadcast(hot_keys), "_key_hash", "left"
        )

    num_salts = F.coalesce("_salts", F.lit(1))
    # Salts must be deterministic across task retries, which rules out random values and floating-point sums.
    # Including the partition ID spreads out exact duplicates.
    row_hash = F.xxhash64(
        F.spark_partition_id(),
        *(name for name, dtype in rows.dtypes if dtype in ("int", "bigint")),
    )
    salted = with_salt_count(rows).select(
        *rows.columns, F.pmod(row_hash, num_salts).alias("_salt")
    )
    replicated = with_salt_count(table).select(
        *table.columns, F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt")
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def keyed_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join skewed `rows` to a `table` with unique keys, without shuffling a table already partitioned by `key`.

    Salting as in `skew_join` would shuffle the whole table, so its row for each hot key is broadcast instead.
    """
    if fits_broadcast(table):
        return rows.join(table, key, how)
    hot_keys = _find_hot_keys(rows if keys_like is None else keys_like, [key])
    if hot_keys is None:
        return lookup_join(rows, table, key, how)

    def filter_by_hot_keys(df: DataFrame, join_type: str) -> DataFrame:
        key_hash = F.xxhash64(F.col(key).cast(rows.schema[key].dataType))
        return df.join(F.broadcast(hot_keys), key_hash == F.col("_key_hash"), join_type)

    hot_joined = filter_by_hot_keys(rows, "left_semi").join(
        F.broadcast(filter_by_hot_keys(table, "left_semi")), key, how
    )
    return lookup_join(
        filter_by_hot_keys(rows, "left_anti"), table, key, how
    ).unionByName(hot_joined)


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition an input too small to yield one split per core, to parallelize expensive per-row work."""
    if rows.isStreaming:
        return rows
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = _estimated_bytes(rows)
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        rows.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < num_cores * _MIN_SPLIT_BYTES
        else rows
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of `rows` is within Spark's auto-broadcast join threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimated_bytes(rows) <= threshold


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return (_key_hash, _salts) for each hot key, or None if there are none.

    Counts are estimated from a sample. They only affect how work is distributed, never the query results.
    """
    threshold = hot_key_rows(rows.sparkSession)
    if (
        max(_estimated_bytes(rows), _input_bytes(rows))
        <= threshold * _STORED_BYTES_PER_ROW
    ):
        return None
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    return _select_hot_keys(
        rows.select(*keys)
        .sample(fraction, seed=0)
        .withColumn("rows", F.lit(1 / fraction)),
        keys,
    )


def _select_hot_keys(key_sizes: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    hot_keys, count = materialize_with_count(
        key_sizes.groupBy(F.xxhash64(*keys).alias("_key_hash"))
        .agg(
            F.ceil(F.sum("rows") / hot_key_rows(key_sizes.sparkSession)).alias("_salts")
        )
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"))
        .limit(_MAX_HOT_KEYS)
    )
    return hot_keys if count else None


def _estimated_bytes(rows: DataFrame) -> int:
    """Return the size estimate Spark uses to choose a join strategy, as shown by `explain("cost")`."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _input_bytes(rows: DataFrame) -> int:
    """Return the total size of the plan's leaf nodes. Spark's estimate after column pruning can be far too low."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
