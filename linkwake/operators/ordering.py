"""Row numbering and ordered aggregations for groups of any size, up to a whole table.

A standard window shuffles each group to a single task. These operators range-partition the rows instead, process
each partition independently, and combine only one summary row per partition. `order_by` must be unique within a
group, since tied rows cannot be ordered deterministically or split across partitions.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkwake.operators.skew import split_hot_keys
from linkwake.sources.scratch import materialize, materialize_with_metrics

SortOrder = Sequence[Column | str]


def top_per_group(
    rows: DataFrame, by: Sequence[str], order_by: SortOrder, limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group with a 1-based `position` column.

    Spark applies limits of up to 1000 before the shuffle, so each task shuffles at most `limit` rows per group.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return rows.withColumn("position", position).filter(F.col("position") <= limit)


def with_position(
    rows: DataFrame, order_by: SortOrder, by: Sequence[str] = ()
) -> DataFrame:
    """Add `position`, a 1-based BIGINT row number within each group or across the whole table."""
    sorted_rows = _range_partition(rows, by, order_by).sortWithinPartitions(
        *by, *order_by
    )
    partitioned, num_partitions = _materialize_partitions(
        sorted_rows.withColumn("_row", F.monotonically_increasing_id())
    )
    if num_partitions == 1:
        first_row_id = F.min("_row").over(Window.partitionBy(*by)) if by else F.lit(0)
        return partitioned.select(
            *rows.columns, (F.col("_row") - first_row_id + 1).alias("position")
        )
    sizes = partitioned.groupBy(*by, "_slice").agg(
        F.count("*").alias("_rows"), F.max("_row").alias("_last_row")
    )
    last_position = F.sum("_rows").over(Window.partitionBy(*by).orderBy("_slice"))
    offsets = sizes.select(
        *by, "_slice", (last_position - F.col("_last_row")).alias("_offset")
    )
    # Without groups there is only one offset per partition, so broadcast them. With groups, let Spark choose the
    # join strategy from their materialized size.
    joined = partitioned.join(
        materialize(offsets) if by else F.broadcast(offsets), [*by, "_slice"]
    )
    return joined.select(
        *rows.columns, (F.col("_row") + F.col("_offset")).alias("position")
    )


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate and the function that merges two of its partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    include_current: bool = True


def running_sum(value: Column) -> RunningAggregate:
    """Define a cumulative sum that includes the current row."""
    return RunningAggregate(value, F.sum, lambda left, right: left + right)


def preceding_max(value: Column) -> RunningAggregate:
    """Define a running maximum over the preceding rows, ignoring nulls.

    For a struct whose leading fields are the sort columns, this is equivalent to `lag`.
    """
    return RunningAggregate(value, F.max, F.greatest, include_current=False)


def with_running(
    rows: DataFrame,
    order_by: SortOrder,
    by: Sequence[str] = (),
    keys_like: DataFrame | None = None,
    **columns: RunningAggregate
) -> DataFrame:
    """Add running aggregates within each group or across the whole table. Group keys must not be null.

    Only hot keys are range-partitioned; other groups use a standard window. `keys_like` is an optional DataFrame
    with the same keys that is cheaper to scan for hot keys.
    """
    if not by:
        return _running_aggregates_by_partition(rows, order_by, by, columns)
    regular_rows, hot_rows = split_hot_keys(rows, by, keys_like)
    result = _running_aggregates_by_group(regular_rows, order_by, by, columns)
    return (
        result
        if hot_rows is None
        else result.unionByName(
            _running_aggregates_by_partition(hot_rows, order_by, by, columns)
        )
    )


def concat_sorted_values(
    rows: DataFrame, key: str, value: str, separator: str
) -> DataFrame:
    """Return each key's value count (`values`) and its values in ascending order, joined by `separator` (`text`).

    Values of hot keys are sorted and joined per partition, so the final task only concatenates the partial strings.
    """
    regular_rows, hot_rows = split_hot_keys(rows, [key])
    text = F.array_join(
        F.sort_array(F.collect_list(value)).cast("array<string>"), separator
    )
    result = regular_rows.groupBy(key).agg(
        F.count("*").alias("values"), text.alias("text")
    )
    if hot_rows is None:
        return result

    def concat_partials(partials: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        sorted_texts = F.sort_array(F.collect_list(F.struct(value, "text")))["text"]
        return partials.groupBy(*group_cols).agg(
            F.min(value).alias(value),
            F.sum("values").alias("values"),
            F.array_join(sorted_texts, separator).alias("text"),
        )

    repeats = F.repeat(
        F.concat(F.lit(separator), value), (F.col("values") - 1).cast("int")
    )
    runs = (
        hot_rows.groupBy(key, value)
        .agg(F.count("*").alias("values"))
        .withColumn("text", F.concat(value, repeats))
    )
    per_partition = concat_partials(
        _range_partition(runs, [key], [value]), [key, "_slice"]
    )
    return result.unionByName(concat_partials(per_partition, [key]).drop(value))


def _running_aggregates_by_group(
    rows: DataFrame,
    order_by: SortOrder,
    by: Sequence[str],
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    def build_window_expr(spec: RunningAggregate) -> Column:
        frame_end = Window.currentRow if spec.include_current else -1
        window = (
            Window.partitionBy(*by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return spec.aggregate(spec.value).over(window)

    return rows.withColumns(
        {name: build_window_expr(spec) for name, spec in columns.items()}
    )


def _running_aggregates_by_partition(
    rows: DataFrame,
    order_by: SortOrder,
    by: Sequence[str],
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    partition_keys = [*by, "_slice"]
    partitioned, num_partitions = _materialize_partitions(
        _range_partition(rows, by, order_by)
    )
    partials = _running_aggregates_by_group(
        partitioned.repartitionById(num_partitions, "_slice"),
        order_by,
        partition_keys,
        columns,
    )
    if num_partitions == 1:
        return partials.drop("_slice")

    totals = partitioned.groupBy(*partition_keys).agg(
        *(spec.aggregate(spec.value).alias(name) for name, spec in columns.items())
    )
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_struct = F.struct(
        *(
            spec.aggregate(F.col(name)).over(preceding_window).alias(name)
            for name, spec in columns.items()
        )
    )
    prefix_totals = totals.select(
        *partition_keys,
        F.when(F.count("*").over(preceding_window) > 0, prefix_struct).alias("_carry")
    )

    def merge_with_prefix(name: str, spec: RunningAggregate) -> Column:
        partial = F.col(name)
        prefix = F.col("_carry")[name]
        return F.coalesce(spec.combine(prefix, partial), prefix, partial).alias(name)

    return partials.join(materialize(prefix_totals), partition_keys).select(
        *rows.columns,
        *(merge_with_prefix(name, spec) for name, spec in columns.items())
    )


def _range_partition(
    rows: DataFrame, by: Sequence[str], order_by: SortOrder
) -> DataFrame:
    return rows.repartitionByRange(*by, *order_by).withColumn(
        "_slice", F.spark_partition_id()
    )


def _materialize_partitions(partitioned: DataFrame) -> tuple[DataFrame, int]:
    """Materialize and count the range partitions, whose boundaries would otherwise vary between executions."""
    materialized, metrics = materialize_with_metrics(
        partitioned, last_slice=F.max("_slice")
    )
    return materialized, (metrics["last_slice"] or 0) + 1
