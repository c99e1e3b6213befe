"""Shards of equal row counts that each match the corpus's mixture of sources. Only built-in functions are used."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkwake.llm.batches import columns_except
from linkwake.sources.scratch import materialize

_ROWS_PER_CELL = 100_000
_MIN_CELLS = 1 << 10
# Bounds the broadcast cell offsets, and the rows that the running sums over cells bring into one task.
_MAX_CELLS = 1 << 20


def assign_shards(
    docs: DataFrame, shards: int, stratum: str = "source", seed: int = 0
) -> DataFrame:
    """Add `shard` (INT from 0) and `slot` (gapless from 0 in each shard) by proportional stratified interleaving.

    The rows of each stratum are ranked in a seeded shuffle and spread evenly from 0 to 1 by their fractional rank.
    Sorting all rows by that fraction interleaves the strata, so every stretch of the order has the corpus's mixture.
    The order is cut into shards whose sizes are at most one apart.

    Both rankings are made in cells, ranges of the sort key whose sizes are counted beforehand, so no task ever holds
    a whole stratum or shard. The result depends on the rows and the seed, not on their partitioning.

    Null is a stratum like any other. Every row gets its own slot, whatever its text; rows that agree in stratum and
    `doc_id`, null or not, take theirs in any order. No rows give no rows. An existing `shard` or `slot` is replaced.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    total = max(docs.count(), 1)
    cells = min(max(total // _ROWS_PER_CELL, _MIN_CELLS), _MAX_CELLS)
    keyed = docs.select(
        F.struct(*columns_except(docs, ["shard", "slot"])).alias("row"),
        F.to_json(F.struct(F.col(stratum).alias("name"))).alias("stratum"),
        _unit_hash(seed, "doc_id").alias("draw"),
        "doc_id",
    )

    # A phase of its own for each stratum keeps many small strata from piling up at the same fractions.
    fraction = (F.col("rank") + _unit_hash(seed, "stratum")) / F.col("rows")
    spread = _with_group_rank(keyed, ["stratum"], "draw", cells).select(
        *keyed.columns, fraction.alias("fraction")
    )
    return (
        _with_group_rank(spread, [], "fraction", cells)
        .withColumn("shard", F.expr(f"rank * {shards} DIV {total}"))
        .selectExpr(
            "row.*",
            "INT(shard) AS shard",
            f"rank - (shard * {total} + {shards - 1}) DIV {shards} AS slot",
        )
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write the result of `assign_shards` to a new folder as `shard=S/part=P`, each part one file in slot order."""
    parts = sharded.withColumn("part", F.expr(f"slot DIV {rows_per_file}"))
    ordered = parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    ordered.write.partitionBy("shard", "part").parquet(path)


def _unit_hash(seed: int, column: str) -> Column:
    """A repeatable draw from 0 up to 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), column), 11) / float(1 << 53)


def _with_group_rank(rows: DataFrame, by: list[str], key: str, cells: int) -> DataFrame:
    """Add each group's number of `rows` and the `rank` from 0 within it, by a key spread evenly from 0 to 1."""
    in_cells = rows.withColumn("cell", F.floor(F.col(key) * cells))
    group = Window.partitionBy(*by)
    offsets = materialize(
        in_cells.groupBy(*by, "cell")
        .count()
        .select(
            *by,
            "cell",
            (F.sum("count").over(group.orderBy("cell")) - F.col("count")).alias(
                "before"
            ),
            F.sum("count").over(group).alias("rows"),
        )
    )
    in_cell = F.row_number().over(
        Window.partitionBy(*by, "cell").orderBy(key, "stratum", "doc_id")
    )
    joined = in_cells.join(offsets if by else F.broadcast(offsets), [*by, "cell"])
    return joined.select(
        *rows.columns, "rows", (F.col("before") + in_cell - 1).alias("rank")
    )
