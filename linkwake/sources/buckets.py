"""Write-once Parquet tables, hash-bucketed for selective key lookups."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkwake.sources.files import list_folder

ROWS_PER_BUCKET = 20_000_000

# Maximum number of keys collected to the driver for an IN filter. Larger lookups use only partition pruning.
_MAX_IN_LIST_KEYS = 5_000


class BucketedTable:
    """A table hash-partitioned and sorted by its key, stored as `buckets=<count>/bucket=<number>`."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._key = key

    def write(
        self, df: DataFrame, row_count: int, rows_per_bucket: int = ROWS_PER_BUCKET
    ) -> None:
        """Write `df`, which has roughly `row_count` rows. Rebalancing splits a hot key's bucket across tasks."""
        num_buckets = max(math.ceil(row_count / rows_per_bucket), 1)
        bucketed_df = df.to(StructType.fromDDL(self._schema)).withColumn(
            "bucket", self._bucket(num_buckets)
        )
        sorted_df = bucketed_df.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", self._key
        )
        sorted_df.write.partitionBy("bucket").parquet(
            f"{self._path}/buckets={num_buckets}"
        )

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._scan().drop("bucket")

    def narrowed_to(self, lookup_df: DataFrame) -> DataFrame:
        """Return a superset of the rows whose key is in `lookup_df`, pruning non-matching buckets and row groups."""
        num_buckets = int(
            list_folder(self._spark, self._path)[0].removeprefix("buckets=")
        )
        keys_df = lookup_df.select(
            self._key, self._bucket(num_buckets).alias("bucket")
        ).distinct()
        lookup_rows = keys_df.limit(_MAX_IN_LIST_KEYS + 1).collect()
        if len(lookup_rows) > _MAX_IN_LIST_KEYS:
            lookup_rows, df = (
                keys_df.select("bucket").distinct().collect(),
                self._scan(),
            )
        else:
            df = self._scan().filter(_is_in(self._key, [key for key, _ in lookup_rows]))
        return df.filter(
            _is_in("bucket", sorted({row.bucket for row in lookup_rows}))
        ).drop("bucket")

    def _scan(self) -> DataFrame:
        return (
            self._spark.read.schema(f"{self._schema}, bucket INT")
            .parquet(self._path)
            .drop("buckets")
        )

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(self._key), F.lit(num_buckets)).cast("int")


def _is_in(column: str, values: list[int] | list[str]) -> Column:
    """Build an IN predicate. Integers are inlined as SQL text because `isin` makes one JVM call per value."""
    if values and isinstance(values[0], int):
        return F.expr(f"{column} IN ({', '.join(map(str, values))})")
    return F.col(column).isin(values)
