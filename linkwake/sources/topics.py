"""Kafka streaming sources and sinks, and a synthetic message stream for testing them.

The Kafka functions require Spark's `spark-sql-kafka` package on the classpath.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from linkwake.sources.schemas import INPUT_SCHEMAS

# The default timestamp format has only millisecond precision.
_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def encode_messages(df: DataFrame) -> DataFrame:
    """Serialize each row to a JSON `value`. Messages have no key, so a hot URI is spread across topic partitions."""
    return df.select(F.to_json(F.struct("*"), _JSON_OPTIONS).alias("value"))


def decode_messages(messages_df: DataFrame, schema: str) -> DataFrame:
    """Parse each JSON `value` into a row. A schema mismatch fails the job rather than silently losing the message."""
    parsed_row = F.from_json(
        F.col("value").cast("string"), schema, {"mode": "FAILFAST"}
    )
    return messages_df.select(parsed_row.alias("row")).select("row.*")


def kafka_source(
    bootstrap_servers: str,
    topics: Mapping[str, str],
    messages_per_batch: int = 10_000_000,
) -> Callable[[SparkSession, str], DataFrame]:
    """Return a `StreamOptions.source` that reads each input table from its topic in bounded micro-batches."""

    def read_topic(spark: SparkSession, table: str) -> DataFrame:
        reader = spark.readStream.format("kafka").option(
            "kafka.bootstrap.servers", bootstrap_servers
        )
        reader.options(
            subscribe=topics[table],
            startingOffsets="earliest",
            maxOffsetsPerTrigger=messages_per_batch,
        )
        return decode_messages(reader.load(), INPUT_SCHEMAS[table])

    return read_topic


def kafka_writer(
    stream_df: DataFrame, bootstrap_servers: str, topic: str
) -> DataStreamWriter:
    """Return a writer that publishes a stream, such as `Frontier.stream()`, to a Kafka topic."""
    options = {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}
    return encode_messages(stream_df).writeStream.format("kafka").options(**options)


def generate_messages(
    spark: SparkSession, count: int, per_batch: int | None = None
) -> DataFrame:
    """Stream the values `message 0` to `message <count - 1>`. The offset is stored in the query's checkpoint."""
    rate_df = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", per_batch or count)
        .load()
    )
    return rate_df.filter(F.col("value") < count).select(
        F.concat(F.lit("message "), "value").alias("value")
    )
