"""Batch and streaming readers for the input tables, and a text file reader that adds line numbers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkwake.operators.ordering import running_sum, with_running
from linkwake.sources.schemas import INPUT_SCHEMAS, TEXT_LINES_SCHEMA
from linkwake.sources.scratch import materialize


def table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a folder of them."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(table_path(data_dir, table))


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream."""
    # The file source accepts a folder or a glob but not a single file; the braces turn the name into a glob.
    return stream_files(
        spark,
        table_path(data_dir, "{" + table + "}"),
        INPUT_SCHEMAS[table],
        files_per_batch,
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under a path, oldest file first."""
    # By default, Spark ignores files more than a week older than the newest one it has read.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def read_lines(spark: SparkSession, path: str, numbered: bool = True) -> DataFrame:
    """Read (line_no, line) from text files, or from a Parquet table if the path ends in `.parquet`.

    Text lines are numbered from 1 across all files in name order. Input splits can differ between scans, so the
    lines are materialized first. If `numbered` is false, materialization is skipped and line_no is null.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(TEXT_LINES_SCHEMA).parquet(path)
    text_df = spark.read.text(path)
    if not numbered:
        return text_df.selectExpr("BIGINT(NULL) AS line_no", "value AS line")
    split_expr = "named_struct('file', _metadata.file_path, 'start', _metadata.file_block_start) AS split"
    lines_df = materialize(
        text_df.selectExpr("value", split_expr, "monotonically_increasing_id() AS row")
    )
    splits_df = lines_df.groupBy("split").agg(
        F.count("*").alias("lines"), F.max("row").alias("last_row")
    )
    offsets_df = materialize(
        with_running(splits_df, ["split"], last_line=running_sum(F.col("lines")))
    )
    return lines_df.join(offsets_df, "split").selectExpr(
        "row - last_row + last_line AS line_no", "value AS line"
    )
