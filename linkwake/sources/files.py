"""Folder operations on any Hadoop-compatible file system that Spark is configured to use."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return a folder's sorted entry names, excluding hidden ones, or an empty list if the folder does not exist."""
    file_system, folder = resolve_hadoop_path(spark, path)
    if not file_system.exists(folder):
        return []
    # Concatenating the paths in the JVM takes a few Py4J calls in total, instead of several per entry.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(folder)
    )
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    names = (entry.rpartition("/")[2] for entry in joined_paths.split("\0"))
    return sorted(name for name in names if name and not name.startswith(("_", ".")))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    file_system, folder = resolve_hadoop_path(spark, path)
    file_system.mkdirs(folder)


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, folder = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(folder).getLength()


def publish(spark: SparkSession, folder: str, write_fn: Callable[[str], str]) -> str:
    """Commit a write atomically: run `write_fn` on a hidden staging folder, then rename it to the name returned.

    Like Spark's streaming checkpoints, this requires a file system with atomic renames. Returns the committed path.
    """
    staging_path = f"{folder}/_staging-{uuid4().hex}"
    path = f"{folder}/{write_fn(staging_path)}"
    file_system, target = resolve_hadoop_path(spark, path)
    if file_system.exists(target) or not file_system.rename(
        resolve_hadoop_path(spark, staging_path)[1], target
    ):
        raise OSError(
            f"could not publish {path}; is another job writing to the same table?"
        )
    return path


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop FileSystem and Path objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
