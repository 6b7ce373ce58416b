"""Directory and marker file utilities for any file system that Spark can read."""

import re
import time
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def literally(path: str) -> str:
    """Escape glob characters in a path, since Spark's readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def read_parquet_folders(
    spark: SparkSession, folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Read Parquet data from zero or more directories."""
    if not folders:
        return spark.range(0).select().to(schema).limit(0)
    return spark.read.schema(schema).parquet(*map(literally, folders))


def path_exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    entries = file_system.listStatus(path) if file_system.exists(path) else ()
    return sorted(entry.getPath().getName() for entry in entries)


def get_folder_size_bytes(spark: SparkSession, folder: str) -> int:
    file_system, path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def try_create_marker(spark: SparkSession, location: str) -> bool:
    """Atomically create an empty file. Return True for exactly one caller across all processes."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path.getParent())
    if file_system.getUri().getScheme() == "file":
        # Hadoop's local file system has a check-then-create race that lets two callers succeed.
        local_path = file_system.makeQualified(path).toUri().getPath()
        return getattr(spark._jvm, "java.io.File")(local_path).createNewFile()
    try:
        file_system.create(path, False).close()
    except Py4JJavaError:
        if file_system.exists(path):
            return False
        raise
    return True


def touch(spark: SparkSession, location: str) -> None:
    """Rewrite a marker to refresh its mtime, which cannot be set directly on object stores."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.create(path, True).close()


def get_file_age_seconds(spark: SparkSession, location: str) -> float:
    file_system, path = _resolve_hadoop_path(spark, location)
    return time.time() - file_system.getFileStatus(path).getModificationTime() / 1000


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path, including its scheme."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` via Py4J, since PySpark has no wrapper for them."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
