"""Readers for plain text input files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    row_number,
    url_decode,
    xxhash64,
)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 text file as `line_no` (1-based) and `line`. LF is the only line separator.

    Lines are numbered within each file split and then offset by the line count of the preceding
    splits, so no task sees more than one split.
    """
    split_cols = ["file_path", "file_block_start"]
    lines_df = spark.read.text(path, lineSep="\n").select(
        *(f"_metadata.{name}" for name in split_cols), col("value").alias("line")
    )
    preceding_splits = Window.orderBy(*split_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        lines_df.groupBy(*split_cols)
        .count()
        .select(
            *split_cols,
            coalesce(F.sum("count").over(preceding_splits), lit(0)).alias("offset"),
        )
    )
    line_no_in_split = row_number().over(
        Window.partitionBy(*split_cols).orderBy("read_order")
    )
    return (
        lines_df.withColumn("read_order", monotonically_increasing_id())
        .join(offsets_df, split_cols)
        .select((col("offset") + line_no_in_split).alias("line_no"), "line")
    )


def read_download_files(spark: SparkSession, path_glob: str) -> DataFrame:
    """Read each `<symbol>.csv` file as one download, with its modification time as `fetched_at`."""
    modified_at = col("_metadata.file_modification_time")
    # Spark percent-encodes file names but leaves plus signs as is, so escape them before decoding.
    file_name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    return spark.read.text(path_glob, wholetext=True).select(
        xxhash64("_metadata.file_path", modified_at).alias("download_id"),
        regexp_replace(file_name, r"(?i)\.csv$", "").alias("symbol"),
        modified_at.alias("fetched_at"),
        col("value").alias("body"),
    )
