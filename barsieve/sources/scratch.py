"""Materialize intermediate results in the shared checkpoint folder to survive executor loss."""

import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from barsieve.sources.files import read_parquet_folders

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting unset; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir() or ""
    if configured_dir and urlparse(configured_dir).path.rstrip("/") not in current_dir:
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="barsieve-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Materialize `df` to a reliable checkpoint so it can be reused without recomputation."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def spill(df: DataFrame) -> DataFrame:
    """Like `checkpoint_reliably`, but via Parquet so that the optimizer sees the actual size.

    Iterative joins need this: a checkpoint retains the size estimate, and each join multiplies it.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "spill")
    df.write.parquet(path)
    return read_parquet_folders(spark, [path], df.schema)
