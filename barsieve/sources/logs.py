"""Append-only, partitioned Parquet logs of the input history that a stream needs to retain.

A batch reads only the partitions it needs, so its cost does not grow with the size of the log.
A retried batch appends its rows again, so all readers tolerate duplicates.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    lit,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.types import StructType

from barsieve.sources.files import list_folder, path_exists, read_parquet_folders

BUCKET_SYMBOLS_SETTING = "spark.barsieve.logBucketSymbols"
DEFAULT_BUCKET_SYMBOLS = 1024


@dataclass(frozen=True)
class PartitionedLog:
    """An append-only log with integer partition IDs and rows sorted by the first column."""

    spark: SparkSession
    path: str
    schema: StructType

    def append(self, df: DataFrame, partition_id: Column) -> None:
        partitioned_df = df.select(*self.schema.names, partition_id.alias("part")).hint(
            "rebalance", "part"
        )
        sorted_df = partitioned_df.sortWithinPartitions("part", self.schema.names[0])
        sorted_df.write.parquet(self.path, mode="append", partitionBy="part")

    def read(self, partition_ids: Iterable[int]) -> DataFrame:
        paths = (f"{self.path}/part={partition_id}" for partition_id in partition_ids)
        existing_paths = [path for path in paths if path_exists(self.spark, path)]
        return read_parquet_folders(self.spark, existing_paths, self.schema)


@dataclass(frozen=True)
class BlockLog:
    """A log of row versions keyed by `symbol` and `quarter`, partitioned by quarter and bucket.

    Each write scales its bucket count with its symbol count, so the data scanned for one block
    grows with neither the history length nor the number of symbols.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def append(self, blocks_df: DataFrame, n_symbols: int) -> None:
        if n_symbols:
            bucket_size = int(
                self.spark.conf.get(BUCKET_SYMBOLS_SETTING, str(DEFAULT_BUCKET_SYMBOLS))
            )
            n_buckets = 1 << ((n_symbols - 1) // bucket_size).bit_length()
            self._with_buckets(n_buckets).append(
                blocks_df, _block_partition_id(n_buckets)
            )

    def blocks_of(self, keys_df: DataFrame, before_batch_id: int) -> DataFrame:
        """Return the latest version of each requested block logged before `before_batch_id`."""
        key_cols = ["symbol", "quarter"]
        scans = [read_parquet_folders(self.spark, [], self.schema)]
        if bucket_counts := [int(name) for name in list_folder(self.spark, self.path)]:
            partition_ids = keys_df.agg(
                *(collect_set(_block_partition_id(n)) for n in bucket_counts)
            ).first()
            scans += [
                self._with_buckets(n).read(ids)
                for n, ids in zip(bucket_counts, partition_ids)
            ]
        log_df = reduce(DataFrame.union, scans).filter(
            col("batch_id") < before_batch_id
        )
        version_rank = row_number().over(
            Window.partitionBy(key_cols).orderBy(desc("batch_id"))
        )
        versions_df = log_df.join(keys_df.select(key_cols), key_cols, "left_semi")
        return (
            versions_df.withColumn("_age", version_rank).filter("_age = 1").drop("_age")
        )

    def _with_buckets(self, n_buckets: int) -> PartitionedLog:
        return PartitionedLog(self.spark, f"{self.path}/{n_buckets}", self.schema)


def _block_partition_id(n_buckets: int) -> Column:
    return col("quarter").cast("long") * n_buckets + _bucket_id(n_buckets)


def _bucket_id(n_buckets: int) -> Column:
    return pmod(xxhash64("symbol"), lit(n_buckets))
