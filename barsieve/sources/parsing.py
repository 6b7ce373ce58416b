"""Helpers for inputs with one document per row, which have few rows but are expensive to parse."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline_outer, struct


def ensure_min_partitions(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition by `partition_key` only if `df` has fewer partitions than there are cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    needs_repartition = df.rdd.getNumPartitions() < parallelism
    return df.repartition(parallelism, partition_key) if needs_repartition else df


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns, blocking predicate pushdown so that filters do not re-evaluate them.

    Spark pushes a filter below a projection by inlining the projected expressions, which would
    parse everything twice. It does not push a filter below a generator whose output it references.
    """
    columns_struct = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline_outer(array(columns_struct)))
