"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to a lookup table with few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup if its runtime size allows, and otherwise
    splits skewed partitions. Splitting requires both sides to come directly from a shuffle, which
    is not true of a lookup just aggregated by the join keys. The rebalance hint adds that shuffle.
    """
    return df.join(lookup.hint("rebalance"), list(keys), how)
