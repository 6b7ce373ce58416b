"""Repartitioning of series by row count.

Adaptive query execution sizes tasks by compressed input bytes. A bar that compresses to a few bytes
grows to hundreds in a chain of window functions, and each sort in the chain buffers all of the
task's rows at once.
"""

import math

from pyspark.sql import DataFrame

TASK_ROWS_SETTING = "spark.barsieve.taskRows"
DEFAULT_TASK_ROWS = 200_000


def repartition_by_row_count(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition by `keys` so that more rows produce more partitions rather than larger ones.

    `n_rows` is the estimated number of rows processed downstream. It never affects results.
    """
    spark = rows.sparkSession
    n_tasks = math.ceil(
        n_rows / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cores = spark.sparkContext.defaultParallelism
    if n_tasks <= min(shuffle_partitions, cores):
        return rows.repartition(*keys)
    # Round up to a multiple of the core count so that no core is idle. Use at least the configured
    # number of shuffle partitions, as a join would otherwise reshuffle to that number.
    return rows.repartition(
        max(shuffle_partitions, cores * math.ceil(n_tasks / cores)), *keys
    )
