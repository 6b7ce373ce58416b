"""DataFrame utilities shared by the corpus operators."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from barsieve.llm.text import CHUNK_BYTES, chunk_slices
from barsieve.sources.scratch import spill

# Broadcast limit for rows with a few numeric columns: about 100 MB as a hash table.
MAX_BROADCAST_ROWS = 1_000_000

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH_BYTES = 2 * CHUNK_BYTES


def text_of(column: str) -> Column:
    """Sanitize a text column for the kernels: ensure valid UTF-8 and replace nulls with ""."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to a few chunks, unless the session already sets a limit.

    The default limit is 64 MB. Each task holds several off-heap copies of a batch, in the JVM and
    in Python, which Spark neither tracks nor spills.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None):
        yield
        return
    spark.conf.set(BATCH_BYTES_SETTING, str(SMALL_BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.unset(BATCH_BYTES_SETTING)


def with_arrow_columns(
    df: DataFrame,
    schema_ddl: str,
    compute: Callable[..., Sequence],
    text_col: Column,
    *other_cols: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add or replace the columns declared in `schema_ddl` using an Arrow UDF.

    `compute` receives chunks of `text_col` and `other_cols` as Arrow arrays and returns one array
    or list per field. The remaining columns never leave the JVM.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def compute_batch(*inputs: pa.Array) -> pa.Array:
        output_chunks = []
        for chunk in chunk_slices(inputs[0], chunk_bytes):
            results = compute(*(values[chunk] for values in inputs))
            columns = [
                pa.array(values, field.type)
                for values, field in zip(results, arrow_fields)
            ]
            output_chunks.append(
                pa.StructArray.from_arrays(columns, fields=arrow_fields)
            )
            pa.default_memory_pool().release_unused()
        return pa.concat_arrays(output_chunks)

    # Spark would inline a deterministic UDF into downstream filters and evaluate it twice.
    udf = arrow_udf(compute_batch, schema).asNondeterministic()
    tmp_col = unique_column_name(df, "computed")
    result_df = df.withColumn(tmp_col, udf(text_col, *other_cols))
    return result_df.withColumns(
        {name: col(tmp_col)[name] for name in schema.names}
    ).drop(tmp_col)


def count_by_slot(
    df: DataFrame, n_slots: int, get_slots: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Count how often `get_slots` returns each slot over all rows. The first column must be text.

    Counts are pre-aggregated per partition, so at most `n_slots` rows leave a task or reach the
    driver.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_slots, np.int64)
        for batch in batches:
            for chunk in chunk_slices(batch.column(0)):
                np.add.at(counts, get_slots(batch[chunk]), 1)
        nonzero_slots = np.flatnonzero(counts)
        yield pa.record_batch({"slot": nonzero_slots, "n": counts[nonzero_slots]})

    partial_counts_df = df.mapInArrow(count_partition, "slot long, n long")
    totals = partial_counts_df.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_slots, np.int64)
    counts[totals["slot"].to_numpy()] = totals["n"].to_numpy()
    return counts


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object together with its code, so workers do not need this package installed."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` has few rows, so a join with it does not shuffle the texts.

    This triggers a count, so `df` should be narrow and cheap to compute.
    """
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def deduplicate_by_doc_id(docs_df: DataFrame) -> DataFrame:
    """Keep one row per `doc_id`, choosing the text that sorts last. Rows with a null id are kept.

    Duplicate detection reads only the ids, and only rows with duplicate ids are aggregated.
    """
    counts_df = docs_df.where(col("doc_id").isNotNull()).groupBy("doc_id").count()
    dup_ids_df = counts_df.where(col("count") > 1).select("doc_id")
    if dup_ids_df.isEmpty():
        return docs_df
    dup_ids_df = broadcast_if_small(spill(dup_ids_df))
    df = docs_df.select("doc_id", "text", struct("*").alias("row"))
    deduped_df = (
        df.join(dup_ids_df, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(max_by("row", struct("text", col("row").cast("string"))).alias("row"))
    )
    return (
        df.join(dup_ids_df, "doc_id", "left_anti")
        .select("row.*")
        .union(deduped_df.select("row.*"))
    )
