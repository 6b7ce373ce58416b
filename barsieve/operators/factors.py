"""Uncentred PCA: the leading factors that explain most of all symbols' daily returns."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, least, lit, sqrt

from barsieve.operators.vectors import ReturnVectors, to_list_array, to_matrix

OVERSAMPLING_DIMS = 60
CONVERGENCE_TOLERANCE = 1e-9


def compute_leading_factors(
    vectors: ReturnVectors, n: int, spare: int = OVERSAMPLING_DIMS
) -> np.ndarray:
    """Return the `n` leading factors as the columns of a matrix with one row per day.

    Runs subspace iteration until convergence. The return vectors stay on the executors; each pass
    collects only the product of their Gram matrix and a narrow basis. `spare` is the number of
    oversampling dimensions, which speed up convergence.
    """
    n_days = vectors.n_days
    if n_days < n or not vectors.n_symbols:
        return np.eye(n_days, n)
    n_dims = min(n_days, n + spare)
    product = np.random.default_rng(0).standard_normal((n_days, n_dims))
    explained = 0.0
    while True:
        basis = np.linalg.qr(product).Q
        product = _multiply_gram_matrix(vectors.rows, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
        improvement = eigenvalues[-n:].sum() - explained
        explained = eigenvalues[-n:].sum()
        if improvement <= explained * CONVERGENCE_TOLERANCE:
            break
    factors = basis @ eigenvectors[:, : -n - 1 : -1]
    # A factor's sign is arbitrary. Make its largest-magnitude entry positive for reproducibility.
    return factors * np.sign(factors[np.abs(factors).argmax(axis=0), np.arange(n)])


def build_factor_table(vectors: ReturnVectors, factors: np.ndarray) -> DataFrame:
    """Return one row per `ts`, with the factors as columns `factor_1`, `factor_2` and so on."""
    columns = {f"factor_{i}": values for i, values in enumerate(factors.T, start=1)}
    arrow_table = pa.table({"day_no": np.arange(len(factors)), **columns})
    factors_df = vectors.calendar.sparkSession.createDataFrame(arrow_table)
    return vectors.calendar.join(factors_df, "day_no").select("ts", *columns)


def compute_factor_loadings(vectors: ReturnVectors, factors: np.ndarray) -> DataFrame:
    """Compute each symbol's factor loadings and the share of its returns the factors explain."""

    @arrow_udf("array<double>")
    def compute_cosines(vector: pa.Array) -> pa.Array:
        return to_list_array(to_matrix(vector) @ factors)

    cosines = [col("cosines")[index] for index in range(factors.shape[1])]
    norm = sqrt("total_square")
    return vectors.rows.withColumn("cosines", compute_cosines("vector")).select(
        "symbol",
        "total_square",
        *(
            (cosine * norm).alias(f"loading_{i}")
            for i, cosine in enumerate(cosines, start=1)
        ),
        least(sum(cosine * cosine for cosine in cosines), lit(1.0)).alias("explained"),
    )


def _multiply_gram_matrix(df: DataFrame, basis: np.ndarray) -> np.ndarray:
    """Compute `X.T @ X @ basis`, where X has one row of returns per symbol."""
    basis_bc = df.sparkSession.sparkContext.broadcast(basis)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(basis_bc.value)
        for batch in batches:
            normed = to_matrix(batch["vector"])
            total += (normed.T * batch["total_square"].to_numpy()) @ (
                normed @ basis_bc.value
            )
        yield pa.record_batch(
            [np.arange(len(total)), to_list_array(total)], ["day_no", "part"]
        )

    total = vector_to_array(Summarizer.sum(array_to_vector("part")))
    summed = (
        df.select("total_square", "vector")
        .mapInArrow(sum_partition, "day_no long, part array<double>")
        .groupBy("day_no")
        .agg(total.alias("total"))
        .toArrow()
    )
    basis_bc.unpersist()
    return to_matrix(summed.sort_by("day_no")["total"])
