"""Daily returns as one dense vector per symbol, with one entry per trading day."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    format_string,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    xxhash64,
)

from barsieve.functions.numbers import clamp
from barsieve.operators.rolling import with_price_change
from barsieve.operators.series import CALENDAR
from barsieve.sources.scratch import checkpoint_reliably, spill

# Maximum cells in a matrix that is broadcast, collected or used as one side of a tile (32 MB).
MAX_MATRIX_CELLS = 4_000_000

TILE_ROWS_SETTING = "spark.barsieve.tileRows"
DEFAULT_TILE_ROWS = 2048


@dataclass(frozen=True)
class ReturnVectors:
    """Per-symbol return vectors and their trading calendar.

    `rows` contains `symbol`, its unit-length `vector`, `total_square` and a `fingerprint`. Symbols
    with the same fingerprint have identical returns. `calendar` maps the vector index `day_no` to
    `ts`.
    """

    rows: DataFrame
    calendar: DataFrame
    n_symbols: int
    n_days: int

    @property
    def tile_rows(self) -> int:
        """The number of vectors on each side of the tile that one task compares."""
        configured = self.rows.sparkSession.conf.get(
            TILE_ROWS_SETTING, str(DEFAULT_TILE_ROWS)
        )
        return min(int(configured), self.max_matrix_rows)

    @property
    def max_matrix_rows(self) -> int:
        return max(1, MAX_MATRIX_CELLS // max(1, self.n_days))


def build_return_vectors(
    prices: DataFrame, limit: float = 0.2, min_moves: int = 60
) -> ReturnVectors:
    """Build vectors for symbols with a non-zero return on at least `min_moves` days.

    Returns are clamped to `[-limit, limit]` so that one bad price cannot dominate a vector. Missing
    returns are filled with 0.
    """
    days = prices.select("ts").distinct()
    calendar = spill(days.withColumn("day_no", row_number().over(CALENDAR.ordered) - 1))
    n_days = calendar.count()

    @arrow_udf("array<double>")
    def to_unit_vectors(day_nos: pa.Array, returns: pa.Array) -> pa.Array:
        values = np.zeros((len(day_nos), n_days))
        row_indices = np.repeat(np.arange(len(day_nos)), day_nos.value_lengths())
        values[row_indices, day_nos.flatten()] = returns.flatten()
        return to_list_array(values / np.linalg.norm(values, axis=1, keepdims=True))

    sparse_returns = (
        with_price_change(prices)
        .select("symbol", "ts", clamp(col("ret"), -limit, limit).alias("ret"))
        .filter(col("ret") != 0)
        .join(calendar, "ts")
        .groupBy("symbol")
        .agg(
            sort_array(collect_list(struct("day_no", "ret"))).alias("moves"),
            F.sum(col("ret") * col("ret")).alias("total_square"),
        )
        .filter(size("moves") >= min_moves)
    )
    fingerprint = format_string(
        "%016x%016x", xxhash64("moves"), xxhash64(lit(1), "moves")
    )
    rows = checkpoint_reliably(
        sparse_returns.select(
            "symbol",
            "total_square",
            fingerprint.alias("fingerprint"),
            to_unit_vectors("moves.day_no", "moves.ret").alias("vector"),
        )
    )
    return ReturnVectors(rows, calendar, rows.count(), n_days)


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return combined.flatten().to_numpy().reshape(len(lists), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    n_rows, width = matrix.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * width
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
