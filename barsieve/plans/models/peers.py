"""Stock similarity models, used to group related alerts into a single trade idea."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, try_divide

from barsieve.functions.numbers import clamp
from barsieve.operators.clustering import with_clusters
from barsieve.operators.comovement import find_correlated_groups
from barsieve.operators.factors import (
    compute_factor_loadings,
    build_factor_table,
    compute_leading_factors,
)
from barsieve.operators.neighbours import nearest_peers
from barsieve.operators.series import get_last_rows
from barsieve.operators.smoothing import (
    FAST_EMA,
    RULE_INDICATORS,
    SLOW_EMA,
    with_smoothed,
)
from barsieve.operators.vectors import build_return_vectors
from barsieve.plans.prices import read_listed_stock_prices, read_stock_prices
from barsieve.sources.inputs import Locations
from barsieve.sources.outputs import Outputs

# Clamp EMA-to-price ratios to this range so that a bad price cannot form its own cluster.
RATIO_RANGE = (0.5, 2.0)


def comovement_groups(
    spark: SparkSession,
    data: Locations,
    threshold: float = 0.9,
    miss_chance: float = 1e-12,
) -> DataFrame:
    """Group stocks into connected components linked by highly correlated daily returns.

    Candidate pairs are found by hashing, which misses an edge with probability at most `miss_chance`.
    """
    return find_correlated_groups(
        build_return_vectors(read_stock_prices(spark, data)), threshold, miss_chance
    )


def similar_symbols(
    spark: SparkSession, data: Locations, n_peers: int = 5
) -> DataFrame:
    """Find each stock's nearest neighbours by similarity of daily returns."""
    return nearest_peers(build_return_vectors(read_stock_prices(spark, data)), n_peers)


def return_factor_model(
    spark: SparkSession, data: Locations, output: str | None = None, n_factors: int = 3
) -> DataFrame:
    """Write the common factors of daily returns, and return each stock's factor loadings."""
    vectors = build_return_vectors(read_stock_prices(spark, data))
    factors = compute_leading_factors(vectors, n_factors)
    Outputs(spark, output).table("return_factors").replace(
        build_factor_table(vectors, factors)
    )
    return compute_factor_loadings(vectors, factors)


def indicator_clusters(
    spark: SparkSession, data: Locations, n_clusters: int = 5
) -> DataFrame:
    """Cluster watchlist stocks by their latest RSI and fast and slow EMA-to-price ratios."""
    latest = get_last_rows(
        with_smoothed(read_listed_stock_prices(spark, data), RULE_INDICATORS)
    )
    ratios = {
        f"ratio_{ema.span}": clamp(try_divide(ema.name, "price"), *RATIO_RANGE)
        for ema in (FAST_EMA, SLOW_EMA)
    }
    valid_bars = latest.filter(isnotnull("rsi") & (col("price") > 0)).withColumns(
        ratios
    )
    feature_cols = ["rsi", *ratios]
    return with_clusters(
        valid_bars.select("symbol", *feature_cols), feature_cols, n_clusters, "symbol"
    )
