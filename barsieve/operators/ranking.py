"""Exact ranks and medians for groups of any size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    percentile_approx,
    rank,
    when,
)

from barsieve.operators.segments import dispatch_by_length, with_preceding_aggregate
from barsieve.operators.series import Series
from barsieve.sources.scratch import checkpoint_reliably, spill

SKETCH_ACCURACY = 2000


def with_rank_counts(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    tiebreaker: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add the number of rows in the group with a smaller and a greater value, and the group size.

    The new columns are `n_below`, `n_above` and `n_rows`. The `tiebreaker` column must be unique
    within a group, so that even tied values can be distributed across tasks.
    """

    def rank_small(df: DataFrame, series: Series) -> DataFrame:
        value_window = series.whole.orderBy(column)
        n_rows = count("*").over(series.whole)
        return df.withColumns(
            {
                "n_below": rank().over(value_window).cast("long") - 1,
                "n_above": n_rows - count("*").over(value_window),
                "n_rows": n_rows,
            }
        )

    def rank_large(segments: DataFrame, series: Series) -> DataFrame:
        join_keys = [*keys, column, "segment"]
        ties = series.within(column).whole
        tie_bounds = (
            segments.groupBy(*join_keys)
            .agg(F.min("row_no").alias("_first"), F.max("row_no").alias("_last"))
            .withColumns(
                {
                    "_first": F.min("_first").over(ties),
                    "_last": F.max("_last").over(ties),
                }
            )
        )
        return segments.join(tie_bounds, join_keys).withColumns(
            {
                "n_below": col("_first") - 1,
                "n_above": col("series_rows") - col("_last"),
                "n_rows": col("series_rows"),
            }
        )

    return dispatch_by_length(
        df, Series(tuple(keys), (column, tiebreaker)), rank_small, rank_large, sized_by
    )


def summarise_with_median(
    df: DataFrame, keys: Sequence[str], column: str, *aggregates: Column
) -> DataFrame:
    """Compute a column's non-null count `n`, exact `median` and any other aggregates per group.

    Spark's built-in exact median holds all of a group's values in one task. Here a quantile sketch
    first bounds the median. A second pass collapses all values below the lower bound into one
    count, so only the few values within the bounds are sorted. `df` is scanned twice.
    """
    keys, value = list(keys), col(column)
    df = df.filter(value.isNotNull())
    margin = 4 / SKETCH_ACCURACY
    bounds = percentile_approx(value, [0.5 - margin, 0.5 + margin], SKETCH_ACCURACY)
    summary = spill(
        df.groupBy(*keys).agg(
            count("*").alias("n"), bounds.alias("_bracket"), *aggregates
        )
    )

    low = col("_bracket")[0]
    high = col("_bracket")[1]
    value_counts = checkpoint_reliably(
        df.join(summary.select(*keys, "n", "_bracket"), keys)
        .filter(value <= high)
        .groupBy(
            *keys, "n", when(value < low, -math.inf).otherwise(value).alias(column)
        )
        .agg(count("*").alias("_tally"))
    )
    cumulative = with_preceding_aggregate(
        value_counts, Series(tuple(keys), (column,)), "_before", F.sum, "_tally"
    )

    def get_value_at(index: Column) -> Column:
        return F.max(when(coalesce("_before", lit(0)) <= floor(index), value))

    median = get_value_at((col("n") - 1) / 2) / 2 + get_value_at(col("n") / 2) / 2
    medians = cumulative.groupBy(*keys).agg(median.alias("median"))
    return summary.drop("_bracket").join(medians, keys)
