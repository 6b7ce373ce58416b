"""Aggregates that select rows or values from a group.

They support map-side partial aggregation, so each task shuffles only one row even for a skewed key.
A `row_number` window would send the whole group to a single task.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, percentile_approx, struct, when


def max_struct(*columns: Column | str) -> Column:
    """Return a struct of the given columns from the row that sorts last by them."""
    return F.max(struct(*columns))


def min_struct(*columns: Column | str) -> Column:
    """Return a struct of the given columns from the row that sorts first by them."""
    return F.min(struct(*columns))


def first_non_null(column: str, order_by: str = "ts") -> Column:
    """Return the earliest non-null value of a column."""
    return min_by(column, when(col(column).isNotNull(), col(order_by)))


def last_non_null(column: str, order_by: str = "ts") -> Column:
    """Return the latest non-null value of a column."""
    return max_by(column, when(col(column).isNotNull(), col(order_by)))


def approx_quantiles(
    value: Column | str, probabilities: Mapping[str, float], rank_error: float
) -> list[Column]:
    """Return an approximate quantile per named probability, all from a single mergeable sketch.

    Each quantile is an actual value from the group, not an interpolation.
    """
    quantiles = percentile_approx(
        value, list(probabilities.values()), round(1 / rank_error)
    )
    return [quantiles[index].alias(name) for index, name in enumerate(probabilities)]
