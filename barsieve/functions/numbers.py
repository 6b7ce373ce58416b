"""Price arithmetic. Missing values are always null, and these expressions never raise."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null, since Spark would compare them like valid prices."""
    return when(F.abs(value) < math.inf, value)


def is_true(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return coalesce(condition, lit(False))


def clamp(value: Column, low: float | Column, high: float | Column) -> Column:
    """Limit a value to a range. Unlike `greatest` and `least`, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def gain(change: Column) -> Column:
    """Return the change if it is positive, otherwise 0. Nulls are preserved."""
    return when(change > 0, change).when(change <= 0, 0.0)


def loss(change: Column) -> Column:
    """Return the magnitude of the change if it is negative, otherwise 0. Nulls are preserved."""
    return gain(-change)


def price_ratio(end_price: Column, start_price: Column) -> Column:
    """Return `end_price / start_price`, or null unless both are positive."""
    return when((end_price > 0) & (start_price > 0), try_divide(end_price, start_price))


def price_return(end_price: Column, start_price: Column) -> Column:
    """Compute the simple return between two prices, or null unless both are positive."""
    return price_ratio(end_price, start_price) - 1
