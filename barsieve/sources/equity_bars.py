"""Filter, validate and deduplicate raw daily stock bars, keeping the latest fetch of each bar."""

import operator
from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, least, max_by, struct, when

from barsieve.functions.numbers import finite_or_null
from barsieve.functions.periods import utc_midnight
from barsieve.sources.inputs import BAR_VALUE_COLUMNS

BAR_KEY = ("symbol", "ts")


def filter_by_date_range(
    df: DataFrame,
    first: date | None = None,
    last: date | None = None,
    column: str = "ts",
) -> DataFrame:
    """Filter rows to an inclusive UTC date range. The predicate is pushed down to the file scan."""
    if first:
        df = df.filter(col(column) >= utc_midnight(first))
    if last:
        df = df.filter(col(column) < utc_midnight(last + timedelta(days=1)))
    return df


def filter_as_of(raw_bars: DataFrame, as_of_date: date | None) -> DataFrame:
    """Return a point-in-time view that excludes bars dated or fetched after `as_of_date`."""
    return filter_by_date_range(
        filter_by_date_range(raw_bars, last=as_of_date),
        last=as_of_date,
        column="fetched_at",
    )


def nullify_non_finite(
    bars: DataFrame, value_columns: Sequence[str] = BAR_VALUE_COLUMNS
) -> DataFrame:
    return bars.withColumns({name: finite_or_null(col(name)) for name in value_columns})


def bar_quality_checks() -> dict[str, Column]:
    """Return named predicates that flag incomplete or invalid bars. A null result is a pass."""
    high, low = col("high"), col("low")
    return {
        "incomplete": reduce(operator.or_, map(isnull, BAR_VALUE_COLUMNS)),
        "nonpositive": least("open", "high", "low", "close", "adj_close") <= 0,
        "bad_range": (greatest("low", "open", "close") > high)
        | (least("open", "close") < low),
        "negative_volume": col("volume") < 0,
    }


def deduplicate_bars(
    raw_bars: DataFrame, value_columns: Sequence[str] = BAR_VALUE_COLUMNS
) -> DataFrame:
    """Return the most recently fetched version of each bar, replacing NaN and infinity with null.

    Each fetch has one version of a bar, so per-column `max_by` takes all values from the same row.
    Unlike aggregating a struct, this allows hash aggregation and column pruning.
    """
    latest_values = [max_by(name, "fetched_at").alias(name) for name in value_columns]
    bars = raw_bars.groupBy(*BAR_KEY).agg(
        *latest_values, F.max("fetched_at").alias("fetched_at")
    )
    return nullify_non_finite(bars, value_columns)


def detect_bar_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming bars that are new or were fetched after the stored version.

    `outcome` is 'inserted', 'updated', or 'unchanged' for a refetch with the same values.
    """
    existing = stored.select(
        *BAR_KEY, struct(*BAR_VALUE_COLUMNS, "fetched_at").alias("old")
    )
    # Most stored bars are unaffected. Unlike an outer join, a semi-join can drop them unshuffled.
    existing = existing.join(incoming.select(*BAR_KEY), list(BAR_KEY), "left_semi")
    is_new = isnull("old")
    is_unchanged = reduce(
        operator.and_, (col(c).eqNullSafe(col("old")[c]) for c in BAR_VALUE_COLUMNS)
    )
    outcome = (
        when(is_new, "inserted").when(is_unchanged, "unchanged").otherwise("updated")
    )
    return (
        incoming.join(existing, list(BAR_KEY), "left")
        .filter(is_new | (col("fetched_at") > col("old.fetched_at")))
        .select(*BAR_KEY, *BAR_VALUE_COLUMNS, "fetched_at", outcome.alias("outcome"))
    )
