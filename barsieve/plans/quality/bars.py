"""Data quality checks for delivered stock bars."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
)

from barsieve.functions.numbers import price_ratio
from barsieve.functions.periods import utc_date
from barsieve.operators.coverage import compute_freshness, find_session_gaps
from barsieve.operators.series import BARS, Series, to_price_series
from barsieve.plans.prices import read_stock_universe
from barsieve.profiles import EQUITY_START
from barsieve.sources.equity_bars import (
    BAR_KEY,
    bar_quality_checks,
    deduplicate_bars,
    filter_by_date_range,
    nullify_non_finite,
)
from barsieve.sources.inputs import BAR_VALUE_COLUMNS, Locations, read_input
from barsieve.sources.outputs import Outputs
from barsieve.sources.scratch import checkpoint_reliably
from barsieve.sources.universe import join_universe

# After deduplication, each bar's series has at most one row per downloader run.
BAR_FETCHES = Series(BAR_KEY, ("fetched_at",))

# Adjustment factor jumps within the first range are rounding noise; those outside the second
# are splits.
ROUNDING_JUMPS = (0.995, 1.005)
DIVIDEND_JUMPS = (0.85, 1.15)


def equity_bar_quality(spark: SparkSession, data: Locations) -> DataFrame:
    """Count each stock's duplicate rows, refetched bars and current bars with invalid values."""
    fetches = (
        nullify_non_finite(read_input(spark, data, "equity_bars"))
        .groupBy(*BAR_KEY, "fetched_at", *BAR_VALUE_COLUMNS)
        .agg(count("*").alias("n_rows"))
    )
    bars = fetches.groupBy(*BAR_KEY).agg(
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_fetches"),
        *(
            max_by(violation, "fetched_at").alias(name)
            for name, violation in bar_quality_checks().items()
        ),
    )
    return bars.groupBy("symbol").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(col("n_rows") - col("n_fetches")).alias("n_repeats"),
        count("*").alias("n_bars"),
        count_if(col("n_fetches") > 1).alias("n_refetched"),
        *(count_if(name).alias(f"n_{name}") for name in bar_quality_checks()),
    )


def bar_revision_history(
    spark: SparkSession, data: Locations, output: str | None = None
) -> DataFrame:
    """Write every version of each bar with its validity interval (SCD Type 2)."""
    fetches = nullify_non_finite(read_input(spark, data, "equity_bars")).distinct()
    values = struct(*BAR_VALUE_COLUMNS)
    versions = (
        fetches.withColumn("revises", ~values.eqNullSafe(BAR_FETCHES.lag(values)))
        .filter("revises")
        .select(
            *BAR_KEY,
            row_number().over(BAR_FETCHES.ordered).alias("version"),
            *BAR_VALUE_COLUMNS,
            col("fetched_at").alias("valid_from"),
            BAR_FETCHES.lead("fetched_at").alias("valid_to"),
        )
    )
    return Outputs(spark, output).publish("bar_versions", versions)


def missing_session_gaps(spark: SparkSession, data: Locations) -> DataFrame:
    """Find consecutive sessions in which most stocks traded but a given stock has no bar.

    Windows are measured in bars, so gaps make them span more time than intended.
    """
    return find_session_gaps(
        read_input(spark, data, "equity_bars").select(*BAR_KEY).distinct()
    )


def adjustment_events(spark: SparkSession, data: Locations) -> DataFrame:
    """Infer splits and dividends from jumps in the adjustment factor (`adj_close` / `close`)."""
    factor, jump = col("factor"), col("jump")
    return (
        deduplicate_bars(read_input(spark, data, "equity_bars"))
        .withColumn("factor", price_ratio(col("adj_close"), col("close")))
        .filter(factor.isNotNull())
        .select(
            *BAR_KEY,
            BARS.lag("ts").alias("previous_ts"),
            factor,
            try_divide(factor, BARS.lag(factor)).alias("jump"),
        )
        .filter(~jump.between(*ROUNDING_JUMPS))
        .withColumn(
            "kind", when(jump.between(*DIVIDEND_JUMPS), "dividend").otherwise("split")
        )
    )


def watchlist_coverage(
    spark: SparkSession, data: Locations, stale_days: int = 7
) -> DataFrame:
    """Reconcile the watchlist with the bars to find stale, unpriced or non-watchlist stocks."""
    deliveries = read_input(spark, data, "equity_bars")
    prices = to_price_series(
        deduplicate_bars(filter_by_date_range(deliveries, EQUITY_START))
    )
    return compute_freshness(
        read_stock_universe(spark, data), prices, deliveries, stale_days
    )


def equity_refetch_plan(
    spark: SparkSession, data: Locations, stale_days: int = 7
) -> DataFrame:
    """Return the watchlist stocks the downloader should refetch, with a start date and reasons.

    The `reasons` are 'no_price' and 'stale' as in `watchlist_coverage`, 'gap' for missing sessions
    and 'unpriced_bar' for a bar without an adjusted close. Dates before `EQUITY_START` are ignored.
    """

    def build_refetch_requests(
        df: DataFrame, reason: Column, start_col: str
    ) -> DataFrame:
        fetch_from = greatest(utc_date(start_col), lit(EQUITY_START))
        return df.select(
            "symbol", reason.alias("reason"), fetch_from.alias("fetch_from")
        )

    universe = read_stock_universe(spark, data)
    prices = checkpoint_reliably(
        to_price_series(deduplicate_bars(read_input(spark, data, "equity_bars")))
    )
    prices_in_range = filter_by_date_range(prices, EQUITY_START)
    non_current = compute_freshness(
        universe, prices_in_range, prices, stale_days
    ).filter(col("status") != "current")
    gaps = filter_by_date_range(
        find_session_gaps(prices), EQUITY_START, column="last_missing"
    )
    plan = (
        build_refetch_requests(non_current, col("status"), "last_priced_ts")
        .union(build_refetch_requests(gaps, lit("gap"), "first_missing"))
        .union(
            build_refetch_requests(
                prices_in_range.filter(isnull("price")), lit("unpriced_bar"), "ts"
            )
        )
        .groupBy("symbol")
        .agg(
            F.min("fetch_from").alias("fetch_from"),
            array_join(sort_array(collect_set("reason")), " ").alias("reasons"),
        )
    )
    return join_universe(plan, universe)
