"""Market regime classification and rule performance by regime."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    last,
    lit,
    stddev,
    struct,
    try_divide,
    when,
)

from barsieve.functions.numbers import clamp, is_true
from barsieve.operators.clustering import with_clusters
from barsieve.operators.events import OUTCOME_BARS, forward_return
from barsieve.operators.rolling import with_price_change
from barsieve.operators.screening import evaluate_daily_rules
from barsieve.operators.series import CALENDAR
from barsieve.plans.prices import read_stock_prices
from barsieve.profiles import EQUITY
from barsieve.sources.inputs import Locations
from barsieve.sources.outputs import Outputs
from barsieve.sources.scratch import checkpoint_reliably

FEATURES = ("volatility", "trend", "above_share")
PHASE_DAYS = 20

UNCLASSIFIED = "unclassified"

# Cap on absolute daily returns, for the features only, so that a bad price cannot create a regime.
MAX_DAILY_RETURN = 0.2
# A day is a market day only if its return count reaches this fraction of the trailing maximum.
MIN_COVERAGE = 0.5


def market_regimes(
    spark: SparkSession, data: Locations, output: str | None = None
) -> DataFrame:
    """Classify market days as calm, trending or stressed, and score each rule per regime.

    Returns one row per regime and rule, with 'ALL' as the baseline of all bars. `mean_return` and
    `win_rate` use 20-bar forward returns, and `excess_return` is relative to the regime's baseline.
    Regimes are fitted on the full history, so they are descriptive, not predictive. Each day's
    regime is written to the `market_days` table. Scores include every bar and use uncapped returns.
    Days before the 20th market day have insufficient history and are labelled 'unclassified'.
    """
    days = with_regimes(market_days(read_stock_prices(spark, data)))
    published_days = Outputs(spark, output).publish("market_days", days)
    return score_rules_by_regime(published_days)


def market_days(prices: DataFrame) -> DataFrame:
    """Aggregate prices to one row per day, with the market `FEATURES` and per-rule `outcomes`.

    `volatility` and `trend` are the rolling standard deviation and mean of the equal-weighted market
    return. Features on low-coverage days are forward-filled from the previous market day.
    """
    fwd_return = forward_return(OUTCOME_BARS)
    bars = evaluate_daily_rules(
        with_price_change(prices).withColumn("later", fwd_return), EQUITY
    )
    hits = {rule: col(rule) for rule in EQUITY.daily_rules} | {
        "ALL": isnotnull("price")
    }
    outcomes = [
        struct(
            lit(name).alias("rule_name"),
            count_if(hit).alias("n_hits"),
            count(when(hit, col("later"))).alias("n_measured"),
            count_if(hit & (col("later") > 0)).alias("n_wins"),
            F.sum(when(hit, col("later"))).alias("total_return"),
        )
        for name, hit in hits.items()
    ]
    days = bars.groupBy("ts").agg(
        count("ret").alias("n_stocks"),
        avg(clamp(col("ret"), -MAX_DAILY_RETURN, MAX_DAILY_RETURN)).alias(
            "market_return"
        ),
        avg((col("price") >= col("ema_200")).cast("int")).alias("above_share"),
        array(*outcomes).alias("outcomes"),
    )
    trailing_window = CALENDAR.trailing(PHASE_DAYS)
    coverage = try_divide("n_stocks", F.max("n_stocks").over(trailing_window))
    days = checkpoint_reliably(
        days.withColumn("is_market_day", is_true(coverage >= MIN_COVERAGE))
    )
    features = struct(
        stddev("market_return").over(trailing_window).alias("volatility"),
        avg("market_return").over(trailing_window).alias("trend"),
        "above_share",
    )
    features_after_warmup = when(CALENDAR.row_no() >= PHASE_DAYS, features).alias(
        "features"
    )
    days_with_features = days.join(
        days.filter("is_market_day").select("ts", features_after_warmup), "ts", "left"
    )
    latest_features = last("features", ignorenulls=True).over(CALENDAR.so_far)
    forward_filled = days_with_features.withColumn("features", latest_features)
    return forward_filled.select(
        "ts", "n_stocks", "is_market_day", "features.*", "outcomes"
    )


def with_regimes(days: DataFrame) -> DataFrame:
    """Add a `regime` column by grouping market days into three clusters.

    The most volatile cluster is 'stressed'. Of the other two, the one with the smaller absolute
    trend is 'calm' and the other is 'trending'.
    """
    clustered = with_clusters(
        days.filter("is_market_day").dropna(subset=FEATURES), FEATURES, 3, "ts"
    )
    centroids = clustered.groupBy("cluster_id").agg(
        *(avg(name).alias(name) for name in FEATURES)
    )
    by_volatility = sorted(
        centroids.collect(), key=lambda centroid: centroid.volatility
    )
    ordered_centroids = (
        sorted(by_volatility[:2], key=lambda centroid: abs(centroid.trend))
        + by_volatility[2:]
    )
    regime = lit(None).cast("string")
    for centroid, name in zip(ordered_centroids, ("calm", "trending", "stressed")):
        regime = when(col("cluster_id") == centroid.cluster_id, name).otherwise(regime)
    labelled = days.join(clustered.select("ts", regime.alias("regime")), "ts", "left")
    latest_regime = last("regime", ignorenulls=True).over(CALENDAR.so_far)
    return labelled.select(
        coalesce(latest_regime, lit(UNCLASSIFIED)).alias("regime"), *days.columns
    )


def score_rules_by_regime(days: DataFrame) -> DataFrame:
    """Aggregate daily outcomes by regime and rule."""
    n_measured = F.sum("n_measured")
    scores = (
        days.select("regime", *FEATURES, inline("outcomes"))
        .groupBy("regime", "rule_name")
        .agg(
            count("*").alias("n_days"),
            *(avg(name).alias(name) for name in FEATURES),
            F.sum("n_hits").alias("n_hits"),
            n_measured.alias("n_measured"),
            try_divide(F.sum("total_return"), n_measured).alias("mean_return"),
            try_divide(F.sum("n_wins"), n_measured).alias("win_rate"),
        )
    )
    baseline_return = F.max(when(col("rule_name") == "ALL", col("mean_return")))
    excess_return = col("mean_return") - baseline_return.over(
        Window.partitionBy("regime")
    )
    return scores.withColumn("excess_return", excess_return)
