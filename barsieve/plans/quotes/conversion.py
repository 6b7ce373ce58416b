"""Convert prices quoted in other currencies to the screen's default quote currency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from barsieve.functions.periods import HOUR, add_seconds
from barsieve.operators.graphs import find_shortest_routes
from barsieve.operators.ticks import asof_join
from barsieve.plans.prices import spot_quotes
from barsieve.profiles import DEFAULT_QUOTE_CURRENCY
from barsieve.sources.inputs import Locations
from barsieve.sources.scratch import spill
from barsieve.sources.spot_quotes import PAIR_KEY, get_latest_quotes, deduplicate_quotes


def quotes_in_usd(
    spark: SparkSession, data: Locations, max_rate_age: int = HOUR
) -> DataFrame:
    """Convert each non-USD quote at its quote currency's as-of USD rate, unless the rate is stale.

    `max_rate_age` is in seconds. `rate_seq` identifies the quote that supplied the rate.
    """
    quotes = spot_quotes(spark, data)
    is_usd = col("quote") == DEFAULT_QUOTE_CURRENCY
    non_usd_quotes = deduplicate_quotes(
        quotes.filter(~is_usd), *PAIR_KEY, "ts", "price"
    )
    # Few coins are used as a quote currency, so most of the feed is filtered out before any shuffle.
    currencies = spill(quotes.filter(~is_usd).select("quote").distinct())
    usd_quotes = quotes.filter(is_usd).select(
        col("symbol").alias("quote"), "ts", "seq", "price"
    )
    usd_quotes = usd_quotes.join(currencies, "quote", "left_semi")
    sizing_rows = usd_quotes.select("quote").unionByName(
        quotes.filter(~is_usd).select("quote")
    )

    rates = get_latest_quotes(
        usd_quotes.withColumn("moment", col("ts")), "moment", "quote"
    ).drop("moment")
    joined = asof_join(non_usd_quotes, rates, ["quote"], "rate", sized_by=sizing_rows)
    valid_rate = when(col("ts") <= add_seconds("rate.ts", max_rate_age), col("rate"))
    usd_price = (col("price") * valid_rate.price).alias("usd_price")
    return joined.select(
        *non_usd_quotes.columns, valid_rate.seq.alias("rate_seq"), usd_price
    )


def cross_rate_routes(spark: SparkSession, data: Locations) -> DataFrame:
    """Compute each coin's USD price via its shortest conversion route, or null if it has none."""
    edges = spill(
        get_latest_quotes(spot_quotes(spark, data), *PAIR_KEY).select(
            *PAIR_KEY, "price"
        )
    )
    routes = find_shortest_routes(edges, DEFAULT_QUOTE_CURRENCY).withColumnRenamed(
        "rate", "usd_price"
    )
    coins = (
        edges.filter(col("symbol") != DEFAULT_QUOTE_CURRENCY)
        .select("symbol")
        .distinct()
    )
    return coins.join(routes, "symbol", "left")
