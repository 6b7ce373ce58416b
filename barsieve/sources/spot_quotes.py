"""The spot price feed. A redelivered quote is an exact duplicate row, including `seq`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from barsieve.functions.numbers import is_true
from barsieve.functions.picks import max_struct
from barsieve.profiles import DEFAULT_EXCHANGE

PAIR_KEY = ("symbol", "quote")
MARKET_KEY = (*PAIR_KEY, "exchange")


def _has_valid_price() -> Column:
    # Plain comparisons allow predicate pushdown. Spark orders NaN above infinity, so NaN fails too.
    return (col("price") > 0) & (col("price") < float("inf"))


def get_valid_quotes(quotes_df: DataFrame) -> DataFrame:
    """Return quotes with a timestamp and a finite, positive price, defaulting null exchanges.

    Duplicates are not removed: they do not affect the latest, minimum or maximum quote, so those
    aggregations can skip the shuffle in `deduplicate_quotes`.
    """
    valid_df = quotes_df.filter(col("ts").isNotNull() & _has_valid_price())
    return valid_df.withColumn("exchange", coalesce("exchange", lit(DEFAULT_EXCHANGE)))


def deduplicate_quotes(quotes_df: DataFrame, *columns: str) -> DataFrame:
    """Select `seq` and the given columns, dropping duplicate quotes.

    Duplicates match in every column, so a hash aggregate can partially deduplicate them map-side.
    """
    return quotes_df.select("seq", *columns).distinct()


def get_rejected_quotes(quotes_df: DataFrame) -> DataFrame:
    """Return the distinct quotes that `get_valid_quotes` rejects, each with a `reason`."""
    reason = when(col("ts").isNull(), "no_time").when(
        ~is_true(_has_valid_price()), "bad_price"
    )
    return (
        quotes_df.withColumn("reason", reason)
        .filter(col("reason").isNotNull())
        .distinct()
    )


def get_latest_quotes(quotes_df: DataFrame, *key_cols: str) -> DataFrame:
    """Return `ts`, `seq` and `price` of the latest quote per key by event time, not arrival."""
    latest_quote = max_struct("ts", "seq", "price").alias("last")
    return quotes_df.groupBy(*key_cols).agg(latest_quote).select(*key_cols, "last.*")
