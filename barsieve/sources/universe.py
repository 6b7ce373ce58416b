"""The ordered lists of symbols to screen. A universe has one row per `symbol`, with its `pos`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    count,
    explode,
    instr,
    length,
    lit,
    min_by,
    regexp_extract,
    split,
    struct,
    substring,
    when,
)

FIRST_TOKEN_PATTERN = r"\P{IsWhite_Space}+"


def _parse_listings(lines_df: DataFrame) -> DataFrame:
    """Parse `symbol` from each non-blank line's first token, which is the only reliable one."""
    symbol = regexp_extract("line", FIRST_TOKEN_PATTERN, 0)
    return lines_df.withColumn("symbol", symbol).filter(col("symbol") != "")


def watchlist_symbols(lines_df: DataFrame) -> DataFrame:
    """Return each watchlist symbol with its first line number and its line count."""
    return (
        _parse_listings(lines_df)
        .groupBy("symbol")
        .agg(F.min("line_no").alias("pos"), count("*").alias("n_lines"))
    )


def watchlist_sectors(lines_df: DataFrame, sectors_df: DataFrame) -> DataFrame:
    """Return each watchlist symbol with the leftmost sector name in its first line, or ''.

    Ties on position go to the longest name. Each line is only matched against sectors whose first
    character it contains, which turns the substring search into an equi-join.
    """
    first_lines_df = (
        _parse_listings(lines_df)
        .groupBy("symbol")
        .agg(min_by("line", "line_no").alias("line"))
    )
    # The extra empty-string key ensures that every line keeps a row even if no sector matches.
    join_keys = array_union(split("line", ""), array(lit("")))
    match_pos = instr(col("line"), col("sector"))
    sector_match = struct(
        match_pos.alias("at"), (-length("sector")).alias("shortness"), "sector"
    )
    return (
        first_lines_df.withColumn("initial", explode(join_keys))
        .join(
            sectors_df.withColumn("initial", substring("sector", 1, 1)),
            "initial",
            "left",
        )
        .groupBy("symbol")
        .agg(F.min(when(match_pos > 0, sector_match)).alias("mention"))
        .select("symbol", coalesce("mention.sector", lit("")).alias("sector"))
    )


def coin_symbols(coin_list_df: DataFrame) -> DataFrame:
    """Return each distinct coin symbol with its first position in the list."""
    return coin_list_df.groupBy("symbol").agg(F.min("pos").alias("pos"))


def create_universe(spark: SparkSession, symbols: Sequence[str]) -> DataFrame:
    """Create a universe from a small in-memory list, with 1-based positions in the given order."""
    rows = list(enumerate(symbols, start=1))
    return coin_symbols(spark.createDataFrame(rows, "pos bigint, symbol string"))


def join_universe(df: DataFrame, universe_df: DataFrame) -> DataFrame:
    """Keep the rows whose symbol is in the universe and add its position, `pos`."""
    return df.join(universe_df.select("symbol", "pos"), "symbol")
