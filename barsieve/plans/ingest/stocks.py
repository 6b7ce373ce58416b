"""Ingestion jobs for the watchlist, stock bar deliveries and downloaded CSV files."""

from datetime import MAXYEAR, MINYEAR, date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, year

from barsieve.functions.periods import utc_date
from barsieve.plans.prices import read_stock_universe
from barsieve.sources.bar_table import BarTable
from barsieve.sources.equity_bars import detect_bar_changes, deduplicate_bars
from barsieve.sources.equity_csv import (
    parse_and_validate_lines,
    get_valid_bars,
    get_rejected_lines,
)
from barsieve.sources.inputs import Locations, read_input
from barsieve.sources.outputs import Outputs
from barsieve.sources.scratch import spill


def watchlist_load(
    spark: SparkSession, data: Locations, output: str | None = None
) -> DataFrame:
    """Write the distinct watchlist symbols, each with the position of its first occurrence."""
    return Outputs(spark, output).publish("watchlist", read_stock_universe(spark, data))


def equity_bar_store(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Rebuild the bar table from all deliveries, keeping the latest fetch of each bar.

    The table is partitioned by year and bucketed by symbol. The dates only filter the returned rows.
    """
    table = Outputs(spark, output).table("equity_bars")
    table.replace(_bars_from_deliveries(read_input(spark, data, "equity_bars")))
    return table.read(first_day, last_day).drop("outcome")


def equity_csv_ingest(
    spark: SparkSession, data: Locations, output: str | None = None
) -> DataFrame:
    """Write the bars from the downloaded CSV files, and quarantine invalid files and lines."""
    outputs = Outputs(spark, output)
    return outputs.publish("downloaded_bars", _validate_downloads(data, outputs))


def equity_csv_quarantine(
    spark: SparkSession, data: Locations, output: str | None = None
) -> DataFrame:
    """Quarantine invalid downloaded files and lines, and return them with a rejection reason."""
    outputs = Outputs(spark, output)
    _validate_downloads(data, outputs)
    return outputs.table("download_quarantine").read()


def equity_bar_upsert(
    spark: SparkSession, data: Locations, output: str | None = None
) -> DataFrame:
    """Upsert downloaded bars that are new or more recently fetched into the bar table.

    `outcome` records the result of the last upsert that wrote the bar. The job is idempotent:
    rerunning it with the same files writes no bars.
    """
    outputs = Outputs(spark, output)
    upsert_downloads(data, outputs)
    return outputs.table("equity_bars").read()


def get_or_create_bar_table(data: Locations, outputs: Outputs) -> BarTable:
    """Return the bar table, creating it from the deliveries if it does not exist."""
    table = outputs.table("equity_bars")
    if not table.exists():
        upsert_deliveries(read_input(outputs.spark, data, "equity_bars"), outputs)
    return table


def upsert_deliveries(deliveries: DataFrame, outputs: Outputs) -> None:
    """Upsert delivered bars that are new or more recently fetched into the bar table."""
    table = outputs.table("equity_bars")
    if table.exists():
        _upsert_bars(table, spill(deduplicate_bars(deliveries)))
    else:
        table.replace(_bars_from_deliveries(deliveries))


def upsert_downloads(
    data: Locations, outputs: Outputs, subset: DataFrame | None = None
) -> DataFrame:
    """Validate and upsert all downloads, or `subset` if given, and return all their valid bars."""
    table = get_or_create_bar_table(data, outputs)
    incoming = spill(_validate_downloads(data, outputs, subset))
    _upsert_bars(table, incoming)
    return incoming


def _upsert_bars(table: BarTable, incoming: DataFrame) -> None:
    """Upsert bars, comparing them with stored bars only within each symbol's incoming date range.

    Year partitions before the earliest incoming bar are pruned.
    """
    (min_year,) = incoming.agg(year(utc_date(F.min("ts")))).first()
    start_date = (
        date(min_year, 1, 1) if min_year in range(MINYEAR + 1, MAXYEAR) else None
    )
    table.upsert(detect_bar_changes(table.read(start_date, around=incoming), incoming))


def _validate_downloads(
    data: Locations, outputs: Outputs, subset: DataFrame | None = None
) -> DataFrame:
    """Quarantine rejected files and lines from the downloads, and return the valid bars."""
    downloads = (
        read_input(outputs.spark, data, "equity_downloads")
        if subset is None
        else subset
    )
    lines = spill(parse_and_validate_lines(downloads))
    outputs.table("download_quarantine").upsert(get_rejected_lines(lines))
    return get_valid_bars(lines)


def _bars_from_deliveries(deliveries: DataFrame) -> DataFrame:
    return deduplicate_bars(deliveries).withColumn("outcome", lit("unchanged"))
