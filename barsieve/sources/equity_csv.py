"""Parse downloaded CSV files of daily stock bars.

The format is strict: no quoting, no padding, and every file must have its own header.
Lines are validated independently, so a malformed line does not invalidate the rest of the file.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_remove,
    coalesce,
    col,
    get,
    lit,
    nullif,
    posexplode_outer,
    size,
    split,
    struct,
    when,
)

from barsieve.functions.numbers import finite_or_null
from barsieve.functions.periods import utc_midnight
from barsieve.functions.picks import max_struct
from barsieve.sources.inputs import BAR_VALUE_COLUMNS
from barsieve.sources.parsing import with_columns_no_pushdown

# Required CSV headers, keyed by their column names in the bar table.
CSV_COLUMN_NAMES = {
    "date": "Date",
    "open": "Open",
    "high": "High",
    "low": "Low",
    "close": "Close",
    "adj_close": "Adj Close",
    "volume": "Volume",
}

DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
NUMBER_PATTERN = r"\A(-?[0-9]+(\.[0-9]+)?|null|)\z"


def parse_and_validate_lines(downloads: DataFrame) -> DataFrame:
    """Return one row per data line or invalid file, with `reason` set on rejected rows."""
    fields = {name: get("fields", col(f"layout.{name}")) for name in CSV_COLUMN_NAMES}
    raw_date = col("date")
    lines = (
        _lines_with_layout(downloads)
        .withColumn("fields", split("line", ","))
        .withColumns(fields)
        .withColumn(
            "date", when(raw_date.rlike(DATE_PATTERN), raw_date.try_cast("date"))
        )
    )
    has_valid_numbers = reduce(
        operator.and_, (col(name).rlike(NUMBER_PATTERN) for name in BAR_VALUE_COLUMNS)
    )
    reason = (
        when(col("line").isNull(), "no_body")
        .when(col("layout").isNull(), "bad_header")
        .when(size("fields") != col("layout.width"), "field_count")
        .when(col("date").isNull(), "bad_date")
        .when(~has_valid_numbers, "bad_number")
    )
    return with_columns_no_pushdown(lines, {"reason": reason}).select(
        "download_id",
        "line_no",
        "symbol",
        "reason",
        "line",
        "fetched_at",
        utc_midnight(col("date")).alias("ts"),
        *(
            finite_or_null(col(name).try_cast("double")).alias(name)
            for name in BAR_VALUE_COLUMNS
        ),
    )


def get_valid_bars(lines: DataFrame) -> DataFrame:
    """Return the latest valid bar per symbol and day, by fetch time, download ID, then line."""
    latest_record = max_struct(
        "fetched_at", "download_id", "line_no", *BAR_VALUE_COLUMNS
    )
    return (
        lines.filter(col("reason").isNull())
        .groupBy("symbol", "ts")
        .agg(latest_record.alias("winner"))
        .select("symbol", "ts", "winner.*")
        .select("symbol", "ts", *BAR_VALUE_COLUMNS, "fetched_at", "download_id")
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    rejected_lines = lines.filter(col("reason").isNotNull())
    return rejected_lines.select("download_id", "line_no", "symbol", "reason", "line")


def _lines_with_layout(downloads: DataFrame) -> DataFrame:
    """Explode files into non-empty data lines, each with its file's header layout.

    A file without a valid header yields only its first line, which is null if the file is empty.
    """
    files = (
        downloads.withColumn("lines", split(nullif("body", lit("")), r"\r?\n"))
        .withColumn("header", split(get("lines", 0), ","))
        .withColumn("layout", _parse_header(col("header")))
    )
    lines = files.select(
        "download_id", "symbol", "fetched_at", "layout", posexplode_outer("lines")
    ).withColumns(
        {"line_no": coalesce("pos", lit(0)).cast("long") + 1, "line": col("col")}
    )
    is_header = col("line_no") == 1
    is_data = ~is_header & (col("line") != "")
    return lines.filter(when(col("layout").isNull(), is_header).otherwise(is_data))


def _parse_header(header: Column) -> Column:
    """Return the field count and column indices.

    The result is null unless every required header appears exactly once.
    """
    n_fields = size(header)
    appears_once = (
        size(array_remove(header, csv_name)) == n_fields - 1
        for csv_name in CSV_COLUMN_NAMES.values()
    )
    indices = (
        (array_position(header, csv_name) - 1).cast("int").alias(name)
        for name, csv_name in CSV_COLUMN_NAMES.items()
    )
    return when(
        reduce(operator.and_, appears_once), struct(n_fields.alias("width"), *indices)
    )
