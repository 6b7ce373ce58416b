"""Schemas, path resolution and readers for the raw inputs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barsieve.sources.parsing import ensure_min_partitions
from barsieve.sources.text_files import read_download_files, read_numbered_lines

# Either a directory containing `<input name>.parquet` for every input, or a name-to-path mapping.
Locations = str | Mapping[str, str]

BAR_VALUE_COLUMNS = ("open", "high", "low", "close", "adj_close", "volume")

SCHEMAS = {
    "watchlist_lines": "line_no bigint, line string",
    "sector_names": "sector string",
    "equity_bars": (
        "symbol string, ts timestamp, open double, high double, low double, close double, "
        "adj_close double, volume double, fetched_at timestamp"
    ),
    "equity_downloads": "download_id bigint, symbol string, fetched_at timestamp, body string",
    "coin_list": "pos bigint, symbol string",
    "crypto_payloads": (
        "request_id bigint, symbol string, quote string, exchange string, timeframe string, "
        "fetched_at timestamp, payload string"
    ),
    "spot_quotes": (
        "seq bigint, symbol string, quote string, exchange string, ts timestamp, price double, "
        "received_at timestamp"
    ),
    "digest_sections": (
        "section_no bigint, profile string, signal string, title string, hint string, "
        "caption string"
    ),
}

# Deduplication keys for each input.
INPUT_KEYS = {
    "equity_bars": ["symbol", "ts", "fetched_at"],
    "equity_downloads": ["download_id"],
    "crypto_payloads": ["request_id"],
    "spot_quotes": ["seq"],
}

# ID column for each input that stores one unparsed document per row.
DOCUMENT_ID_COLUMNS = {
    "equity_downloads": "download_id",
    "crypto_payloads": "request_id",
}


class InputError(ValueError):
    """Raised when an input has no configured location or is missing a required column."""


def resolve_input_path(locations: Locations, name: str) -> str:
    if not isinstance(locations, Mapping):
        return f"{locations}/{name}.parquet"
    if name not in locations:
        raise InputError(f"no location was given for the input {name}")
    return str(locations[name])


def read_input(spark: SparkSession, locations: Locations, name: str) -> DataFrame:
    """Read an input with its declared schema.

    The file extension determines the format: `.csv`, `.orc`, otherwise Parquet. Two inputs also
    accept their original source format: the watchlist as a `.txt` file, and the downloads as a
    glob of `<symbol>.csv` files.
    """
    location = resolve_input_path(locations, name)
    extension = location.rstrip("/").rpartition(".")[2].lower()
    if (name, extension) == ("watchlist_lines", "txt"):
        return read_numbered_lines(spark, location)
    if (name, extension) == ("equity_downloads", "csv"):
        return read_download_files(spark, location)

    if extension == "csv":
        return _read_csv(spark, location, name)
    file_format = "orc" if extension == "orc" else "parquet"
    require_columns(name, spark.read.load(location, file_format).columns, location)
    df = spark.read.load(location, file_format, SCHEMAS[name])
    return (
        ensure_min_partitions(df, DOCUMENT_ID_COLUMNS[name])
        if name in DOCUMENT_ID_COLUMNS
        else df
    )


def require_columns(name: str, actual_columns: list[str], location: str) -> None:
    """Raise `InputError` for missing columns, which Spark would silently fill with nulls."""
    missing = [
        column
        for column in StructType.fromDDL(SCHEMAS[name]).names
        if column not in actual_columns
    ]
    if missing:
        raise InputError(f"{location} lacks the required columns: {', '.join(missing)}")


def _read_csv(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read CSV files that share a header, normalizing provider column names like `Adj Close`."""
    headers = spark.read.csv(location, header=True).columns
    columns = [
        "ts" if header == "Date" else header.lower().replace(" ", "_")
        for header in headers
    ]
    require_columns(name, columns, location)
    declared_schema = StructType.fromDDL(SCHEMAS[name])
    file_schema = StructType()
    for header, column in zip(headers, columns):
        file_schema.add(
            header,
            (
                declared_schema[column].dataType
                if column in declared_schema.names
                else "string"
            ),
        )
    reader = spark.read.options(
        header=True, enforceSchema=False, timeZone="UTC", escape='"'
    )
    return (
        reader.csv(location, file_schema).toDF(*columns).select(*declared_schema.names)
    )
