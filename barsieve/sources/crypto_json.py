"""Parse raw JSON responses to crypto price history requests.

Payloads are parsed as Spark's VARIANT type, which preserves the JSON type of every value. With a
typed `from_json`, one mismatched element would null out the whole array, and quoted numbers would
be indistinguishable from JSON numbers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    regexp_replace,
    schema_of_variant,
    struct,
    timestamp_seconds,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from barsieve.functions.numbers import finite_or_null, is_true
from barsieve.functions.picks import max_struct
from barsieve.profiles import DEFAULT_EXCHANGE, DEFAULT_QUOTE_CURRENCY
from barsieve.sources.parsing import with_columns_no_pushdown

MARKET_KEY = ("symbol", "quote", "exchange", "timeframe")
RECORD_VALUE_COLUMNS = ("open", "high", "low", "close", "volume")
RECORDS_PATH = "$.Data.Data"

# 2100-01-01 in epoch seconds. Larger values, such as epoch milliseconds, are treated as invalid.
MAX_EPOCH_SECONDS = 4_102_444_800


def filter_by_market(
    df: DataFrame,
    quote: str = DEFAULT_QUOTE_CURRENCY,
    timeframe: str = "day",
    exchange: str = DEFAULT_EXCHANGE,
) -> DataFrame:
    """Filter payloads or bars by quote currency, timeframe and exchange. Apply before parsing."""
    return df.filter(in_market(quote, timeframe, exchange))


def in_market(
    quote: str = DEFAULT_QUOTE_CURRENCY,
    timeframe: str = "day",
    exchange: str = DEFAULT_EXCHANGE,
) -> Column:
    matches_exchange = col("exchange") == exchange
    if exchange == DEFAULT_EXCHANGE:
        matches_exchange |= col("exchange").isNull()
    return (col("quote") == quote) & (col("timeframe") == timeframe) & matches_exchange


def parse_history_records(
    payloads: DataFrame, value_columns: Sequence[str] = RECORD_VALUE_COLUMNS
) -> DataFrame:
    """Return one row per record with a valid timestamp, extracting the numeric `value_columns`."""
    request_columns = [name for name in payloads.columns if name != "payload"]
    return get_valid_records(
        _explode_records(
            _with_parsed_records(payloads, value_columns),
            request_columns,
            value_columns,
        )
    )


def parse_and_validate_payloads(
    payloads: DataFrame,
    value_columns: Sequence[str] = RECORD_VALUE_COLUMNS,
    payload_filter: Column | None = None,
) -> DataFrame:
    """Parse each payload once for use by both `get_valid_records` and `get_rejected_payloads`.

    If `payload_filter` is given, records are extracted only from matching payloads.
    """
    has_bar = exists(
        "records",
        lambda bar: isnotnull(_valid_epoch_or_null(_variant_to_long(bar.time))),
    )
    reason = when(~is_true(has_bar), _empty_payload_reason())
    validated_df = _with_parsed_records(payloads, value_columns).withColumn(
        "reason", reason
    )
    should_explode = (
        isnull("reason")
        if payload_filter is None
        else isnull("reason") & payload_filter
    )
    request_columns = [name for name in payloads.columns if name != "payload"]
    parsed_df = validated_df.withColumn("records", when(should_explode, col("records")))
    return _explode_records(parsed_df, [*request_columns, "reason"], value_columns)


def get_valid_records(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(isnotnull("ts")).drop("reason")


def get_rejected_payloads(validated_df: DataFrame) -> DataFrame:
    """Return the requests whose payload contained no valid bars, with the rejection reason."""
    return (
        validated_df.filter(isnotnull("reason"))
        .select("request_id", "symbol", "reason")
        .distinct()
    )


def deduplicate_history(
    records: DataFrame,
    value_columns: Sequence[str] = RECORD_VALUE_COLUMNS,
    keys: Sequence[str] = MARKET_KEY,
) -> DataFrame:
    """Keep the latest record per market and `ts`, by fetch time, then request ID, then position."""
    latest_record = max_struct("fetched_at", "request_id", "record_no", *value_columns)
    return (
        records.groupBy("ts", *keys)
        .agg(latest_record.alias("winner"))
        .select(*keys, "ts", "winner.*")
    )


def parse_history_bars(
    payloads: DataFrame, value_columns: Sequence[str] = RECORD_VALUE_COLUMNS
) -> DataFrame:
    """Parse payloads into deduplicated bars, each with its source request ID."""
    return records_to_bars(
        parse_history_records(payloads, value_columns), value_columns
    )


def records_to_bars(
    records: DataFrame, value_columns: Sequence[str] = RECORD_VALUE_COLUMNS
) -> DataFrame:
    return deduplicate_history(records, value_columns).select(
        *MARKET_KEY, "ts", *value_columns, "request_id"
    )


def audit_payloads(payloads: DataFrame) -> DataFrame:
    """Compute each payload's status, record counts and time range without a shuffle."""

    def parse_record(record: Column) -> Column:
        time = _variant_to_long(record.time)
        close = _variant_to_double(record.close)
        return struct(time.alias("time"), close.alias("close"))

    bars = F.filter(
        transform("records", parse_record),
        lambda bar: isnotnull(_valid_epoch_or_null(bar.time)),
    )
    counts = {
        "n_records": _array_size_or_zero("records"),
        "n_bars": _array_size_or_zero(array_distinct("bars.time")),
    }
    counts_df = (
        _with_parsed_records(payloads, ["close"])
        .withColumn("bars", bars)
        .withColumns(counts)
    )
    has_missing_close = exists("bars", lambda bar: isnull(finite_or_null(bar.close)))
    status = (
        when(col("n_bars") == 0, _empty_payload_reason())
        .when((col("n_bars") < col("n_records")) | has_missing_close, "flawed")
        .otherwise("ok")
    )
    return counts_df.select(
        "request_id",
        "symbol",
        status.alias("status"),
        *counts,
        timestamp_seconds(array_min("bars.time")).alias("first_ts"),
        timestamp_seconds(array_max("bars.time")).alias("last_ts"),
    )


def _explode_records(
    parsed_df: DataFrame, request_columns: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Return one row per record, or per payload with no records. `ts` is null for invalid times."""
    # The outer explode also stops the optimizer from inferring a filter that reparses each payload.
    records = parsed_df.select(
        *request_columns, posexplode_outer("records").alias("record_no", "record")
    )
    record = col("record")
    fields = {
        "time": _variant_to_long(record.time),
        **{c: _variant_to_double(record[c]) for c in value_columns},
    }
    normalized_columns = {
        "exchange": coalesce("exchange", lit(DEFAULT_EXCHANGE)),
        "ts": timestamp_seconds(_valid_epoch_or_null(col("time"))),
        **{name: finite_or_null(col(name)) for name in value_columns},
    }
    return (
        with_columns_no_pushdown(records, fields)
        .withColumns(normalized_columns)
        .drop("record", "time")
    )


def _with_parsed_records(
    payloads: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    """Add the parsed `document` (null unless the payload is well-formed JSON) and its `records`."""
    # JSON allows duplicate keys; the last value is kept. Spark only exposes this per session.
    payloads.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    # Rewrite -0 as -0.0, or it would be parsed as the integer 0 and accepted as a timestamp.
    text = col("payload")
    normalized_text = regexp_replace(text, r"-0(?<![eE]-0)(?![.\deE])", "-0.0")
    text = when(text.contains("-0"), normalized_text).otherwise(text)

    # The parser ignores text after the first value, so wrap the payload in an array with a hash
    # sentinel. The sentinel is the second element only if the payload is exactly one JSON value.
    wrapped_df = payloads.withColumn("seal", xxhash64("payload")).withColumn(
        "wrapped", try_parse_json(concat(lit("["), text, lit(","), "seal", lit("]")))
    )
    is_well_formed = try_variant_get("wrapped", "$[1]", "bigint") == col("seal")

    fields_ddl = ", ".join(f"`{name}` variant" for name in ("time", *value_columns))
    path = RECORDS_PATH.replace("$", "$[0]")
    return wrapped_df.withColumn(
        "document", when(is_well_formed, col("wrapped"))
    ).withColumn(
        "records", try_variant_get("document", path, f"array<struct<{fields_ddl}>>")
    )


def _empty_payload_reason() -> Column:
    reason = when(~is_true(col("payload") != ""), "missing")
    return reason.when(isnull("document"), "malformed").otherwise("no_data")


def _valid_epoch_or_null(seconds: Column) -> Column:
    return when(seconds.between(0, MAX_EPOCH_SECONDS), seconds)


def _variant_to_long(value: Column) -> Column:
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def _variant_to_double(value: Column) -> Column:
    """Cast a JSON number to double, excluding strings and booleans that a plain cast accepts."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def _array_size_or_zero(array: Column | str) -> Column:
    return coalesce(array_size(array), lit(0)).cast("long")
