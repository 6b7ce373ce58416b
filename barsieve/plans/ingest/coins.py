"""Ingestion jobs for the coin list, JSON history responses and spot price feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from barsieve.functions.periods import utc_date
from barsieve.plans.prices import read_coin_universe
from barsieve.profiles import DEFAULT_QUOTE_CURRENCY
from barsieve.sources.crypto_json import (
    audit_payloads,
    records_to_bars,
    parse_and_validate_payloads,
    deduplicate_history,
    get_rejected_payloads,
    get_valid_records,
)
from barsieve.sources.inputs import Locations, read_input
from barsieve.sources.outputs import Outputs
from barsieve.sources.scratch import spill
from barsieve.sources.spot_quotes import get_rejected_quotes, get_valid_quotes


def coin_list_load(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    quote: str = DEFAULT_QUOTE_CURRENCY,
) -> DataFrame:
    """Write the pairs to screen: one row per coin, with its list position and quote currency."""
    pairs = read_coin_universe(spark, data).withColumn("quote", lit(quote))
    return Outputs(spark, output).publish("coin_pairs", pairs)


def crypto_history_ingest(
    spark: SparkSession, data: Locations, output: str | None = None
) -> DataFrame:
    """Write the latest bar version per market and timestamp; quarantine responses with no bars."""
    outputs = Outputs(spark, output)
    parsed_payloads = spill(
        parse_and_validate_payloads(read_input(spark, data, "crypto_payloads"))
    )
    outputs.table("payload_quarantine").upsert(get_rejected_payloads(parsed_payloads))
    return outputs.publish(
        "crypto_bars", records_to_bars(get_valid_records(parsed_payloads))
    )


def crypto_payload_audit(spark: SparkSession, data: Locations) -> DataFrame:
    """Assign a status to each history response to identify requests that need a retry.

    The status is 'missing', 'malformed', 'no_data', 'flawed' (invalid or duplicate records, or
    missing closes) or 'ok'.
    """
    return audit_payloads(read_input(spark, data, "crypto_payloads"))


def quote_ingest(
    spark: SparkSession, data: Locations, output: str | None = None
) -> DataFrame:
    """Write valid, deduplicated spot quotes partitioned by UTC date, and quarantine invalid ones."""
    outputs = Outputs(spark, output)
    raw_quotes = read_input(spark, data, "spot_quotes")
    outputs.table("quote_quarantine").replace(get_rejected_quotes(raw_quotes))
    quotes = (
        get_valid_quotes(raw_quotes).distinct().withColumn("quote_date", utc_date("ts"))
    )
    return outputs.publish("quotes", quotes, partition_by=["quote_date"])


def quote_quarantine(
    spark: SparkSession, data: Locations, output: str | None = None
) -> DataFrame:
    """Quarantine spot quotes with no timestamp or no valid price, for follow-up with the exchange."""
    rejected_quotes = get_rejected_quotes(read_input(spark, data, "spot_quotes"))
    return Outputs(spark, output).publish("quote_quarantine", rejected_quotes)


def upsert_history_responses(payloads: DataFrame, outputs: Outputs) -> None:
    """Upsert bars from history responses into `coin_bars`, keeping the latest version of each."""
    parsed_payloads = spill(parse_and_validate_payloads(payloads))
    table = outputs.table("coin_bars")
    outputs.table("payload_quarantine").upsert(get_rejected_payloads(parsed_payloads))
    records = get_valid_records(parsed_payloads)
    existing = table.read().join(
        records.select(*table.key), list(table.key), "left_semi"
    )
    # Few bars have multiple versions, so map-side deduplication is not worth the extra sort.
    table.upsert(
        deduplicate_history(existing.unionByName(records).repartition(*table.key))
    )
