"""Scheduled stock and coin alerts over incremental inputs, with a ledger of every attempt.

An attempt merges new data, screens the stored bars, publishes the digest, and only then commits
the inputs as processed. Every step before the commit is idempotent, so a crash loses no data.
"""

from collections.abc import Callable
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull
from pyspark.sql.types import StructType

from barsieve.operators.series import get_latest_n_rows, to_price_series
from barsieve.plans.ingest.coins import upsert_history_responses
from barsieve.plans.ingest.stocks import upsert_deliveries, upsert_downloads
from barsieve.plans.prices import (
    read_coin_universe,
    evaluate_listed_symbols,
    read_stock_universe,
    read_stored_prices,
)
from barsieve.plans.screens.alerts import screen_and_store_rejects, publish_digest
from barsieve.profiles import COIN_HISTORY_BARS, EQUITY, PROFILES, Profile
from barsieve.sources.crypto_json import filter_by_market
from barsieve.sources.inputs import InputError, Locations
from barsieve.sources.intake import IncrementalInput
from barsieve.sources.leases import LeaseHeldError, allocate_sequence_number
from barsieve.sources.outputs import Outputs
from barsieve.sources.scratch import spill


def scheduled_alert_run(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    profile: str = EQUITY.name,
    run_date: date | None = None,
) -> DataFrame:
    """Run one attempt of the 'equity' or 'crypto' alert, and return the ledger of all attempts.

    Every unprocessed delivery is merged into the stored bars, regardless of its age. `run_date`
    (default: today in UTC) only sets the digest date. Stock and coin runs may overlap, but if the
    same profile is running in any process, the attempt is logged as 'refused' and changes nothing
    else. Otherwise its status goes from 'running' to 'posted', or to 'quiet' if there are no hits.
    An unfinished attempt is marked 'died' by the profile's next attempt, whose `n_taken` includes
    any rows that the unfinished one consumed.
    """
    if profile not in PROFILES:
        raise InputError(f"the profile must be one of: {', '.join(PROFILES)}")
    outputs = Outputs(spark, output)
    as_of = run_date or datetime.now(timezone.utc).date()
    ledger = outputs.table("run_ledger")
    attempt_no = allocate_sequence_number(spark, outputs.path("attempts"))

    def build_entry(**outcome: object) -> DataFrame:
        values = {
            "attempt_no": attempt_no,
            "profile": profile,
            "as_of": as_of,
            **outcome,
        }
        columns = (lit(value).alias(name) for name, value in values.items())
        return (
            spark.range(0, 1, 1, 1)
            .select(*columns)
            .to(StructType.fromDDL(ledger.schema))
        )

    try:
        with outputs.lease(profile) as verify_lease:
            previous_attempts = ledger.read().filter(col("profile") == profile)
            crashed_attempts = previous_attempts.filter(
                "status = 'running'"
            ).withColumn("status", lit("died"))
            ledger.upsert(build_entry(status="running").union(crashed_attempts))
            n_consumed_total, outcome = _execute_run(
                PROFILES[profile], as_of, data, outputs, verify_lease
            )
            (n_consumed_before,) = previous_attempts.agg(
                zeroifnull(F.sum("n_taken"))
            ).first()
            ledger.upsert(
                build_entry(n_taken=n_consumed_total - n_consumed_before, **outcome)
            )
    except LeaseHeldError:
        ledger.upsert(build_entry(status="refused"))
    return ledger.read()


def _execute_run(
    profile: Profile,
    as_of: date,
    data: Locations,
    outputs: Outputs,
    verify_lease: Callable[[], None],
) -> tuple[int, dict]:
    """Run the alert; return the profile's total consumed rows and this attempt's ledger values."""
    merge_inputs = _merge_stocks if profile == EQUITY else _merge_coins
    sources, prices, universe = merge_inputs(data, outputs)
    hits = screen_and_store_rejects(
        evaluate_listed_symbols(prices, universe, profile), universe, profile, outputs
    )
    verify_lease()
    outbox = publish_digest(hits, profile, as_of, data, outputs)
    digest = outbox.filter((col("profile") == profile.name) & (col("as_of") == as_of))
    verify_lease()
    for source in sources:
        source.commit()
    digest_columns = {
        name: digest.select(name).scalar() for name in ("subject", "body")
    }
    n_hits = hits.count()
    outcome = {
        "status": "posted" if n_hits else "quiet",
        "n_hits": n_hits,
        **digest_columns,
    }
    return sum(source.n_taken() for source in sources), outcome


def _merge_stocks(
    data: Locations, outputs: Outputs
) -> tuple[list[IncrementalInput], DataFrame, DataFrame]:
    deliveries = IncrementalInput(data, outputs, "alerts", "equity_bars")
    downloads = IncrementalInput(data, outputs, "alerts", "equity_downloads")
    if deliveries.has_news:
        upsert_deliveries(deliveries.fresh, outputs)
    if downloads.has_news:
        upsert_downloads(data, outputs, downloads.fresh)
    prices = read_stored_prices(outputs.table("equity_bars"))
    return (
        [deliveries, downloads],
        prices,
        spill(read_stock_universe(outputs.spark, data)),
    )


def _merge_coins(
    data: Locations, outputs: Outputs
) -> tuple[list[IncrementalInput], DataFrame, DataFrame]:
    responses = IncrementalInput(data, outputs, "alerts", "crypto_payloads")
    if responses.has_news:
        upsert_history_responses(responses.fresh, outputs)
    closes = to_price_series(
        filter_by_market(outputs.table("coin_bars").read()), "close"
    )
    # Few daily bars fall outside the lookback, so a pre-shuffle sort to drop them is not worth it.
    prices = get_latest_n_rows(closes.repartition("symbol"), COIN_HISTORY_BARS)
    return [responses], prices, spill(read_coin_universe(outputs.spark, data))
