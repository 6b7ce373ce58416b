"""Process multiple alert subscriptions in one run."""

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_intersect,
    broadcast,
    col,
    explode,
    lit,
    map_values,
    nullifzero,
    row_number,
    struct,
    xxhash64,
)

from barsieve.functions.numbers import is_true
from barsieve.operators.digest import (
    render_digest_body,
    collect_layout,
    collect_symbol_lists,
    with_recovery_sections,
)
from barsieve.operators.joins import lookup_join
from barsieve.operators.screening import (
    flag_names,
    evaluate_latest,
    find_unscreenable_symbols,
)
from barsieve.operators.series import BARS
from barsieve.plans.prices import (
    read_coin_universe,
    read_listed_stock_prices,
    read_stock_universe,
)
from barsieve.plans.screens.alerts import get_last_fetch_date
from barsieve.profiles import CRYPTO, DEFAULT_EXCHANGE, EQUITY, Profile
from barsieve.sources.crypto_json import (
    MARKET_KEY,
    deduplicate_history,
    parse_history_records,
)
from barsieve.sources.inputs import Locations, read_input
from barsieve.sources.outputs import Outputs
from barsieve.sources.scratch import spill
from barsieve.subscriptions import (
    DEFAULT_SUBSCRIPTIONS,
    Subscription,
    read_subscriptions,
)

VENUE_KEY = ["quote", "exchange", "timeframe"]


def alert_subscriptions_run(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    subscriptions: str | Sequence[Subscription] | None = None,
) -> DataFrame:
    """Write a digest to `subscription_outbox` for each subscription with a hit on its signals.

    `subscriptions` is a list or a JSON file path, and defaults to `DEFAULT_SUBSCRIPTIONS`.
    Subscriptions that read the same bars share one screen, and each API response is parsed once.
    A run overwrites or deletes only its own entries. Symbols that cannot be screened are written to
    `subscription_rejected`. A run is refused while another holds the lease on the same output folder.
    """
    if isinstance(subscriptions, str):
        subscriptions = read_subscriptions(subscriptions)
    subscriptions = DEFAULT_SUBSCRIPTIONS if subscriptions is None else subscriptions
    if len({subscription.name for subscription in subscriptions}) < len(subscriptions):
        raise ValueError("two subscriptions have the same name")

    outputs = Outputs(spark, output)
    outbox = outputs.table("subscription_outbox")
    with outputs.lease("subscriptions") as verify_lease:
        results = [
            _process_subscriptions(spark, data, profile, profile_subscriptions)
            for profile in (EQUITY, CRYPTO)
            if (
                profile_subscriptions := [
                    subscription
                    for subscription in subscriptions
                    if subscription.profile == profile.name
                ]
            )
        ]
        if results:
            outbox_keys, digests, rejected = (
                reduce(DataFrame.unionByName, dfs) for dfs in zip(*results)
            )
            verify_lease()
            outputs.table("subscription_rejected").upsert(rejected, clear=outbox_keys)
            outbox.upsert(digests, clear=outbox_keys)
    return outbox.read()


def _process_subscriptions(
    spark: SparkSession,
    data: Locations,
    profile: Profile,
    subscriptions: list[Subscription],
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the outbox keys, digests and rejected symbols for one profile's subscriptions."""
    subscriptions_df = _subscriptions_to_df(spark, subscriptions)
    if profile is EQUITY:
        universe = read_stock_universe(spark, data)
        raw_input = read_input(spark, data, "equity_bars")
        prices = read_listed_stock_prices(spark, data)
        join_keys = ["profile"]
    else:
        universe = read_coin_universe(spark, data)
        raw_input = read_input(spark, data, "crypto_payloads")
        prices = _get_coin_closes(raw_input, universe, subscriptions_df)
        join_keys = ["profile", *VENUE_KEY]
    profile_name = lit(profile.name)
    as_of = lit(get_last_fetch_date(raw_input)).cast("date")
    # Safe to broadcast: the subscriptions are passed as a list, so they already fit on the driver.
    subscriptions_df = broadcast(
        subscriptions_df.withColumns(
            {"view": xxhash64(*join_keys, "n_bars"), "as_of": as_of}
        )
    )
    views = broadcast(subscriptions_df.select(*join_keys, "view", "n_bars").distinct())
    combined_profile = profile.choosing(
        [signal for subscription in subscriptions for signal in subscription.signals]
    )
    latest_bars = spill(
        _screen_views(
            prices.withColumn("profile", profile_name).join(views, join_keys),
            combined_profile,
        )
    )

    evaluated_bars = latest_bars.join(subscriptions_df.drop("n_bars"), "view")
    hits = evaluated_bars.withColumn(
        "signal", explode(array_intersect("signals", "hits"))
    )
    sections = with_recovery_sections(read_input(spark, data, "digest_sections"))
    selected_sections = sections.join(subscriptions_df, "profile").filter(
        array_contains("signals", col("signal"))
    )
    layouts = selected_sections.groupBy("subscription").agg(
        collect_layout().alias("layout")
    )
    digests = collect_symbol_lists(hits, "subscription", "as_of").join(
        layouts, "subscription", "left"
    )
    n_hits = aggregate(
        map_values("lists").n_symbols, lit(0).cast("long"), lambda acc, x: acc + x
    )
    digest_columns = {
        "n_hits": n_hits,
        "subject": lit(profile.subject),
        "body": render_digest_body(),
    }

    subscription_names = explode(
        lit([subscription.name for subscription in subscriptions])
    )
    subscription_symbols = universe.select(
        "symbol", subscription_names.alias("subscription")
    )
    rejected = find_unscreenable_symbols(
        subscription_symbols, evaluated_bars, profile, "subscription"
    )
    return (
        subscriptions_df.select("subscription", "as_of"),
        digests.withColumns(digest_columns),
        rejected,
    )


def _subscriptions_to_df(
    spark: SparkSession, subscriptions: list[Subscription]
) -> DataFrame:
    rows = [
        vars(subscription) | {"n_bars": subscription.n_bars or 0}
        for subscription in subscriptions
    ]
    arrow_table = pa.Table.from_pylist(rows).rename_columns({"name": "subscription"})
    return spark.createDataFrame(arrow_table).withColumn("n_bars", nullifzero("n_bars"))


def _get_coin_closes(
    payloads: DataFrame, universe: DataFrame, subscriptions_df: DataFrame
) -> DataFrame:
    responses = payloads.fillna({"exchange": DEFAULT_EXCHANGE}).join(
        broadcast(subscriptions_df), VENUE_KEY, "left_semi"
    )
    records = parse_history_records(
        lookup_join(responses, universe, ["symbol"]), ["close"]
    )
    closes = deduplicate_history(records, ["close"], keys=[*MARKET_KEY, "pos"])
    return closes.select(*MARKET_KEY, "pos", "ts", col("close").alias("price"))


def _screen_views(prices: DataFrame, profile: Profile) -> DataFrame:
    """Return the `hits` on each series' latest bar, with one series per (symbol, view) pair."""
    series = prices.select(
        struct("symbol", "view").alias("symbol"), "pos", "ts", "price", "n_bars"
    )
    is_outside_lookback = is_true(row_number().over(BARS.newest_first) > col("n_bars"))
    bars = (
        series.withColumn("too_old", is_outside_lookback)
        .filter(~col("too_old"))
        .drop("too_old", "n_bars")
    )
    return evaluate_latest(bars, profile).select(
        "symbol.*",
        "pos",
        col("bar_no").alias("n_bars"),
        flag_names(profile.signals).alias("hits"),
    )
