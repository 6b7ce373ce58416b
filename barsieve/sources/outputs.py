"""The jobs' output folder and the definitions of its incrementally updated tables."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barsieve.sources import leases
from barsieve.sources.bar_table import BarTable
from barsieve.sources.inputs import SCHEMAS
from barsieve.sources.logs import BlockLog, PartitionedLog
from barsieve.sources.scratch import new_scratch_path
from barsieve.sources.tables import StoredTable

_SIGNALS_SCHEMA = "signal string, symbol string, pos bigint, ts timestamp"
_MARKET_FIELDS = "symbol string, quote string, exchange string"
_TICK_TYPE = "struct<ts timestamp, seq bigint, price double>"
_INDICATORS_SCHEMA = (
    "symbol string, ts timestamp, price double, sma_50 double, sma_100 double, sma_150 double, "
    "sma_200 double, ema_50 double, ema_100 double, ema_150 double, ema_200 double, rsi double"
)
_MESSAGE_FIELDS = "subject string, body string"
_STREAMED_DIGESTS_SCHEMA = (
    f"profile string, as_of date, n_hits bigint, n_new bigint, {_MESSAGE_FIELDS}"
)

COIN_CLOSES_SCHEMA = (
    "symbol string, ts timestamp, close double, fetched_at timestamp, request_id bigint, "
    "record_no int"
)
SEEN_QUOTES_SCHEMA = "received_at timestamp, seq bigint, batch_id bigint"

# Schema and upsert key by table name; tables without a key use appends. An upsert replaces all
# rows for a key, so keying the signals by symbol alone removes a symbol's stale signals.
INCREMENTAL_TABLES = {
    "equity_bars": (f"{SCHEMAS['equity_bars']}, outcome string", ("symbol", "ts")),
    "equity_indicators": (_INDICATORS_SCHEMA, ("symbol", "ts")),
    "renewed_indicators": (_INDICATORS_SCHEMA, ()),
    "download_quarantine": (
        "download_id bigint, line_no bigint, symbol string, reason string, line string",
        ("download_id", "line_no"),
    ),
    "payload_quarantine": (
        "request_id bigint, symbol string, reason string",
        ("request_id",),
    ),
    "equity_signals": (_SIGNALS_SCHEMA, ("symbol",)),
    "crypto_signals": (_SIGNALS_SCHEMA, ("symbol",)),
    "screened_stocks": ("symbol string, pos bigint", ()),
    "equity_signal_changes": (
        "signal string, symbol string, pos bigint, status string, old_ts timestamp, "
        "new_ts timestamp",
        (),
    ),
    "equity_runs": (
        f"run_no int, as_of date, n_hits bigint, n_new bigint, n_dropped bigint, {_MESSAGE_FIELDS}, "
        "inputs_id bigint",
        (),
    ),
    "run_ledger": (
        "attempt_no int, profile string, as_of date, status string, n_taken bigint, "
        f"n_hits bigint, {_MESSAGE_FIELDS}",
        ("attempt_no",),
    ),
    "outbox": (f"profile string, as_of date, {_MESSAGE_FIELDS}", ("profile", "as_of")),
    "stream_outbox/equity": (_STREAMED_DIGESTS_SCHEMA, ("profile", "as_of")),
    "stream_outbox/crypto": (_STREAMED_DIGESTS_SCHEMA, ("profile", "as_of")),
    "subscription_outbox": (
        f"subscription string, as_of date, n_hits bigint, {_MESSAGE_FIELDS}",
        ("subscription", "as_of"),
    ),
    "subscription_rejected": (
        "subscription string, symbol string, n_bars bigint, reason string",
        ("subscription",),
    ),
    "latest_quotes": (
        f"{_MARKET_FIELDS}, seq bigint, ts timestamp, price double",
        ("symbol", "quote"),
    ),
    "hourly_bars": (
        f"{_MARKET_FIELDS}, bar_ts timestamp, first_quote {_TICK_TYPE}, last_quote {_TICK_TYPE}, high double, "
        "low double, n_quotes bigint",
        ("symbol", "quote", "exchange", "bar_ts"),
    ),
    "feed_sessions": (
        f"{_MARKET_FIELDS}, first_ts timestamp, last_ts timestamp, n_quotes bigint",
        ("symbol", "quote", "exchange", "first_ts"),
    ),
    "band_alerts": (
        "seq bigint, symbol string, ts timestamp, price double, ema_200 double",
        (),
    ),
    "late_quotes": (SCHEMAS["spot_quotes"], ()),
    "corrected_stocks": (
        "symbol string, oldest_ts timestamp, last_ts timestamp, n_folded int",
        (),
    ),
    "coin_bars": (
        f"{_MARKET_FIELDS}, timeframe string, ts timestamp, open double, high double, low double, "
        "close double, volume double, fetched_at timestamp, request_id bigint, record_no int",
        ("symbol", "quote", "exchange", "timeframe", "ts"),
    ),
    "coin_signal_changes": (
        f"{_MARKET_FIELDS}, timeframe string, multiple int, signal string, fetched_at timestamp, "
        "change string, ts timestamp",
        (),
    ),
    "coin_closes": (COIN_CLOSES_SCHEMA, ("symbol",)),
    "indicator_log": (
        "symbol string, ts timestamp, fetched_at timestamp, price double, late boolean, "
        "ema_50 double, ema_200 double, rsi double",
        (),
    ),
}


class Outputs:
    """The output tables under `folder`, which defaults to a new scratch path for trial runs."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = str(folder) if folder else new_scratch_path(spark, "output")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str) -> StoredTable:
        """Return a table by name. An undeclared table's schema is inferred from its files."""
        schema, key_cols = INCREMENTAL_TABLES.get(name, (None, ()))
        table_cls = BarTable if name == "equity_bars" else StoredTable
        return table_cls(self.spark, self.path(name), schema, key_cols)

    def lease(self, name: str) -> AbstractContextManager[Callable[[], None]]:
        """Return the exclusive lease on a profile's or the subscriptions' tables and digests."""
        return leases.lease(self.spark, self.path(f"leases/{name}"))

    def stream_state(
        self, job: str, schema: str, key_cols: Sequence[str] = ("symbol",)
    ) -> StoredTable:
        """Return a stream's internal state table, stored next to its checkpoint."""
        return StoredTable(
            self.spark, self.path(f"streams/{job}/state"), schema, tuple(key_cols)
        )

    def block_log(self, job: str, schema: str) -> BlockLog:
        return BlockLog(
            self.spark, self.path(f"streams/{job}/blocks"), StructType.fromDDL(schema)
        )

    def seen_quotes(self, job: str) -> PartitionedLog:
        schema = StructType.fromDDL(SEEN_QUOTES_SCHEMA)
        return PartitionedLog(self.spark, self.path(f"streams/{job}/seen"), schema)

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace a table's contents with `df`, then read the table back and return it."""
        table = StoredTable(self.spark, self.path(name), df.schema)
        table.replace(df, partition_by)
        return table.read()
