"""Builders for small test inputs. All symbols, prices and text in the tests are synthetic."""

from datetime import datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from barsieve.sources.inputs import SCHEMAS

MONDAY = datetime(2024, 1, 1)
CSV_HEADER = "Date,Open,High,Low,Close,Adj Close,Volume"

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def day(n, **offset):
    """Return UTC midnight `n` days after `MONDAY`, plus any `offset`, as a naive datetime."""
    return MONDAY + timedelta(days=n, **offset)


def to_epoch_seconds(ts):
    return int(ts.replace(tzinfo=timezone.utc).timestamp())


def make_arrow_table(rows, schema):
    fields = [column.split() for column in schema.split(",")]
    columns = list(zip(*rows)) or [[] for _ in fields]
    return pa.table(
        {
            name: pa.array(values, ARROW_TYPES[dtype])
            for (name, dtype), values in zip(fields, columns)
        }
    )


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def random_prices(n, null_rate, seed=0):
    rng = np.random.default_rng(seed)
    prices = 100 * np.exp(np.cumsum(rng.normal(0, 0.01, n) * (rng.random(n) < 0.8)))
    return [
        None if is_null else price
        for price, is_null in zip(prices, rng.random(n) < null_rate)
    ]


def make_price_df(spark, prices_by_symbol):
    """Build a price DataFrame with one bar per symbol per day."""
    rows = [
        (symbol, day(n), price)
        for symbol, prices in prices_by_symbol.items()
        for n, price in enumerate(prices)
    ]
    return make_df(spark, rows[::-1], "symbol string, ts timestamp, price double")


def write_input(path, name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, SCHEMAS[name]), path)


def write_inputs(folder, **rows_by_input):
    """Write every input to `folder` and return its path. Omitted inputs are written empty."""
    for name in SCHEMAS:
        write_input(Path(folder, f"{name}.parquet"), name, rows_by_input.get(name, []))
    return str(folder)


def make_bar(symbol, ts, price, fetched_at=None):
    """Build a bar row with all price fields equal, fetched 22 hours after `ts` by default."""
    return (symbol, ts, *[price] * 5, 1000.0, fetched_at or ts + timedelta(hours=22))


def bars(symbol, prices):
    return [make_bar(symbol, day(n), price) for n, price in enumerate(prices)]


def quote(
    seq, ts, price, symbol="AAA", currency="USD", exchange=None, received_at=None
):
    return (seq, symbol, currency, exchange, ts, price, received_at or ts)


def make_history_json(closes, first_day=0):
    records = (
        f'{{"time":{to_epoch_seconds(day(first_day + n))},"close":{"null" if close is None else close}}}'
        for n, close in enumerate(closes)
    )
    return '{"Data":{"Data":[' + ",".join(records) + "]}}"


def make_payload(request_id, symbol, body, fetched_at=MONDAY, currency="USD"):
    return (request_id, symbol, currency, None, "day", fetched_at, body)
