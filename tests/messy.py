"""A small input dataset covering the data quality issues that the jobs must handle.

All data is synthetic, and the malformed CSV files and API responses are intentional.
"""

import json
import math
import random
from datetime import datetime, timedelta

from tests.build import CSV_HEADER, make_bar, to_epoch_seconds, write_inputs

FIRST_DAY = datetime(2017, 9, 20)
FEED_START = datetime(2019, 3, 9, 20)
INVALID_PRICES = (None, math.nan, math.inf, -math.inf)

# The last two symbols sort in opposite orders by UTF-8 bytes and by UTF-16 code units.
STOCKS = ("AAA", "aaa", "B.B", "HOLES", "LATE", "NOON", "SIGN", "CRASH", "", "Ｚ", "𝒜")
COINS = ("AAA", "LONG", "HOLES", "ZERO", "FROZEN", "UNLISTED")


def write_messy_inputs(input_dir, seed=7):
    rng = random.Random(seed)
    symbols = [
        *STOCKS[:-3],
        "Ｚ",
        "FLAT",
        "STEP",
        "NONE",
        "GONE",
        *(f"N{n}" for n in (1, 4, 5, 13)),
    ]
    suffixes = (
        "",
        "\tTransport Makers",
        " Mills Transport",
        "\r",
        " x (a+b) Mills",
        "　?",
    )
    lines = [
        "",
        " \t",
        *(" " * (n % 2) + s + rng.choice(suffixes) for n, s in enumerate(symbols * 2)),
    ]
    lines.append("HASTY")
    signals = ("weekly_stochRSI", "RSI", "EMA_50", "unknown", "EMA_200", "EMA_50")
    return write_inputs(
        input_dir,
        watchlist_lines=[(n * 40_000 - 100_000, line) for n, line in enumerate(lines)],
        sector_names=[
            ("Transport",),
            ("Transport Makers",),
            ("Mills",),
            ("(a+b)",),
            ("AA",),
        ],
        equity_bars=_generate_equity_bars(rng)
        + _generate_intraday_bars(random.Random(seed)),
        equity_downloads=_generate_downloads(rng),
        coin_list=list(
            enumerate([*COINS[:-1], "aaa", "AAA", "SPOT", "GONE"], start=-2)
        ),
        crypto_payloads=_generate_payloads(rng),
        spot_quotes=_generate_quotes(rng),
        digest_sections=[
            (-n, "equity", s, f"%s ü {n}", "", "a\nb") for n, s in enumerate(signals)
        ],
    )


def _random_walk(rng, n, invalid_rate=0.0):
    price, prices = rng.uniform(5, 50), []
    for _ in range(n):
        if rng.random() < 0.9:
            price = round(price * math.exp(rng.gauss(0, 0.025)), 4)
        prices.append(
            rng.choice(INVALID_PRICES) if rng.random() < invalid_rate else price
        )
    return prices


def _generate_equity_bars(rng):
    n = 500
    series = {symbol: _random_walk(rng, n, 0.01) for symbol in STOCKS}
    series["HOLES"] = (
        _random_walk(rng, 200, 0.3) + [None] * 120 + _random_walk(rng, 180, 0.1)
    )
    series["LATE"] = [None] * 60 + _random_walk(rng, 400)
    series["SIGN"] = [round(price - 20, 1) for price in _random_walk(rng, n)]
    series["CRASH"] = (
        _random_walk(rng, 200)
        + [price / 1e6 for price in _random_walk(rng, 280)]
        + [0.0] * 20
    )
    series["Ｚ"] = series["𝒜"] = series["AAA"]
    series |= {
        "FLAT": [0.1] * n,
        "STEP": _random_walk(rng, 250) + [7.7] * 250,
        "NONE": [None] * 30,
    }
    series |= {f"N{count}": [None] * 20 + [10.0] * count for count in (1, 4, 5, 13)}

    rows = []
    for symbol, prices in series.items():
        is_regular = symbol in ("AAA", "Ｚ", "𝒜") or symbol[1:].isdigit()
        for day_offset, price in enumerate(prices):
            ts = FIRST_DAY + timedelta(
                days=day_offset, hours=23.5 if symbol == "NOON" else 0
            )
            skip_day = rng.random() < (0.9 if ts.weekday() > 4 else 0.03)
            in_gap = symbol == "aaa" and 100 < day_offset < 130
            if (not is_regular and (skip_day or in_gap)) or (
                symbol[1:].isdigit() and price is None
            ):
                continue
            fetched_at = ts + timedelta(days=rng.choice((1, 1, 1, 1, 9)))
            for _ in range(1 if is_regular else rng.choice((1, 1, 1, 1, 2, 3))):
                unadjusted_price = (price or 1) * (2 if day_offset < 300 else 1)
                ohlc = [
                    unadjusted_price * rng.choice((1, 1, 1, 1.01)) for _ in range(4)
                ]
                ohlc[rng.randrange(4)] = rng.choice(
                    (unadjusted_price,) * 20 + INVALID_PRICES + (0.0,)
                )
                volume = rng.choice((100.0, 100.0, 100.0, 3e10, -1.0, None))
                rows += [(symbol, ts, *ohlc, price, volume, fetched_at)] * rng.choice(
                    (1, 1, 2)
                )
                fetched_at += timedelta(days=rng.randint(1, 200), microseconds=1)
                if symbol == "B.B" and price:
                    price *= 1.01
    rng.shuffle(rows)
    return rows


def _generate_intraday_bars(rng):
    prices = enumerate(_random_walk(rng, 700, 0.01))
    return [
        make_bar("HASTY", FIRST_DAY + n * timedelta(hours=17.5), price)
        for n, price in prices
    ]


def _generate_downloads(rng):
    def build_csv_lines(start_offset, count):
        days = (FIRST_DAY + timedelta(days=start_offset + n) for n in range(count))
        return [
            f"{day:%Y-%m-%d},1,2,0.5,1.5,{rng.uniform(5, 50):.3f},100" for day in days
        ]

    edge_case_lines = [
        "",
        CSV_HEADER,
        "2019-02-30,1,1,1,1,1,1",
        "2019-2-3,1,1,1,1,1,1",
        "2019-02-03 ,1,1,1,1,1,1",
        "2019-02-04,1,1,1,1,1",
        "2019-02-04,1,1,1,1,1,1,",
        "2019-02-05,1e3,1,1,1,1,1",
        "2019-02-05,1.,1,1,1,1,1",
        "2019-02-05,.5,1,1,1,1,1",
        "2019-02-05,+1,1,1,1,1,1",
        "2019-02-05,١,1,1,1,1,1",
        "2019-02-05,NULL,1,1,1,1,1",
        "2019-02-06,null,,-0,007,null,",
        "2019-02-07,1,1,1,1,8,1",
        "2019-02-07,1,1,1,1,9,1",
        "2019-02-08,1,1,1,1,1,1\r",
    ]
    bodies = [
        ("AAA", "\n".join([CSV_HEADER, *build_csv_lines(495, 10), *edge_case_lines])),
        ("AAA", "\r\n".join([CSV_HEADER, *build_csv_lines(498, 4), ""])),
        ("B.B", "\n".join([CSV_HEADER, *build_csv_lines(0, 505)])),
        ("GONE", "\n".join([CSV_HEADER, *build_csv_lines(450, 50)])),
        ("STEP", "\n".join([CSV_HEADER, *build_csv_lines(0, 5)])),
        (
            "FLAT",
            "Volume,x,x,Adj Close,Close,Low,High,Open,Date\n5,,y,0.1,1,1,1,1,2018-06-05",
        ),
        ("N5", f"{CSV_HEADER}\n2019-01-01,1,1,1,1,99,1"),
        *(
            ("HOLES", body)
            for body in (None, "", "\n", CSV_HEADER, f"{CSV_HEADER},Open\n1")
        ),
        ("HOLES", "﻿" + "\n".join([CSV_HEADER, *build_csv_lines(499, 2)])),
    ]
    rows = [
        (-n, symbol, datetime(2019, 3, 1), body)
        for n, (symbol, body) in enumerate(bodies)
    ]
    return [
        *rows,
        (1, "LATE", FIRST_DAY, "\n".join([CSV_HEADER, *build_csv_lines(300, 10)])),
    ]


def _generate_payloads(rng):
    def build_response_json(closes, step=86_400, end=FEED_START):
        last_epoch = to_epoch_seconds(end) // step * step
        records = [
            {
                "time": last_epoch - offset * step,
                "open": close,
                "high": 9,
                "close": close,
                "volume": offset,
            }
            for offset, close in enumerate(
                c if c is None or math.isfinite(c) else "1.5" for c in reversed(closes)
            )
        ]
        return json.dumps({"Data": {"Data": records}})

    edge_case_json = (
        '{"Data":{"Data":[null,5,"x",[],{},{"time":"86400","close":1},{"time":86400.0},{"time":-5},'
        '{"time":1e5},{"time":4102444801},{"Time":0},{"time":0,"close":true,"open":[1],"low":2e-3},'
        '{"time":4102444800,"close":{"close":1},"volume":123456789012345678901234567890}]}}'
    )
    valid_json = build_response_json([1.0, 2.0])
    daily_payloads = [
        ("AAA", build_response_json(_random_walk(rng, 300))),
        ("AAA", build_response_json(_random_walk(rng, 20))),
        (
            "LONG",
            build_response_json(
                [price * 1e9 for price in _random_walk(rng, 8)]
                + _random_walk(rng, 1032)
            ),
        ),
        (
            "HOLES",
            build_response_json(
                _random_walk(rng, 10, 0.5) + [None] * 15 + _random_walk(rng, 1005, 0.2)
            ),
        ),
        (
            "ZERO",
            build_response_json(
                [0] * 30 + _random_walk(rng, 60), end=FEED_START + timedelta(days=5)
            ),
        ),
        (
            "FROZEN",
            build_response_json(
                _random_walk(rng, 16) + [0.3] * 1010,
                end=FEED_START - timedelta(days=40),
            ),
        ),
        ("UNLISTED", build_response_json(_random_walk(rng, 30))),
        ("UNLISTED", edge_case_json),
        *(
            ("GONE", body)
            for body in (None, "", " ", "null", "[]", '{"Data":[]}', "<html>")
        ),
        *(
            ("GONE", body)
            for body in (
                valid_json[:-1],
                valid_json + "x",
                valid_json * 2,
                f"{valid_json},1",
                f"[{valid_json}]",
            )
        ),
        ("GONE", valid_json.replace("2.0", "NaN")),
    ]
    rows = [
        (symbol, "USD", rng.choice((None, "")), "day", body)
        for symbol, body in daily_payloads
    ] + [
        ("AAA", "EUR", None, "day", build_response_json(_random_walk(rng, 10))),
        ("AAA", "USD", "north", "day", build_response_json(_random_walk(rng, 10))),
        (
            "AAA",
            "USD",
            None,
            "hour",
            build_response_json(_random_walk(rng, 50, 0.3), 3600),
        ),
        (
            "AAA",
            "USD",
            None,
            "minute",
            build_response_json(_random_walk(rng, 50, 0.3), 60),
        ),
        ("AAA", "USD", None, "week", valid_json),
    ]
    return [
        (n, *market, FEED_START + timedelta(hours=rng.randrange(2)), body)
        for n, (*market, body) in enumerate(rows)
    ]


def _generate_quotes(rng):
    pairs = [("AAA", "USD")] * 12 + [
        (symbol, "USD") for symbol in (*COINS, "SPOT", "EUR", "USD")
    ]
    pairs += [
        ("AAA", "EUR"),
        ("P", "AAA"),
        ("P", "EUR"),
        ("Q", "P"),
        ("P", "Q"),
        ("R", "Q"),
    ]
    pairs += [("X", "Y"), ("Y", "X"), ("X", "X"), ("USD", "EUR"), ("S", "usd")]
    rows = []
    for seq in range(-50, 3000):
        symbol, currency = rng.choice(pairs)
        received_at = FEED_START + timedelta(minutes=seq + rng.randrange(3))
        delay = timedelta(minutes=rng.choice((0, 0, 0, 0, 1, 10, 30, 70, -5, 1500)))
        ts = rng.choice((received_at - delay,) * 30 + (None, FEED_START, FEED_START))
        if ts and rng.random() < 0.05:
            ts += timedelta(microseconds=1)
        base_price = (0.3 if symbol == "FROZEN" else 20) * rng.choice(
            (0.5, 0.75, 1, 1, 1, 1.25, 2)
        )
        price = rng.choice(
            (base_price,) * 60 + (base_price * 10, 0.0, -1.0, *INVALID_PRICES)
        )
        exchange = rng.choice((None, None, "", "north", "North", "Ｚ", "𝒜"))
        rows += [
            (seq, symbol, currency, exchange, ts, price, received_at)
        ] * rng.choice((1, 1, 3))
    rng.shuffle(rows)
    return rows
