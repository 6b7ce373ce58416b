"""Compare Spark jobs with per-symbol reference loops that share no code with the jobs or their SQL."""

from datetime import date, timedelta
from itertools import combinations, groupby, pairwise, product

import numpy as np
import pandas as pd
import pytest

from barsieve.catalog import JOBS
from tests.build import day, quote, write_inputs
from tests.by_pandas import (
    STOCK_RULES,
    coin_signals,
    current_prices,
    judged,
    pandas_rsi,
    read_pandas_input,
    stock_signals,
)
from tests.compare import assert_rows_are, to_utc_arrow

RULES = sorted(STOCK_RULES.values())
VALUE_COLUMNS = ["open", "high", "low", "close", "adj_close", "volume"]
MARKET_KEY = ["symbol", "quote", "exchange", "timeframe"]
DAY = timedelta(days=1)


@pytest.fixture(scope="module")
def job(spark, messy_data):
    return lambda name: JOBS[name](spark, messy_data)


@pytest.fixture(scope="module")
def deliveries(messy_data):
    return read_pandas_input(messy_data, "equity_bars").sort_values(
        ["ts", "fetched_at"]
    )


@pytest.fixture(scope="module")
def stocks(deliveries):
    return {
        symbol: judged(prices) for symbol, prices in current_prices(deliveries).items()
    }


@pytest.fixture(scope="module")
def listed(messy_data):
    lines = read_pandas_input(messy_data, "watchlist_lines").sort_values(
        "line_no", ascending=False
    )
    return {
        line.split()[0]: line_no for line_no, line in lines.to_numpy() if line.split()
    }


@pytest.fixture(scope="module")
def replayed(job):
    return to_utc_arrow(job("equity_signal_replay")).to_pandas()


@pytest.fixture(scope="module")
def coin_places(messy_data):
    return read_pandas_input(messy_data, "coin_list").groupby("symbol").pos.min()


@pytest.fixture(scope="module")
def markets(job):
    bars = (
        to_utc_arrow(job("crypto_history_ingest"))
        .to_pandas()
        .set_index("ts")
        .sort_index()
    )
    return dict(list(bars.groupby(MARKET_KEY)))


@pytest.fixture(scope="module")
def coins(markets, coin_places):
    daily_bars = {
        symbol: markets.get((symbol, "USD", "", "day")) for symbol in coin_places.index
    }
    return {
        symbol: bars.close for symbol, bars in daily_bars.items() if bars is not None
    }


@pytest.fixture(scope="module")
def quotes(messy_data):
    feed = (
        read_pandas_input(messy_data, "spot_quotes")
        .drop_duplicates("seq")
        .fillna({"exchange": ""})
    )
    return feed[feed.ts.notna() & (feed.price > 0)].sort_values(["ts", "seq"])


@pytest.fixture(scope="module")
def home_quotes(quotes, coin_places):
    usd_quotes = quotes[(quotes.quote == "USD") & (quotes.exchange == "")].set_index(
        "ts"
    )
    return {
        symbol: rows.price
        for symbol, rows in usd_quotes.groupby("symbol")
        if symbol in coin_places
    }


@pytest.fixture(scope="module")
def gaps(deliveries):
    days = {symbol: set(rows.ts) for symbol, rows in deliveries.groupby("symbol")}
    spans = {
        symbol: (min(timestamps), max(timestamps))
        for symbol, timestamps in days.items()
    }
    n_bars = deliveries.groupby("ts").symbol.nunique().items()
    sessions = [
        ts for ts, n in n_bars if 2 * n >= sum(a <= ts <= b for a, b in spans.values())
    ]
    gap_rows = []
    for symbol, (first, last) in spans.items():
        runs = groupby(
            (ts for ts in sessions if first <= ts <= last), days[symbol].__contains__
        )
        missing_runs = [list(run) for present, run in runs if not present]
        gap_rows += [(symbol, run[0], run[-1], len(run)) for run in missing_runs]
    return gap_rows


def pandas_forward_returns(bars):
    prices = bars.price.where(bars.price > 0)
    return prices.shift(-20) / prices - 1


def find_streak_starts(flags):
    return flags.index[flags & ~flags.shift(fill_value=False)]


def test_signal_episodes_group_consecutive_hits(job, stocks):
    expected = []
    for (symbol, bars), rule in product(stocks.items(), RULES):
        runs = [
            list(run)
            for hit, run in groupby(bars.index, bars[rule].to_dict().get)
            if hit
        ]
        expected += [
            (rule, symbol, r[0], r[-1], len(r), r[-1] == bars.index[-1]) for r in runs
        ]
    assert_rows_are(job("signal_episodes"), expected)


def test_alert_cooldown_sends_or_suppresses_every_hit(job, stocks):
    expected = []
    for (symbol, bars), rule in product(stocks.items(), RULES):
        alerts = []
        for ts in bars.index[bars[rule]]:
            if alerts and ts < alerts[-1][2] + 7 * DAY:
                alerts[-1][3] += 1
            else:
                alerts.append([rule, symbol, ts, 0])
        expected += alerts
    assert_rows_are(job("alert_cooldown"), expected)


def test_moving_average_crossovers_match_reference(job, stocks):
    expected = []
    for symbol, bars in stocks.items():
        smas = [bars.price.rolling(n).apply(np.mean, raw=True) for n in (50, 200)]
        for kind, (fast, slow) in {
            "sma": smas,
            "ema": [bars.ema_50, bars.ema_200],
        }.items():
            fast_above_slow = (fast > slow)[(fast - slow).abs() > 1e-9 * slow.abs()]
            for (_, was_up), (ts, up) in pairwise(fast_above_slow.items()):
                if up != was_up:
                    expected.append(
                        (kind, symbol, ts, "up" if up else "down", fast[ts], slow[ts])
                    )
    assert_rows_are(job("moving_average_crossovers"), expected)


def test_oversold_then_cross_uses_30_day_lookback(job, stocks):
    expected = []
    for symbol, bars in stocks.items():
        for cross in find_streak_starts(bars.ema_200_cross):
            oversold = [
                ts
                for ts in bars.index[bars.rsi_oversold]
                if cross - 30 * DAY <= ts < cross
            ]
            expected += (
                [(symbol, cross, len(oversold), oversold[0], oversold[-1])]
                if oversold
                else []
            )
    assert_rows_are(job("oversold_then_cross"), expected)


def test_support_outcomes_report_first_bounce_or_break(job, stocks):
    expected = []
    for symbol, bars in stocks.items():
        bounced = bars.price > 1.05 * bars.ema_200
        broke = bars.price < 0.98 * bars.ema_200
        for start in find_streak_starts(bars.ema_200_support):
            end = min(
                bars.index[(bounced | broke) & (bars.index > start)], default=None
            )
            outcome = "open" if end is None else "bounced" if bounced[end] else "broke"
            n_bars = end and bars.bar_no[end] - bars.bar_no[start]
            expected.append((symbol, start, outcome, end, n_bars))
    assert_rows_are(job("support_outcomes"), expected)


def test_equity_replay_matches_screen_on_truncated_history(replayed, stocks, listed):
    actual = replayed.groupby(["symbol", "ts"]).signal.agg(set)
    for symbol in set(listed) & set(stocks):
        for ts in stocks[symbol].index[::-23]:
            assert actual.get((symbol, ts), set()) == stock_signals(
                stocks[symbol].price[:ts]
            )


def test_crypto_replay_matches_screen_on_truncated_history(job, coins):
    hits = to_utc_arrow(job("crypto_signal_replay")).to_pandas()
    actual = hits.groupby(["symbol", "ts"]).signal.agg(set)
    for symbol, prices in coins.items():
        for ts in [*prices.index[::50], *prices.index[-42:]]:
            assert actual.get((symbol, ts), set()) == coin_signals(prices[:ts])


def test_rsi_parameter_sweep_matches_reference(job, stocks):
    expected = []
    for period, threshold in product((7, 14, 21, 28), (20, 25, 30, 35)):
        hits = [
            pandas_forward_returns(b)[pandas_rsi(b.price, period) <= threshold]
            for b in stocks.values()
        ]
        returns = pd.concat(hits)
        n_symbols = sum(len(symbol_hits) > 0 for symbol_hits in hits)
        expected.append(
            (
                period,
                threshold,
                len(returns),
                n_symbols,
                returns.count(),
                returns.mean(),
            )
        )
    assert_rows_are(job("rsi_parameter_sweep"), expected)


def test_ema_band_sweep_matches_reference(job, stocks, coins):
    series = {
        "equity": stocks.values(),
        "crypto": [judged(p.iloc[-1000:]) for p in coins.values()],
    }
    expected = []
    for profile, span, width in product(series, (50, 100, 150, 200), (1, 2, 3, 5)):
        returns = pd.concat(
            pandas_forward_returns(b)[
                ((b[f"ema_{span}"] / b.price - 1).abs() <= width / 100) & (b.bar_no > 4)
            ]
            for b in series[profile]
        )
        expected.append(
            (profile, span, width, len(returns), returns.count(), returns.mean())
        )
    assert_rows_are(job("ema_band_sweep"), expected)


def test_walk_forward_thresholds_have_no_lookahead_bias(job, stocks):
    expected = []
    for symbol, bars in stocks.items():
        months = bars.index.to_period("M").start_time
        samples = bars.assign(later=bars.price.shift(-20), month=months)
        samples = samples.assign(settled=bars.index.to_series().shift(-20)).dropna(
            subset="later"
        )
        is_win = samples.later > samples.price
        for month in months.unique():
            in_sample = {
                t: is_win[(samples.rsi <= t) & (samples.settled < month)]
                for t in range(20, 45, 5)
            }
            win_rates = {
                t: outcomes.mean()
                for t, outcomes in in_sample.items()
                if len(outcomes) >= 5
            }
            best = max(win_rates, key=win_rates.get, default=30)
            holdout = is_win[(samples.rsi <= best) & (samples.month == month)]
            expected.append(
                (
                    symbol,
                    month.date(),
                    best,
                    win_rates.get(best),
                    len(holdout),
                    holdout.sum(),
                )
            )
    assert_rows_are(job("walk_forward_rsi_threshold"), expected)


def test_market_breadth_matches_reference(job, stocks):
    expected, ad_line = [], 0
    bars = pd.concat(b.assign(change=b.price.diff()) for b in stocks.values())
    for ts, day in bars.groupby("ts"):
        advances = (day.change > 0).sum()
        declines = (day.change < 0).sum()
        oversold = day.rsi_oversold.sum()
        ad_line += advances - declines
        above_ema = (day.price >= day.ema_200)[day.price.notna()]
        expected.append(
            (
                ts,
                len(above_ema),
                advances,
                declines,
                oversold,
                above_ema.mean(),
                ad_line,
            )
        )
    assert_rows_are(job("market_breadth"), expected)


def test_signal_cooccurrence_matches_reference(job, stocks):
    bars, expected = pd.concat(stocks.values()), []
    for a, b in combinations(RULES, 2):
        n_a = bars[a].sum()
        n_b = bars[b].sum()
        n_both = (bars[a] & bars[b]).sum()
        expected.append((a, b, n_a, n_b, n_both, n_both * len(bars) / (n_a * n_b)))
    assert_rows_are(job("signal_cooccurrence"), expected)


def test_daily_top_candidates_match_reference(job, replayed, stocks, listed):
    expected = []
    order = [*STOCK_RULES, "weekly_stochRSI"]
    for ts, hits in replayed.groupby("ts"):
        signals = {
            s: sorted(names, key=order.index)
            for s, names in hits.groupby("symbol").signal
        }
        rsi = {symbol: stocks[symbol].rsi[ts] for symbol in signals}
        sort_keys = {
            s: (-len(signals[s]), np.nan_to_num(rsi[s].round(6), nan=101), listed[s])
            for s in rsi
        }
        for rank, s in enumerate(sorted(sort_keys, key=sort_keys.get)[:10], start=1):
            expected.append(
                (ts, rank, s, len(signals[s]), " ".join(signals[s]), rsi[s])
            )
    assert_rows_are(job("daily_top_candidates"), expected)


def test_portfolio_backtest_matches_daily_simulation(job, replayed, stocks):
    hits = set(zip(replayed.signal, replayed.symbol, replayed.ts))
    expected = []
    prices = pd.DataFrame(
        {symbol: bars.price for symbol, bars in stocks.items()}
    ).to_dict("index")
    for signal in [*STOCK_RULES, "weekly_stochRSI"]:
        pending_orders = set()
        positions = {}
        returns = {}
        peak = 0
        for ts in sorted(prices):
            n_bought = n_sold = 0
            for symbol, price in ((s, p) for s, p in prices[ts].items() if p > 0):
                if symbol in pending_orders:
                    pending_orders.remove(symbol)
                    positions[symbol], n_bought = (ts, price, 0), n_bought + 1
                elif symbol in positions:
                    entry_ts, entry_price, age = positions.pop(symbol)
                    returns[symbol, entry_ts] = price / entry_price - 1
                    positions |= (
                        {symbol: (entry_ts, entry_price, age + 1)} if age < 19 else {}
                    )
                    n_sold += age == 19
                if symbol not in positions and (signal, symbol, ts) in hits:
                    pending_orders.add(symbol)
            peak = max(peak, profit := sum(returns.values()))
            expected.append(
                (signal, ts, n_bought, n_sold, len(positions), profit, peak - profit)
            )
    assert_rows_are(job("signal_portfolio_backtest"), expected)


def test_bar_quality_counts_match_reference(job, deliveries):
    expected = []
    for symbol, rows in deliveries.groupby("symbol"):
        n_fetches = rows.groupby("ts").fetched_at.nunique()
        bars = rows.drop_duplicates("ts", keep="last")
        exceeds_high = (
            (bars.low > bars.high) | (bars.open > bars.high) | (bars.close > bars.high)
        )
        issues = [
            n_fetches > 1,
            bars[VALUE_COLUMNS].isna().any(axis=1),
            (bars[VALUE_COLUMNS[:5]] <= 0).any(axis=1),
            exceeds_high | (bars.open < bars.low) | (bars.close < bars.low),
            bars.volume < 0,
        ]
        expected.append(
            (
                symbol,
                len(rows),
                len(rows) - n_fetches.sum(),
                len(bars),
                *map(sum, issues),
            )
        )
    assert_rows_are(job("equity_bar_quality"), expected)


def test_bar_revision_history_matches_reference(job, deliveries):
    versions = {}
    for row in (
        deliveries.astype(object).where(deliveries.notna(), None).to_dict("records")
    ):
        history, values = versions.setdefault((row["symbol"], row["ts"]), []), [
            row[v] for v in VALUE_COLUMNS
        ]
        history += (
            []
            if history and history[-1][0] == values
            else [(values, row["fetched_at"])]
        )
    expected = [
        (*bar_key, version, *values, valid_from, valid_to)
        for bar_key, history in versions.items()
        for version, ((values, valid_from), (_, valid_to)) in enumerate(
            pairwise([*history, (None, None)]), 1
        )
    ]
    assert_rows_are(job("bar_revision_history"), expected)


def test_missing_session_gaps_match_reference(job, gaps):
    assert_rows_are(job("missing_session_gaps"), gaps)


def test_adjustment_events_detect_splits_and_dividends(job, deliveries):
    bars = deliveries.drop_duplicates(["symbol", "ts"], keep="last")
    expected = []
    for symbol, rows in bars[(bars.close > 0) & (bars.adj_close > 0)].groupby("symbol"):
        for (prev_ts, prev_factor), (ts, factor) in pairwise(
            zip(rows.ts, rows.adj_close / rows.close)
        ):
            kind = "dividend" if 0.85 <= factor / prev_factor <= 1.15 else "split"
            if not 0.995 <= factor / prev_factor <= 1.005:
                expected.append(
                    (symbol, ts, prev_ts, factor, factor / prev_factor, kind)
                )
    assert_rows_are(job("adjustment_events"), expected)


def test_coverage_and_refetch_plan_match_reference(
    job, deliveries, stocks, listed, gaps
):
    coverage, plan, start = [], [], date(2017, 10, 1)
    for symbol in {*stocks, *listed}:
        prices = stocks[symbol].price if symbol in stocks else pd.Series()
        last_ts = prices.last_valid_index()
        lag_days = last_ts and (deliveries.ts.max().date() - last_ts.date()).days
        status = (
            "no_price" if last_ts is None else "stale" if lag_days > 7 else "current"
        )
        pos = listed.get(symbol)
        coverage.append(
            (symbol, pos, last_ts, lag_days, "unlisted" if pos is None else status)
        )
        refetches = [("unpriced_bar", ts.date()) for ts in prices.index[prices.isna()]]
        refetches += [
            ("gap", a.date())
            for s, a, b, _ in gaps
            if s == symbol and b.date() >= start
        ]
        refetches += (
            []
            if status == "current"
            else [(status, last_ts.date() if last_ts else start)]
        )
        if refetches and pos is not None:
            reasons, days = zip(*refetches)
            plan.append(
                (symbol, max(min(days), start), " ".join(sorted(set(reasons))), pos)
            )
    assert_rows_are(job("watchlist_coverage"), coverage)
    assert_rows_are(job("equity_refetch_plan"), plan)


def test_crypto_markets_are_screened_independently(job, markets, coin_places):
    expected = [
        (signal, symbol, coin_places[symbol], bars.index[-1], *market)
        for (symbol, *market), bars in markets.items()
        if symbol in coin_places
        for signal in coin_signals(bars.close)
    ]
    assert_rows_are(job("crypto_screen_by_market"), expected)


def test_multi_period_bars_match_reference(job, markets):
    intervals = {"minute": (15, "15min"), "hour": (4, "4h"), "day": (3, "72h")}
    expected = []
    for market, bars in markets.items():
        multiple, freq = intervals.get(market[-1], (None, None))
        for start, b in bars.groupby(bars.index.floor(freq)) if freq else ():
            opens, closes = b.open.dropna(), b.close.dropna()
            ohlc = opens.head(1).max(), b.high.max(), b.low.min(), closes.tail(1).max()
            expected.append(
                (*market, start, multiple, *ohlc, b.volume.sum(min_count=1), len(b))
            )
    assert_rows_are(job("crypto_multi_period_bars"), expected)


def test_intraday_screen_forward_fills_empty_periods(job, home_quotes, coin_places):
    expected = []
    for (symbol, prices), timeframe in product(home_quotes.items(), ("minute", "hour")):
        closes = prices.resample(pd.Timedelta(1, timeframe)).last().ffill()
        latest = symbol, coin_places[symbol], closes.index[-1]
        expected += [(timeframe, signal, *latest) for signal in coin_signals(closes)]
    assert_rows_are(job("intraday_screen"), expected)


def test_live_price_screen_uses_latest_quote_as_close(
    job, coins, home_quotes, coin_places
):
    expected = []
    for symbol, history in coins.items():
        closes, today = history.iloc[-1000:].copy(), home_quotes[symbol].index[
            -1
        ].floor("D")
        if is_live := closes.index[-1] <= today:
            closes[today] = home_quotes[symbol].iloc[-1]
        latest = symbol, coin_places[symbol], closes.index[-1], closes.iloc[-1], is_live
        expected += [(signal, *latest) for signal in coin_signals(closes)]
    assert_rows_are(job("live_price_screen"), expected)


def test_usd_conversion_uses_latest_rate_within_past_hour(job, quotes):
    rates = {
        s: list(rows.itertuples())
        for s, rows in quotes[quotes.quote == "USD"].groupby("symbol")
    }
    expected = []
    for q in quotes[quotes.quote != "USD"].itertuples():
        min_ts = q.ts - DAY / 24
        matches = [
            (r.seq, r.price * q.price)
            for r in rates.get(q.quote, ())
            if min_ts <= r.ts <= q.ts
        ]
        expected.append(
            (q.seq, q.symbol, q.quote, q.ts, q.price, *[(None, None), *matches][-1])
        )
    assert_rows_are(job("quotes_in_usd"), expected)


def test_quotes_join_to_ema_of_last_completed_day(job, quotes, coins, coin_places):
    daily_bars = {
        symbol: list(judged(prices.iloc[-1000:]).itertuples())
        for symbol, prices in coins.items()
    }
    expected = []
    for q in quotes[
        (quotes.quote == "USD") & quotes.symbol.isin(coin_places.index)
    ].itertuples():
        completed = (
            d for d in reversed(daily_bars.get(q.symbol, [])) if d.Index + DAY <= q.ts
        )
        ts, *emas = next(
            ((d.Index, d.ema_50, d.ema_200) for d in completed), (None, np.nan, np.nan)
        )
        in_band_flags = (0.97 <= ema / q.price <= 1.03 for ema in emas)
        expected.append((q.seq, q.symbol, q.ts, q.price, ts, *emas, *in_band_flags))
    assert_rows_are(job("quotes_against_daily_ema"), expected)


def test_exchange_price_spread_matches_reference(job, quotes):
    exchange_quotes = quotes[quotes.exchange != ""]
    expected = []
    for key, rows in exchange_quotes.groupby(
        ["symbol", "quote", exchange_quotes.ts.dt.floor("h")]
    ):
        prices = dict(sorted(dict(zip(rows.exchange, rows.price)).items()))
        low = min(prices, key=prices.get)
        high = max(prices, key=prices.get)
        spread_fields = (
            low,
            prices[low],
            high,
            prices[high],
            prices[high] / prices[low] - 1,
        )
        expected += [(*key, len(prices), *spread_fields)] if len(prices) > 1 else []
    assert_rows_are(job("exchange_price_spread"), expected)


def test_closes_are_reconciled_with_last_daily_quote(job, quotes, markets):
    expected = []
    for (*market, day), rows in quotes.groupby(
        [*MARKET_KEY[:3], quotes.ts.dt.floor("D")]
    ):
        bars = markets.get((*market, "day"))
        price = rows.price.iloc[-1]
        close = np.nan if bars is None else bars.close.get(day, np.nan)
        ratio = price / close if close > 0 else None
        status = (
            "no_close"
            if ratio is None
            else "match" if 0.99 <= ratio <= 1.01 else "mismatch"
        )
        expected.append((*market, day.date(), price, close, ratio, status))
    assert_rows_are(job("quote_close_reconciliation"), expected)


def test_latest_quote_returns_last_valid_quote_per_market(spark, tmp_path):
    noon, later = day(0, hours=12), day(0, hours=13)
    feed = [
        quote(2, noon, 10.0),
        quote(3, noon, 11.0, exchange=""),
        quote(9, day(0), 12.0, received_at=day(2)),
        quote(1, noon, 13.0, exchange="X"),
        quote(7, later, -1.0, exchange="X"),
        *[quote(4, day(0), 14.0, currency="EUR")] * 2,
    ]
    assert_rows_are(
        JOBS["latest_quote"](spark, write_inputs(tmp_path, spot_quotes=feed)),
        [
            ("AAA", "USD", "", 3, noon, 11.0, True),
            ("AAA", "USD", "X", 1, noon, 13.0, False),
            ("AAA", "EUR", "", 4, day(0), 14.0, True),
        ],
    )


def test_quote_bars_match_reference(job, quotes):
    expected = []
    for timeframe, freq in (("minute", "min"), ("hour", "h"), ("day", "D")):
        periods = quotes.groupby([*MARKET_KEY[:3], quotes.ts.dt.floor(freq)]).price
        bars = periods.agg(["first", "max", "min", "last", "count"]).itertuples()
        expected += [
            (*market, timeframe, ts, *values) for (*market, ts), *values in bars
        ]
    columns = [*MARKET_KEY, "bar_ts", *VALUE_COLUMNS[:4], "n_quotes"]
    assert_rows_are(job("quote_bars").select(columns), expected)


def test_quote_spikes_deviate_from_trailing_median(job, quotes):
    expected = []
    for _, pair_quotes in quotes.groupby(["symbol", "quote"]):
        for end, tick in enumerate(pair_quotes[11:].itertuples(), start=11):
            median = sorted(pair_quotes.price.iloc[end - 11 : end])[5]
            if not median / 2 <= tick.price <= median * 2:
                expected.append(
                    (tick.seq, tick.symbol, tick.quote, tick.ts, tick.price, median)
                )
    assert_rows_are(job("quote_spikes"), expected)


def test_as_of_screen_uses_point_in_time_data(job, deliveries, listed):
    snapshot = deliveries[deliveries[["ts", "fetched_at"]].max(axis=1) < "2019-01-21"]
    expected = [
        (signal, symbol, listed[symbol], prices.index[-1])
        for symbol, prices in current_prices(
            snapshot[snapshot.symbol.isin(listed)]
        ).items()
        for signal in stock_signals(prices)
    ]
    assert_rows_are(job("equity_screen_as_of"), expected)


def test_signal_forward_returns_match_reference(job, replayed, stocks, listed):
    valid_prices = {
        s: bars.price.where(bars.price > 0) for s, bars in stocks.items() if s in listed
    }
    expected = []
    for horizon in (5, 20, 60):
        returns = pd.concat(
            {s: p.shift(-horizon) / p - 1 for s, p in valid_prices.items()}
        )
        hit_keys = {
            name: list(zip(hits.symbol, hits.ts))
            for name, hits in replayed.groupby("signal")
        }
        for name, keys in {"ALL": returns.index, **hit_keys}.items():
            if len(sample := returns.loc[keys].dropna()):
                summary = (
                    len(sample),
                    sample.mean(),
                    sample.median(),
                    (sample > 0).mean(),
                )
                expected.append((name, horizon, *summary))
    assert_rows_are(job("signal_forward_returns"), expected)


def test_relative_strength_ranks_match_reference(job, stocks):
    closes = pd.DataFrame(
        {s: bars.price.resample("W").last() for s, bars in stocks.items()}
    )
    closes = closes.where(closes > 0).asfreq("W")
    expected = []
    for week, strengths in (closes / closes.shift(26)).iterrows():
        valid = strengths.dropna()
        for symbol, score in valid.items():
            expected.append(
                (
                    symbol,
                    week.date(),
                    score,
                    1 + sum(valid > score),
                    (valid < score).mean(),
                )
            )
    assert_rows_are(job("relative_strength_ranks"), expected)


def test_sector_signal_summary_matches_reference(job, messy_data, stocks, listed):
    lines = read_pandas_input(messy_data, "watchlist_lines").set_index("line_no").line
    sectors = read_pandas_input(messy_data, "sector_names").sector
    members = {}
    for symbol, line in zip(listed, lines[list(listed.values())]):
        matches = sorted(
            (line.index(name), -len(name), name) for name in sectors if name in line
        )
        members.setdefault(matches[0][2] if matches else "", set()).add(symbol)
    signals = {
        symbol: stock_signals(stocks[symbol].price)
        for symbol in listed.keys() & stocks.keys()
    }
    expected = []
    for (sector, symbols), signal in product(
        members.items(), [*STOCK_RULES, "weekly_stochRSI"]
    ):
        hits = {symbol for symbol in signals if signal in signals[symbol]}
        hit_rates = len(hits & symbols) / len(symbols), len(hits) / len(listed)
        expected.append((sector, signal, len(symbols), len(hits & symbols), *hit_rates))
    assert_rows_are(job("sector_signal_summary"), expected)


def test_rsi_recovery_events_match_reference(job, stocks, coins):
    screened_coins = {
        symbol: judged(closes.iloc[-1000:]) for symbol, closes in coins.items()
    }
    expected = [
        (profile, symbol, ts, prev_rsi, rsi, ts == bars.index[-1])
        for profile, series in (("equity", stocks), ("crypto", screened_coins))
        for symbol, bars in series.items()
        for (_, prev_rsi), (ts, rsi) in pairwise(bars.rsi.items())
        if prev_rsi < 30 <= rsi
    ]
    assert_rows_are(job("rsi_recovery_events"), expected)
