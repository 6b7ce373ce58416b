"""Configuration profiles for the equity and crypto screens."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date

# Stock history starts on a fixed date, which also determines where the EMAs are seeded.
EQUITY_START = date(2017, 10, 1)

# Coins are screened on their latest bars in one quote currency, using the feed with no exchange.
COIN_HISTORY_BARS = 1000
DEFAULT_QUOTE_CURRENCY = "USD"
DEFAULT_EXCHANGE = ""

# Number of crypto bars per resampled bar, by timeframe.
RESAMPLE_MULTIPLES = {"minute": 15, "hour": 4, "day": 3}

WEEKLY_RULE = "weekly_oversold"

# Opt-in signal: neither screen reports it by default.
RECOVERY_SIGNAL = "RSI_recovery"


@dataclass(frozen=True)
class Profile:
    """Rules and thresholds for a screen. Use `dataclasses.replace` to create a variant.

    `signals` maps each signal name to its rule, in reporting order. `band` is the range of
    moving-average-to-price ratios within which the price is considered near the average.
    """

    name: str
    subject: str
    signals: Mapping[str, str] = field(hash=False)
    band: tuple[float, float]
    rsi_threshold: float = 30
    cross_lookback: int = 4
    support_bars: int = 14
    min_bars: int = 5

    @property
    def daily_rules(self) -> tuple[str, ...]:
        return tuple(rule for rule in self.signals.values() if rule != WEEKLY_RULE)

    @property
    def bars_read(self) -> int:
        """Number of recent bars the daily rules read, in addition to the series' first bar."""
        return max(self.support_bars, self.cross_lookback + 1)

    @property
    def reads_weeks(self) -> bool:
        return WEEKLY_RULE in self.signals.values()

    def choosing(self, names: Iterable[str]) -> "Profile":
        """Return a copy with only the named signals, which may include `RECOVERY_SIGNAL`."""
        available, names = {**self.signals, RECOVERY_SIGNAL: "rsi_recovery"}, set(names)
        if not names or names - set(available):
            raise ValueError(
                f"choose one or more of the signals: {', '.join(available)}"
            )
        return replace(
            self, signals={name: available[name] for name in available if name in names}
        )


EQUITY = Profile(
    name="equity",
    subject="stock event",
    signals={
        "RSI": "rsi_oversold",
        "EMA_200": "ema_200_cross",
        "EMA_50": "near_ema_50",
        "EMA_200_vicinity": "ema_200_support",
        "weekly_stochRSI": WEEKLY_RULE,
    },
    band=(0.98, 1.02),
)

CRYPTO = Profile(
    name="crypto",
    subject="crypto event",
    signals={
        "RSI": "rsi_oversold",
        "EMA_200": "ema_200_cross",
        "EMA_50": "near_ema_50",
        "EMA_200_vicinity": "near_ema_200",
    },
    band=(0.97, 1.03),
)

PROFILES = {profile.name: profile for profile in (EQUITY, CRYPTO)}
