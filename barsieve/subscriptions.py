"""Alert subscription configuration."""

import json
from dataclasses import dataclass
from pathlib import Path

from barsieve.profiles import (
    COIN_HISTORY_BARS,
    CRYPTO,
    DEFAULT_EXCHANGE,
    DEFAULT_QUOTE_CURRENCY,
    PROFILES,
    RECOVERY_SIGNAL,
)


@dataclass(frozen=True)
class Subscription:
    """A subscription to alerts for selected `signals` of the stock or coin screen.

    Only each symbol's latest `n_bars` are read, or the full history if it is None. The market
    fields (`quote`, `exchange`, `timeframe`) apply only to coins.
    """

    name: str
    profile: str
    signals: tuple[str, ...]
    n_bars: int | None = None
    quote: str = DEFAULT_QUOTE_CURRENCY
    exchange: str = DEFAULT_EXCHANGE
    timeframe: str = "day"

    def __post_init__(self) -> None:
        if self.profile not in PROFILES:
            raise ValueError(
                f"the profile of {self.name} must be one of: {', '.join(PROFILES)}"
            )
        PROFILES[self.profile].choosing(self.signals)


_COIN_SIGNALS = (*CRYPTO.signals, RECOVERY_SIGNAL)

DEFAULT_SUBSCRIPTIONS = (
    Subscription(
        "venue", "crypto", _COIN_SIGNALS, COIN_HISTORY_BARS, exchange="zephquay"
    ),
    Subscription("euro", "crypto", _COIN_SIGNALS, COIN_HISTORY_BARS, quote="EUR"),
    Subscription(
        "hourly", "crypto", _COIN_SIGNALS, COIN_HISTORY_BARS, timeframe="hour"
    ),
    Subscription("deep", "crypto", _COIN_SIGNALS, 2 * COIN_HISTORY_BARS),
    Subscription("stocks", "equity", ("RSI", RECOVERY_SIGNAL)),
)


def read_subscriptions(path: str) -> list[Subscription]:
    """Read subscriptions from a JSON array of objects with the fields of `Subscription`."""
    entries = json.loads(Path(path).read_text())
    return [
        Subscription(**entry | {"signals": tuple(entry["signals"])})
        for entry in entries
    ]
