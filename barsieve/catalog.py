"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from barsieve.plans.indicators import coins as coin_indicators
from barsieve.plans.indicators import stocks as stock_indicators
from barsieve.plans.ingest import coins as coin_ingest
from barsieve.plans.ingest import stocks as stock_ingest
from barsieve.plans.models import outliers, peers, regimes, success
from barsieve.plans.quality import bars as bar_quality
from barsieve.plans.quality import quotes as quote_quality
from barsieve.plans.quotes import conversion, markets
from barsieve.plans.research import market, patterns, performance
from barsieve.plans.screens import (
    alerts,
    current,
    history,
    ledger,
    live,
    scheduled,
    subscribers,
    vetting,
)
from barsieve.streaming import alerts as alert_streams
from barsieve.streaming import coin_changes
from barsieve.streaming import indicators as indicator_streams
from barsieve.streaming import quotes as quote_streams
from barsieve.streaming import screens as screen_streams

Job = Callable[..., DataFrame]

MODULES = (
    alerts,
    ledger,
    vetting,
    scheduled,
    subscribers,
    current,
    history,
    live,
    stock_ingest,
    coin_ingest,
    stock_indicators,
    coin_indicators,
    patterns,
    performance,
    market,
    bar_quality,
    quote_quality,
    markets,
    conversion,
    screen_streams,
    alert_streams,
    coin_changes,
    indicator_streams,
    quote_streams,
    peers,
    success,
    regimes,
    outliers,
)


def _is_job(member: object, module_name: str) -> bool:
    """Check for a public function of the module whose first parameters are `spark` and `data`."""
    return (
        inspect.isfunction(member)
        and member.__module__ == module_name
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data"]
    )


JOBS: dict[str, Job] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if _is_job(member, module.__name__)
}
