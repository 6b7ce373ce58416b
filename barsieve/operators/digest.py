"""Rendering of signals as alert digests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    format_string,
    lit,
    map_from_entries,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from barsieve.profiles import PROFILES, RECOVERY_SIGNAL, Profile
from barsieve.sources.scratch import spill

# Symbol lists are pre-aggregated in chunks of this many list positions.
POSITIONS_PER_CHUNK = 65_536

# Section definition for the recovery signal, which sorts after all other sections.
RECOVERY_SECTION = {
    "section_no": 2**63 - 1,
    "signal": RECOVERY_SIGNAL,
    "title": "RSI recovery",
    "hint": "No longer oversold",
    "caption": "Symbols:",
}


def collect_symbol_lists(signals: DataFrame, *keys: str) -> DataFrame:
    """Group by `keys` and build `lists`, mapping each signal with hits to its symbols and count."""
    symbol_lists = _aggregate_hit_symbols(signals, *keys)
    entries = collect_list(struct("signal", struct("symbols", "n_symbols")))
    return symbol_lists.groupBy(*keys).agg(map_from_entries(entries).alias("lists"))


def collect_lists_per_signal(signals: DataFrame, profile: Profile) -> DataFrame:
    """Return one row per profile signal, even without hits. An alert requires `rules_hit` > 0."""
    signal_names = explode(lit(list(profile.signals))).alias("signal")
    # Materialise the hits so that the lists and the count do not each recompute the screen.
    hits = spill(signals.select("signal", "symbol", "pos"))
    rules_hit = hits.agg(count_distinct("signal"))
    return (
        signals.sparkSession.range(1)
        .select(signal_names)
        .join(_aggregate_hit_symbols(hits), "signal", "left")
        .select(
            lit(profile.name).alias("profile"),
            "signal",
            coalesce("symbols", lit("")).alias("symbols"),
            coalesce("n_symbols", lit(0)).alias("n_symbols"),
            rules_hit.scalar().alias("rules_hit"),
        )
    )


def render_digests(
    signals: DataFrame, sections: DataFrame, profile: Profile
) -> DataFrame:
    """Render one digest for each `as_of` date that has at least one hit.

    Every section of the profile is included. The section headings are aggregated into one scalar
    value, which is no larger than a single digest.
    """
    profile_layout = sections.filter(col("profile") == profile.name).agg(
        collect_layout()
    )
    return (
        collect_symbol_lists(signals, "as_of")
        .withColumn("layout", profile_layout.scalar())
        .select(
            lit(profile.name).alias("profile"),
            "as_of",
            lit(profile.subject).alias("subject"),
            render_digest_body().alias("body"),
        )
    )


def with_recovery_sections(sections: DataFrame) -> DataFrame:
    """Add or replace the recovery signal's section for every profile."""
    recovery_cols = (lit(value).alias(name) for name, value in RECOVERY_SECTION.items())
    profiles = explode(lit(list(PROFILES))).alias("profile")
    other_sections = sections.filter(col("signal") != RECOVERY_SIGNAL)
    return other_sections.unionByName(
        sections.sparkSession.range(1).select(profiles, *recovery_cols)
    )


def collect_layout() -> Column:
    """Aggregate sections into an array of signals and headings in display order."""
    heading = format_string("%s\n%s\n%s\n", "title", "hint", "caption").alias("heading")
    return sort_array(collect_list(struct("section_no", "signal", heading)))


def render_digest_body() -> Column:
    """Render each section in `layout` as its heading, its symbols from `lists` and a blank line."""

    def render_section(section: Column) -> Column:
        symbols = try_element_at("lists", section.signal).symbols
        return concat_ws("", section.heading, symbols, lit("\n\n"))

    return concat_ws("", transform("layout", render_section))


def _aggregate_hit_symbols(signals: DataFrame, *keys: str) -> DataFrame:
    """Aggregate hits by `keys` and `signal` into the list `symbols` and its count `n_symbols`.

    Each list must be a single string. Chunks are pre-aggregated in parallel, so the final task
    only concatenates partial strings and never processes the underlying rows.
    """
    chunk_id = floor(col("pos") / POSITIONS_PER_CHUNK).alias("stretch")
    chunks = signals.groupBy(*keys, "signal", chunk_id).agg(
        _ordered_listagg("symbol", "pos").alias("symbols"),
        count("*").alias("n_symbols"),
    )
    return chunks.groupBy(*keys, "signal").agg(
        _ordered_listagg("symbols", "stretch").alias("symbols"),
        F.sum("n_symbols").alias("n_symbols"),
    )


def _ordered_listagg(value_col: str, order_col: str) -> Column:
    return expr(f"listagg({value_col}, ' ') WITHIN GROUP (ORDER BY {order_col})")
