"""Event detection over a symbol's bars: episodes, cooldowns, crossovers and outcomes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    get,
    inline,
    last,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    unix_micros,
    when,
)

from barsieve.functions.numbers import is_true, price_return
from barsieve.functions.periods import MICROS_PER_SECOND, add_seconds
from barsieve.operators.screening import explode_flags
from barsieve.operators.series import BARS, Series

# Forward horizon for evaluating a signal's return: about one trading month.
OUTCOME_BARS = 20

RULE_HITS = BARS.within("rule_name")


def explode_rule_hits(
    flagged_bars: DataFrame, rules: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Return one row per bar and matching `rule_name`."""
    return explode_flags(
        flagged_bars,
        {rule: rule for rule in rules},
        "rule_name",
        "symbol",
        "ts",
        *extra_cols
    )


def is_rising_edge(flag_col: str) -> Column:
    """Return whether the flag is true on this bar but not on the previous one."""
    return col(flag_col) & ~is_true(BARS.lag(flag_col))


def forward_return(n_bars: int, series: Series = BARS) -> Column:
    """Compute the return from this bar to the one `n_bars` later."""
    return price_return(series.lead("price", n_bars), col("price"))


def find_episodes(flagged_bars: DataFrame, rules: Sequence[str]) -> DataFrame:
    """Find runs of consecutive bars matching a rule. A run that includes the last bar is open."""
    hits = explode_rule_hits(
        flagged_bars.withColumn("is_last", BARS.is_last()), rules, "bar_no", "is_last"
    )
    # Gaps and islands: bar number minus hit number is constant within a run, so it identifies it.
    runs = hits.withColumn("run", col("bar_no") - RULE_HITS.row_no())
    return (
        runs.groupBy("rule_name", "symbol", "run")
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            count("*").alias("n_bars"),
            bool_or("is_last").alias("is_open"),
        )
        .drop("run")
    )


def apply_cooldown(hits: DataFrame, cooldown_seconds: int) -> DataFrame:
    """Suppress hits within `cooldown_seconds` of the last sent hit for the same symbol and rule.

    Whether a hit is sent depends on previously sent hits, which requires a fold. A hit after a gap
    of at least the cooldown is always sent, so the fold only needs to span one burst of hits.
    """
    is_burst_start = ~is_true(
        col("ts") < add_seconds(RULE_HITS.lag("ts"), cooldown_seconds)
    )
    bursts = (
        hits.withColumn("rested", is_burst_start)
        .withColumn("burst", count_if("rested").over(RULE_HITS.so_far))
        .groupBy("rule_name", "symbol", "burst")
        .agg(sort_array(collect_list("ts")).alias("times"))
    )
    timestamps = col("times")
    sent_indices = col("sent")

    def append_if_due(acc: Column, index: Column) -> Column:
        is_due = timestamps[index] >= add_seconds(
            timestamps[element_at(acc, -1)], cooldown_seconds
        )
        return when(is_due & (index > 0), array_append(acc, index)).otherwise(acc)

    indices = sequence(lit(0), size(timestamps) - 1)
    next_index = coalesce(get(sent_indices, col("turn") + 1), size(timestamps))
    return (
        bursts.withColumn("sent", aggregate(indices, array(lit(0)), append_if_due))
        .select("*", posexplode_outer(sent_indices).alias("turn", "index"))
        .select(
            "rule_name",
            "symbol",
            timestamps[col("index")].alias("ts"),
            (next_index - col("index") - 1).cast("long").alias("n_suppressed"),
        )
    )


def find_crossovers(
    df: DataFrame, pairs: Mapping[str, tuple[str, str]], tolerance: float = 1e-9
) -> DataFrame:
    """Find the bars on which the fast line crosses the slow line, for each `kind` in `pairs`.

    Bars where the lines are within the relative `tolerance` are ignored, so a touch is not a cross.
    """
    lines = [
        struct(
            lit(kind).alias("kind"), col(fast).alias("fast"), col(slow).alias("slow")
        )
        for kind, (fast, slow) in pairs.items()
    ]
    spread = col("fast") - col("slow")
    return (
        df.select("symbol", "ts", inline(array(*lines)))
        .filter(F.abs(spread) > F.abs("slow") * tolerance)
        .withColumn("direction", when(spread > 0, "up").otherwise("down"))
        .withColumn("previous", BARS.within("kind").lag("direction"))
        .filter(col("direction") != col("previous"))
        .select("kind", "symbol", "ts", "direction", "fast", "slow")
    )


def find_events_preceded_by(
    df: DataFrame, is_event: Column, cause_col: str, lookback_seconds: int
) -> DataFrame:
    """Find event bars preceded by a bar flagged in `cause_col` within `lookback_seconds`.

    Adds the count of those bars as `n_causes`, and their `first_cause_ts` and `last_cause_ts`.
    """
    lookback = BARS.whole.orderBy(unix_micros("ts")).rangeBetween(
        -lookback_seconds * MICROS_PER_SECOND, -1
    )
    cause_ts = when(col(cause_col), col("ts"))
    return (
        df.withColumn("_event", is_event)
        .filter(col("_event") | col(cause_col))
        .withColumns(
            {
                "n_causes": count(cause_ts).over(lookback),
                "first_cause_ts": F.min(cause_ts).over(lookback),
                "last_cause_ts": F.max(cause_ts).over(lookback),
            }
        )
        .filter(col("_event") & (col("n_causes") > 0))
        .drop("_event")
    )


def find_first_outcomes(df: DataFrame, is_start: Column, outcome: Column) -> DataFrame:
    """Return the first non-null `outcome` after each start bar, or 'open' if there is none."""
    end_event = when(
        outcome.isNotNull(), struct(outcome.alias("outcome"), "ts", "bar_no")
    )
    return (
        df.withColumns({"starts": is_start, "ending": end_event})
        .filter(col("starts") | col("ending").isNotNull())
        .withColumn("end", last("ending", ignorenulls=True).over(BARS.after))
        .filter("starts")
        .select(
            "symbol",
            col("ts").alias("start_ts"),
            coalesce("end.outcome", lit("open")).alias("outcome"),
            col("end.ts").alias("end_ts"),
            (col("end.bar_no") - col("bar_no")).alias("n_bars"),
        )
    )
