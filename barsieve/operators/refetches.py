"""Point-in-time evaluation of a series at each fetch, using the latest bars known at that time.

Limiting the bar count shifts the start of the averages with every new bar, so state cannot be
reused. Instead, each bar version is assigned the range of runs that see it and sent only to those.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    col,
    concat,
    dense_rank,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    transform,
    when,
    zeroifnull,
)

from barsieve.functions.folds import named_struct
from barsieve.functions.picks import max_struct, last_non_null
from barsieve.operators.screening import flag_names, evaluate_latest
from barsieve.operators.series import Series, get_latest_n_rows
from barsieve.operators.tasks import repartition_by_row_count
from barsieve.profiles import Profile

# Records of the same bar are deduplicated by keeping the one that sorts last by these columns.
VERSION_COLUMNS = ("fetched_at", "request_id", "record_no", "close")

# The runs of a frequently fetched series are distributed across tasks in groups of this size.
RUNS_PER_GROUP = 16


def compute_version_spans(
    records: DataFrame, keys: Sequence[str], bucket: Column, n_bars: int
) -> DataFrame:
    """Return each bar version with the range of runs that may read it, `first_run` to `last_run`.

    A record's `run_at` is the time of the run that fetched it, or null if it is visible to all
    runs. Runs are numbered from 1. `bucket` maps a bar at `ts` to the screened bar it belongs to,
    and `is_kept` flags the current versions within the latest `n_bars` buckets.
    """
    versions = records.groupBy(*keys, "ts", "run_at").agg(
        max_struct(*VERSION_COLUMNS).alias("winner")
    )
    runs = Series(tuple(keys), ("run_at",))
    buckets = Series(tuple(keys), ("bucket",))
    run_no = col("run_no")
    bucket_no = col("place")
    n_runs = col("n_runs")
    has_baseline = F.max(isnull("run_at").cast("int")).over(runs.whole)
    superseded_at = Series((*keys, "ts"), ("run_no",)).lead(run_no)
    # A bucket is evicted, at the latest, once all buckets up to `n_bars` after it have arrived.
    lookahead = runs.whole.orderBy(bucket_no).rangeBetween(
        Window.unboundedPreceding, n_bars
    )
    is_evicted = bucket_no + n_bars <= F.max(bucket_no).over(runs.whole)
    expires_at = least(
        superseded_at, when(is_evicted, F.max("arrival").over(lookahead))
    )
    return (
        repartition_by_row_count(versions, records.count(), *keys)
        .select(*keys, "ts", "run_at", "winner.*", bucket.alias("bucket"))
        .withColumn("run_no", dense_rank().over(runs.ordered) - has_baseline)
        .withColumn("place", dense_rank().over(buckets.ordered))
        .withColumn("arrival", F.min(run_no).over(buckets.within("bucket").whole))
        .withColumns({"n_runs": F.max(run_no).over(runs.whole), "gone_at": expires_at})
        .select(
            *keys,
            *("ts", "bucket", *VERSION_COLUMNS, "run_at"),
            greatest(run_no, lit(1)).alias("first_run"),
            coalesce(col("gone_at") - 1, n_runs).alias("last_run"),
            isnull("gone_at").alias("is_kept"),
        )
    )


def compute_signals_per_run(
    spans: DataFrame, keys: Sequence[str], profile: Profile, n_bars: int
) -> DataFrame:
    """Return the last bar's `ts` and its active signals (`held`) for each series and `run_at`."""
    first = col("first_run")
    last = col("last_run")
    group = col("party")
    groups = sequence(floor(first / RUNS_PER_GROUP), floor(last / RUNS_PER_GROUP))
    runs_in_group = sequence(
        greatest(first, group * RUNS_PER_GROUP),
        least(last, (group + 1) * RUNS_PER_GROUP - 1),
    )
    run_series = Series((*keys, "party", "run_no"), ("ts",))
    visible_spans = spans.filter(first <= last)
    (n_exploded_rows,) = visible_spans.agg(zeroifnull(F.sum(last - first + 1))).first()
    bars = (
        repartition_by_row_count(
            visible_spans.withColumn("party", explode(groups)),
            n_exploded_rows,
            *keys,
            "party",
        )
        .withColumn("run_no", explode(runs_in_group))
        .groupBy(*run_series.keys, "bucket")
        .agg(last_non_null("close").alias("price"))
        .withColumnRenamed("bucket", "ts")
    )
    evaluated = evaluate_latest(
        get_latest_n_rows(bars, n_bars, run_series), profile, run_series
    )
    active_signals = array_compact(flag_names(profile.signals)).alias("held")
    times = (
        spans.dropna(subset="run_at")
        .select(*keys, first.alias("run_no"), "run_at")
        .distinct()
    )
    results = evaluated.select(*keys, "run_no", "ts", active_signals)
    return results.join(times, [*keys, "run_no"]).drop("run_no")


def detect_signal_changes(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the signals that 'started' or 'lapsed' per run. A run with null `ts` is a baseline."""
    current, previous = col("held"), col("before")

    def label_changes(signals: Column, change: str) -> Column:
        return transform(
            signals, lambda name: named_struct(signal=name, change=lit(change))
        )

    started = label_changes(array_except(current, previous), "started")
    lapsed = label_changes(array_except(previous, current), "lapsed")
    lagged_signals = coalesce(Series(tuple(keys), ("run_at",)).lag(current), array())
    with_previous = runs.withColumn("before", lagged_signals).filter(isnotnull("ts"))
    return with_previous.select(*keys, "run_at", "ts", inline(concat(started, lapsed)))
