"""Point-in-time screening over late-arriving and corrected bars.

A symbol has a run on each date on which any of its data was fetched. A single fold processes its
runs in order, and each run resumes from the screen state just before the oldest bar it changes.
Restart positions are known in advance, so snapshots are taken only there and are evicted after
their last use. A run thus only processes bars from its oldest change on, whatever the history size.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    col,
    collect_list,
    collect_set,
    element_at,
    flatten,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    max_by,
    rank,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from barsieve.functions.folds import (
    let_bind,
    last_element,
    typed_null,
    named_struct,
    scan,
    slice_by_index,
)
from barsieve.functions.numbers import is_true
from barsieve.operators.incremental import STATE_TYPE, advanced
from barsieve.operators.series import BARS, Series
from barsieve.operators.tasks import repartition_by_row_count
from barsieve.profiles import Profile

RUNS = Series(("symbol",), ("as_of",))
VERSIONS = Series(("symbol", "ts"), ("as_of",))
ALL_VERSIONS = Series(("symbol",), ("ts", "as_of"))

# A snapshot is the state before the version at position `place`, last used on `needed_until`.
_SNAPSHOTS_TYPE = f"array<struct<place int, needed_until date, state {STATE_TYPE}>>"
_RUN_STATES_TYPE = f"array<struct<as_of date, next_run date, state {STATE_TYPE}>>"

# Spark copies the fold accumulator at every step, so run states are collected in bounded strides.
RUNS_PER_STRIDE = 12


def get_daily_versions(
    deliveries: DataFrame, as_of: Column, precedence: Sequence[str], n_rows: int = 0
) -> DataFrame:
    """Deduplicate deliveries to the latest `price` per bar and delivery date `as_of`.

    `is_news` flags a bar's first version and any price change. The result is partitioned by symbol.
    Task size is bounded if `n_rows` gives the approximate number of deliveries.
    """
    sort_key = struct(*precedence) if len(precedence) > 1 else precedence[0]
    grouped = deliveries.groupBy("symbol", "ts", as_of.alias("as_of"))
    latest = grouped.agg(max_by("price", sort_key).alias("price"))
    versions = repartition_by_row_count(latest, n_rows, "symbol")
    is_changed = VERSIONS.lag("as_of").isNull() | ~col("price").eqNullSafe(
        VERSIONS.lag("price")
    )
    return versions.withColumn("is_news", is_changed)


def compute_run_states(
    versions: DataFrame, profile: Profile, seeds: DataFrame | None = None
) -> DataFrame:
    """Compute the screen `state` after each run with changes; `next_run` is the next one's date.

    `seeds` supplies an initial `seed` state per symbol, covering its bars before any in `versions`.
    """
    histories = _build_replay_plan(versions.filter("is_news"))
    if seeds is None:
        histories = histories.withColumn("seed", typed_null(STATE_TYPE))
    else:
        histories = histories.join(seeds.select("symbol", "seed"), "symbol", "left")
    return histories.select("symbol", inline_outer(_states_of_runs(profile)))


def get_prices_per_run(versions: DataFrame) -> DataFrame:
    """Return one row per bar visible to each run with changes, along with the run's `next_run`.

    Intended for screens that recompute from scratch on every run. Requires no shuffle.
    """
    changes = versions.filter("is_news").withColumns(
        {
            "until": VERSIONS.lead("as_of"),
            "dates": sort_array(collect_set("as_of").over(RUNS.whole)),
        }
    )
    runs = transform(
        "dates", lambda day, i: named_struct(as_of=day, next_run=get("dates", i + 1))
    )
    matching_runs = F.filter(
        runs, lambda run: is_within(run.as_of, col("as_of"), col("until"))
    )
    return changes.select("symbol", "ts", "price", inline_outer(matching_runs))


def summarise_runs(versions: DataFrame) -> DataFrame:
    """Return one row per run, with the date of the latest run with changes so far as `changed_on`.

    `n_final` counts the bars whose price as of that run matches their latest version.
    """
    is_final = col("price").eqNullSafe(max_by("price", "as_of").over(VERSIONS.whole))
    flagged = versions.withColumn("final", is_final.cast("int"))
    deltas = flagged.withColumn(
        "gain", col("final") - zeroifnull(VERSIONS.lag("final"))
    )
    runs = deltas.groupBy("symbol", "as_of").agg(
        F.max("is_news").alias("has_news"), F.sum("gain").alias("gain")
    )
    changed_on = F.max(when(col("has_news"), col("as_of"))).over(RUNS.so_far)
    n_final = F.sum("gain").over(RUNS.so_far)
    return runs.select(
        "symbol", "as_of", changed_on.alias("changed_on"), n_final.alias("n_final")
    )


def is_within(day: Column, since: Column, until: Column) -> Column:
    """Return whether `day` is in the interval [`since`, `until`). A null `until` is open-ended."""
    return (day >= since) & ~is_true(day >= until)


def _build_replay_plan(changes: DataFrame) -> DataFrame:
    """Return one row per symbol: its `versions` sorted by bar and date, `runs` and `restarts`."""
    is_revised = ALL_VERSIONS.lead("ts") == col("ts")
    indexed = changes.withColumns(
        {
            "place": row_number().over(ALL_VERSIONS.ordered),
            "bar_place": rank().over(BARS.ordered),
            "until": when(is_revised, ALL_VERSIONS.lead("as_of")),
        }
    )
    histories = indexed.groupBy("symbol").agg(
        sort_array(collect_list(struct("ts", "as_of", "until", "price"))).alias(
            "versions"
        ),
        sort_array(collect_list(struct("as_of", "place", "bar_place"))).alias(
            "by_date"
        ),
    )
    return histories.select("symbol", "versions", inline_outer(_runs_and_restarts()))


@cache
def _runs_and_restarts() -> Column:
    """Build the runs sorted by date, and the sorted restart positions with their last-use dates.

    A run holds two positions in `versions`: `start` for the oldest bar it changes, and `end` for
    the last version visible to it.
    """
    by_date = col("by_date")

    def get_run_boundaries(offset: int) -> Column:
        return F.filter(
            by_date, lambda x, i: ~x.as_of.eqNullSafe(get(by_date, i + offset).as_of)
        )

    def keep_last_per_position(uses: Column) -> Column:
        return F.filter(
            uses, lambda use, i: ~use.place.eqNullSafe(get(uses, i + 1).place)
        )

    def with_restarts(runs: Column) -> Column:
        replay_runs = F.filter(runs, lambda run, i: run.start <= get(runs, i - 1).end)
        uses = transform(
            replay_runs,
            lambda run: named_struct(place=run.start, needed_until=run.as_of),
        )
        return array(
            named_struct(
                runs=runs, restarts=let_bind(sort_array(uses), keep_last_per_position)
            )
        )

    def build_run(first_version: Column, end: Column) -> Column:
        return named_struct(
            as_of=first_version.as_of, start=first_version.bar_place, end=end
        )

    ends = let_bind(
        get_run_boundaries(1).place,
        lambda positions: scan(positions, typed_null("int"), greatest),
    )
    return let_bind(zip_with(get_run_boundaries(-1), ends, build_run), with_restarts)


@cache
def _states_of_runs(profile: Profile) -> Column:
    """Compute the state after each run. Like `scan`, but the first pass merges a stride's runs."""
    runs = col("runs")

    def get_run_indices(stride_start: Column) -> Column:
        return sequence(
            stride_start, least(stride_start + (RUNS_PER_STRIDE - 1), size(runs))
        )

    def merge_runs(stride_runs: Column) -> Column:
        last_run = last_element(stride_runs)
        return named_struct(
            as_of=last_run.as_of, start=array_min(stride_runs.start), end=last_run.end
        )

    def append_seed(seeds: Column, stride_start: Column) -> Column:
        merged_run = let_bind(
            slice_by_index(runs, stride_start - RUNS_PER_STRIDE, lit(RUNS_PER_STRIDE)),
            merge_runs,
        )
        return array_append(
            seeds,
            let_bind(
                merged_run, lambda run: _apply_run(last_element(seeds), run, profile)
            ),
        )

    def process_run(acc: Column, run_index: Column) -> Column:
        run = element_at(runs, run_index)

        def append_state(snapshots: Column) -> Column:
            dates = {"as_of": run.as_of, "next_run": get(runs, run_index).as_of}
            run_state = named_struct(**dates, state=last_element(snapshots).state)
            return named_struct(
                held=snapshots, states=array_append(acc.states, run_state)
            )

        return let_bind(_apply_run(acc.held, run, profile), append_state)

    def compute_stride_states(stride_start: Column, seed: Column) -> Column:
        initial_acc = named_struct(held=seed, states=array().cast(_RUN_STATES_TYPE))
        return aggregate(
            get_run_indices(stride_start),
            initial_acc,
            process_run,
            lambda acc: acc.states,
        )

    initial_snapshots = array(struct(lit(1), lit(None), "seed")).cast(_SNAPSHOTS_TYPE)
    stride_starts = sequence(lit(1), size(runs), lit(RUNS_PER_STRIDE))
    seeds = aggregate(
        F.slice(stride_starts, 2, size(runs)), array(initial_snapshots), append_seed
    )
    return flatten(zip_with(stride_starts, seeds, compute_stride_states))


def _apply_run(snapshots: Column, run: Column, profile: Profile) -> Column:
    """Return the snapshots later runs need, followed by the state after this run's visible bars."""

    def is_needed(restart: Column) -> Column:
        return restart.needed_until > run.as_of

    def advance_to(acc: Column, target: Column) -> Column:
        previous = last_element(acc)

        def apply_bars(bars: Column) -> Column:
            new_state = let_bind(
                previous.state, lambda state: advanced(state, bars, profile)
            )
            return when(size(bars) > 0, new_state).otherwise(previous.state)

        candidates = slice_by_index(
            col("versions"), previous.place, target.place - previous.place
        )
        visible = F.filter(
            candidates,
            lambda version: is_within(run.as_of, version.as_of, version.until),
        )
        fields = {"place": target.place, "needed_until": target.needed_until}
        return array_append(
            acc, named_struct(**fields, state=let_bind(visible, apply_bars))
        )

    def resume(valid_snapshots: Column) -> Column:
        def prune_snapshots(acc: Column) -> Column:
            # Drop the snapshot this run resumed from; it has been recreated if still needed.
            def should_keep(snapshot: Column, i: Column) -> Column:
                return (i == size(acc) - 1) | (
                    (i != size(valid_snapshots) - 1) & is_needed(snapshot)
                )

            return F.filter(acc, should_keep)

        def needs_snapshot(restart: Column) -> Column:
            return is_needed(restart) & restart.place.between(
                last_element(valid_snapshots).place, run.end
            )

        final_target = named_struct(place=run.end + 1, needed_until=typed_null("date"))
        targets = array_append(F.filter("restarts", needs_snapshot), final_target)
        return aggregate(targets, valid_snapshots, advance_to, prune_snapshots)

    return let_bind(
        F.filter(snapshots, lambda snapshot: snapshot.place <= run.start), resume
    )
