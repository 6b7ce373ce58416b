"""Detect and collapse consecutively repeated word sequences (periodic runs).

A run is a maximal periodic span: no adjacent word extends it with the same minimal period. If that
period is between `b` and `2b - 1`, the run contains a block of `b` words, aligned to a multiple of
`b`, that recurs one period later. For each dyadic block, the suffix index is therefore queried for
occurrences in the adjacent window. These form an arithmetic progression (Kociumaka et al., 2015),
which leaves at most two candidate periods. Each candidate is then extended in both directions.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    col,
    floor,
    format_string,
    get,
    sha2,
    size,
    transform,
)

from barsieve.llm.frames import text_of, with_arrow_columns
from barsieve.llm.suffix_index import SuffixIndex
from barsieve.llm.text import NON_SPACE, Texts, coverage_mask, prefix_sums

DEFAULT_MIN_REPEATS = 4
DEFAULT_MIN_WORDS = 6

RUN_FIELDS = ["start", "length", "period"]
RUNS_SCHEMA = (
    "n_words long, n_dropped long, runs array<struct<start: long, length: long, period: long>>, "
    "collapsed string"
)


def with_periodic_runs(
    docs: DataFrame,
    min_repeats: int = DEFAULT_MIN_REPEATS,
    min_words: int = DEFAULT_MIN_WORDS,
) -> DataFrame:
    """Find runs of at least `min_words` words and `min_repeats` periods in each full `text`.

    Words are split on ASCII whitespace and compared exactly. Adds or replaces these columns:

    - `runs`: each run's `start`, `length` and minimal `period` in words, sorted by start and period;
    - `collapsed`: the text with all words after the first period of any run removed, and the
      remaining words joined by single spaces;
    - `n_words` and `n_dropped`: the original word count and the number of words removed.

    Null or empty text has no runs and collapses to an empty string. Both thresholds are inclusive.
    Rows are processed independently without a shuffle, so duplicate rows get identical results,
    other columns pass through, and empty input yields empty output. There is no length limit; a
    text of n words uses O(n log n) memory.
    """
    if min_repeats < 3:
        raise ValueError("a run needs three or more repeats")

    def collapse_runs(strings: pa.Array) -> list:
        words = Texts.of(strings).runs(NON_SPACE)
        tokens = words.to_arrow()
        index = SuffixIndex(
            tokens.dictionary_encode().indices.to_numpy(), words.counts()
        )
        text_ids, start, length, period = find_runs(index, min_repeats, min_words)
        runs = pa.ListArray.from_arrays(
            np.searchsorted(text_ids, np.arange(len(strings) + 1)),
            pa.StructArray.from_arrays([start, length, period], RUN_FIELDS),
        )
        run_offsets = words.offsets[text_ids] + start
        keep_mask = ~coverage_mask(
            run_offsets + period, run_offsets + length, len(tokens)
        )
        kept_offsets = prefix_sums(keep_mask)[words.offsets]
        kept_tokens = pa.LargeListArray.from_arrays(
            kept_offsets, tokens.filter(keep_mask)
        )
        collapsed = pc.binary_join(kept_tokens, pa.scalar(" ", tokens.type)).cast(
            pa.string()
        )
        return [words.counts(), words.counts() - np.diff(kept_offsets), runs, collapsed]

    return with_arrow_columns(docs, RUNS_SCHEMA, collapse_runs, text_of("text"))


def summarize_runs(docs_with_runs: DataFrame) -> DataFrame:
    """Summarize `with_periodic_runs` output per `doc_id`, to review a corpus or compare job runs.

    Each row has the first longest run (nulls if there is none), its repeat count in thousandths as
    `exponent_milli`, and SHA-256 digests of all runs and of the collapsed text.
    """

    def format_run(run: Column) -> Column:
        return format_string("%d,%d,%d\n", *(run[name] for name in RUN_FIELDS))

    runs = col("runs")
    longest_pos = array_position(runs["length"], array_max(runs["length"]))
    longest_run = get(runs, (longest_pos - 1).cast("int"))
    return docs_with_runs.select(
        "doc_id",
        size(runs).cast("long").alias("n_runs"),
        *(longest_run[name].alias(name) for name in RUN_FIELDS),
        floor(1000 * longest_run["length"] / longest_run["period"]).alias(
            "exponent_milli"
        ),
        sha2(array_join(transform(runs, format_run), ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
        "n_words",
        "n_dropped",
    )


def find_runs(
    index: SuffixIndex, min_repeats: int, min_words: int
) -> tuple[np.ndarray, ...]:
    """Return each run's text index, start, length and minimal period.

    Results are sorted by text index, start and period.
    """
    runs_by_level = [np.zeros((3, 0), np.int64)]
    for level in range(len(index.names)):
        blocks = index.repeated_blocks(level, min_repeats - 1)
        pos, period = _find_candidates(index, blocks, 1 << level)
        start = pos - index.common_before(pos, pos + period)
        end = pos + period + index.common_after(pos, pos + period)
        is_long_enough = end - start >= np.maximum(min_words, min_repeats * period)
        runs_by_level.append(np.stack([start, end, period])[:, is_long_enough])

    # Deduplicate: several blocks can detect the same run, some with a multiple of its period.
    runs = np.concatenate(runs_by_level, axis=1)
    runs = runs[:, np.lexsort(runs[::-1])]
    runs = runs[:, np.diff(runs[:2], prepend=-1).any(axis=0)]
    start, end, period = runs[:, np.lexsort((runs[2], runs[0]))]
    text_ids = index.text_of[start]
    return text_ids, start - index.text_starts[text_ids], end - start, period


def _find_candidates(
    index: SuffixIndex, blocks: np.ndarray, block_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate positions and periods from recurrences that start within the next block."""
    first = index.next_occurrence(blocks, blocks[0] + block_size)
    has_match = first < blocks[0] + 2 * block_size
    blocks = blocks[:, has_match]
    first = first[has_match]
    second = index.next_occurrence(blocks, first + 1)
    recurs_once = second >= blocks[0] + 2 * block_size
    positions = [blocks[0, recurs_once]]
    periods = [(first - blocks[0])[recurs_once]]

    # A block that recurs twice in that window is itself periodic. A longer period must align the
    # periodic span around the block with the span around the progression, by their ends or starts.
    pos, first, step = (
        blocks[0, ~recurs_once],
        first[~recurs_once],
        (second - first)[~recurs_once],
    )
    for match_length, sign in ((index.common_after, 1), (index.common_before, -1)):
        period = (
            first
            - pos
            + sign * (match_length(first, first + step) - match_length(pos, pos + step))
        )
        in_bounds = pos + period < index.text_starts[index.text_of[pos] + 1]
        is_valid = (period // block_size == 1) & in_bounds
        positions.append(pos[is_valid])
        periods.append(period[is_valid])
    return np.concatenate(positions), np.concatenate(periods)
