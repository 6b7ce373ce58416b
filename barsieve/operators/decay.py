"""Parallelisable exponentially decayed sums for series of any length.

A window function cannot reference its own previous result, but no recursion is needed:

    S[t] = sum of term[i] * exp(-rate * (age[t] - age[i])) over all i <= t

is a plain running sum of `term * exp(rate * age)`, rescaled by `exp(-rate * age[t])`. The
functions here replace term columns with these sums using only built-in expressions. Null terms
are ignored, and a sum is null until its first non-null term.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, floor, greatest

from barsieve.operators.series import Series

# exp(-80) is about 2e-35: a term that has decayed this much is negligible at double precision.
NEGLIGIBLE_EXPONENT = 80
# exp(500) is about 1e217, so any price can be scaled without overflowing or underflowing a double.
SAFE_EXPONENT = 500
# This block length works for all common periods, letting them share one sort.
COMMON_BLOCK_LENGTH = 8192


@dataclass(frozen=True)
class Decay:
    """Term `columns` that decay by a factor of `exp(-rate)` per unit of the `age` column.

    Age is non-decreasing and never exceeds the running row count of the series.
    """

    age: str
    rate: float
    columns: tuple[str, ...]

    def fade(self, elapsed: Column) -> Column:
        return exp(elapsed * -self.rate)

    @property
    def safe_span(self) -> float:
        """The widest age range that can be scaled around its midpoint without overflow."""
        return 2 * SAFE_EXPONENT / self.rate

    @property
    def block_length(self) -> int:
        """An overflow-safe age range long enough for a term to become negligible."""
        min_length = math.ceil(NEGLIGIBLE_EXPONENT / self.rate)
        use_common_length = min_length <= COMMON_BLOCK_LENGTH <= self.safe_span
        return COMMON_BLOCK_LENGTH if use_common_length else min_length


def with_decayed_sums(
    df: DataFrame,
    series: Series,
    decays: Sequence[Decay],
    last_term_age: str | None = None,
) -> DataFrame:
    """Replace each term column with its decayed running sum from the start of the series.

    `exp(rate * age)` would eventually overflow, so age is split into fixed-size blocks, at the cost
    of one sort per age column. Decays whose terms occur at the same ages can share that sort by
    passing the column that holds the latest term's age as `last_term_age`.
    """
    decay_groups = defaultdict(list)
    for decay in decays:
        decay_groups[last_term_age or decay.age, decay.block_length].append(decay)
    for (age_col, block_length), group in decay_groups.items():
        blocks = df.withColumn("_block", floor(col(age_col) / block_length))
        df = _with_block_sums(blocks, series, group, block_length).drop("_block")
    return df


def _with_block_sums(
    blocks: DataFrame, series: Series, decays: Sequence[Decay], block_length: int
) -> DataFrame:
    """Add the previous block's total to each block's running sum; older blocks are negligible."""
    current_block = series.within("_block").so_far
    previous_block = series.whole.orderBy("_block").rangeBetween(-1, -1)
    current_sums = {}
    previous_totals = {}
    combined_sums = {}
    for decay in decays:
        midpoint_offset = col(decay.age) - (col("_block") + 0.5) * block_length
        for name in decay.columns:
            scaled_sum = F.sum(col(name) * decay.fade(-midpoint_offset))
            current_sums[f"_own{name}"] = scaled_sum.over(current_block) * decay.fade(
                midpoint_offset
            )
            previous_totals[name] = scaled_sum.over(previous_block) * math.exp(
                -decay.rate * block_length / 2
            )
            combined_sums[name] = _null_safe_add(
                col(f"_own{name}"),
                col(name) * decay.fade(midpoint_offset + block_length / 2),
            )
    return (
        blocks.withColumns(current_sums)
        .withColumns(previous_totals)
        .withColumns(combined_sums)
        .drop(*current_sums)
    )


def with_carried_sums(
    df: DataFrame, decays: Sequence[Decay], state_col: str
) -> DataFrame:
    """Add the contribution of earlier rows to sums computed over part of a series.

    The struct column `state_col` holds the ages and sums as of the last of those earlier rows.
    """
    updated_cols = {}
    for decay in decays:
        carried_age = col(state_col)[decay.age]
        updated_cols[decay.age] = greatest(decay.age, carried_age)
        decay_factor = decay.fade(updated_cols[decay.age] - carried_age)
        for name in decay.columns:
            updated_cols[name] = _null_safe_add(
                col(name), col(state_col)[name] * decay_factor
            )
    return df.withColumns(updated_cols)


def _null_safe_add(left: Column, right: Column) -> Column:
    """Return the sum of the non-null operands, or null if both are null."""
    return coalesce(left + right, left, right)
