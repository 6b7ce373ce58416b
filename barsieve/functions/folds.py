"""Array folds that evaluate a recurrence in the JVM without reordering its operations.

Rules compare indicators with thresholds, and ties are common on round prices. An algebraically
equivalent formula has different rounding errors, which flips those signals. A fold derives each
state from the previous one with the same operations, so the result is bit-for-bit reproducible and
depends only on the history of its own series.

Spark re-evaluates every expression in a lambda for each element, so arrays passed to these helpers
should be plain columns or lambda variables. Use `let_bind` to bind any other expression to one.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    cbrt,
    element_at,
    flatten,
    greatest,
    least,
    lit,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    zip_with,
)

# Maps (state, element) to the next state, which must have the same type.
StepFunction = Callable[[Column, Column], Column]

MIN_STRIDE = 8


def let_bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often it is referenced."""
    return aggregate(array(), value, lambda acc, _: acc, body)


def scan(values: Column, initial: Column, step: StepFunction) -> Column:
    """Fold a non-empty array and return the state after each element.

    Spark copies the accumulator at every step. To keep it small, the first pass records only the
    seed state of each short chunk, and the second pass collects the states within each chunk.
    """
    n_values = size(values)
    stride = greatest(cbrt(n_values).cast("int"), lit(MIN_STRIDE))

    def chunk_indices(start: Column) -> Column:
        return sequence(start, least(start + stride - 1, n_values))

    def step_at(state: Column, index: Column) -> Column:
        return step(state, element_at(values, index))

    def append_seed(seeds: Column, start: Column) -> Column:
        return array_append(
            seeds,
            aggregate(chunk_indices(start - stride), last_element(seeds), step_at),
        )

    def append_state(states: Column, index: Column) -> Column:
        return array_append(states, step_at(last_element(states), index))

    def scan_chunk(start: Column, seed: Column) -> Column:
        return F.slice(
            aggregate(chunk_indices(start), array(seed), append_state), 2, stride
        )

    chunk_starts = sequence(lit(1), n_values, stride)
    seeds = aggregate(F.slice(chunk_starts, 2, n_values), array(initial), append_seed)
    return flatten(zip_with(chunk_starts, seeds, scan_chunk))


def last_element(values: Column) -> Column:
    """Return the last element, or null for an empty array."""
    return try_element_at(values, lit(-1))


def take_last(values: Column, n: int) -> Column:
    """Return the last `n` elements, or the whole array if it is shorter."""
    return F.slice(values, greatest(size(values) - (n - 1), lit(1)), n)


def slice_by_index(values: Column, start: Column, n: Column) -> Column:
    """Return `n` elements from the 1-based index `start`. All indices must be in bounds.

    Inside a lambda, the built-in `slice` unpacks the whole array regardless of the slice length.
    """
    return transform(
        array_repeat(start, n), lambda base, i: element_at(values, base + i)
    )


def named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def typed_null(data_type: str) -> Column:
    return lit(None).cast(data_type)
