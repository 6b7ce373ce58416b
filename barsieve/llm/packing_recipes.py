"""Solve for how often to repeat each packing recipe to cover a histogram (Krell et al., 2021).

Sequence lengths are bucketed into sizes from 1 to the window size. A recipe is a combination of
sizes that fills a window exactly. The problem has one row per size and one column per recipe,
regardless of corpus size.
"""

import numpy as np

from barsieve.llm.text import ragged_indices

# Gradients and pivots below this value, relative to the largest count, are floating-point noise.
TOLERANCE = 1e-9

# The active-set method converges on its own. This iteration limit only guards against cycling.
MAX_STEPS_PER_SIZE = 30


def enumerate_recipes(full_size: int, depth: int) -> np.ndarray:
    """Return all combinations of at most `depth` sizes that sum to `full_size`.

    Each row is sorted in descending order and zero-padded.
    """
    recipes = np.full((1, 1), full_size)
    remaining = np.array([full_size])
    for n_left in range(depth, 0, -1):
        min_size = -(-remaining // n_left)
        parents, offsets = ragged_indices(
            np.minimum(remaining, recipes[:, -1]) - min_size + 1
        )
        size = min_size[parents] + offsets
        recipes = np.column_stack([recipes[parents], size])
        remaining = remaining[parents] - size
    return recipes[:, 1:]


def least_squares_repeats(
    recipes: np.ndarray, histogram: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit recipe repeat counts to the histogram with weighted non-negative least squares (NNLS).

    Uses the active-set method of Lawson and Hanson (1974). The inverse Gram matrix is updated
    incrementally as recipes enter and leave the active set, so each step is quadratic in the number
    of sizes. `weights[0]` corresponds to padding and must be 0.
    """
    scale = max(histogram.max(), 1)
    active, repeats, gram_inv = np.zeros(0, int), np.zeros(0), np.zeros((0, 0))

    def compute_weighted_counts(selected: np.ndarray, counts: np.ndarray) -> np.ndarray:
        sizes = recipes[selected].ravel()
        return weights * np.bincount(
            sizes, np.repeat(counts, recipes.shape[1]), len(histogram)
        )

    def compute_residual() -> np.ndarray:
        return weights * histogram / scale - compute_weighted_counts(active, repeats)

    columns = np.ascontiguousarray(recipes.T)
    for _ in range(MAX_STEPS_PER_SIZE * len(histogram)):
        gradients = compute_residual()[columns].sum(axis=0)
        gradients[active] = 0
        best = np.array([gradients.argmax()])
        best_counts = compute_weighted_counts(best, np.ones(1))
        gram_column = best_counts[recipes[active]].sum(axis=1)
        border = np.append(gram_inv @ gram_column, -1)
        pivot = best_counts[recipes[best]].sum() - gram_column @ border[:-1]
        if gradients[best] <= TOLERANCE or pivot <= TOLERANCE:
            break
        expanded_inv = np.outer(border, border / pivot)
        expanded_inv[:-1, :-1] += gram_inv
        active, repeats, gram_inv = (
            np.append(active, best),
            np.append(repeats, 0),
            expanded_inv,
        )

        # Step towards the unconstrained solution, dropping the first recipe to reach 0 each time.
        while (
            repeats
            + (step := gram_inv @ compute_residual()[recipes[active]].sum(axis=1))
            < 0
        ).any():
            decreasing = np.flatnonzero(step < 0)
            leaving = decreasing[np.argmin(repeats[decreasing] / -step[decreasing])]
            repeats = np.delete(
                repeats - step * (repeats[leaving] / step[leaving]), leaving
            ).clip(0)
            gram_inv -= np.outer(
                gram_inv[leaving], gram_inv[leaving] / gram_inv[leaving, leaving]
            )
            gram_inv = np.delete(np.delete(gram_inv, leaving, 0), leaving, 1)
            active = np.delete(active, leaving)
        repeats += step
    return np.bincount(active, repeats * scale, len(recipes))


def round_repeats(
    recipes: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Round repeat counts down, then up by largest remainder, without exceeding the histogram."""
    rounded = np.zeros(len(recipes), np.int64)
    remaining = histogram.copy()

    def allocate(recipe: int, n_requested: int) -> None:
        sizes, size_counts = np.unique(
            recipes[recipe][recipes[recipe] > 0], return_counts=True
        )
        n_allocated = min(n_requested, (remaining[sizes] // size_counts).min())
        rounded[recipe] += n_allocated
        remaining[sizes] -= n_allocated * size_counts

    active = np.flatnonzero(repeats)[::-1]
    for recipe in active:
        allocate(recipe, int(repeats[recipe]))
    for recipe in active[np.argsort(-(repeats[active] % 1), kind="stable")]:
        allocate(recipe, 1)
    return rounded
