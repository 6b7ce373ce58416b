"""Suffix array index for finding occurrences of a text's blocks within any window of that text.

Suffixes that start with the same block form a contiguous suffix array range, and a wavelet tree
finds the range's first position at or after a given offset. All methods are vectorized over arrays
of queries. Positions index the concatenated texts of a chunk, with a separator around each text.
"""

import numpy as np

from barsieve.llm.text import prefix_sums

NOT_FOUND = 1 << 40


class WaveletTree:
    """Range successor queries on non-negative integers, with each level stored contiguously."""

    def __init__(self, values: np.ndarray):
        self._zeros_before = []
        for bit in reversed(range(int(values.max(initial=0)).bit_length())):
            is_zero = values >> bit & 1 == 0
            self._zeros_before.append(prefix_sums(is_zero).astype(np.int32))
            values = np.concatenate([values[is_zero], values[~is_zero]])

    def successor(
        self, low: np.ndarray, high: np.ndarray, target: np.ndarray
    ) -> np.ndarray:
        """Return the smallest value >= `target` in `values[low:high]`, or `NOT_FOUND`.

        Each query follows the bits of `target` down the tree and records the last non-empty right
        child it skipped. If its range becomes empty, it falls back to that child's minimum.
        """
        depth = len(self._zeros_before)
        result = np.full(len(low), NOT_FOUND)
        fallback_level = np.full(len(low), -1)
        fallback_low = np.zeros_like(low)
        fallback_high = np.zeros_like(low)
        active = np.flatnonzero((target >> depth == 0) & (low < high))
        low, high = low[active], high[active]
        for level in range(depth):
            left, right = self._children(level, low, high)
            goes_right = target[active] >> depth - 1 - level & 1 == 1
            skipped = np.flatnonzero(~goes_right & (right[0] < right[1]))
            to_update = active[skipped]
            fallback_level[to_update] = level
            fallback_low[to_update], fallback_high[to_update] = (
                right[0][skipped],
                right[1][skipped],
            )
            low, high = (np.where(goes_right, *bounds) for bounds in zip(right, left))
            non_empty = np.flatnonzero(low < high)
            active = active[non_empty]
            low = low[non_empty]
            high = high[non_empty]
        result[active], fallback_level[active] = target[active], -1

        active = np.flatnonzero(fallback_level >= 0)
        active = active[
            np.argsort(fallback_level[active].astype(np.int8), kind="stable")
        ]
        start_level = fallback_level[active]
        low = fallback_low[active]
        high = fallback_high[active]
        values = target[active] >> depth - 1 - start_level | 1
        for level in range(1, depth):
            started = slice(np.searchsorted(start_level, level))
            left, right = self._children(level, low[started], high[started])
            goes_right = left[0] == left[1]
            low[started], high[started] = (
                np.where(goes_right, *bounds) for bounds in zip(right, left)
            )
            values[started] = values[started] << 1 | goes_right
        result[active] = values
        return result

    def _children(
        self, level: int, low: np.ndarray, high: np.ndarray
    ) -> tuple[tuple, tuple]:
        zeros = self._zeros_before[level]
        left_low, left_high = zeros[low], zeros[high]
        return (left_low, left_high), (
            zeros[-1] + low - left_low,
            zeros[-1] + high - left_high,
        )


class SuffixIndex:
    """Suffix arrays for a batch of texts, given as integer `symbols` and per-text `lengths`.

    Built by prefix doubling. `names[k]` holds the rank (start of the suffix array range) of the
    block of `2 ** k` symbols at each position, so blocks of one text are equal if their ranks are.
    Levels stop at the longest block repeated within a text. Comparisons never cross a separator.
    """

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        self.text_starts = prefix_sums(lengths + 1) + 1
        size = int(self.text_starts[-1])
        self.text_of = np.repeat(np.arange(len(lengths) + 1), np.append(lengths + 1, 1))
        self._origins = self.text_starts[self.text_of] - 1
        keys = -1 - np.arange(size)
        is_symbol = np.arange(size) != self._origins
        keys[is_symbol] = self.text_of[is_symbol] << 32 | symbols

        self.names: list[np.ndarray] = []
        ranks = np.zeros(size, np.int32)
        tied = _refine(ranks, np.arange(size), keys)
        while len(tied):
            keys = (
                ranks[tied].astype(np.int64) << 32
                | ranks[tied + (1 << len(self.names))]
            )
            self.names.append(ranks.copy())
            tied = _refine(ranks, tied, keys)
        suffix_array = np.empty(size, np.int32)
        suffix_array[ranks] = np.arange(size) - self._origins
        self._tree = WaveletTree(suffix_array)

    def repeated_blocks(self, level: int, min_count: int) -> np.ndarray:
        """Find blocks aligned to `2 ** level` that occur at least `min_count` times in their text.

        Returns three rows: block positions, and the starts and ends of their suffix array ranges.
        """
        ranks = self.names[level]
        positions = np.flatnonzero(
            (np.arange(len(ranks)) - self._origins - 1) % (1 << level) == 0
        )
        low = ranks[positions]
        counts = np.bincount(ranks)[low]
        return np.stack([positions, low, low + counts])[:, counts >= min_count]

    def next_occurrence(self, blocks: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Return each block's first position at or after `start`, or >= `NOT_FOUND` if none."""
        positions, low, high = blocks
        origins = self._origins[positions]
        return origins + self._tree.successor(low, high, start - origins)

    def common_after(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the length of the longest common prefix starting at two distinct positions."""
        match_len = np.zeros_like(left)
        for level, ranks in reversed(list(enumerate(self.names))):
            match_len += (ranks[left + match_len] == ranks[right + match_len]) * (
                1 << level
            )
        return match_len

    def common_before(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common suffix length before two positions. Requires `left < right`."""
        match_len = np.zeros_like(left)
        for level, ranks in reversed(list(enumerate(self.names))):
            lookback = np.minimum(match_len + (1 << level), left)
            match_len += (ranks[left - lookback] == ranks[right - lookback]) * (
                1 << level
            )
        return match_len


def _refine(ranks: np.ndarray, tied: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Break ties by `keys`, updating `ranks` in place, and return the positions still tied."""
    order = np.argsort(keys)
    tied, keys = tied[order], keys[order]
    is_group_start = np.append(True, keys[1:] != keys[:-1])
    old_ranks = ranks[tied]
    indices = np.arange(len(tied))
    old_group_starts = np.maximum.accumulate(
        indices * (np.diff(old_ranks, prepend=-1) != 0)
    )
    ranks[tied] = (
        old_ranks + np.maximum.accumulate(indices * is_group_start) - old_group_starts
    )
    return tied[~(is_group_start & np.append(is_group_start[1:], True))]
