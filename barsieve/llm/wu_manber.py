"""Multi-pattern search over a sequence of word ids (Wu and Manber, 1994)."""

import numpy as np

from barsieve.llm.text import ODD_MULTIPLIER, ragged_indices

BLOCK_WORDS = 3

# The scan is vectorised over lanes of this many words, which advance in lockstep.
LANE_WORDS = 256


class WuManber:
    """Matcher for distinct, equal-length patterns given as the rows of a matrix."""

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        n_patterns, self.length = patterns.shape
        self._block = min(BLOCK_WORDS, (self.length + 1) // 2)
        self._table_bits = max(12, (16 * n_patterns).bit_length())

        # Shift table: how far a window ending in a given block can advance without missing a match.
        max_shift = self.length - self._block + 1
        words = patterns.ravel()
        starts = np.arange(n_patterns) * self.length
        self._shifts = np.full(1 << self._table_bits, min(max_shift, 255), np.uint8)
        for shift in reversed(range(min(max_shift, 255))):
            self._shifts[self._slots(words, starts + max_shift - 1 - shift)] = shift

        keys = self._bucket_keys(words, starts)
        self._by_bucket = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._by_bucket]

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match, including overlaps."""
        starts = self.stops(words)
        keys = self._bucket_keys(words, starts)
        low, high = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        candidate_idx, bucket_offsets = ragged_indices(high - low)
        starts = starts[candidate_idx]
        pattern_ids = self._by_bucket[low[candidate_idx] + bucket_offsets]
        for offset in range(self.length):
            is_match = words[starts + offset] == self.patterns[pattern_ids, offset]
            starts = starts[is_match]
            pattern_ids = pattern_ids[is_match]
        return starts, pattern_ids

    def stops(self, words: np.ndarray) -> np.ndarray:
        """Return the candidate window positions that the shift table cannot skip."""
        n_positions = max(len(words) - self.length + 1, 0)
        positions = np.arange(0, n_positions, LANE_WORDS)
        lane_ends = np.minimum(positions + LANE_WORDS, n_positions)
        candidates = [positions[:0]]
        while len(positions):
            shifts = self._shifts[
                self._slots(words, positions + self.length - self._block)
            ]
            candidates.append(positions[shifts == 0])
            positions = positions + np.maximum(shifts, 1)
            positions, lane_ends = (
                positions[positions < lane_ends],
                lane_ends[positions < lane_ends],
            )
        return np.concatenate(candidates)

    def _bucket_keys(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build bucket keys from the suffix and prefix hashes, as patterns often share a suffix."""
        suffix_hashes = self._slots(words, starts + self.length - self._block)
        return suffix_hashes << self._table_bits | self._slots(words, starts)

    def _slots(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(self._block):
            hashes = (
                hashes + words[starts + offset].astype(np.uint64)
            ) * ODD_MULTIPLIER
        return (hashes >> np.uint64(64 - self._table_bits)).view(np.int64)
