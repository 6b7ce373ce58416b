"""Shingle sets and their b-bit MinHash sketches (Li and König, 2010)."""

import hashlib
import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from barsieve.llm.text import (
    NON_SPACE,
    Texts,
    distinct,
    mix64,
    ngram_hashes,
    prefix_sums,
)

SKETCH_SCHEMA = "n_shingles long, digest binary, bands array<long>, signature binary"

# Number of full-width MinHash values combined into each LSH band key.
BAND_ROWS = 5
SIGNATURE_MINIMA = 256


def shingle_sets(strings: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles of `width` words.

    A to Z are lowercased. A text shorter than `width` words has one shingle, or none if it has no
    words.
    """
    words = Texts.of(strings).lowered().runs(NON_SPACE)
    hashes = words.hashes()
    shingles = ngram_hashes(hashes, width)
    return [
        (
            distinct(shingles[start : end - width + 1])
            if end - start >= width
            else ngram_hashes(hashes[start:end], max(end - start, 1))
        )
        for start, end in pairwise(words.offsets.tolist())
    ]


@dataclass(frozen=True)
class MinHash:
    """MinHash sketches for finding sets with a Jaccard similarity of at least `percent`.

    For a pair exactly at the threshold, `miss_chance` bounds both the probability of sharing no
    band and that of an estimate below the cutoff. More similar pairs are missed far less often.
    """

    shingle_words: int = 5
    percent: int = 80
    bits: int = 2
    miss_chance: float = 1e-8

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8)
            or not 0 < self.percent < 100
            or self.shingle_words < 1
        ):
            raise ValueError(
                "need 1, 2, 4 or 8 bits, 1 to 99 percent and a word or more a shingle"
            )

    @property
    def n_bands(self) -> int:
        band_match_prob = (self.percent / 100) ** BAND_ROWS
        return math.ceil(math.log(self.miss_chance) / math.log1p(-band_match_prob))

    @property
    def n_minima(self) -> int:
        return max(SIGNATURE_MINIMA, self.n_bands * BAND_ROWS)

    def sketch(self, strings: pa.Array) -> list:
        """Compute the `SKETCH_SCHEMA` columns for each text. Equal digests mean equal sets."""
        sets = shingle_sets(strings, self.shingle_words)
        sizes = np.array([len(shingles) for shingles in sets], np.int64)
        minima = self._minima(sets, sizes)
        bands = minima[:, : self.n_bands * BAND_ROWS].reshape(-1, BAND_ROWS)
        band_keys = bands.sum(axis=1).view(np.int64)
        low_bits = minima[:, :SIGNATURE_MINIMA, None].astype(np.uint8)
        low_bits = np.unpackbits(low_bits, axis=2, count=self.bits, bitorder="little")
        packed = np.packbits(low_bits.reshape(len(sets), -1), axis=1, bitorder="little")
        return [
            sizes,
            [hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets],
            pa.ListArray.from_arrays(
                np.arange(len(sets) + 1) * self.n_bands, band_keys
            ),
            [signature.tobytes() for signature in packed],
        ]

    def estimate(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity to each candidate, from signatures packed in 64-bit words."""
        diff_bits, width = signature ^ candidates, 1
        while width < self.bits:
            diff_bits |= diff_bits >> np.uint64(width)
            width *= 2
        low_bit_mask = np.uint64((2**64 - 1) // (2**self.bits - 1))
        n_mismatches = np.bitwise_count(diff_bits & low_bit_mask).sum(axis=-1)
        return self._corrected(1 - n_mismatches / SIGNATURE_MINIMA)

    def cutoff(self) -> float:
        """Return the estimate below which candidates are rejected, based on the binomial tail."""
        n = SIGNATURE_MINIMA
        p_match = self.percent / 100 + (1 - self.percent / 100) / 2**self.bits
        pmf = (
            math.comb(n, k) * p_match**k * (1 - p_match) ** (n - k)
            for k in range(n + 1)
        )
        min_matches = sum(tail <= self.miss_chance for tail in accumulate(pmf))
        return self._corrected((min_matches - 0.5) / n)

    def _corrected(self, match_rate: float | np.ndarray) -> float | np.ndarray:
        """Correct the match rate for different minima whose low bits collide by chance."""
        collision_prob = 0.5**self.bits
        return (match_rate - collision_prob) / (1 - collision_prob)

    def _minima(self, sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
        """Return one row of minima per set, rehashed because small values have few useful bits."""
        seeds = mix64(np.arange(1, self.n_minima + 1, dtype=np.uint64))
        values = np.concatenate(sets).astype(np.uint32) | np.uint32(1)
        starts = prefix_sums(sizes)[:-1][sizes > 0]
        permuted = np.empty_like(values)
        minima = np.zeros((len(sets), self.n_minima), np.uint64)
        minima[sizes > 0] = np.column_stack(
            [
                np.minimum.reduceat(
                    np.multiply(values, multiplier, out=permuted), starts
                )
                for multiplier in seeds.astype(np.uint32) | np.uint32(1)
            ]
        )
        return mix64(minima ^ seeds)
