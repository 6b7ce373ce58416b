"""Batches of texts in a single UTF-8 buffer, for vectorized splitting and hashing with NumPy."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Kernels process texts in chunks of about this size to bound their working memory.
CHUNK_BYTES = 1 << 20

# Byte class tables for `Texts.runs`. Class 0 is a delimiter; non-ASCII bytes count as letters.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
WORDS_AND_PUNCTUATION = bytes(map(sum, zip(NON_SPACE, ALPHANUMERIC)))

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
BYTE_MASKS = np.array([(1 << 8 * width) - 1 for width in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """A batch of texts, where text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "Texts":
        """Build a batch from an Arrow array, treating nulls as empty strings."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        return cls(
            bytes(memoryview(data)[offsets[0] : offsets[-1]]), offsets - offsets[0]
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (self.data[start:end] for start, end in pairwise(self.offsets.tolist()))

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_string(), len(self), buffers)

    def lowered(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(self.data.lower(), self.offsets)

    def classes(self, table: bytes) -> np.ndarray:
        return np.frombuffer(self.data.translate(table), np.uint8)

    def starts_character(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8) & 0xC0 != 0x80

    def runs(self, table: bytes) -> "Words":
        """Split each text into maximal runs of one byte class, dropping delimiters."""
        classes = self.classes(table)
        is_boundary = np.ones(len(classes) + 1, bool)
        is_boundary[1:-1] = classes[1:] != classes[:-1]
        is_boundary[self.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(classes[bounds[:-1]])
        starts = bounds[word_runs]
        return Words(
            self.data,
            starts,
            bounds[word_runs + 1],
            np.searchsorted(starts, self.offsets),
        )

    def pieces(
        self, split_offsets: np.ndarray
    ) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split at the given byte offsets and return the pieces and each text's first piece index.

        The pieces are dictionary-encoded so that expensive work runs once per distinct piece.
        """
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[split_offsets] = is_boundary[self.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        encoded = Texts(self.data, bounds).to_arrow().dictionary_encode()
        return encoded, np.searchsorted(bounds, self.offsets)


@dataclass(frozen=True)
class Words:
    """Words as byte ranges in `data`. Text `i` contains words `offsets[i]:offsets[i + 1]`."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def to_arrow(self) -> pa.Array:
        bounds = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return (
            Texts(self.data, bounds).to_arrow().take(np.arange(0, len(bounds) - 1, 2))
        )

    def heads(self) -> np.ndarray:
        """Return up to the first eight bytes of each word as a little-endian integer."""
        return self._load(self.starts, self.ends)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word by summing the hashes of its eight-byte slices."""
        lengths = self.ends - self.starts
        hashes = mix64(self.heads() ^ lengths.astype(np.uint64) * ODD_MULTIPLIER)
        long_words = np.flatnonzero(lengths > 8)
        word_idx, slice_idx = ragged_indices((lengths[long_words] - 1) // 8)
        word_idx = long_words[word_idx]
        byte_offsets = 8 * slice_idx + 8
        slices = self._load(self.starts[word_idx] + byte_offsets, self.ends[word_idx])
        np.add.at(
            hashes, word_idx, mix64(slices ^ mix64(byte_offsets.astype(np.uint64)))
        )
        return hashes

    def _load(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        return sliding_view[starts] & BYTE_MASKS[np.minimum(ends - starts, 8)]


def chunk_slices(strings: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices that group whole texts into chunks of about `chunk_bytes` bytes."""
    ends = np.cumsum(pc.binary_length(strings).fill_null(0).to_numpy(), dtype=np.int64)
    split_idx = np.flatnonzero(np.diff(ends // chunk_bytes)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_idx.tolist(), len(strings)])
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def ngram_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every word n-gram, including those that cross text boundaries."""
    count = max(len(word_hashes) - ngram_size + 1, 0)
    combined = word_hashes[:count]
    for offset in range(1, ngram_size):
        combined = combined * ODD_MULTIPLIER + word_hashes[offset : offset + count]
    return mix64(combined)


def ngram_starts(text_idx: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the start indices of word n-grams that lie within a single text."""
    end_text_idx = text_idx[ngram_size - 1 :]
    return np.flatnonzero(text_idx[: len(end_text_idx)] == end_text_idx)


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs `(i, j)` with `j < counts[i]` as two parallel arrays."""
    row_idx = np.repeat(np.arange(len(counts)), counts)
    return row_idx, np.arange(len(row_idx)) - (np.cumsum(counts) - counts)[row_idx]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of `values` with a leading zero."""
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


def range_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(prefix_sums(values)[offsets])


def coverage_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of size `length` marking positions covered by any `[start, end)` range."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0


def distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate `values`. On hashes this is several times faster than `np.unique`."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
