"""Tokenize texts and count tokens with a byte-level BPE vocabulary."""

import base64
import os
from collections.abc import Callable
from pathlib import Path
from string import ascii_letters, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barsieve.llm.frames import broadcast_object, text_of, with_arrow_columns
from barsieve.llm.text import Texts, Words, mix64, range_sums, prefix_sums

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization regex that splits text before byte-level BPE merges are applied.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Byte classes. Non-ASCII bytes and non-whitespace control characters are unclassified (0).
WHITE, MARK, LETTER = 1, 2, 3
BYTE_CLASSES = bytes(
    (
        LETTER
        if chr(byte) in ascii_letters
        else MARK if 32 < byte < 127 else chr(byte) in whitespace
    )
    for byte in range(256)
)

# Each worker caches token counts for up to this many pieces, at 24 bytes per entry.
MAX_CACHE_ENTRIES = 1_000_000
CHUNK_BYTES = 2 << 20


def vocabulary_path(path: str | None, default_name: str) -> str:
    """Return `path` if given, otherwise the path of `default_name` under `$TOKENIZER_DIR`."""
    if not path and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise FileNotFoundError(
            f"name a file such as {default_name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return path or f"{os.environ[TOKENIZER_DIR_ENV_VAR]}/{default_name}"


class PieceCache:
    """Cache one integer per piece under 16 bytes in sorted arrays, which is far faster than a dict.

    Each piece is packed into two 64-bit halves. The key mixes the first half with the second, and
    the second is stored alongside it, so key collisions never cause a false hit.
    """

    def __init__(self):
        self._entries = np.zeros((3, 1), np.uint64)

    def lookup(
        self, pieces: pa.Array, compute: Callable[[pa.Array], np.ndarray]
    ) -> np.ndarray:
        texts = Texts.of(pieces)
        starts = texts.offsets[:-1]
        ends = texts.offsets[1:]
        lengths = np.diff(texts.offsets)
        heads, tails = (
            Words(
                texts.data, np.minimum(starts + byte_offset, ends), ends, texts.offsets
            ).heads()
            for byte_offset in (0, 8)
        )
        tails |= lengths.astype(np.uint64) << np.uint64(56)
        keys = heads ^ mix64(tails)
        cacheable = np.flatnonzero(lengths < 16)
        cacheable = cacheable[np.argsort(keys[cacheable])]
        if self._entries.shape[1] > MAX_CACHE_ENTRIES:
            self._entries = self._entries[:, :1].copy()
        insert_idx = np.searchsorted(self._entries[0], keys[cacheable], "right")
        cached_keys, cached_tails, cached_values = self._entries[:, insert_idx - 1]
        is_hit = (cached_keys == keys[cacheable]) & (cached_tails == tails[cacheable])
        values = np.full(len(pieces), -1)
        values[cacheable[is_hit]] = cached_values[is_hit]
        values[values < 0] = compute(pieces.filter(values < 0))
        new_entries = np.stack([keys, tails, values.astype(np.uint64)])[
            :, cacheable[~is_hit]
        ]
        rows = zip(self._entries, new_entries)
        self._entries = np.stack(
            [np.insert(old, insert_idx[~is_hit], new) for old, new in rows]
        )
        return values


class Tokenizer:
    """A broadcastable tiktoken tokenizer that parses its rank file lazily on each worker."""

    def __init__(self, path: str | None = None):
        self._ranks = Path(vocabulary_path(path, DEFAULT_VOCABULARY)).read_bytes()
        self._encoding = self._token_bytes = None
        self._memo = PieceCache()

    def encode(self, text: str) -> list[int]:
        if self._encoding is None:
            import tiktoken

            entries = map(bytes.split, self._ranks.splitlines())
            ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
            self._token_bytes = np.bincount(
                list(ranks.values()), list(map(len, ranks))
            ).astype(int)
            self._encoding = tiktoken.Encoding(
                "corpus",
                pat_str=SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
        return self._encoding.encode_ordinary(text)

    def count(self, strings: pa.Array) -> np.ndarray:
        """Return each text's exact token count by summing over pieces split at token boundaries."""
        texts = Texts.of(strings)
        pieces, offsets = texts.pieces(guaranteed_token_starts(texts))
        counts = self._memo.lookup(pieces.dictionary, self._count_each)
        return range_sums(counts[pieces.indices.to_numpy()], offsets)

    def _count_each(self, pieces: pa.Array) -> np.ndarray:
        """Count the tokens in each piece.

        Space-prefixed words never merge when concatenated, so they are encoded in a single call.
        """
        is_word = pc.match_substring_regex(pieces, r"^ \pL+$").to_numpy(
            zero_copy_only=False
        )
        words = Texts.of(pieces.filter(is_word))
        counts = np.zeros(len(pieces), int)
        tokens = np.array(self.encode(words.data.decode()), int)
        token_starts = prefix_sums(self._token_bytes[tokens])
        counts[is_word] = np.diff(np.searchsorted(token_starts, words.offsets))
        counts[~is_word] = [
            len(self.encode(text)) for text in pieces.filter(~is_word).to_pylist()
        ]
        return counts


def guaranteed_token_starts(texts: Texts) -> np.ndarray:
    """Return byte offsets that always start a token.

    These are the ends of letter runs, and whitespace adjacent to a visible ASCII character.
    """
    classes = texts.classes(BYTE_CLASSES)
    prev_class = classes[:-2]
    curr_class = classes[1:-1]
    next_class = classes[2:]
    is_space_boundary = (curr_class == WHITE) & (
        (prev_class > WHITE) | (next_class > WHITE)
    )
    is_token_start = np.pad(
        is_space_boundary | ((prev_class == LETTER) & (curr_class == MARK)), 1
    )
    # Exclude each text's last byte, since its lookahead byte belongs to the next text.
    is_token_start[texts.offsets - 1] = False
    return np.flatnonzero(is_token_start)


def with_token_counts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add or replace `n_tokens`, the token count of the full `text` (0 if null or empty)."""
    tokenizer = broadcast_object(docs.sparkSession, Tokenizer(vocabulary))
    return with_arrow_columns(
        docs,
        "n_tokens long",
        lambda strings: [tokenizer.value.count(strings)],
        text_of("text"),
        chunk_bytes=CHUNK_BYTES,
    )


def with_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add or replace `tokens`, the token ids of `text`, consistent with `with_token_counts`."""
    tokenizer = broadcast_object(docs.sparkSession, Tokenizer(vocabulary))
    return with_arrow_columns(
        docs,
        "tokens array<int>",
        lambda strings: [
            [tokenizer.value.encode(text) for text in strings.to_pylist()]
        ],
        text_of("text"),
    )
