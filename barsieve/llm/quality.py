"""Score document quality by n-gram likelihood in trusted text relative to the full corpus.

Unigrams and bigrams of words and punctuation runs are hashed into buckets. One multinomial over the
buckets is fitted on the trusted documents and another on all documents (Xie et al., 2023). A
document's score is its mean log-likelihood ratio per n-gram.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, zeroifnull

from barsieve.llm.frames import (
    broadcast_if_small,
    count_by_slot,
    text_of,
    with_arrow_columns,
)
from barsieve.llm.text import (
    NON_SPACE,
    WORDS_AND_PUNCTUATION,
    Texts,
    Words,
    coverage_mask,
    distinct,
    ngram_hashes,
    ngram_starts,
    range_sums,
)

DEFAULT_BUCKETS = 1 << 17

# In nats per n-gram. Typical text scores near 0 because most of a corpus resembles the trusted set.
DEFAULT_THRESHOLD = -0.25

# Additive smoothing for each bucket, so that rare n-grams do not dominate the score.
PSEUDO_COUNT = 4.0

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

SYMBOLS = bytes(byte in b"#*$%&|<>" for byte in range(256))

METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "log_ratio double"
)


def fit_log_ratios(
    docs: DataFrame, trusted: DataFrame, n_buckets: int = DEFAULT_BUCKETS
) -> np.ndarray:
    """Fit each bucket's log ratio in a single pass over `docs`. `trusted` lists trusted `doc_id`s.

    Both multinomials are smoothed with the same uniform weight, so unseen buckets score 0. Without
    trusted text, all buckets score 0. Rows with a null id are never trusted, and duplicate rows are
    each counted.
    """
    labels = trusted.select("doc_id", lit(1).alias("trusted")).distinct()
    labeled = docs.select("doc_id", "text").join(
        broadcast_if_small(labels), "doc_id", "left"
    )

    def compute_slots(batch: pa.RecordBatch) -> np.ndarray:
        buckets, text_ids = _ngram_buckets(Texts.of(batch.column(0)), n_buckets)
        return buckets + n_buckets * batch.column(1).to_numpy()[text_ids]

    rows = labeled.select(
        text_of("text").alias("text"), zeroifnull("trusted").alias("trusted")
    )
    other_counts, trusted_counts = count_by_slot(
        rows, 2 * n_buckets, compute_slots
    ).reshape(2, n_buckets)
    corpus_counts = other_counts + trusted_counts
    expected_counts = corpus_counts * (
        trusted_counts.sum() / max(corpus_counts.sum(), 1)
    )
    return np.log((trusted_counts + PSEUDO_COUNT) / (expected_counts + PSEUDO_COUNT))


def with_quality(
    docs: DataFrame, log_ratios: np.ndarray, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add quality metrics and filter flags for each full `text`.

    Words are split on ASCII whitespace. Adds or replaces these columns:

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (any of `#*$%&|<>`);
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words in eight-word windows that occur more than once in the text;
    - `log_ratio`: the mean n-gram log ratio, or 0 if there are no n-grams;
    - `base_failed`: true if there are fewer than 20 words, or more than 30% of them repeat;
    - `kept`: true if the base checks pass and `log_ratio` is at least `threshold`.

    Null text is treated as empty and fails. Rows are scored independently, so duplicate rows get
    identical results, other columns pass through, and empty input yields empty output.
    """

    def compute_metrics(strings: pa.Array) -> list[np.ndarray]:
        texts = Texts.of(strings)
        buckets, text_ids = _ngram_buckets(texts, len(log_ratios))
        sums = np.bincount(text_ids, log_ratios[buckets], len(texts))
        counts = np.bincount(text_ids, minlength=len(texts))
        return [*_compute_base_metrics(texts), sums / np.maximum(counts, 1)]

    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    failed = (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEAT_PERCENT * n_words)
    flags = {"base_failed": failed, "kept": ~failed & (col("log_ratio") >= threshold)}
    return with_arrow_columns(
        docs, METRICS_SCHEMA, compute_metrics, text_of("text")
    ).withColumns(flags)


def _ngram_buckets(texts: Texts, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of every unigram and bigram."""
    tokens = texts.runs(WORDS_AND_PUNCTUATION)
    hashes = tokens.hashes()
    text_ids = tokens.owners()
    bigram_starts = ngram_starts(text_ids, 2)
    ngrams = np.concatenate([hashes, ngram_hashes(hashes, 2)[bigram_starts]])
    return (ngrams % np.uint64(n_buckets)).astype(np.int64), np.concatenate(
        [text_ids, text_ids[bigram_starts]]
    )


def _compute_base_metrics(texts: Texts) -> list:
    def count_per_text(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask), texts.offsets))

    words = texts.runs(NON_SPACE)
    is_space_or_continuation = ~(
        texts.classes(NON_SPACE).view(bool) & texts.starts_character()
    )
    return [
        words.counts(),
        np.diff(texts.offsets) - count_per_text(is_space_or_continuation),
        count_per_text(texts.classes(SYMBOLS).view(bool)),
        [_count_duplicate_lines(text) for text in texts],
        _count_repeated_words(words),
    ]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    text_ids = words.owners()
    starts = ngram_starts(text_ids, REPEAT_WINDOW)
    hashes = ngram_hashes(words.hashes(), REPEAT_WINDOW)[starts] + text_ids[
        starts
    ].view(np.uint64)
    sorted_hashes = np.sort(hashes)
    duplicates = pa.array(
        distinct(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])
    )
    starts = starts[pc.is_in(hashes, duplicates).to_numpy(zero_copy_only=False)]
    return range_sums(
        coverage_mask(starts, starts + REPEAT_WINDOW, len(text_ids)), words.offsets
    )
