"""Detect benchmark contamination in a corpus with word-level Wu-Manber search.

The benchmark index is shipped to the executors to avoid shuffling the documents. A benchmark larger
than `part_bytes` is searched in parts to bound task and driver memory, and the hits are joined at
the end.
"""

import math
from collections import defaultdict
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    xxhash64,
)

from barsieve.llm.frames import text_of, unique_column_name, with_arrow_columns
from barsieve.llm.text import (
    ALPHANUMERIC,
    Texts,
    coverage_mask,
    distinct,
    ragged_indices,
    range_sums,
)
from barsieve.llm.wu_manber import WuManber
from barsieve.sources.scratch import spill

DEFAULT_WINDOW = 10
DEFAULT_PART_BYTES = 8 << 20

PASSAGES_TYPE = "array<struct<start: long, end: long>>"
HITS_SCHEMA = (
    f"n_words long, n_hit long, passages {PASSAGES_TYPE}, item_ids array<string>"
)


def with_benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = DEFAULT_WINDOW,
    part_bytes: int = DEFAULT_PART_BYTES,
) -> DataFrame:
    """Search the full `text` of each document for every benchmark n-gram of `window` words.

    Words are delimited by ASCII punctuation, control characters and spaces, and A to Z are
    lowercased. An item shorter than `window` is a single n-gram, and an item with no words is
    ignored. Adds or replaces these columns:

    - `n_words` and `n_hit`: the total word count and the number of words covered by a match;
    - `passages`: maximal runs of matched words, as zero-based word offsets with exclusive ends;
    - `item_ids`: the distinct `item_id`s that matched, as sorted strings. An item with a null id
      still matches words, but is not listed.

    Null text has no words. Rows of any length are searched independently, so duplicate rows get
    identical results, other columns are unrestricted, and empty input produces empty output.
    Benchmark items are deduplicated, and an empty benchmark matches nothing.
    """
    if window < 1 or part_bytes < 1:
        raise ValueError("window and part_bytes must be positive")
    items = benchmark.select(
        col("item_id").cast("string"), text_of("text").alias("text")
    )
    items = items.distinct()
    n_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_parts = math.ceil(n_bytes / part_bytes)
    empty_hits = {
        "passages": array().cast(PASSAGES_TYPE),
        "item_ids": array().cast("array<string>"),
    }

    def search_part(df: DataFrame, part: int, *prior_hits: Column) -> DataFrame:
        in_part = pmod(xxhash64("item_id", "text"), lit(n_parts)) == part
        index = BenchmarkIndex(items.filter(in_part).toArrow(), window)
        return with_arrow_columns(
            df,
            HITS_SCHEMA,
            partial(_accumulate_hits, index),
            text_of("text"),
            *prior_hits,
        )

    if n_parts == 1:
        return search_part(docs, 0, *empty_hits.values())
    text_hash = sha2(text_of("text"), 256)
    hits_column = unique_column_name(docs, "others")
    part_results = (
        search_part(docs, part, *empty_hits.values()) for part in range(1, n_parts)
    )
    hits = [
        spill(df.filter("n_hit > 0").select(text_hash.alias("of"), *empty_hits))
        for df in part_results
    ]
    merged = (
        reduce(DataFrame.union, hits)
        .groupBy("of")
        .agg(*(flatten(collect_set(name)).alias(name) for name in empty_hits))
    )
    hits_by_hash = merged.select(struct("*").alias(hits_column)).hint("rebalance")
    joined = docs.join(hits_by_hash, text_hash == col(hits_column)["of"], "left")
    prior_hits = (
        coalesce(col(hits_column)[name], empty) for name, empty in empty_hits.items()
    )
    return search_part(joined, 0, *prior_hits).drop(hits_column)


class BenchmarkIndex:
    """Benchmark n-gram index, with one matcher per length so short items do not slow the rest."""

    def __init__(self, items: pa.Table, window: int):
        self.item_ids = items["item_id"].to_pylist()
        words = Texts.of(items["text"].combine_chunks()).lowered().runs(ALPHANUMERIC)
        encoded = words.to_arrow().dictionary_encode()
        self.vocabulary = encoded.dictionary
        by_length = defaultdict(dict)
        for item_index, word_ids in enumerate(
            np.split(encoded.indices.to_numpy(), words.offsets[1:-1])
        ):
            if length := min(window, len(word_ids)):
                by_length[length][item_index] = sliding_window_view(word_ids, length)
        self.groups = [
            _WindowGroup(ngrams_by_item) for ngrams_by_item in by_length.values()
        ]


class _WindowGroup:
    """N-grams of one length, deduplicated across items so that each is searched for only once."""

    def __init__(self, ngrams_by_item: dict[int, np.ndarray]):
        ngrams = np.concatenate(list(ngrams_by_item.values()))
        items = np.repeat(
            list(ngrams_by_item), [len(rows) for rows in ngrams_by_item.values()]
        )
        order = np.lexsort(ngrams.T)
        ngrams = ngrams[order]
        self._items = items[order].astype(np.int32)
        first_indices = np.flatnonzero(
            np.append(True, (ngrams[1:] != ngrams[:-1]).any(axis=1))
        )
        self._item_offsets = np.append(first_indices, len(ngrams))
        self.matcher = WuManber(ngrams[first_indices])

    def items_of(
        self, doc_indices: np.ndarray, ngram_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map (document, n-gram) matches to distinct (document, item) pairs."""
        doc_indices, ngram_ids = np.divmod(
            distinct(doc_indices << 32 | ngram_ids), 1 << 32
        )
        starts = self._item_offsets[ngram_ids]
        ends = self._item_offsets[ngram_ids + 1]
        pair, rank = ragged_indices(ends - starts)
        return np.divmod(
            distinct(doc_indices[pair] << 32 | self._items[starts[pair] + rank]),
            1 << 32,
        )


def _accumulate_hits(
    index: BenchmarkIndex,
    strings: pa.Array,
    passages: pa.ListArray,
    item_ids: pa.ListArray,
) -> list:
    """Merge the matches from `index` with the passages and item ids found in earlier parts."""
    words = Texts.of(strings).lowered().runs(ALPHANUMERIC)
    word_ids = pc.index_in(words.to_arrow(), index.vocabulary).fill_null(-1).to_numpy()
    doc_indices = words.owners()
    doc_starts = np.repeat(
        words.offsets[:-1], pc.list_value_length(passages).to_numpy()
    )
    hit_mask = coverage_mask(
        *(doc_starts + bound.to_numpy() for bound in passages.flatten().flatten()),
        len(doc_indices),
    )
    matched_ids = [set(ids) for ids in item_ids.to_pylist()]
    for group in index.groups:
        starts, ngram_ids = group.matcher.search(word_ids)
        ends = starts + group.matcher.length
        same_doc = doc_indices[starts] == doc_indices[ends - 1]
        hit_mask |= coverage_mask(starts[same_doc], ends[same_doc], len(doc_indices))
        for doc_index, item_index in zip(
            *group.items_of(doc_indices[starts[same_doc]], ngram_ids[same_doc])
        ):
            matched_ids[doc_index].add(index.item_ids[item_index])
    sorted_ids = [sorted(ids - {None}) for ids in matched_ids]
    return [
        words.counts(),
        range_sums(hit_mask, words.offsets),
        _hits_to_passages(hit_mask, words.offsets),
        sorted_ids,
    ]


def _hits_to_passages(hit_mask: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    runs = Texts(hit_mask.tobytes(), offsets).runs(bytes(range(256)))
    doc_starts = offsets[runs.owners()]
    bounds = pa.StructArray.from_arrays(
        [runs.starts - doc_starts, runs.ends - doc_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(runs.offsets, bounds)
