"""Rank all documents for every item of a query set by BM25, without indexing the corpus.

The queries are indexed instead. An inverted index over the items' terms is broadcast, and each
document's term counts are streamed against it. Every task keeps a top-k heap per item, and only
those heaps are shuffled and merged. Scores are integers, so summation order cannot change a rank.
"""

import heapq
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    isnotnull,
    lit,
    octet_length,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from barsieve.llm.frames import broadcast_object, count_by_slot, text_of
from barsieve.llm.text import (
    ALPHANUMERIC,
    Texts,
    chunk_slices,
    ragged_indices,
    prefix_sums,
)
from barsieve.sources.scratch import spill

DEFAULT_TOP_K = 10
DEFAULT_PART_BYTES = 8 << 20

# When splitting items into parts, each heap entry adds this many bytes to an item's text size.
HEAP_ENTRY_BYTES = 8

# Approximate number of array cells (postings and scores) that a task uses per scoring step.
CELLS_PER_STEP = 1 << 19

# Heaps are first merged in groups of this many tasks, so that no single task receives them all.
HEAPS_PER_MERGE = 1024


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25 scoring, with k1 in tenths and b in hundredths."""

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must be from 0 to 100 percent"
            )

    def weights(self, doc_freqs: np.ndarray, n_docs: int) -> np.ndarray:
        """Return the IDF weight for each document frequency, in thousandths."""
        ratios = (
            (2 * n_docs + 2) / (2 * doc_freq + 1) for doc_freq in doc_freqs.tolist()
        )
        return np.array(
            [math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64
        )

    def norms(self, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        """Return the document length normalization factors, in hundredths.

        Uses Python integers because the product overflows 64 bits on a large corpus.
        """
        scaled = [
            self.b_percent * n * n_docs // max(n_terms, 1) for n in lengths.tolist()
        ]
        return 100 - self.b_percent + np.array(scaled, np.int64)

    def saturated(self, term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the term frequency saturation factors, in millionths."""
        return (
            1_000_000_000 * term_freqs // (1000 * term_freqs + self.k1_tenths * norms)
        )


def search_top_documents(
    docs: DataFrame,
    items: DataFrame,
    top: int = DEFAULT_TOP_K,
    bm25: Bm25 = Bm25(),
    part_bytes: int = DEFAULT_PART_BYTES,
) -> DataFrame:
    """Return the `top` highest-scoring documents for each item.

    `docs` needs an integer `doc_id` and `text`; `items` needs `item_id` and `text`. The result has
    `item_id`, a 1-based `rank`, `doc_id` and `score`. Ties are broken by id, and a score of 0 is
    not a match. Terms are runs of anything but ASCII punctuation, control characters and spaces,
    with A to Z lowercased; a term repeated in an item counts each time. Item sets larger than
    `part_bytes` are searched in parts, which bounds the broadcast without changing the result.

    Texts are never truncated. A text that is null or has no terms matches nothing and is excluded
    from the document count. `docs` is not deduplicated; a row with a null id contributes to the
    corpus statistics but is not ranked. Items are deduplicated by id, including null, keeping the
    greatest text. Other columns are ignored, and empty input returns no rows.
    """
    if top < 1 or part_bytes < 1:
        raise ValueError("top and part_bytes must be positive")
    docs = docs.select(
        text_of("text").alias("text"), col("doc_id").cast("long").alias("doc_id")
    )
    items = items.groupBy("item_id").agg(F.max(text_of("text")).alias("text"))
    n_bytes = (
        items.agg(F.sum(octet_length("text") + top * HEAP_ENTRY_BYTES)).first()[0] or 1
    )
    n_parts = math.ceil(n_bytes / part_bytes)
    part_id = pmod(xxhash64("item_id"), lit(n_parts))
    indexes = (
        ItemIndex(items.where(part_id == part).toArrow()) for part in range(n_parts)
    )
    return reduce(
        DataFrame.union, (_search(docs, index, top, bm25) for index in indexes)
    )


class ItemIndex:
    """Inverted index from each term to the items that contain it, with term frequencies."""

    def __init__(self, items: pa.Table):
        self.item_ids = items["item_id"].combine_chunks()
        words = Texts.of(items["text"].combine_chunks()).lowered().runs(ALPHANUMERIC)
        encoded = words.to_arrow().dictionary_encode()
        self.terms = encoded.dictionary
        terms, self.items, self.repeats = _count_pairs(
            encoded.indices.to_numpy(), words.owners()
        )
        self.offsets = np.searchsorted(terms, np.arange(len(self.terms) + 1))

    def term_counts(self, strings: pa.Array) -> tuple[np.ndarray, ...]:
        """Return text lengths, then the text index, term index and count of each matched term."""
        words = Texts.of(strings).lowered().runs(ALPHANUMERIC)
        terms = pc.index_in(words.to_arrow(), self.terms).fill_null(-1).to_numpy()
        return words.counts(), *_count_pairs(
            words.owners()[terms >= 0], terms[terms >= 0]
        )

    def scores(
        self,
        n_texts: int,
        text_indices: np.ndarray,
        terms: np.ndarray,
        impacts: np.ndarray,
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Sum term impacts into a text-by-item score matrix, yielding one slice of texts at a time."""
        n_items = len(self.item_ids)
        n_postings = self.offsets[terms + 1] - self.offsets[terms]
        text_offsets = np.searchsorted(text_indices, np.arange(n_texts + 1))
        cell_offsets = prefix_sums(n_postings)[text_offsets[:-1]] + n_items * np.arange(
            n_texts
        )
        boundaries = np.flatnonzero(np.diff(cell_offsets // CELLS_PER_STEP)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), n_texts]):
            span = slice(text_offsets[start], text_offsets[end])
            entry, position = ragged_indices(n_postings[span])
            postings = self.offsets[terms[span]][entry] + position
            cells = ((text_indices[span] - start) * n_items)[entry] + self.items[
                postings
            ]
            scores = np.zeros((end - start, n_items), np.int64)
            np.add.at(
                scores.reshape(-1), cells, impacts[span][entry] * self.repeats[postings]
            )
            yield slice(start, end), scores


class ItemHeaps:
    """Running top-k documents per item. The root of each min-heap is its lowest-ranked entry."""

    def __init__(self, n_items: int, top: int):
        self._top = top
        self._heaps: list[list[tuple[int, int]]] = [[] for _ in range(n_items)]
        self._floors = np.zeros(n_items, np.int64)
        self._floor_ids = np.full(n_items, np.iinfo(np.int64).min)

    def offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        """Add one row of scores per document, pushing only the few that outrank a heap's root."""
        rows, items = np.nonzero(
            scores + (doc_ids[:, None] < self._floor_ids) > self._floors
        )
        candidates = (
            values.tolist() for values in (items, scores[rows, items], doc_ids[rows])
        )
        for item, score, doc_id in zip(*candidates):
            heap = self._heaps[item]
            (heapq.heappush if len(heap) < self._top else heapq.heappushpop)(
                heap, (score, -doc_id)
            )
        for item in set(items.tolist()):
            if len(heap := self._heaps[item]) == self._top:
                self._floors[item], self._floor_ids[item] = heap[0][0], -heap[0][1]

    def to_arrow(self, item_ids: pa.Array) -> pa.RecordBatch:
        entries = [
            (item, -negated_id, score)
            for item, heap in enumerate(self._heaps)
            for score, negated_id in heap
        ]
        items, *columns = np.array(entries, np.int64).reshape(-1, 3).T
        return pa.record_batch(
            [item_ids.take(items), *columns], ["item_id", "doc_id", "score"]
        )


def _search(docs: DataFrame, index: ItemIndex, top: int, bm25: Bm25) -> DataFrame:
    """Rank documents in two passes: one to collect corpus statistics and one to score."""
    spark = docs.sparkSession
    vocab_size = len(index.terms)
    index_bc = broadcast_object(spark, index)

    def get_count_slots(batch: pa.RecordBatch) -> np.ndarray:
        lengths, _, terms, _ = index_bc.value.term_counts(batch["text"])
        totals = np.repeat(
            [vocab_size, vocab_size + 1], [np.count_nonzero(lengths), lengths.sum()]
        )
        return np.concatenate([terms, totals])

    corpus_stats = count_by_slot(docs.select("text"), vocab_size + 2, get_count_slots)
    n_docs, n_terms = corpus_stats[vocab_size:].tolist()
    weights_bc = spark.sparkContext.broadcast(
        bm25.weights(corpus_stats[:vocab_size], n_docs)
    )

    def rank_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_index = index_bc.value
        weights = weights_bc.value
        heaps = ItemHeaps(len(item_index.item_ids), top)
        for chunk in (
            batch[rows] for batch in batches for rows in chunk_slices(batch["text"])
        ):
            lengths, text_indices, terms, term_freqs = item_index.term_counts(
                chunk["text"]
            )
            norms = bm25.norms(lengths, n_docs, n_terms)
            impacts = weights[terms] * bm25.saturated(term_freqs, norms[text_indices])
            for rows, scores in item_index.scores(
                len(chunk), text_indices, terms, impacts
            ):
                heaps.offer(chunk["doc_id"][rows].to_numpy(), scores)
        yield heaps.to_arrow(item_index.item_ids)

    id_type = from_arrow_type(index.item_ids.type)
    schema = (
        StructType().add("item_id", id_type).add("doc_id", "long").add("score", "long")
    )
    hits = docs.where(isnotnull("doc_id")).mapInArrow(rank_partition, schema)
    merge_group = floor(spark_partition_id() / HEAPS_PER_MERGE)
    merged = _select_top_k(
        _select_top_k(hits.withColumn("party", merge_group), top, "party"), top
    )
    ranking = spill(merged.select("item_id", "rank", "doc_id", "score"))
    index_bc.unpersist()
    weights_bc.unpersist()
    return ranking


def _select_top_k(hits: DataFrame, top: int, *keys: str) -> DataFrame:
    rank_window = Window.partitionBy("item_id", *keys).orderBy(desc("score"), "doc_id")
    return hits.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= top
    )


def _count_pairs(major: np.ndarray, minor: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct (major, minor) pairs and their counts."""
    pairs, counts = np.unique(major.astype(np.int64) << 32 | minor, return_counts=True)
    return *np.divmod(pairs, 1 << 32), counts
