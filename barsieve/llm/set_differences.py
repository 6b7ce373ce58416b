"""Compare a group's shingle sets by delta-encoding them against the group's majority set.

The symmetric difference of two sets equals that of their deltas from any reference set. Each member
can therefore be shuffled as just its size and its delta, which is small for near-duplicates, while
comparisons stay exact. A payload is a sequence of 64-bit integers: the set size, then the delta.
"""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode

from barsieve.llm.frames import count_by_slot, with_arrow_columns
from barsieve.llm.text import Texts, mix64, ragged_indices, prefix_sums
from barsieve.operators.joins import lookup_join
from barsieve.sources.scratch import spill

# Size of the count table used to order shingles by frequency. Any fixed order gives exact results.
COUNT_SLOTS = 1 << 21

# Number of shingles per chunk when filling bitsets, which bounds the size of temporary arrays.
SLICE_SHINGLES = 1 << 16


class Differences:
    """Decoded payloads: set sizes, and all delta `shingles` with their set indices in `owners`."""

    def __init__(self, payloads: pa.Array, percent: int):
        packed = Texts.of(payloads)
        values = np.frombuffer(packed.data, np.int64)
        offsets = packed.offsets // 8
        self.sizes = values[offsets[:-1]]
        self.lengths = np.diff(offsets) - 1
        self.percent = percent
        self.shingles = np.delete(values, offsets[:-1])
        self.owners = np.repeat(np.arange(len(payloads), dtype=np.int32), self.lengths)
        # Two sets are similar if their weighted delta overlap is at least their combined excess.
        self.excess = (100 + percent) * self.lengths - (100 - percent) * self.sizes
        self._shared_worth = 2 * (100 + percent)

    def judge(self) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a function that tests which candidate sets are similar to a given set.

        Overlap is counted with bitsets for frequent shingles and an inverted index for the rest.
        """
        codes, set_ids = _encode_shared_shingles(self.shingles, self.owners)
        n_sets = len(self.sizes)
        frequencies = np.bincount(codes)
        is_frequent = frequencies > max(1, n_sets // 64)
        frequent_mask = is_frequent[codes]
        code_to_bit = np.cumsum(is_frequent, dtype=np.int32) - 1
        bitsets = np.zeros((n_sets, is_frequent.sum() // 64 + 1), np.uint64)
        for start in range(0, len(codes), SLICE_SHINGLES):
            indices = start + np.flatnonzero(
                frequent_mask[start : start + SLICE_SHINGLES]
            )
            bits = code_to_bit[codes[indices]]
            cells = set_ids[indices] * np.int64(bitsets.shape[1]) + bits // 64
            np.add.at(
                bitsets.reshape(-1),
                cells,
                np.uint64(1) << (bits % 64).astype(np.uint64),
            )
        codes, set_ids = codes[~frequent_mask], set_ids[~frequent_mask]
        postings = set_ids[np.argsort(codes)]
        posting_offsets = prefix_sums(np.bincount(codes))
        set_offsets = np.searchsorted(set_ids, np.arange(n_sets + 1))

        def is_similar(row: int, candidates: np.ndarray) -> np.ndarray:
            overlap = np.bitwise_count(bitsets[row] & bitsets[candidates]).sum(
                axis=1, dtype=np.int64
            )
            if len(row_codes := codes[set_offsets[row] : set_offsets[row + 1]]):
                code_idx, posting_idx = ragged_indices(frequencies[row_codes])
                matching_sets = postings[
                    posting_offsets[row_codes][code_idx] + posting_idx
                ]
                overlap += np.bincount(matching_sets, minlength=n_sets)[candidates]
            return (
                self._shared_worth * overlap
                >= self.excess[row] + self.excess[candidates]
            )

        return is_similar

    def least_shared(self, min_excess: np.ndarray) -> np.ndarray:
        """Return each set's minimum delta overlap with any similar set of at least `min_excess`."""
        excess_bound = -((self.excess + min_excess) // -self._shared_worth)
        max_distance = (100 - self.percent) * self.sizes // self.percent
        return np.maximum(excess_bound, self.lengths - max_distance)


def encode_full_sets(sets: Iterable[np.ndarray]) -> list[bytes]:
    """Encode sorted sets as payloads, using the empty set as the reference."""
    return [np.int64(len(shingles)).tobytes() + shingles.tobytes() for shingles in sets]


def recentred(payloads: pa.Array, n_anchors: int) -> list[bytes]:
    """Re-encode payloads as deltas from the majority set of the first `n_anchors` sets."""
    packed = payloads.to_pylist()
    if n_anchors < 3:
        return packed
    deltas = [np.frombuffer(payload, np.uint64, offset=8) for payload in packed]
    shingles, counts = np.unique(np.concatenate(deltas[:n_anchors]), return_counts=True)
    majority_set = shingles[2 * counts > n_anchors]
    new_deltas = (
        np.setxor1d(delta, majority_set, assume_unique=True) for delta in deltas
    )
    return [payload[:8] + delta.tobytes() for payload, delta in zip(packed, new_deltas)]


def prefix_filter_links(members: DataFrame, percent: int) -> DataFrame:
    """Return edges connecting every similar pair in a group, given `group`, `node` and `payload`.

    Uses prefix filtering (Chaudhuri et al., 2006): deltas that must share `k` shingles also share
    one outside the `k - 1` most frequent of either. Only these prefix shingles are shuffled, and
    those unique to one member are pruned. A member with enough unique shingles gets no edges.
    """

    def compute_keys(
        deltas: Differences, groups: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each member's group salt and a group-salted key for each delta shingle."""
        salts = mix64(groups.to_numpy().view(np.uint64)).view(np.int64)
        return salts, deltas.shingles ^ salts[deltas.owners]

    def compute_slots(batch: pa.RecordBatch) -> np.ndarray:
        return (
            compute_keys(Differences(batch["payload"], percent), batch["group"])[1]
            % COUNT_SLOTS
        )

    slot_counts = count_by_slot(
        members.select("payload", "group"), COUNT_SLOTS, compute_slots
    )
    # The bit length of a count is precise enough for ordering.
    log_counts = np.frexp(slot_counts)[1].astype(np.uint8)

    def compute_prefixes(
        payloads: pa.Array, groups: pa.Array, min_excess: pa.Array
    ) -> list:
        deltas = Differences(payloads, percent)
        salts, keys = compute_keys(deltas, groups)
        min_overlap = deltas.least_shared(min_excess.to_numpy())
        keys = keys[np.lexsort((keys, log_counts[keys % COUNT_SLOTS], deltas.owners))]
        in_prefix = (
            ragged_indices(deltas.lengths)[1]
            <= (deltas.lengths - min_overlap)[deltas.owners]
        )
        keep_mask = in_prefix & (log_counts[keys % COUNT_SLOTS] > 1)
        prefixes = np.split(
            keys[keep_mask], prefix_sums(keep_mask)[np.cumsum(deltas.lengths)[:-1]]
        )
        # Sets close to the reference set can be similar even if their deltas are disjoint.
        for member in np.flatnonzero(min_overlap <= 0):
            prefixes[member] = np.append(prefixes[member], salts[member])
        return [prefixes]

    def compute_excess(payloads: pa.Array) -> list:
        return [Differences(payloads, percent).excess]

    payload, group = col("payload"), col("group")
    with_excess = with_arrow_columns(members, "excess long", compute_excess, payload)
    min_excess_by_group = spill(
        with_excess.groupBy(group).agg(F.min("excess").alias("least"))
    )
    joined = lookup_join(members, min_excess_by_group, ["group"])
    with_prefixes = with_arrow_columns(
        joined, "marks array<long>", compute_prefixes, payload, group, col("least")
    )
    node_keys = spill(with_prefixes.select("node", explode("marks").alias("mark")))
    key_stats = node_keys.groupBy("mark").agg(
        F.min("node").alias("root"), count("*").alias("n")
    )
    edges = lookup_join(node_keys, key_stats.filter("n > 1"), ["mark"]).filter(
        "node != root"
    )
    return spill(edges.select("node", "root").distinct())


def _encode_shared_shingles(
    shingles: np.ndarray, set_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode repeated shingles and return the code and set index of each occurrence.

    Uses sorting because a hash table of mostly distinct shingles takes up to 30 times their size.
    """
    order = np.argsort(shingles).astype(np.int32)
    is_duplicate = np.zeros(len(order) + 1, bool)
    for start in range(1, len(order), SLICE_SHINGLES):
        sorted_chunk = shingles[order[start - 1 : start + SLICE_SHINGLES]]
        is_duplicate[start : start + len(sorted_chunk) - 1] = (
            sorted_chunk[1:] == sorted_chunk[:-1]
        )
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    codes = np.full(len(order), -1, np.int32)
    codes[order[is_shared]] = (
        np.cumsum(~is_duplicate[:-1][is_shared], dtype=np.int32) - 1
    )
    return codes[codes >= 0], set_ids[codes >= 0]
