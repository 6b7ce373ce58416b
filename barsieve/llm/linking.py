"""Link similar rows within groups of any size, without materializing all pairs.

Each group is split into blocks of bounded weight. A task compares the rows of a block, skips those
already connected, and emits one link per row. A few anchors are replicated to every block of a
split group, which connects a group of mutually similar rows in linear time. Only unmatched nodes,
those outside the group's main component, are then compared with every block, so no link is missed.

A tile is one unit of comparison: a block plus the probe rows sent to it, flagged as `visitor`.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    desc,
    explode,
    greatest,
    inline,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from barsieve.llm.text import chunk_slices, distinct
from barsieve.operators.graphs import find_connected_components
from barsieve.operators.joins import lookup_join
from barsieve.sources.scratch import spill

# Takes a tile's payloads and returns a function that flags the candidates similar to a given row.
MatcherFactory = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]

# Takes a block's payloads and the number of leading anchor rows, and returns smaller payloads that
# the matcher can still compare across the group.
PayloadCompactor = Callable[[pa.Array, int], list[bytes]]

ANCHORS = 16
DEFAULT_SLICE_LINKS = 1_000_000


def split_into_blocks(members: DataFrame, block_weight: int) -> DataFrame:
    """Assign rows of `group`, `node` and `weight` to blocks, dropping singleton groups."""
    groups = members.groupBy("group").agg(
        F.count("*").alias("size"),
        ceil(F.sum("weight") / block_weight).alias("n_blocks"),
    )
    members_with_sizes = lookup_join(members, groups.filter(col("size") > 1), ["group"])
    anchor_modulus = greatest(ceil(col("size") / ANCHORS), col("n_blocks"))
    return members_with_sizes.select(
        "group",
        "node",
        "n_blocks",
        _hash_bucket("block", col("n_blocks")).alias("block"),
        (_hash_bucket("anchor", anchor_modulus) == 0).alias("visitor"),
    )


def spanning_links(
    blocks: DataFrame,
    judge: MatcherFactory,
    link_fragmented: Callable[[DataFrame], DataFrame] | None = None,
    condense: PayloadCompactor | None = None,
) -> DataFrame:
    """Return (`node`, `root`) links with the same connectivity as all similar pairs within groups.

    `blocks` is the output of `split_into_blocks` plus a non-null `payload` for the matcher. If
    `link_fragmented` is given, it receives the rows of groups whose unmatched nodes exceed one
    block, and must connect their similar pairs.
    """
    block = col("block")
    node = col("node")
    root = col("root")
    target_blocks = when(col("visitor"), _index_range("n_blocks")).otherwise(
        array(block)
    )
    tiled = blocks.withColumn("visit", explode(target_blocks)).withColumns(
        {"tile": xxhash64("group", "visit"), "root": node}
    )
    needs_cross_block = (col("n_blocks") > 1) & (col("visit") == block)
    within_block = spill(
        _connect_tiles(tiled, judge, visitors_only=False, condense=condense)
        .filter(needs_cross_block | (node != root))
        .withColumn("payload", when(needs_cross_block, col("payload")))
        .drop("tile", "visit", "visitor")
    )
    links = within_block.select("node", "root")
    split = within_block.filter(col("payload").isNotNull())
    if not split.isEmpty():
        unresolved_groups = spill(_groups_with_unmatched_nodes(split))
        fragmented_groups = unresolved_groups.filter(col("n_parties") > 1)
        if link_fragmented and not fragmented_groups.isEmpty():
            links = links.union(link_fragmented(fragmented_groups))
            unresolved_groups = unresolved_groups.filter(col("n_parties") == 1)
        cross_block = _connect_tiles(
            _stray_tiles(unresolved_groups), judge, visitors_only=True
        )
        links = links.union(
            spill(cross_block.select("node", "root").filter(node != root))
        )
    return links.filter(node != root)


def connected_components(
    links: DataFrame, slice_links: int = DEFAULT_SLICE_LINKS
) -> DataFrame:
    """Map each linked `node` to `root`, the smallest node in its component. Roots have no row.

    Tasks first contract slices of about `slice_links` links locally, which saves rounds of joins.
    """

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= slice_links:
                yield _contract_to_stars(pa.concat_batches(buffer))
                buffer = []
        if buffer:
            yield _contract_to_stars(pa.concat_batches(buffer))

    slices = links.coalesce(max(1, math.ceil(links.count() / slice_links)))
    return find_connected_components(
        slices.mapInArrow(contract_partition, links.schema)
    )


def _hash_bucket(salt: str, n_buckets: Column) -> Column:
    return pmod(xxhash64(lit(salt), "group", "node"), n_buckets)


def _index_range(count: str) -> Column:
    return sequence(lit(0), col(count) - 1)


def _groups_with_unmatched_nodes(split: DataFrame) -> DataFrame:
    """Keep the groups that have nodes outside their largest component.

    Adds that component's `main_root`, and `n_parties`, the number of block-sized buckets that the
    unmatched nodes fill.
    """
    component_sizes = split.groupBy("group", "n_blocks", "root").count()
    unmatched_fraction = 1 - F.max("count") / F.sum("count")
    groups = component_sizes.groupBy("group").agg(
        max_by("root", struct("count", "root")).alias("main_root"),
        ceil(F.max("n_blocks") * unmatched_fraction).alias("n_parties"),
    )
    return lookup_join(split, groups.filter(col("n_parties") > 0), ["group"])


def _stray_tiles(rows: DataFrame) -> DataFrame:
    """Build tiles that pair each bucket of unmatched nodes with every block of its group."""

    def assign_tile(bucket: Column, block: Column, is_probe: bool) -> Column:
        tile = xxhash64("group", bucket, block)
        return struct(tile.alias("tile"), lit(is_probe).alias("visitor"))

    own_bucket = _hash_bucket("party", col("n_parties"))
    as_target = transform(
        _index_range("n_parties"),
        lambda bucket: assign_tile(bucket, col("block"), False),
    )
    as_probe = transform(
        _index_range("n_blocks"), lambda block: assign_tile(own_bucket, block, True)
    )
    is_unmatched = col("root") != col("main_root")
    assignments = when(is_unmatched, concat(as_target, as_probe)).otherwise(as_target)
    return rows.select("node", "root", "payload", inline(assignments))


def _connect_tiles(
    rows: DataFrame,
    judge: MatcherFactory,
    visitors_only: bool,
    condense: PayloadCompactor | None = None,
) -> DataFrame:
    """Assign connected rows of a tile the same `root`, that of their smallest probe row if any."""

    def connect_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            tiles = batch["tile"].to_numpy()
            roots = batch["root"].to_numpy().copy()
            is_probe = batch["visitor"].to_numpy(zero_copy_only=False)
            payloads = batch["payload"]
            boundaries = np.flatnonzero(tiles[1:] != tiles[:-1]) + 1
            compacted = []
            for start, end in pairwise([0, *boundaries.tolist(), len(tiles)]):
                tile_data = payloads[start:end]
                n_probes = int(is_probe[start:end].sum())
                if condense:
                    compacted.append(
                        tile_data := pa.array(
                            condense(tile_data, n_probes), tile_data.type
                        )
                    )
                probe_limit = n_probes if visitors_only else None
                roots[start:end] = _merge_similar_roots(
                    roots[start:end], judge(tile_data), probe_limit
                )
            payloads = pa.concat_arrays(compacted) if condense else payloads
            updates = {"root": pa.array(roots), "payload": payloads}
            columns = [updates.get(name, batch[name]) for name in batch.schema.names]
            yield pa.record_batch(columns, schema=batch.schema)
            pa.default_memory_pool().release_unused()

    ordered = rows.repartition("tile").sortWithinPartitions(
        "tile", desc("visitor"), "node"
    )
    return ordered.mapInArrow(connect_partition, rows.schema)


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by tile into small batches, never splitting a tile across two."""
    tail = []
    chunks = (
        batch[rows]
        for batch in filter(len, batches)
        for rows in chunk_slices(batch["payload"])
    )
    for chunk in chunks:
        batch = pa.concat_batches([*tail, chunk])
        tiles = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        tail = [batch.slice(last_tile_start)]
        if last_tile_start:
            yield batch.slice(0, last_tile_start)
    yield from tail


def _merge_similar_roots(
    roots: np.ndarray, matcher: Callable, probe_limit: int | None
) -> np.ndarray:
    """Merge the roots of similar rows.

    Each row is compared with all later rows. If `probe_limit` is set, only that many leading rows
    are compared, and only with the remaining rows.
    """
    if probe_limit is None:
        labels = np.arange(len(roots))
        n_probes = len(roots) - 1
        first_target = 0
    else:
        _, first_indices, inverse = np.unique(
            roots, return_index=True, return_inverse=True
        )
        labels = first_indices[inverse]
        n_probes = probe_limit
        first_target = probe_limit
    for row in range(n_probes):
        start = max(row + 1, first_target)
        candidates = (labels[start:] != labels[row]).nonzero()[0] + start
        if len(candidates) and len(matches := candidates[matcher(row, candidates)]):
            merge_mask = np.zeros(len(labels), bool)
            merge_mask[labels[matches]] = merge_mask[labels[row]] = True
            labels[merge_mask[labels]] = merge_mask.argmax()
    return roots[labels]


def _contract_to_stars(links: pa.RecordBatch) -> pa.RecordBatch:
    """Replace the links with one from each non-root node to the smallest node in its component."""
    columns = [column.to_numpy() for column in links.columns]
    nodes = distinct(np.concatenate([distinct(column) for column in columns]))
    edges = np.stack(
        [np.searchsorted(nodes, column).astype(np.int32) for column in columns]
    )
    parents = np.arange(len(nodes), dtype=np.int32)
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    non_root = nodes[parents] != nodes
    return pa.record_batch(
        [nodes[non_root], nodes[parents[non_root]]], schema=links.schema
    )
