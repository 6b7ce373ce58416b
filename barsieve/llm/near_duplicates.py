"""Group near-duplicate documents with b-bit MinHash.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives that share an LSH band are candidates. Bit counts on their packed signatures
   estimate their similarity, and likely matches are connected into candidate clusters. A bucket
   with many dissimilar documents, e.g. due to a common passage, becomes one cluster as a whole.
3. Texts are fetched once, for cluster members only, and links are verified on full shingle sets.
   Texts from one template can form a huge cluster with very few links. Its members are
   delta-encoded against that template, and an exact prefix filter on the deltas splits it.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    explode,
    greatest,
    length,
    lit,
)

from barsieve.llm.frames import (
    broadcast_if_small,
    deduplicate_by_doc_id,
    small_batches,
    text_of,
    with_arrow_columns,
)
from barsieve.llm.linking import (
    MatcherFactory,
    connected_components,
    split_into_blocks,
    spanning_links,
)
from barsieve.llm.minhash import SKETCH_SCHEMA, MinHash, shingle_sets
from barsieve.llm.set_differences import (
    Differences,
    prefix_filter_links,
    recentred,
    encode_full_sets,
)
from barsieve.operators.joins import lookup_join
from barsieve.sources.scratch import spill

DEFAULT_BLOCK_ROWS = 1024

# When sizing blocks, a long document counts as one row per this many shingles.
SHINGLES_PER_ROW = 1024

# A set difference counts as at least this many shingles, which bounds the rows per block.
MIN_DIFFERENCE = 32

# The first split separates templates within a cluster; the second, texts within a template.
DIVISIONS = 2


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_rows: int = DEFAULT_BLOCK_ROWS
) -> DataFrame:
    """Assign each document, given as an integer `doc_id` and `text`, to a near-duplicate group.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the connected component) and
    `kept`, which is true for the document with that id. The similarity threshold is inclusive.

    Texts are never truncated. A text that is null or has no words is never linked. Neither is a row
    with a null id, which is kept with a null component. Rows are deduplicated by id, keeping the
    greatest text. Other columns are ignored, and empty input returns no rows. `block_rows` bounds
    per-task memory without changing the result.
    """
    with small_batches(docs.sparkSession):
        return _groups(
            deduplicate_by_doc_id(docs.select("doc_id", "text")), minhash, block_rows
        )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), history: DataFrame | None = None
) -> DataFrame:
    """Return the documents that `near_duplicate_groups` keeps, with all their columns.

    `history` may hold previous versions as `doc_id` and `text`. Two documents are then linked if
    any of their versions are similar, so a duplicate is still detected after it has been edited.
    """
    docs = deduplicate_by_doc_id(docs)
    texts = docs.select("doc_id", "text")
    versions = texts if history is None else texts.union(history.select(texts.columns))
    with small_batches(docs.sparkSession):
        duplicates = _groups(versions, minhash, DEFAULT_BLOCK_ROWS).filter(~col("kept"))
    links = spill(duplicates.select(col("doc_id").alias("node"), "component_id"))
    drop_ids = broadcast_if_small(
        (links if history is None else connected_components(links)).select("node")
    )
    return docs.join(drop_ids, docs["doc_id"] == drop_ids["node"], "left_anti")


def _groups(docs: DataFrame, minhash: MinHash, block_rows: int) -> DataFrame:
    doc_id = col("doc_id")
    docs = docs.select(
        doc_id.cast("long").alias("doc_id"), text_of("text").alias("text")
    )
    sketches = spill(
        with_arrow_columns(docs, SKETCH_SCHEMA, minhash.sketch, col("text")).drop(
            "text"
        )
    )
    is_linkable = doc_id.isNotNull() & (col("n_shingles") > 0)
    sketch_aggs = (
        any_value(name).alias(name) for name in ("n_shingles", "bands", "signature")
    )
    sets = spill(
        sketches.filter(is_linkable)
        .groupBy("digest")
        .agg(F.min(doc_id).alias("node"), *sketch_aggs)
    )

    texts = docs.select(doc_id.alias("node"), "text")
    clusters = connected_components(_find_candidate_links(sets, minhash, block_rows))
    roots = connected_components(
        _verify_links(texts, sets, clusters, minhash, block_rows)
    )

    set_components = sets.join(roots, "node", "left").select(
        "digest", coalesce("root", "node").alias("component_id")
    )
    columns = ["doc_id", "n_shingles", "component_id"]
    linked = lookup_join(
        sketches.filter(is_linkable), set_components, ["digest"]
    ).select(columns)
    singletons = (
        sketches.filter(~is_linkable).withColumn("component_id", doc_id).select(columns)
    )
    return linked.union(singletons).withColumn(
        "kept", doc_id.eqNullSafe(col("component_id"))
    )


def _find_candidate_links(
    sets: DataFrame, minhash: MinHash, block_rows: int
) -> DataFrame:
    """Link likely matches within each LSH bucket.

    Most buckets hold a single set, and are dropped before the join with the signatures.
    """
    buckets = sets.select(
        explode("bands").alias("group"), "node", lit(1).alias("weight")
    )
    signatures = sets.select("node", col("signature").alias("payload"))
    blocks = split_into_blocks(buckets, block_rows).join(signatures, "node")
    make_matcher = _make_signature_matcher(minhash)
    return spanning_links(
        blocks, make_matcher, lambda df: df.select("node", "main_root")
    )


def _verify_links(
    texts: DataFrame,
    sets: DataFrame,
    clusters: DataFrame,
    minhash: MinHash,
    block_rows: int,
) -> DataFrame:
    def make_matcher(payloads: pa.Array) -> Callable:
        return Differences(payloads, minhash.percent).judge()

    def encode_shingles(strings: pa.Array) -> list:
        return [encode_full_sets(shingle_sets(strings, minhash.shingle_words))]

    def assign_blocks(
        roots: DataFrame, nodes: DataFrame, n_shingles: Column
    ) -> DataFrame:
        root_nodes = roots.select(col("root").alias("node"), "root").distinct()
        members = roots.unionByName(root_nodes).withColumnRenamed("root", "group")
        weights = nodes.select("node", (n_shingles / SHINGLES_PER_ROW).alias("weight"))
        return broadcast_if_small(
            spill(split_into_blocks(members.join(weights, "node"), block_rows))
        )

    def split_and_link(df: DataFrame, splits_left: int) -> DataFrame:
        subclusters = connected_components(prefix_filter_links(df, minhash.percent))
        n_shingles = greatest(length("payload") / 8, lit(MIN_DIFFERENCE))
        blocks = df.select("node", "payload").join(
            assign_blocks(subclusters, df, n_shingles), "node"
        )
        return link_blocks(blocks, splits_left - 1)

    def link_blocks(blocks: DataFrame, splits_left: int) -> DataFrame:
        link_fragmented = (
            partial(split_and_link, splits_left=splits_left) if splits_left else None
        )
        return spanning_links(blocks, make_matcher, link_fragmented, recentred)

    n_shingles = greatest("n_shingles", lit(SHINGLES_PER_ROW))
    assigned = texts.join(assign_blocks(clusters, sets, n_shingles), "node")
    blocks = with_arrow_columns(
        assigned, "payload binary", encode_shingles, col("text")
    ).drop("text")
    return link_blocks(blocks, DIVISIONS)


def _make_signature_matcher(minhash: MinHash) -> MatcherFactory:
    cutoff = minhash.cutoff()

    def make_matcher(payloads: pa.Array) -> Callable:
        packed = np.frombuffer(b"".join(payloads.to_pylist()), "<u8").reshape(
            len(payloads), -1
        )
        return (
            lambda row, candidates: minhash.estimate(packed[row], packed[candidates])
            >= cutoff
        )

    return make_matcher
