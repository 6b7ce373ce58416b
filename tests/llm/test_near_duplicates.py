"""Tests checking near-duplicate groups against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, zeroifnull

from barsieve.llm import linking
from barsieve.llm.linking import connected_components
from barsieve.llm.minhash import MinHash
from barsieve.llm.near_duplicates import near_duplicate_groups
from barsieve.llm.sql import NEAR_DUPLICATE_GROUPS_SQL
from tests.build import make_df
from tests.compare import collect_rows
from tests.llm.corpus import (
    make_documents,
    make_empty_documents,
    make_edge_case_documents,
    prose,
)


def numbered_words(start, end):
    return " ".join(f"w{n}" for n in range(start, end))


def brute_force_groups(texts, width, threshold_percent):
    shingle_sets = []
    for words in (text.encode().lower().split() for text in texts):
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append(
            {b" ".join(words[start : start + width]) for start in starts}
        )
    roots = list(range(len(texts)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        n_common = len(left & right)
        if left and 100 * n_common >= threshold_percent * (
            len(left) + len(right) - n_common
        ):
            low, high = sorted((roots[a], roots[b]))
            roots = [low if root == high else root for root in roots]
    return [(n, len(shingle_sets[n]), root, n == root) for n, root in enumerate(roots)]


@pytest.mark.parametrize(
    ("width", "percent", "block_rows"), [(5, 80, 1024), (3, 85, 12)]
)
def test_matches_brute_force_on_dense_clusters_chains_and_threshold_pairs(
    spark, width, percent, block_rows
):
    rng = random.Random(4)
    base_words = prose(150, 0).split()
    passage = prose(120, 1)
    edited = [
        " ".join(
            prose(1, rng.random()) if rng.random() < rate else word
            for word in base_words
        )
        for rate in rng.choices((0, 0.01, 0.03, 0.05), k=150)
    ]
    shared_prefix = [
        f"{passage} {prose(rng.randrange(60), seed)}" for seed in range(100, 200)
    ]
    chain = [numbered_words(start, start + 100) for start in range(0, 200, 7)]
    at_threshold = [numbered_words(1000, 1000 + n + width - 1) for n in (percent, 100)]
    below_threshold = [
        numbered_words(2000, 2000 + n + width - 1) for n in (percent - 1, 100)
    ]
    texts = (
        edited
        + shared_prefix
        + chain
        + at_threshold
        + below_threshold
        + ["One two", "one\tTWO", "É", "é", "", ""]
    )
    rng.shuffle(texts)
    groups_df = near_duplicate_groups(
        make_documents(spark, texts), MinHash(width, percent), block_rows
    )
    assert collect_rows(groups_df) == brute_force_groups(texts, width, percent)


def test_templated_texts_avoid_pairwise_block_comparison(spark, monkeypatch):
    original_stray_tiles = linking._stray_tiles
    tile_row_counts = []

    def spy_stray_tiles(df):
        tile_row_counts.append(original_stray_tiles(df).count())
        return original_stray_tiles(df)

    monkeypatch.setattr(linking, "_stray_tiles", spy_stray_tiles)
    # Pairwise Jaccard similarity is 79%: too high to prune by signature, but below the threshold.
    texts = [
        f"{numbered_words(0, 104)} {numbered_words(n, n + 13)}"
        for n in range(200, 8000, 13)
    ]
    texts += [f"{text} again" for text in texts[::60]]
    groups_df = near_duplicate_groups(make_documents(spark, texts), block_rows=32)
    assert collect_rows(groups_df) == brute_force_groups(texts, 5, 80)
    assert groups_df.filter("NOT kept").count() == 10 and sum(tile_row_counts) < len(
        texts
    )


def test_shuffle_size_scales_linearly_for_copies_with_deleted_words(spark, monkeypatch):
    original_connect_tiles = linking._connect_tiles
    shuffle_sizes = []

    def spy_connect_tiles(df, *args, **kwargs):
        shuffle_sizes[-1] += df.agg(zeroifnull(F.sum(length("payload")))).first()[0]
        return original_connect_tiles(df, *args, **kwargs)

    monkeypatch.setattr(linking, "_connect_tiles", spy_connect_tiles)
    rng = random.Random(6)
    words = numbered_words(0, 200).split()
    texts = [" ".join(np.delete(words, rng.sample(range(200), 6))) for _ in range(1600)]
    for n_copies in (400, 1600):
        shuffle_sizes.append(0)
        groups_df = near_duplicate_groups(
            make_documents(spark, texts[:n_copies]), MinHash(3, 85), 32
        )
    expected = brute_force_groups(texts, 3, 85)
    assert (
        collect_rows(groups_df) == expected
        and 100 < sum(row[3] for row in expected) < 1500
    )
    assert shuffle_sizes[1] < 5.5 * shuffle_sizes[0]


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
@pytest.mark.parametrize("n_shared", [0, 50, 90])
def test_jaccard_estimate_corrects_for_hash_collisions(bits, n_shared):
    minhash = MinHash(1, 80, bits)
    starts = [
        pair * 1000 + shift for pair in range(200) for shift in (0, 100 - n_shared)
    ]
    signatures = minhash.sketch(
        pa.array([numbered_words(start, start + 100) for start in starts])
    )[3]
    assert len(signatures[0]) == 32 * bits
    packed = np.frombuffer(b"".join(signatures), "<u8").reshape(len(starts), -1)
    estimates = minhash.estimate(packed[::2], packed[1::2])
    jaccard = n_shared / (200 - n_shared)
    match_prob = jaccard + (1 - jaccard) / 2**bits
    expected_std = np.sqrt(match_prob * (1 - match_prob) / 256) / (1 - 0.5**bits)
    assert estimates.mean() == pytest.approx(jaccard, abs=0.015)
    assert estimates.std() < 1.2 * expected_std
    assert (estimates.min() >= minhash.cutoff()) == (jaccard >= 0.8)


def test_connected_components_merge_across_slices(spark):
    nodes = random.Random(5).sample(range(-20, 20), 40)
    edges = make_df(
        spark, list(zip(nodes, nodes[1:])), "node bigint, root bigint"
    ).repartition(8)
    assert collect_rows(connected_components(edges, slice_links=5)) == [
        (node, -20) for node in range(-19, 20)
    ]


def test_edge_case_rows(spark):
    assert collect_rows(
        near_duplicate_groups(make_edge_case_documents(spark)).drop("n_shingles")
    ) == [
        *[(None, None, True)] * 2,
        *((doc_id, doc_id, True) for doc_id in range(1, 8)),
    ]
    assert near_duplicate_groups(make_empty_documents(spark)).isEmpty()
