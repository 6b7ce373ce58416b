"""Tests for best-fit packing against a linear scan of bins, token counting and id validation."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from barsieve.llm.packing import best_fit, pack_documents, build_packed_sequences
from barsieve.llm.tokens import Tokenizer
from tests.build import make_df
from tests.compare import collect_rows

SCHEMA = "doc_id bigint, n_tokens bigint, source string, cluster bigint"


def assert_well_packed(plan, capacity):
    for _, pieces in plan.sort_values("bin_offset").groupby("bin_id"):
        assert list(pieces.bin_offset) == list(
            pieces.n_tokens.cumsum() - pieces.n_tokens
        )
        assert pieces.n_tokens.sum() <= capacity
        assert pieces.source.dropna().is_unique and pieces.cluster.dropna().is_unique


def test_best_fit_skips_tighter_bins_with_conflicts():
    sizes = [9, 8, 7, 6, 6, 6, 1]
    sources = ["x", None, None, "hot", "hot", "hot", "x"]
    placements = best_fit(sizes, sources, [None, 5, None, None, None, None, 5], 10)
    assert placements[-1] == (placements[2][0], 7)


@pytest.mark.parametrize("seed", range(5))
def test_assigns_each_piece_to_tightest_compatible_bin(seed):
    rng = random.Random(seed)
    sizes = sorted((rng.randint(1, 30) for _ in range(300)), reverse=True)
    sources = rng.choices("aaabcdefgh", k=300)
    clusters = rng.choices(range(150), k=300)
    hot_source, bins, expected = Counter(sources).most_common(1)[0][0], [], {}
    for piece in sorted(range(300), key=lambda piece: sources[piece] != hot_source):
        loads = {
            bin_id: sum(sizes[other] for other in members)
            for bin_id, members in enumerate(bins)
            if all(
                sources[o] != sources[piece] and clusters[o] != clusters[piece]
                for o in members
            )
        }
        bin_id = max(
            (n for n in loads if loads[n] + sizes[piece] <= 40),
            key=loads.get,
            default=len(bins),
        )
        bins += [[]] * (bin_id == len(bins))
        bins[bin_id].append(piece)
        expected[piece] = bin_id, loads.get(bin_id, 0)
    assert dict(enumerate(best_fit(sizes, sources, clusters, 40))) == expected


def test_balances_skewed_sources_and_clusters_across_pools_in_any_row_order(spark):
    rng = random.Random(1)
    rows = [
        (n, rng.randint(1, 250), rng.choice("aaaabcdefghi"), 0 if n % 3 == 0 else n)
        for n in range(1500)
    ]
    plan, reversed_input_plan = (
        pack_documents(make_df(spark, r, SCHEMA), 100, 500) for r in (rows, rows[::-1])
    )
    assert collect_rows(plan) == collect_rows(reversed_input_plan)
    pieces = plan.toPandas()
    assert_well_packed(pieces, 100)
    assert list(pieces.groupby("doc_id").n_tokens.sum()) == [row[1] for row in rows]
    assert (pieces.bin_id // 2**32).value_counts().max() < 600
    assert pieces.n_tokens.sum() > 0.95 * 100 * pieces.bin_id.nunique()


def test_distributes_duplicate_rows_evenly_across_pools(spark):
    plan = pack_documents(
        make_df(spark, [(1, 10, "a", 1)] * 1000, SCHEMA), pool_pieces=100
    )
    assert list((plan.toPandas().bin_id // 2**32).value_counts()) == [100] * 10


def test_token_counts_match_full_text_encoding():
    rng, tokenizer = random.Random(2), Tokenizer()
    parts = [
        "the",
        " ",
        " ",
        "\n",
        "'s",
        "é",
        "\u00a0",
        "12",
        "?!",
        "𝒜",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(2000)]
    assert tokenizer.count(pa.array(texts)).tolist() == [
        len(tokenizer.encode(t)) for t in texts
    ]


@pytest.mark.parametrize("ids", [(None, 1), (1, 1)])
def test_build_packed_sequences_rejects_null_or_duplicate_ids(spark, ids):
    docs = make_df(spark, [(doc_id, 2, None, None) for doc_id in ids], SCHEMA)
    with pytest.raises(ValueError, match="distinct ids"):
        build_packed_sequences(
            pack_documents(docs), docs.selectExpr("doc_id", "array(1, 2) AS tokens")
        )
