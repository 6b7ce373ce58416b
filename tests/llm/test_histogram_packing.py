"""Tests for histogram packing, its least-squares solver and token encoding. Texts are synthetic."""

import random
import subprocess
import sys
import zlib
from itertools import combinations, combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from barsieve.llm import token_pieces
from barsieve.llm.frames import broadcast_object
from barsieve.llm.histogram_packing import HistogramPacker
from barsieve.llm.packing_recipes import (
    enumerate_recipes,
    least_squares_repeats,
    round_repeats,
)
from barsieve.llm.token_pieces import DEFAULT_VOCABULARY, WordEncoder
from barsieve.llm.tokens import vocabulary_path
from tests.build import make_df
from tests.compare import collect_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, length bigint"


def reference_token_ids(texts, vocabulary_name=DEFAULT_VOCABULARY):
    tokenizer = Tokenizer.from_file(vocabulary_path(None, vocabulary_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def assert_gapless(pieces, window_size):
    ordered = pieces.sort_values("offset")
    ends = ordered.groupby("sequence_id").length.cumsum()
    assert (ordered.offset + ordered.length == ends).all() and ends.max() <= window_size


@pytest.mark.parametrize(("full_size", "depth"), [(1, 3), (7, 1), (12, 3), (13, 4)])
def test_enumerates_all_recipes_that_fill_window(full_size, depth):
    candidates = combinations_with_replacement(range(full_size, -1, -1), depth)
    expected = sorted(sizes for sizes in candidates if sum(sizes) == full_size)
    assert sorted(map(tuple, enumerate_recipes(full_size, depth))) == expected


@pytest.mark.parametrize("seed", range(20))
def test_non_negative_least_squares_solution_is_optimal(seed):
    rng = np.random.default_rng(seed)
    recipes = enumerate_recipes(7, 3)
    sqrt_weights = np.arange(8) / 7
    histogram = np.append(0, rng.integers(0, 1000, 7) * (rng.random(7) < 0.8))
    matrix = np.array(
        [np.bincount(recipe, minlength=8) * sqrt_weights for recipe in recipes]
    ).T
    errors = [np.linalg.norm(histogram * sqrt_weights)]
    for support in (
        c for n in range(1, 8) for c in combinations(range(len(recipes)), n)
    ):
        repeats = np.linalg.lstsq(matrix[:, support], histogram * sqrt_weights)[0].clip(
            0
        )
        errors.append(
            np.linalg.norm(matrix[:, support] @ repeats - histogram * sqrt_weights)
        )
    solution = least_squares_repeats(recipes, histogram, sqrt_weights**2)
    assert solution.min() >= 0
    assert (
        np.linalg.norm(matrix @ solution - histogram * sqrt_weights)
        <= min(errors) + 1e-5
    )
    used_counts = np.bincount(
        recipes.ravel(), np.repeat(round_repeats(recipes, solution, histogram), 3)
    )
    assert (used_counts[1:] <= histogram[1:]).all()


def test_plan_for_billions_of_pieces_is_compact_and_covers_nearly_all():
    packer = HistogramPacker()
    rng = np.random.default_rng(0)
    sampled = rng.choice(enumerate_recipes(packer.full_size, packer.depth), 5000)
    histogram = (
        np.bincount(sampled[sampled > 0], minlength=packer.full_size + 1) * 1_000_003
    )
    recipes, repeats = packer.plan(histogram)
    assert len(recipes) <= packer.full_size
    assert repeats @ np.count_nonzero(recipes, axis=1) > 0.9999 * histogram.sum()


def test_plan_uses_fewer_sequences_than_greedy_packing(spark):
    lengths = [51, 26, 23] * 60 + [27, 27, 23, 23] * 30
    pieces = make_df(spark, list(enumerate(lengths)), SCHEMA)
    planned, greedy = (
        HistogramPacker(100, depth).pack(pieces).toPandas() for depth in (4, 1)
    )
    assert planned.planned.all() and not greedy.planned.any()
    assert (planned.sequence_id.nunique(), greedy.sequence_id.nunique()) == (90, 110)


def test_packing_skewed_lengths_is_independent_of_order_and_partitioning(
    spark, configure
):
    rng = random.Random(1)
    packer = HistogramPacker(1000, 4, 128, pool_pieces=150)
    lengths = [min(1000, 1 + int(rng.expovariate(0.006))) for _ in range(4000)]
    rows = [(n, length if n % 3 else 300) for n, length in enumerate(lengths)]
    packed_df = packer.pack(make_df(spark, rows, SCHEMA))
    pieces = packed_df.toPandas()
    baseline = collect_rows(packed_df)
    configure("spark.sql.shuffle.partitions", 37)
    assert (
        collect_rows(packer.pack(make_df(spark, rows[::-1], SCHEMA).repartition(5)))
        == baseline
    )
    assert [row[:2] for row in baseline] == rows
    assert_gapless(pieces, 1000)
    assert 0.5 < pieces.planned.mean() < 0.95
    assert pieces.length.sum() > 0.98 * 1000 * pieces.sequence_id.nunique()


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, "byte_bpe_50k.json"])
@pytest.mark.parametrize("special", ["", "<|endoftext|>", "<|EndOfText|>"])
def test_encoding_by_distinct_words_matches_full_text_encoding(
    monkeypatch, name, special
):
    monkeypatch.setattr(token_pieces, "MAX_KNOWN_WORDS", 500)
    rng = random.Random(2)
    encoder = WordEncoder(vocabulary_path(None, name))
    parts = [*"the|J|H| | |\n|\v|'S|É|́|̌|̱|̸|\xa0|12|?=|ΑΣ|𝒜|\0".split("|"), special]
    for _ in range(2):
        texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(1000)]
        ids, offsets = encoder.encode(pa.array(texts))
        assert [
            part.tolist() for part in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(texts, name)


def test_broadcast_encoder_unpickles_without_package_installed(spark, tmp_path):
    broadcast = broadcast_object(spark, WordEncoder())
    script = "import pickle, sys; sys.modules['barsieve'] = None; pickle.load(sys.stdin.buffer)"
    with open(broadcast._path, "rb") as pickle_file:
        subprocess.run(
            [sys.executable, "-c", script], stdin=pickle_file, cwd=tmp_path, check=True
        )


def test_preserves_edge_case_pieces_and_rejects_invalid_lengths(spark):
    internal_columns = "piece size slice draw rank number first before offset".split()
    df = with_conflicting_columns(
        make_df(spark, [(None, 3)] * 7 + [(1, 10), (1, 4)], SCHEMA)
    )
    df = df.selectExpr("*", *(f"-1 AS {name}" for name in internal_columns))
    packed = HistogramPacker(10).pack(df).toPandas()
    assert_gapless(packed, 10)
    assert len(packed) == 9 and (packed[CONFLICTING_COLUMN_NAMES] == "mine").all(
        axis=None
    )
    assert (packed[internal_columns[:-1]] == -1).all(axis=None)
    with pytest.raises(ValueError, match="3 pieces have no length"):
        HistogramPacker(10).pack(
            make_df(spark, [(1, None), (2, 0), (3, 11), (4, 1)], SCHEMA)
        )
