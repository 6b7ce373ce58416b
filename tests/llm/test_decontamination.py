"""Tests comparing Wu-Manber search with a brute-force scan of every position."""

import random
import re

import numpy as np
import pytest

from barsieve.llm.decontamination import DEFAULT_PART_BYTES, with_benchmark_hits
from barsieve.llm.inputs import SCHEMAS
from barsieve.llm.sql import CONTAMINATION_SQL
from barsieve.llm.wu_manber import WuManber
from tests.build import make_df
from tests.compare import collect_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    make_empty_documents,
    make_edge_case_documents,
    prose,
)


@pytest.mark.parametrize("length", [1, 2, 3, 5, 10])
def test_finds_every_occurrence(length):
    rng = np.random.default_rng(length)
    words = rng.integers(-1, 2, 20_000)
    patterns = np.unique(rng.integers(0, 2, (40, length)), axis=0)
    windows = np.lib.stride_tricks.sliding_window_view(words, length)
    expected = list(zip(*np.nonzero((windows[:, None] == patterns).all(axis=2))))
    assert expected and sorted(zip(*WuManber(patterns).search(words))) == expected


def test_skips_most_positions():
    rng = np.random.default_rng(0)
    matcher = WuManber(rng.integers(0, 500, (5000, 10)))
    assert len(matcher.stops(rng.integers(0, 500, 50_000))) < 1000


@pytest.mark.parametrize("part_bytes", [DEFAULT_PART_BYTES, 150])
def test_hits_match_brute_force_regardless_of_part_size(spark, part_bytes):
    def generate_text(n_words):
        return "".join(
            rng.choice("aAbcÉé7") + rng.choice([" ", "_", ",\n"])
            for _ in range(n_words)
        )

    def tokenize(text):
        return re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower())

    rng = random.Random(3)
    items = [
        (n + 5, generate_text(length))
        for n, length in enumerate([0, 3, 3, 4, 5, 9, 20, 40, 40])
    ]
    texts = [generate_text(rng.randrange(40)) for _ in range(150)] * 2
    expected = []
    for doc_id, doc_words in enumerate(map(tokenize, texts)):
        hit_mask, matched_ids = [" "] * len(doc_words), set()
        for item_id, item in (
            (str(item_id), tokenize(item)) for item_id, item in items if item
        ):
            width = min(4, len(item))
            ngrams = [item[i : i + width] for i in range(len(item) - width + 1)]
            for i in (
                i for i in range(len(doc_words)) if doc_words[i : i + width] in ngrams
            ):
                hit_mask[i : i + width] = "x" * width
                matched_ids.add(item_id)
        passages = [
            {"start": m.start(), "end": m.end()}
            for m in re.finditer("x+", "".join(hit_mask))
        ]
        expected.append(
            (doc_id, len(doc_words), hit_mask.count("x"), passages, sorted(matched_ids))
        )
    benchmark = make_df(spark, items, SCHEMAS["benchmark"])
    result_df = with_benchmark_hits(
        make_documents(spark, texts), benchmark, 4, part_bytes
    )
    assert collect_rows(result_df.drop("text"), "doc_id") == expected


def test_edge_case_documents_and_benchmark_items(spark):
    last_line = LONG_TEXT.rpartition("\n")[2]
    items = [(1, None), (2, "?!"), (3, last_line), (3, last_line), (None, prose(12, 6))]
    result_df = with_benchmark_hits(
        make_edge_case_documents(spark), make_df(spark, items, SCHEMAS["benchmark"])
    )
    assert result_df.count() == len(EDGE_CASE_ROWS)
    hits = collect_rows(
        result_df.filter("n_hit > 0").select("doc_id", "n_hit", "item_ids")
    )
    assert hits == [(None, 12, []), (4, 40, ["3"]), (6, 12, []), (6, 12, [])]
    empty_benchmark = make_df(spark, [], SCHEMAS["benchmark"])
    assert (
        with_benchmark_hits(make_edge_case_documents(spark), empty_benchmark)
        .filter("n_hit > 0")
        .isEmpty()
    )
    assert with_benchmark_hits(make_empty_documents(spark), empty_benchmark).isEmpty()
