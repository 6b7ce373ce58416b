"""Tests comparing reverse BM25 search with brute-force scoring on small synthetic corpora."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from barsieve.llm import lexical_search
from barsieve.llm.inputs import SCHEMAS
from barsieve.llm.lexical_search import Bm25, search_top_documents
from barsieve.llm.sql import TOP_DOCUMENTS_SQL
from tests.build import make_df
from tests.compare import collect_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    make_empty_documents,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)


def count_terms(text):
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_bm25_ranking(docs, items, top_k=10, k1=8, b=75):
    doc_terms = [
        (doc_id, counts) for doc_id, text in docs if (counts := count_terms(text))
    ]
    n_docs = len(doc_terms)
    n_terms = sum(counts.total() for _, counts in doc_terms)
    doc_freq = Counter(term for _, counts in doc_terms for term in counts)

    def score(query_counts, counts):
        norm = 100 - b + b * counts.total() * n_docs // n_terms
        return sum(
            query_counts[term]
            * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + k1 * norm))
            for term in query_counts.keys() & counts.keys()
        )

    ranking = []
    for item_id, query_counts in (
        (item_id, count_terms(text)) for item_id, text in items
    ):
        top_docs = sorted(
            (-score(query_counts, counts), n)
            for n, counts in doc_terms
            if n is not None
        )[:top_k]
        ranking += [
            (item_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(top_docs, 1)
            if neg_score
        ]
    return ranking


@pytest.mark.parametrize(
    ("top", "bm25", "part_bytes"), [(10, Bm25(), 1 << 20), (3, Bm25(12, 100), 1500)]
)
def test_batched_top_k_search_matches_brute_force(
    spark, monkeypatch, top, bm25, part_bytes
):
    monkeypatch.setattr(lexical_search, "CELLS_PER_STEP", 500)
    monkeypatch.setattr(lexical_search, "HEAPS_PER_MERGE", 2)
    rng = random.Random(0)
    texts = [prose(rng.randrange(80), seed) for seed in range(200)] + [
        prose(30, 0)
    ] * 100
    rng.shuffle(texts)
    items = list(
        enumerate(prose(rng.randrange(1, 25), seed).upper() for seed in range(40))
    )
    benchmark = make_df(spark, items, SCHEMAS["benchmark"])
    result_df = search_top_documents(
        make_documents(spark, texts), benchmark, top, bm25, part_bytes
    )
    expected = brute_force_bm25_ranking(
        enumerate(texts), items, top, bm25.k1_tenths, bm25.b_percent
    )
    assert collect_rows(result_df) == expected


def test_term_in_every_document_of_large_corpus_matches_nothing(spark):
    docs = make_documents(spark, ["same"] * 600 + ["same other"])
    items = make_df(
        spark, [("a", "same"), ("b", "other, same")], "item_id string, text string"
    )
    assert [row[:3] for row in collect_rows(search_top_documents(docs, items))] == [
        ("b", 1, 600)
    ]


def test_length_norm_does_not_overflow_on_huge_corpus():
    assert Bm25().norms(np.array([10**8]), 10**11, 10**14).tolist() == [25 + 75 * 10**5]


def test_edge_case_rows(spark):
    items = [
        (None, "greater 𝒜"),
        (1, prose(60, 6)),
        (2, None),
        (3, " ,"),
        (4, LONG_TEXT),
    ]
    duplicates = [(1, prose(60, 6)), (1, "a lesser text"), (None, None)]
    benchmark = with_conflicting_columns(
        make_df(spark, items + duplicates, SCHEMAS["benchmark"])
    )
    expected = brute_force_bm25_ranking([row[:2] for row in EDGE_CASE_ROWS], items)
    assert (
        collect_rows(search_top_documents(make_edge_case_documents(spark), benchmark))
        == expected
    )
    assert search_top_documents(make_empty_documents(spark), benchmark).isEmpty()
    assert search_top_documents(
        make_edge_case_documents(spark), benchmark.limit(0)
    ).isEmpty()
