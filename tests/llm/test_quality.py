"""Test quality metrics against a Python reference and filter decisions against held-out labels."""

import math
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from barsieve.llm.inputs import read_corpus_table
from barsieve.llm.quality import PSEUDO_COUNT, fit_log_ratios, with_quality
from tests.build import make_df
from tests.compare import collect_column, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_empty_documents,
    make_edge_case_documents,
    prose,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^ \t-\r]+")


def reference_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    repeated = {
        i + n
        for i, window in enumerate(windows)
        if counts[window] > 1
        for n in range(8)
    }
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    n_symbols, n_chars = sum(map(text.count, "#*$%&|<>")), len("".join(words))
    return (
        len(words),
        n_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_metrics_match_reference(spark):
    rng, parts = random.Random(0), [
        "a ",
        "a ",
        "a ",
        "é# ",
        "\n",
        "\r\n",
        "A\x0c",
        "\u00a0|",
        "\x1c",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(90))) for _ in range(300)]
    # Boundary cases: exactly 30% repeated words, then just above 30%.
    texts += [f"{prose(9, 1)} {prose(n, 2)} {prose(9, 1)}" for n in (42, 41)]
    metrics_df = with_quality(make_documents(spark, texts), np.zeros(8)).select(
        "doc_id", *METRIC_COLUMNS
    )
    assert collect_rows(metrics_df) == [
        (n, *reference_metrics(text)) for n, text in enumerate(texts)
    ]
    assert [reference_metrics(text)[-1] for text in texts[-2:]] == [False, True]


def test_score_is_mean_ngram_log_ratio(spark):
    texts = ["a good text, a good one", "good text", "$$$ spam!! spam!! a", "a"]
    tokens = [re.findall(r"\w+|[^\w\s]+", text) for text in texts]
    ngrams = [[*doc_tokens, *pairwise(doc_tokens)] for doc_tokens in tokens]
    raw = Counter(sum(ngrams, []))
    target = Counter(ngrams[0] + ngrams[1])
    scale = target.total() / raw.total()
    log_ratios = {
        g: math.log((target[g] + PSEUDO_COUNT) / (scale * raw[g] + PSEUDO_COUNT))
        for g in raw
    }
    docs = make_documents(spark, texts)
    scored_df = with_quality(
        docs, fit_log_ratios(docs, make_df(spark, [(0,), (1,), (1,)], "doc_id bigint"))
    )
    expected = [
        np.mean([log_ratios[ngram] for ngram in doc_ngrams]) for doc_ngrams in ngrams
    ]
    assert collect_column(scored_df, "log_ratio", "doc_id") == pytest.approx(expected)


def test_quality_filter_matches_held_out_labels(spark, small_data):
    docs, labels = (
        read_corpus_table(spark, small_data, name) for name in ("documents", "labels")
    )
    log_ratios = fit_log_ratios(docs, labels.where("quality = 1 AND doc_id % 2 = 0"))
    held_out_df = with_quality(docs, log_ratios).join(
        labels.where("doc_id % 2 = 1"), "doc_id"
    )
    keep_rates = (
        held_out_df.where("NOT base_failed").toPandas().groupby("quality").kept.mean()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.15


def test_handles_edge_case_rows_without_trusted_documents(spark):
    docs = make_edge_case_documents(spark)
    no_trusted_ids = make_df(spark, [(None,)], "doc_id bigint")
    scored_df = with_quality(docs, fit_log_ratios(docs, no_trusted_ids), threshold=0.0)
    expected = [(row[0], *reference_metrics(row[1] or "")) for row in EDGE_CASE_ROWS]
    actual = collect_rows(
        scored_df.select("doc_id", *METRIC_COLUMNS, "log_ratio", "kept", "computed")
    )
    assert Counter(actual) == Counter(
        (*row, 0.0, not row[-1], "mine") for row in expected
    )
    assert with_quality(
        make_empty_documents(spark),
        fit_log_ratios(make_empty_documents(spark), no_trusted_ids),
    ).isEmpty()
