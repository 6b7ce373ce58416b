"""Tests comparing periodic run detection with a brute-force search. All texts are synthetic."""

import random
from itertools import product

import numpy as np
import pytest
from barsieve.llm.periodic_runs import summarize_runs, with_periodic_runs
from barsieve.llm.suffix_index import NOT_FOUND, SuffixIndex, WaveletTree
from tests.compare import collect_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    make_documents,
    make_empty_documents,
    make_edge_case_documents,
    prose,
)
from tests.llm.plain_runs import remove_run_words, reference_report, reference_runs


def generate_nested_repeats(rng, depth):
    if depth == 0:
        return rng.choices("abc", k=rng.randint(1, 3))
    unit = generate_nested_repeats(rng, depth - 1)
    repeated = (unit * 7)[: rng.randint(len(unit), 7 * len(unit))]
    prefix, suffix = (rng.choices("abc", k=rng.randint(0, 2)) for _ in range(2))
    return prefix + repeated + suffix


def test_wavelet_tree_finds_range_successors():
    rng = np.random.default_rng(0)
    for alphabet_size in (1, 2, 37, 64):
        values = rng.integers(0, alphabet_size, 80)
        low, high = np.sort(rng.integers(0, 81, (2, 3000)), axis=0)
        lower_bounds = rng.integers(0, 2 * alphabet_size, 3000)
        expected = [
            min((value for value in values[a:b] if value >= bound), default=NOT_FOUND)
            for a, b, bound in zip(low, high, lower_bounds)
        ]
        assert (
            WaveletTree(values).successor(low, high, lower_bounds).tolist() == expected
        )


def test_block_matches_do_not_cross_text_boundaries():
    index = SuffixIndex(np.array([1, 2, 0, 1, 2, 1, 2, 1, 2]), np.array([5, 4]))
    blocks = index.repeated_blocks(1, 2)
    assert blocks[0].tolist() == [1, 7, 9]
    assert index.next_occurrence(blocks, blocks[0] + 1).clip(0, NOT_FOUND).tolist() == [
        4,
        9,
        NOT_FOUND,
    ]


@pytest.mark.parametrize(("min_repeats", "min_words"), [(4, 6), (3, 1), (7, 20)])
def test_finds_each_run_once_with_smallest_period(spark, min_repeats, min_words):
    rng = random.Random(min_repeats)
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 500:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [*product("ab", repeat=10), *fibonacci]
    texts += [generate_nested_repeats(rng, rng.randint(1, 4)) for _ in range(600)]
    result_df = with_periodic_runs(
        make_documents(spark, map(" ".join, texts)), min_repeats, min_words
    )
    for words, row in zip(texts, result_df.orderBy("doc_id").collect(), strict=True):
        runs = reference_runs(list(words), min_repeats, min_words)
        assert list(map(tuple, row.runs)) == runs
        assert row.collapsed == " ".join(remove_run_words(words, runs))


def test_run_thresholds_are_inclusive(spark):
    texts = [
        "a " * 5,
        "a\t" * 6,
        "a b " * 3 + "a",
        "x a\nb " + "a b " * 3,
        "a A " * 3,
        "a\xa0" * 9,
    ]
    rows = with_periodic_runs(make_documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.runs for row in rows] == [[], [(0, 6, 1)], [], [(1, 8, 2)], [], []]
    assert (rows[3].collapsed, rows[3].n_words, rows[3].n_dropped) == ("x a b", 9, 6)


def test_rejects_min_repeats_below_three(spark):
    with pytest.raises(ValueError, match="three or more"):
        with_periodic_runs(make_empty_documents(spark), min_repeats=2)


def test_very_long_runs_and_periods(spark):
    unit = " ".join(f"w{n}" for n in range(50_001))
    texts = ["again " * 300_000, f"first {unit} {unit} {unit} {unit} w0 last"]
    summary_df = summarize_runs(with_periodic_runs(make_documents(spark, texts)))
    assert [row[:6] for row in collect_rows(summary_df)] == [
        (0, 1, 0, 300_000, 1, 300_000_000),
        (1, 1, 1, 200_005, 50_001, 4000),
    ]


def test_reports_first_run_when_lengths_tie(spark):
    text = f"{prose(3, 0)} {'x y ' * 4} {'z ' * 8}"
    assert collect_rows(
        summarize_runs(with_periodic_runs(make_documents(spark, [text])))
    )[0][1:5] == (2, 3, 8, 2)


def test_edge_case_rows(spark):
    result_df = with_periodic_runs(
        make_edge_case_documents(spark).selectExpr("*", "1 AS runs", "2 AS collapsed")
    )
    rows = result_df.collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and not any(row.runs for row in rows)
    assert all(row.collapsed == " ".join((row.text or "").split()) for row in rows)
    assert {
        row[name]
        for row in rows
        for name in set(CONFLICTING_COLUMN_NAMES) - {"n_words"}
    } == {"mine"}
    assert collect_rows(summarize_runs(result_df).filter("doc_id = 1")) == [
        (1, *reference_report([]))
    ]
    assert summarize_runs(with_periodic_runs(make_empty_documents(spark))).isEmpty()
