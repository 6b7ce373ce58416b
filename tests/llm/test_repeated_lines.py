"""Test winnowing-based line deduplication against a brute-force reference."""

import random
import re

import pytest

from barsieve.llm.repeated_lines import delete_repeated_runs, compute_fingerprints
from tests.compare import collect_column
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    make_documents,
    make_empty_documents,
    make_edge_case_documents,
    prose,
)


def reference_remove_repeats(texts, min_lines, min_words):
    first_ends, results = {}, []
    for doc_id, lines in enumerate(text.split("\n") for text in texts):
        non_blank, deleted = [n for n, line in enumerate(lines) if line.strip()], set()
        for start in range(len(non_blank)):
            for indices in (
                non_blank[start : end + 1] for end in range(start, len(non_blank))
            ):
                run = tuple(lines[n].strip() for n in indices)
                if len(run) == min_lines or len(" ".join(run).split()) >= min_words:
                    if first_ends.setdefault(run, (doc_id, indices[-1])) < (
                        doc_id,
                        indices[0],
                    ):
                        with_blanks = range(indices[0], indices[-1] + 1)
                        deleted.update(with_blanks if min_lines > 1 else indices)
        results.append(
            "\n".join(line for n, line in enumerate(lines) if n not in deleted)
        )
    return results


@pytest.mark.parametrize(("min_lines", "min_words"), [(3, 50), (4, 12), (1, 50)])
def test_winnowing_matches_brute_force_reference(spark, min_lines, min_words):
    rng = random.Random(min_lines)
    lines = [prose(n, n) for n in (1, 2, 3, 4, 5, 8, 11, 24, 26, 49, 50)] + [
        "",
        " \r",
        " x\r",
        "x",
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(15))) for _ in range(300)]
    deduped_df = delete_repeated_runs(
        make_documents(spark, texts), min_lines, min_words
    )
    assert collect_column(deduped_df, "text", "doc_id") == reference_remove_repeats(
        texts, min_lines, min_words
    )


def test_removes_entire_duplicate_runs_and_keeps_short_repeats(spark):
    run = "\n".join("abcdefgh")
    paragraph = prose(51, 0)
    texts = [
        f"{run}\n{paragraph}",
        f"1\n{run}\n2",
        f"3\n{paragraph}\n4",
        "5\na\nb\n6",
        "z\n" * 9,
    ]
    actual = collect_column(
        delete_repeated_runs(make_documents(spark, texts)), "text", "doc_id"
    )
    assert actual == [texts[0], "1\n2", "3\n4", texts[3], "z\n" * 3]


def test_removes_short_lines_repeated_with_a_long_line(spark):
    run_word_counts = [
        (60, 10, 10),
        (60, 10),
        (10, 60, 10),
        (10, 10, 60),
        (30, 30, 5),
        (60, 0, 60, 0, 5),
    ]
    runs = [
        "\n".join(prose(n_words, 10 * n + i) for i, n_words in enumerate(word_counts))
        for n, word_counts in enumerate(run_word_counts)
    ]
    texts = runs + [f"before {n}\n{run}\nafter {n}" for n, run in enumerate(runs)]
    actual = collect_column(
        delete_repeated_runs(make_documents(spark, texts)), "text", "doc_id"
    )
    assert actual == runs + [f"before {n}\nafter {n}" for n in range(len(runs))]


def test_selects_only_window_minima_without_python_udfs(spark, capsys):
    docs = make_documents(spark, ["\n".join(map(str, range(3000)))])
    fingerprints_df = compute_fingerprints(docs, 5, 50)
    assert fingerprints_df.count() == pytest.approx(3000 * 2 / (5 + 1), rel=0.1)
    for df in (fingerprints_df, delete_repeated_runs(docs)):
        df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_preserves_text_and_extra_columns_of_edge_case_rows(spark):
    deduped_df = delete_repeated_runs(make_edge_case_documents(spark))
    expected = {row[:2] for row in EDGE_CASE_ROWS} - {(7, "a lesser text")}
    rows = deduped_df.select(
        "doc_id", "text", "n_lines", *(f"`{n}`" for n in CONFLICTING_COLUMN_NAMES)
    ).collect()
    assert len(rows) == len(expected) and {row[:2] for row in rows} == expected
    for _, text, n_lines, *extra_values in rows:
        assert n_lines == (0 if text is None else text.count("\n") + 1) and set(
            extra_values
        ) == {"mine"}
    assert delete_repeated_runs(make_empty_documents(spark)).isEmpty()
