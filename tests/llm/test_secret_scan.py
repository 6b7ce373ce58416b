"""Test guess costs against exhaustive segmentation, and secret scanning on fake credentials."""

import hashlib
import math
import random
import re
from functools import cache
from itertools import pairwise, product

import pytest

from barsieve.llm import guess_cost
from barsieve.llm.guess_cost import (
    COMMON_PASSWORDS,
    SEGMENT_PENALTY_BITS,
    GuessCostEstimator,
    brute_force_bits,
    normalized_variants,
)
from barsieve.llm.secret_scan import rank_words_by_frequency, with_secrets
from tests.build import make_df
from tests.compare import collect_column, collect_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    make_empty_documents,
    make_edge_case_documents,
)

WORDS = [
    "horse",
    "battery",
    "required",
    "not",
    "set",
    "donaudampfschifffahrtsgesellschaft",
]
RANKS = {word: rank for rank, word in enumerate(WORDS, start=1)}
ALL_RANKS = {word: rank for rank, word in enumerate(COMMON_PASSWORDS + WORDS, start=2)}
GUESSER = GuessCostEstimator(RANKS)


@pytest.mark.parametrize(
    ("value", "kinds"),
    [
        ("H0rseBattery", ["word", "word"]),
        ("horse1987-06-25", ["word", "date"]),
        ("x7x7x7x7x7", ["repeat"]),
        ("zxcvfr4", ["keyboard_walk"]),
        ("mnopqrs", ["sequence"]),
        ("q8#Zhorse", ["brute_force", "word"]),
        ("", []),
    ],
)
def test_min_cost_segmentation_has_expected_patterns(value, kinds):
    assert [segment.kind for segment in GUESSER.cheapest(value)[1]] == kinds


def reference_pattern_bits(value, start, end):
    """Yield the cost in bits of each pattern matching `value[start:end]`, from its definition."""
    segment, length = value[start:end], end - start
    yield sum(map(brute_force_bits, segment))
    for word in normalized_variants(segment):
        if word in ALL_RANKS:
            n_substitutions = sum(
                map(str.__ne__, word, normalized_variants(segment)[0])
            )
            yield math.log2(ALL_RANKS[word]) + n_substitutions + guess_cost._case_bits(
                segment
            )
    if guess_cost.DATE.fullmatch(segment):
        yield math.log2(
            150 if re.fullmatch(r"19\d\d|20[0-4]\d", segment) else 150 * 366
        )
    for step_fn, n_starts in (
        (guess_cost._key_step, 47 * 6),
        (guess_cost._alphabet_step, 72),
    ):
        if length >= 3 and None not in (
            steps := list(map(step_fn, segment, segment[1:]))
        ):
            turns, shifts = (
                sum(a != b for a, b in pairwise(sequence))
                for sequence in (steps, map(str.isupper, " " + segment))
            )
            yield math.log2(n_starts) + (length - 1) / 2 + turns * math.log2(
                12
            ) + shifts
    period = (segment * 2).find(segment, 1)
    extends_left = start and value[start - 1] == value[start - 1 + period]
    if period < length and not (extends_left and value[end : end + 1] == segment[0]):
        yield least_bits(segment[:period]) + math.log2(length // period)


@cache
def least_bits(value, start=0):
    ends = range(start + 1, len(value) + 1)
    costs = (
        min(reference_pattern_bits(value, start, end)) + least_bits(value, end)
        for end in ends
    )
    return min(costs) + SEGMENT_PENALTY_BITS if ends else -SEGMENT_PENALTY_BITS


def test_segmentation_cost_matches_exhaustive_search():
    rng = random.Random(0)
    unit = "kqzvbxjwmpfgyhtdrcnlsoeiua"
    parts = [
        "n0t",
        "Set",
        "1999",
        "asd",
        "aaa",
        "7",
        "#",
        "İ",
        "abab",
        "LetMeIn",
        "bCd",
        "1.2.03",
    ]
    values = ["".join(rng.choices(parts, k=4)) for _ in range(300)]
    values += ["".join(rng.choices("ak", k=16)) for _ in range(100)]
    for value in [
        *values,
        unit * 3,
        f"7{unit * 2}{unit[:9]}",
        "asdfdsw" * 5,
        WORDS[-1].title(),
    ]:
        bits, segments = GUESSER.cheapest(value)
        assert bits == pytest.approx(least_bits(value))
        assert (
            "".join(value[segment.start : segment.end] for segment in segments) == value
        )


def test_guess_costs_distinguish_passwords_from_placeholders(spark):
    cases = {
        "𝒜 db_pwd = 'k9#Qz!7vLw2$'": [("password", "k9#Qz!7vLw2$")],
        "the password is Horse1987!.": [("weak_password", "Horse1987!")],
        "ftp://me:qwertyuiop@example.org": [("weak_password", "qwertyuiop")],
        "password: abc123$Zq8!kk0%x": [
            ("assign", "abc123"),
            ("password", "abc123$Zq8!kk0%x"),
        ],
        "pwd: required, password = ********, pwd=${DB_PASSWORD}": [],
        "the password is unrecoverable": [],
        "pwd=letmein pwd: ILoveYou": [
            ("weak_password", "letmein"),
            ("weak_password", "ILoveYou"),
        ],
        "pwd=(k9#Qz!7vLw2 pwd={{vault here}} pwd=<your-key>": [
            ("password", "(k9#Qz!7vLw2")
        ],
        f"{LONG_TEXT} token={'f0' * 5000}": [
            ("assign", "f0" * 5000),
            ("hex", "f0" * 5000),
        ],
    }
    dictionary = make_df(spark, RANKS.items(), "word string, rank bigint")
    actual = collect_column(
        with_secrets(make_documents(spark, cases), dictionary), "secrets", "doc_id"
    )
    for (text, expected), secrets in zip(cases.items(), actual):
        assert [(s["kind"], text[s["start"] : s["end"]]) for s in secrets] == expected


def test_ranks_words_by_corpus_frequency(spark):
    docs = make_documents(
        spark, ["Two two one six", "three, THREE three 333 of of of of", None]
    )
    assert collect_rows(rank_words_by_frequency(docs)) == [
        ("one", 4),
        ("six", 4),
        ("three", 1),
        ("two", 2),
    ]


def test_rarest_word_in_large_vocabulary_is_scored_as_dictionary_match(spark):
    common_words = " ".join(
        map("".join, product("bcdfghjk", "aeiou", "xyzwq", repeat=2))
    )
    docs = make_documents(spark, [common_words, common_words, f"pwd={WORDS[-1]}#"])
    (secret,) = collect_column(
        with_secrets(docs, rank_words_by_frequency(docs)), "secrets", "doc_id"
    )[2]
    assert secret["guess_bits"] == pytest.approx(
        math.log2(40_025 * 33) + SEGMENT_PENALTY_BITS
    )


def test_detects_no_secrets_in_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    scanned_df = with_secrets(docs, rank_words_by_frequency(docs))
    assert collect_column(scanned_df, "secrets", "doc_id") == [[]] * len(EDGE_CASE_ROWS)
    assert with_secrets(
        make_empty_documents(spark),
        rank_words_by_frequency(make_empty_documents(spark)),
    ).isEmpty()
