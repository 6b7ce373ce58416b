"""Estimate the number of guesses needed to crack a password, following Wheeler (2016).

A password is split into segments: ranked words, dates, repeats, keyboard walks, sequences and
brute-force spans. Guess counts multiply, so their logarithms add, and dynamic programming finds the
minimum-cost segmentation. No segment type has a length limit.
"""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from itertools import chain, product
from typing import NamedTuple

# The most common passwords and their stems, most common first.
COMMON_PASSWORDS = (
    "password admin welcome letmein iloveyou monkey dragon master login sunshine princess football "
    "baseball shadow superman trustno1 hunter root summer winter secret passw0rd"
).split()

# US keyboard rows: unshifted keys, shifted keys and horizontal offset in key widths.
KEYBOARD = (
    ("`1234567890-=", "~!@#$%^&*()_+", 0.0),
    ("qwertyuiop[]\\", "QWERTYUIOP{}|", 1.5),
    ("asdfghjkl;'", 'ASDFGHJKL:"', 1.75),
    ("zxcvbnm,./", "ZXCVBNM<>?", 2.25),
)
KEY_POSITIONS = {
    key: (row, indent + column)
    for row, (*layers, indent) in enumerate(KEYBOARD)
    for layer in layers
    for column, key in enumerate(layer)
}
N_KEYS, N_DIRECTIONS = 47, 6

LEET_TRANSLATIONS = [
    str.maketrans("@4301!$57", letters) for letters in ("aaeoiisst", "aaeolisst")
]

MIN_SEGMENT_LENGTH = 3
N_YEARS = 150

# Cost of guessing where a segment ends and which type of segment follows.
SEGMENT_PENALTY_BITS = 2.0

# Walk cost per additional character, plus penalties for changing direction and changing case.
STEP_BITS = 0.5
TURN_BITS = 1 + math.log2(N_DIRECTIONS)
SHIFT_BITS = 1.0

_YEAR = r"(?:19\d\d|20[0-4]\d)"
_MONTH = r"(?:1[0-2]|0?[1-9])"
_DAY = r"(?:3[01]|[12]\d|0?[1-9])"
YEAR = re.compile(_YEAR, re.ASCII)
DATE = re.compile(
    rf"{_YEAR}|{_YEAR}([-/._]?){_MONTH}\1{_DAY}|{_DAY}([-/._]?){_MONTH}\2(?:{_YEAR}|\d\d)"
    rf"|{_MONTH}([-/._]?){_DAY}\3(?:{_YEAR}|\d\d)",
    re.ASCII,
)
DATE_CHARACTERS = re.compile(r"[0-9][-/._0-9]{3,}")
DATE_LENGTHS = range(4, 11)
YEAR_BITS = math.log2(N_YEARS)
DATE_BITS = math.log2(N_YEARS * 366)


class Segment(NamedTuple):
    kind: str
    start: int
    end: int
    bits: float


class GuessCostEstimator:
    """Models an attacker who tries common passwords, then words ordered by `ranks`, and patterns."""

    def __init__(self, ranks: Mapping[str, int]):
        common = {word: rank for rank, word in enumerate(COMMON_PASSWORDS, start=2)}
        self._ranks = {
            word: rank + len(common) + 1 for word, rank in ranks.items()
        } | common
        self._lengths = defaultdict(set)
        for word in self._ranks:
            self._lengths[word[:MIN_SEGMENT_LENGTH]].add(len(word))
        self._unit_bits: dict[str, float] = {}

    def cheapest(self, value: str) -> tuple[float, list[Segment]]:
        """Return log2 of the guess count for `value` and its minimum-cost segmentation."""
        segments_by_end = defaultdict(list)
        for segment in chain(self._words(value), _dates(value), self._repeats(value)):
            segments_by_end[segment.end].append(segment)
        min_bits = [-SEGMENT_PENALTY_BITS]
        last_segments = [None]
        incremental_matchers = (
            _cheapest_walks(value, min_bits, "sequence", _alphabet_step, 36 * 2),
            _cheapest_walks(
                value, min_bits, "keyboard_walk", _key_step, N_KEYS * N_DIRECTIONS
            ),
            _cheapest_brute_force(value, min_bits),
        )
        for end, matches in enumerate(zip(*incremental_matchers), start=1):
            candidates = chain(segments_by_end.get(end, ()), filter(None, matches))
            segment = min(
                candidates, key=lambda segment: min_bits[segment.start] + segment.bits
            )
            min_bits.append(
                min_bits[segment.start] + segment.bits + SEGMENT_PENALTY_BITS
            )
            last_segments.append(segment)
        segments, end = [], len(value)
        while end:
            segments.append(last_segments[end])
            end = last_segments[end].start
        return max(min_bits[-1], 0.0), segments[::-1]

    def _words(self, value: str) -> Iterator[Segment]:
        lowered, *_ = variants = normalized_variants(value)
        for variant, start in product(variants, range(len(value))):
            for length in self._lengths.get(
                variant[start : start + MIN_SEGMENT_LENGTH], ()
            ):
                word = variant[start : start + length]
                end = start + length
                if end <= len(value) and word in self._ranks:
                    n_leet_subs = sum(map(str.__ne__, word, lowered[start:end]))
                    bits = (
                        math.log2(self._ranks[word])
                        + n_leet_subs
                        + _case_bits(value[start:end])
                    )
                    kind = "common_password" if word in COMMON_PASSWORDS else "word"
                    yield Segment(kind, start, end, bits)

    def _repeats(self, value: str) -> Iterator[Segment]:
        """Yield two or more full repeats of a unit, anchored at either end of a periodic run."""
        for start, end, period in _find_periodic_runs(value):
            units = value[start : start + period], value[end - period : end]
            for unit in units:
                if unit not in self._unit_bits:
                    self._unit_bits[unit] = self.cheapest(unit)[0]
            for n_repeats in range(2, (end - start) // period + 1):
                for repeat_start, unit in zip((start, end - n_repeats * period), units):
                    bits = self._unit_bits[unit] + math.log2(n_repeats)
                    yield Segment(
                        "repeat", repeat_start, repeat_start + n_repeats * period, bits
                    )


def normalized_variants(value: str) -> list[str]:
    """Return the lowercased value, then its distinct leetspeak decodings. Length is preserved."""
    lowered = "".join(character.lower()[0] for character in value)
    return list(
        dict.fromkeys(
            [lowered, *(lowered.translate(table) for table in LEET_TRANSLATIONS)]
        )
    )


def brute_force_bits(character: str) -> float:
    if not character.isascii():
        return math.log2(100)
    charset_sizes = (
        (10, character.isdigit()),
        (26, character.islower()),
        (52, character.isupper()),
    )
    return math.log2(
        next((size for size, in_charset in charset_sizes if in_charset), 33)
    )


def _case_bits(word: str) -> float:
    n_upper = sum(map(str.isupper, word))
    if n_upper == 0:
        return 0.0
    is_common_casing = word.isupper() or (n_upper == 1 and word[0].isupper())
    return 1.0 if is_common_casing else 1 + math.log2(math.comb(len(word), n_upper))


def _key_step(key: str, next_key: str) -> tuple | None:
    if key not in KEY_POSITIONS or next_key not in KEY_POSITIONS:
        return None
    dy, dx = (
        end - start for start, end in zip(KEY_POSITIONS[key], KEY_POSITIONS[next_key])
    )
    return (dy, dx > 0) if 0 < max(abs(dy), abs(dx)) <= 1 else None


def _alphabet_step(character: str, following: str) -> int | None:
    step = ord(following) - ord(character)
    return (
        step if abs(step) == 1 and character.isalnum() and following.isalnum() else None
    )


def _dates(value: str) -> Iterator[Segment]:
    for match in DATE_CHARACTERS.finditer(value):
        for start, length in product(range(*match.span()), DATE_LENGTHS):
            if start + length <= match.end() and DATE.fullmatch(
                value, start, start + length
            ):
                is_year = YEAR.fullmatch(value, start, start + length)
                yield Segment(
                    "date", start, start + length, YEAR_BITS if is_year else DATE_BITS
                )


def _find_periodic_runs(value: str) -> Iterator[tuple[int, int, int]]:
    """Yield the start, end and smallest period of each maximal run of at least two periods.

    Every such run repeats a character located at a multiple of its period, so only those positions
    are checked.
    """
    latest_runs = [(1, 0)] * len(value)
    for period in range(1, len(value) // 2 + 1):
        end = 0
        for pos in range(0, len(value) - period, period):
            known_period, known_end = latest_runs[pos]
            is_known = period % known_period == 0 and pos + period < known_end
            if pos + period < end or value[pos] != value[pos + period] or is_known:
                continue
            start, end = pos, pos + period
            while start and value[start - 1] == value[start - 1 + period]:
                start -= 1
            while end < len(value) and value[end] == value[end - period]:
                end += 1
            if end - start >= 2 * period:
                latest_runs[start:end] = [(period, end)] * (end - start)
                if (
                    value.find(value[start : start + period], start + 1)
                    == start + period
                ):
                    yield start, end, period


def _cheapest_brute_force(value: str, min_bits: list[float]) -> Iterator[Segment]:
    """Yield the optimal brute-force segment ending at each position.

    `min_bits` holds the minimum cost of each prefix. The caller extends it between yields.
    """
    start, bits = 0, 0.0
    for pos, character in enumerate(value):
        if min_bits[pos] < min_bits[start] + bits:
            start, bits = pos, 0.0
        bits += brute_force_bits(character)
        yield Segment("brute_force", start, pos + 1, bits)


def _cheapest_walks(
    value: str,
    min_bits: list[float],
    kind: str,
    get_step: Callable,
    n_initial_states: int,
) -> Iterator[Segment | None]:
    """Yield the optimal walk of three or more adjacent characters ending at each position, or None.

    Walk costs are additive too, so `min_bits` is used as in `_cheapest_brute_force`.
    """
    steps = [None, *map(get_step, value, value[1:])]
    shifts = [
        SHIFT_BITS * (a.isupper() != b.isupper()) for a, b in zip(" " + value, value)
    ]
    walk = None
    for pos, step in enumerate(steps[: len(value)]):
        if step is None or steps[pos - 1] is None:
            walk = None
        else:
            start = pos - 2
            initial_bits = (
                math.log2(n_initial_states) + SHIFT_BITS * value[start].isupper()
            )
            bits = initial_bits + STEP_BITS + shifts[pos - 1]
            if walk and min_bits[walk.start] + walk.bits <= min_bits[start] + bits:
                start, bits = walk.start, walk.bits
            extension_bits = (
                STEP_BITS + shifts[pos] + TURN_BITS * (step != steps[pos - 1])
            )
            walk = Segment(kind, start, pos + 1, bits + extension_bits)
        yield walk
