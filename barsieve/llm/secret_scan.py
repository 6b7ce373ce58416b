"""Detect credentials in text using fixed formats and guess cost estimation.

Any value can follow a keyword like `password`, so values are classified by their minimum-cost
segmentation. A single ordinary word or a repeated placeholder such as `********` is not a secret. A
hard-to-guess value is a `password`, and a password-like but easy-to-guess one is a `weak_password`.

The threat model assumes the attacker knows every word in the corpus. That dictionary stays in a
DataFrame and is joined to the few candidate values that need it.
"""

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    contains,
    desc,
    explode,
    left,
    lit,
    lower,
    map_from_entries,
    sha2,
    size,
    struct,
)

from barsieve.llm.frames import text_of, unique_column_name, with_arrow_columns
from barsieve.llm.guess_cost import (
    MIN_SEGMENT_LENGTH,
    GuessCostEstimator,
    Segment,
    normalized_variants,
)
from barsieve.llm.text import ALPHANUMERIC, Texts, chunk_slices
from barsieve.operators.joins import lookup_join
from barsieve.sources.scratch import spill

DEFAULT_STRONG_BITS = 33.0
COUNTING_CHUNK_BYTES = 8 << 20

# Words are joined to values on a prefix of up to this length, then filtered on the full word.
MAX_PREFIX_LENGTH = 8
LETTER_RUN_PATTERN = re.compile(rf"[^\W\d_]{{{MIN_SEGMENT_LENGTH},}}")

# Fixed credential formats. The last capture group of each pattern is the secret.
FORMAT_PATTERNS = {
    "assign": re.compile(
        r"""(?=[pstaPSTA])(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        re.ASCII,
    ),
    "access": re.compile(r"(AKIA[A-Z0-9]{16,})"),
    "hex": re.compile(r"([0-9a-f]{24,})"),
}
MIN_VALUE_CHARS = 6
KINDS = (*FORMAT_PATTERNS, "password", "weak_password")

# Contexts where credentials appear: settings, CLI options, prose, URLs and authorization headers.
_KEYWORD_PATTERN = r"pass(?:word|wd|phrase|code|wort)|pwd|secret|token|credentials?|(?:api|access|auth)[_ -]?key"
_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']*[^\s"'.,;)]))"""
CONTEXT_PATTERNS = [
    re.compile(pattern, re.IGNORECASE | re.ASCII)
    for pattern in (
        rf"""(?:{_KEYWORD_PATTERN})(?:_key)?["']?[ \t]*(?:=>|:=|[:=])[ \t]*{_VALUE_PATTERN}""",
        rf"--(?:{_KEYWORD_PATTERN})[ \t]+{_VALUE_PATTERN}",
        rf"\b(?:{_KEYWORD_PATTERN})[ \t]+(?:is|was|to)[ \t]+(?=[a-z]*[^a-z\s.,;)\x80-\U0010ffff]){_VALUE_PATTERN}",
        r"://[^\s:/@]+:([^\s/@]+)@",
        r"authorization:[ \t]*(?:bearer|basic)[ \t]+([\w+/.=~-]+)",
    )
]
CONTEXT_PREFILTER_PATTERN = f"(?i){_KEYWORD_PATTERN}|://[^\\s:/@]+:|authorization:"

# Values that reference a secret stored elsewhere: variables, templates, function calls and lookups.
REFERENCE_PATTERN = re.compile(
    r"\$[A-Z_]+$|%\w+%$|[\w.]+[(\[]$|[\w.]+\(\w*$|(?:os|process)\.env"
)
TEMPLATE_PATTERN = re.compile(
    r"""\$?(?:\{+[^{}\n]*\}+|\([^()\n]*\)|<[^<>\n]*>)(?![^\s"'.,;)])"""
)

CANDIDATES_TYPE = "array<struct<kind: string, start: long, end: long, match_start: long, value: string>>"
SECRETS_TYPE = "array<struct<kind: string, start: long, end: long, guess_bits: double, match_start: long>>"


def rank_words_by_frequency(docs: DataFrame) -> DataFrame:
    """Return each `word` of three or more letters with its frequency `rank`.

    A word's rank is the number of words that are at least as frequent.
    """

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"], COUNTING_CHUNK_BYTES):
                words = (
                    Texts.of(batch["text"][chunk])
                    .lowered()
                    .runs(ALPHANUMERIC)
                    .to_arrow()
                )
                vocab, counts = words.value_counts().flatten()
                is_valid = pc.match_substring_regex(
                    vocab, rf"^\pL{{{MIN_SEGMENT_LENGTH},}}$"
                )
                yield pa.record_batch(
                    {"word": vocab.cast(pa.string()), "n": counts}
                ).filter(is_valid)

    texts = docs.select(text_of("text").alias("text"))
    partial_counts = texts.mapInArrow(count_words, "word string, n long")
    totals = spill(
        partial_counts.groupBy(lower("word").alias("word")).agg(F.sum("n").alias("n"))
    )
    # This unpartitioned window stays small: n distinct counts require at least n^2 / 2 occurrences.
    rank = F.sum("count").over(Window.orderBy(desc("n"))).alias("rank")
    return lookup_join(
        totals, totals.groupBy("n").count().select("n", rank), ["n"]
    ).drop("n")


def with_secrets(
    docs: DataFrame, dictionary: DataFrame, strong_bits: float = DEFAULT_STRONG_BITS
) -> DataFrame:
    """Add or replace a `secrets` column listing the credentials found in each full `text`.

    `dictionary` is the output of `rank_words_by_frequency`.

    Each secret has a `kind` from `KINDS`, the `start` and exclusive `end` of its value in code
    points, and `guess_bits`, the log2 of its estimated guess count. Secrets are sorted by start,
    then in `KINDS` order. Matches of the same format never overlap, but different formats may. A
    value fully covered by a format match is not reported again as a password. `match_start` is the
    offset of the keyword for the assignment format, and equals `start` otherwise.

    Null or empty text has no secrets. Rows are scanned independently with no length limit, so
    duplicate rows get identical results, other columns pass through, and empty input yields empty
    output.
    """

    def scan_batch(strings: pa.Array) -> list:
        has_cue = pc.match_substring_regex(
            strings, CONTEXT_PREFILTER_PATTERN
        ).to_pylist()
        return [list(map(_find_candidates, strings.to_pylist(), has_cue))]

    def score_batch(_: pa.Array, candidates: pa.Array, ranks: pa.Array) -> list:
        estimators = (
            GuessCostEstimator(dict(word_ranks or ()))
            for word_ranks in ranks.to_pylist()
        )
        return [
            [
                _classify_candidates(*pair, strong_bits)
                for pair in zip(candidates.to_pylist(), estimators)
            ]
        ]

    digest = sha2(text_of("text"), 256)
    result_col = unique_column_name(docs, "others")
    scanned = with_arrow_columns(
        docs.select("text"),
        f"candidates {CANDIDATES_TYPE}",
        scan_batch,
        text_of("text"),
    )
    candidate_docs = scanned.filter(size("candidates") > 0).select(
        digest.alias("of"), "candidates"
    )
    candidate_docs = spill(candidate_docs.distinct())
    enriched = candidate_docs.join(
        _lookup_word_ranks(candidate_docs, dictionary), "of", "left"
    )
    input_columns = map(col, ("of", "candidates", "ranks"))
    scored = with_arrow_columns(
        enriched, f"secrets {SECRETS_TYPE}", score_batch, *input_columns
    )
    results = spill(scored.select(struct("of", "secrets").alias(result_col)))
    secrets = coalesce(col(result_col)["secrets"], array())
    join_key = unique_column_name(docs, "digest")
    joined = docs.withColumn(join_key, digest).join(
        results, col(join_key) == col(result_col)["of"], "left"
    )
    return joined.withColumn("secrets", secrets).drop(join_key, result_col)


def _lookup_word_ranks(candidate_docs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return the `ranks` of dictionary words found in each text's normalized candidate values."""

    def normalize_batch(values: pa.Array) -> list:
        normalized = [
            " ".join(normalized_variants(value)) for value in values.to_pylist()
        ]
        return [normalized, [list(_candidate_prefixes(text)) for text in normalized]]

    values = array_join("candidates.value", " ")
    texts = spill(
        with_arrow_columns(
            candidate_docs,
            "spelled string, openings array<string>",
            normalize_batch,
            values,
        )
    )
    prefixes = texts.select("of", explode("openings").alias("opening"))
    words = dictionary.withColumn("opening", left("word", lit(MAX_PREFIX_LENGTH)))
    prefix_matches = prefixes.join(words, "opening").join(
        texts.select("of", "spelled"), "of"
    )
    ranks = map_from_entries(collect_list(struct("word", "rank"))).alias("ranks")
    return prefix_matches.filter(contains("spelled", "word")).groupBy("of").agg(ranks)


def _candidate_prefixes(text: str) -> set[str]:
    return {
        run[start : start + length]
        for run in LETTER_RUN_PATTERN.findall(text)
        for length in range(MIN_SEGMENT_LENGTH, MAX_PREFIX_LENGTH + 1)
        for start in range(len(run) - length + 1)
    }


def _find_candidates(text: str, has_cue: bool) -> list[tuple]:
    """Return fixed-format matches followed by context matches, whose kind is None."""
    matches = [
        (kind, match)
        for kind, pattern in FORMAT_PATTERNS.items()
        if has_cue or kind != "assign"
        for match in pattern.finditer(text)
    ]
    if has_cue:
        matches += [
            (None, match)
            for pattern in CONTEXT_PATTERNS
            for match in pattern.finditer(text)
        ]
    spans = (
        (kind, *match.span(match.lastindex), match.start(), match[match.lastindex])
        for kind, match in matches
    )
    return [
        (kind, start, end, match_start if kind else start, value)
        for kind, start, end, match_start, value in spans
        if len(value) >= MIN_VALUE_CHARS
        and (
            kind
            or not (
                REFERENCE_PATTERN.match(value) or TEMPLATE_PATTERN.match(text, start)
            )
        )
    ]


def _classify_candidates(
    candidates: list[dict], estimator: GuessCostEstimator, strong_bits: float
) -> list[tuple]:
    secrets = []
    reported_mask = bytearray(max(candidate["end"] for candidate in candidates))
    for kind, start, end, match_start, value in map(dict.values, candidates):
        if kind or not all(reported_mask[start:end]):
            bits, segments = estimator.cheapest(value)
            if kind or bits >= strong_bits or _looks_like_password(value, segments):
                password_kind = "password" if bits >= strong_bits else "weak_password"
                secrets.append((kind or password_kind, start, end, bits, match_start))
                reported_mask[start:end] = b"\1" * (end - start)
    return sorted(secrets, key=lambda secret: (secret[1], KINDS.index(secret[0])))


def _looks_like_password(value: str, segments: list[Segment]) -> bool:
    kinds = {segment.kind for segment in segments}
    if kinds == {"repeat"}:
        return False
    is_alphabetic = value.replace(" ", "").isalpha()
    return not is_alphabetic or kinds <= {
        "common_password",
        "keyboard_walk",
        "sequence",
    }
