"""Restore obfuscated words such as `1d10t`, `i d i o t` and `idiiiot` with a noisy channel model.

Each observed character can be decoded as itself, as a look-alike letter, or as filler to delete,
with higher channel costs for rarer edits. The Viterbi algorithm finds the path through this lattice
that minimizes the channel cost plus the cost under a character 4-gram model of the corpus's words.
"""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barsieve.llm.frames import count_by_slot, text_of, with_arrow_columns
from barsieve.llm.text import ALPHANUMERIC, NON_SPACE, Texts, range_sums, prefix_sums

# Leetspeak characters and Cyrillic homoglyphs, mapped to the letters they may represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "li",
    "+": "t",
    "(": "c",
    "€": "e",
    "а": "a",
    "е": "e",
    "і": "i",
    "о": "o",
    "р": "p",
    "с": "c",
    "у": "y",
    "х": "x",
}
SEPARATORS = " \t.-_*~/\u00ad\u200b\u200c\u200d"

# Channel costs, in nats. A noise character is a digit or symbol left unchanged in a word.
LOOKALIKE_COST = 2.0
NOISE_CHAR_COST = 6.0
PUNCTUATION = "!|+("
PUNCTUATION_AS_LETTER_COST = 5.0
DOUBLED_COST = 8.0
ELONGATION_COST = 0.5
SEPARATOR_COST = 6.0
SPELLED_OUT_COST = 0.0
UNMARKED_BREAK_COST = 1.0

# Model alphabet: 0 for a word boundary, 1 to 26 for a to z, and five buckets for other letters.
SYMBOL_BITS = 5
N_SYMBOLS = 1 << SYMBOL_BITS
ORDER = 4
CONTEXT_BITS = SYMBOL_BITS * (ORDER - 1)

# Path costs are quantized to this many units per nat, so state and cost pack into one sort key.
COST_UNITS = 16
COST_BITS = 20
MAX_SYMBOL_COST = 14.0

# Spans of up to this many characters are decoded as a batch. Longer ones are faster individually.
SIDE_BY_SIDE_PLACES = 128

FILLER = -1
IMPOSSIBLE = -1


def _symbol(character: str) -> int:
    if character.isascii():
        return ord(character) - ord("a") + 1 if character.islower() else 0
    return 27 + ord(character) % 5 if unicodedata.category(character)[0] in "LM" else 0


CODE_POINT_TO_SYMBOL = np.array(
    [_symbol(chr(code_point)) for code_point in range(1 << 16)], np.uint8
)


def fit_character_model(docs: DataFrame) -> np.ndarray:
    """Fit a character n-gram model on `text` and return the cost of each symbol in each context.

    Contexts do not cross word boundaries. Uses Witten-Bell (1991) interpolated smoothing.
    """
    texts = docs.select(text_of("text").alias("text"))
    counts = count_by_slot(
        texts, N_SYMBOLS**ORDER, lambda batch: _encode_ngrams(batch.column(0))
    )
    counts[0] = 0
    probs = np.full((1, N_SYMBOLS), 1 / N_SYMBOLS)
    for context_length in range(ORDER):
        ngram_counts = counts.reshape(-1, N_SYMBOLS**context_length, N_SYMBOLS).sum(
            axis=0
        )
        n_distinct = np.maximum((ngram_counts > 0).sum(axis=1, keepdims=True), 1)
        backoff_probs = np.tile(probs, (len(ngram_counts) // len(probs), 1))
        probs = (ngram_counts + n_distinct * backoff_probs) / (
            ngram_counts.sum(axis=1, keepdims=True) + n_distinct
        )
    costs = np.minimum(-np.log(probs.ravel()), MAX_SYMBOL_COST)
    # Consecutive word boundary symbols add no cost.
    costs[0] = 0
    return _quantize_costs(costs)


def with_restored_text(docs: DataFrame, character_costs: np.ndarray) -> DataFrame:
    """Add or replace `restored`: the full `text`, lowercased and deobfuscated. Null becomes ''."""
    return with_arrow_columns(
        docs,
        "restored string",
        lambda strings: [restore_texts(strings, character_costs).to_arrow()],
        text_of("text"),
    )


def restore_texts(strings: pa.Array, character_costs: np.ndarray) -> Texts:
    """Decode each distinct span once, then reassemble the texts."""
    texts = Texts.of(pc.utf8_lower(strings))
    spans, offsets = texts.pieces(_find_span_starts(texts))
    decoded = Texts.of(
        _decode_spans(spans.dictionary, character_costs).take(spans.indices)
    )
    return Texts(decoded.data, decoded.offsets[offsets])


def build_lattice(
    code_points: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return four candidates and their channel costs for each code point in the spans.

    The candidates are the original character, up to two look-alike letters, and filler (deletion).
    """
    span = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    continues_span = np.ones(len(code_points) + 1, bool)
    continues_span[offsets] = False
    is_letter = _to_symbols(code_points) > 0
    candidates = np.full((len(code_points), 4), FILLER, np.int32)
    costs = np.full(candidates.shape, IMPOSSIBLE, np.int16)
    candidates[:, 0], costs[:, 0] = code_points, 0

    # Skip look-alike substitution in spans with no Latin letter, such as numbers or Russian words.
    has_latin = (range_sums(is_letter & (code_points < 128), offsets) > 0)[span]
    lookalike_positions = np.flatnonzero(
        has_latin & np.isin(code_points, _to_code_points("".join(LOOKALIKES)))
    )
    for character, letters in LOOKALIKES.items():
        positions = lookalike_positions[
            code_points[lookalike_positions] == ord(character)
        ]
        is_punctuation = character in PUNCTUATION
        costs[positions, 0] = 0 if is_punctuation else _quantize_costs(NOISE_CHAR_COST)
        substitution_cost = _quantize_costs(
            PUNCTUATION_AS_LETTER_COST if is_punctuation else LOOKALIKE_COST
        )
        candidates[positions, 1 : 1 + len(letters)] = _to_code_points(letters)
        costs[positions, 1 : 1 + len(letters)] = substitution_cost

    can_be_letter = is_letter | (costs[:, 1] != IMPOSSIBLE)
    is_repeat = (
        can_be_letter & continues_span[:-1] & (code_points == np.roll(code_points, 1))
    )
    costs[is_repeat, 3] = _quantize_costs(DOUBLED_COST)
    costs[is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1)), 3] = (
        _quantize_costs(ELONGATION_COST)
    )

    is_word_char = can_be_letter & ~np.isin(code_points, _to_code_points(PUNCTUATION))
    cum_word_chars = prefix_sums(is_word_char)
    n_adjacent = range_sums(
        is_word_char & np.roll(is_word_char, 1) & continues_span[:-1], offsets
    )
    is_spelled_out = (np.diff(cum_word_chars[offsets]) >= 3) & (n_adjacent == 0)
    is_separator = np.isin(code_points, _to_code_points(SEPARATORS)) & (
        cum_word_chars[1:] < cum_word_chars[offsets[1:]][span]
    )
    is_word_break, has_explicit_breaks = _find_word_breaks(
        code_points, is_word_char & is_spelled_out[span], span
    )
    is_letter_gap = is_separator & is_spelled_out[span] & ~is_word_break
    costs[is_separator, 3] = _quantize_costs(SEPARATOR_COST)
    costs[is_letter_gap, 3] = _quantize_costs(SPELLED_OUT_COST)
    break_costs = np.where(
        has_explicit_breaks[is_letter_gap], MAX_SYMBOL_COST, UNMARKED_BREAK_COST
    )
    costs[is_letter_gap, 0] = _quantize_costs(break_costs)
    return candidates, costs


def viterbi(
    candidates: np.ndarray,
    costs: np.ndarray,
    offsets: np.ndarray,
    character_costs: np.ndarray,
) -> np.ndarray:
    """Return the best candidate per position. Spans advance in lockstep, with one path per state.

    A state is the n-gram model's context. Filler is allowed only inside a word.
    """
    best = candidates[:, 0].copy()
    span = np.flatnonzero(range_sums((costs[:, 1:] != IMPOSSIBLE).any(axis=1), offsets))
    is_long = np.diff(offsets)[span] > SIDE_BY_SIDE_PLACES
    for positions in map(slice, offsets[span[is_long]], offsets[span[is_long] + 1]):
        best[positions] = _viterbi_single_span(
            candidates[positions], costs[positions], character_costs
        )
    span = span[~is_long]
    context = np.zeros_like(span)
    path_cost = np.zeros_like(span)
    backpointers = []
    while len(span):
        position = offsets[span] + len(backpointers)
        allowed = costs[position] != IMPOSSIBLE
        allowed[:, 3] &= context != 0
        parent, choice = allowed.nonzero()
        span = span[parent]
        position = position[parent]
        context = context[parent]
        candidate = candidates[position, choice]
        symbol = _to_symbols(candidate)
        emitted = candidate != FILLER
        ngram = context << SYMBOL_BITS | symbol
        path_cost = (
            path_cost[parent]
            + costs[position, choice]
            + emitted * character_costs[ngram]
        )
        context = np.where(
            emitted, (symbol > 0) * (ngram & (1 << CONTEXT_BITS) - 1), context
        )
        ended = position + 1 == offsets[span + 1]
        path_cost += ended * character_costs[context << SYMBOL_BITS]
        state = span << CONTEXT_BITS | context * ~ended
        order = np.argsort(state << COST_BITS | path_cost, kind="stable")
        survivors = order[np.diff(state[order], prepend=-1) != 0]
        active = survivors[~ended[survivors]]
        retained = np.concatenate([active, survivors[ended[survivors]]])
        backpointers.append(
            (parent[retained], position[retained], candidate[retained], len(active))
        )
        span = span[active]
        context = context[active]
        path_cost = path_cost[active]

    paths = np.zeros(0, int)
    for parent, position, candidate, n_active in reversed(backpointers):
        paths = np.concatenate([paths, np.arange(n_active, len(parent))])
        best[position[paths]] = candidate[paths]
        paths = parent[paths]
    return best


def _viterbi_single_span(
    candidates: np.ndarray, costs: np.ndarray, character_costs: np.ndarray
) -> list[int]:
    """Run Viterbi on one span. Paths are linked lists, so pruned paths are freed immediately."""
    model, paths = memoryview(character_costs), {0: (0, None)}
    for edges in np.stack([candidates, _to_symbols(candidates), costs], axis=2):
        next_paths = {}
        for candidate, symbol, cost in edges.tolist():
            for context, (path_cost, path) in (
                paths.items() if cost != IMPOSSIBLE else ()
            ):
                if candidate != FILLER:
                    ngram = context << SYMBOL_BITS | symbol
                    context, path_cost = (
                        symbol and ngram % (1 << CONTEXT_BITS),
                        path_cost + model[ngram],
                    )
                elif context == 0:
                    continue
                if (
                    context not in next_paths
                    or path_cost + cost < next_paths[context][0]
                ):
                    next_paths[context] = path_cost + cost, (candidate, path)
        paths = next_paths
    final_context = min(
        paths, key=lambda context: paths[context][0] + model[context << SYMBOL_BITS]
    )
    best, path = [], paths[final_context][1]
    while path:
        candidate, path = path
        best.append(candidate)
    return best[::-1]


def _find_word_breaks(
    code_points: np.ndarray, is_word_char: np.ndarray, span: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Find word breaks in spelled-out spans: gaps wider than the span's narrowest letter gap.

    Returns two masks: positions in such gaps, and positions in spans where at least one such gap
    consists only of spaces.
    """
    letter_positions = np.flatnonzero(is_word_char)
    gap_widths = np.diff(letter_positions) - 1
    gap_spans = span[letter_positions[1:]]
    same_span = gap_spans == span[letter_positions[:-1]]
    min_widths = np.full(len(code_points), len(code_points))
    np.minimum.at(min_widths, gap_spans[same_span], gap_widths[same_span])
    is_wide = same_span & (gap_widths > min_widths[gap_spans])
    is_blank = range_sums(code_points == ord(" "), letter_positions) == gap_widths
    return np.pad(is_wide, 1)[np.cumsum(is_word_char)], np.isin(
        span, gap_spans[is_wide & is_blank]
    )


def _decode_spans(spans: pa.Array, character_costs: np.ndarray) -> pa.Array:
    texts = Texts.of(spans)
    offsets = prefix_sums(texts.starts_character())[texts.offsets]
    best = viterbi(
        *build_lattice(_to_code_points(texts.data.decode()), offsets),
        offsets,
        character_costs
    )
    emitted = best != FILLER
    data = best[emitted].astype("<i4").tobytes().decode("utf-32-le").encode()
    byte_lengths = emitted * (
        1 + (best >= 0x80).astype(np.int8) + (best >= 0x800) + (best >= 0x10000)
    )
    return Texts(data, prefix_sums(byte_lengths)[offsets]).to_arrow()


def _find_span_starts(texts: Texts) -> np.ndarray:
    """Return the byte offset at which each span starts.

    A span is a word with its trailing whitespace, or a run of three or more single characters.
    """
    words = texts.runs(NON_SPACE)
    lead_bytes = np.frombuffer(texts.data, np.uint8)[words.starts]
    first_char_ends = (
        words.starts
        + 1
        + (lead_bytes >= 0xC0)
        + (lead_bytes >= 0xE0)
        + (lead_bytes >= 0xF0)
    )
    alphanumeric = texts.classes(ALPHANUMERIC)
    is_punctuated = (
        alphanumeric.take(first_char_ends, mode="clip") | alphanumeric[words.ends - 1]
    ) == 0
    is_single_char = (first_char_ends == words.ends) | (
        is_punctuated & (words.ends - first_char_ends <= 3)
    )
    continues_run = np.zeros(len(is_single_char) + 2, bool)
    continues_run[1 : len(is_single_char)] = is_single_char[1:] & is_single_char[:-1]
    continues_run[words.offsets] = False
    continues_span = continues_run & (
        np.roll(continues_run, 1) | np.roll(continues_run, -1)
    )
    return words.starts[~continues_span[:-2]]


def _encode_ngrams(strings: pa.Array) -> np.ndarray:
    """Pack each symbol of the texts and its preceding context into a single integer."""
    joined = b" ".join([*Texts.of(pc.utf8_lower(strings)), b""])
    symbols = _to_symbols(_to_code_points(joined.decode()))
    ngrams = symbols.astype(np.int32)
    previous = np.roll(symbols, 1)
    for lag in range(1, ORDER):
        ngrams |= previous.astype(np.int32) << SYMBOL_BITS * lag
        previous = np.roll(previous, 1) * (previous > 0)
    return ngrams


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<i4")


def _to_symbols(code_points: np.ndarray) -> np.ndarray:
    return CODE_POINT_TO_SYMBOL.take(code_points, mode="clip")


def _quantize_costs(nats: float | np.ndarray) -> np.ndarray:
    return np.rint(np.multiply(nats, COST_UNITS)).astype(np.int16)
