"""Turning documents into pieces of token ids that fit a window, with a `tokenizers` file."""

import os
import re
import struct
from itertools import islice
from pathlib import Path
from string import ascii_lowercase, whitespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline_outer

from barsieve.llm.frames import broadcast_object, text_of, with_arrow_columns
from barsieve.llm.text import Texts, ragged_indices, prefix_sums
from barsieve.llm.tokens import guaranteed_token_starts, vocabulary_path

DEFAULT_VOCABULARY = "word_bpe_49k.json"
DEFAULT_END_ID = 2

ID_TYPE = np.dtype("<u4")
PIECES_SCHEMA = (
    "doc_tokens long, pieces array<struct<start: long, length: long, ids: binary>>"
)

# A worker remembers the ids of up to this many words, about 150 MB.
MAX_KNOWN_WORDS = 1_000_000
CHUNK_BYTES = 4 << 20
TEXTS_PER_CALL = 256

# The space, and the small letters of Latin-1.
PLAIN_CHARS = (
    " " + ascii_lowercase + "".join(filter(str.isalpha, map(chr, range(0xDF, 0x100))))
)
PLAIN_WORD = re.compile(f" ?[{PLAIN_CHARS.strip()}]+")

# A text with capitals, all sorts of white space, and each kind of place where a word can end.
PROBE_TEXT = (
    f"It's SO, isn't it?  Word2 by\tword:\r\n\v\fnaïve (or not) 12 times.{PLAIN_CHARS} "
)
NORMALIZATION_TABLE = bytes.maketrans(
    whitespace.encode(), b" " * len(whitespace)
).lower()


class WordEncoder:
    """A `tokenizers` file that travels with the tasks, and encodes each distinct word only once.

    Trials on `PROBE` tell whether the tokenizer allows that, whether case and kinds of white space
    matter to it, and whether plain words can go straight to its model, which is four times as fast.
    A chunk of texts that spells out a special token is encoded text by text.
    """

    def __init__(self, path: str | None = None):
        self._json = Path(vocabulary_path(path, DEFAULT_VOCABULARY)).read_text("utf-8")
        self._tokenizer = None
        self._specials = []
        self._by_word = False
        self._folding = False
        self._spelling: dict[int, str] = {}
        self._known: dict[str, bytes] = {}

    def encode(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where those of each text begin."""
        if self._tokenizer is None:
            self._load()
        texts = Texts.of(strings)
        folded = (
            _normalize_case_and_whitespace(texts.data) if self._folding else texts.data
        )
        if self._by_word and not any(
            s in texts.data or s in folded for s in self._specials
        ):
            encoded = self._word_by_word(Texts(folded, texts.offsets))
        else:
            encoded = Texts.of(
                pa.array(self._each(strings.to_pylist()), pa.large_binary())
            )
        return np.frombuffer(encoded.data, ID_TYPE), encoded.offsets // ID_TYPE.itemsize

    def _load(self) -> None:
        from tokenizers import Tokenizer

        # A task owns one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(self._json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added = self._tokenizer.get_added_tokens_decoder().values()
        self._specials = [token.content.encode() for token in added]
        whole, folded = self._each(
            [PROBE_TEXT, _normalize_case_and_whitespace(PROBE_TEXT.encode()).decode()]
        )
        self._folding, self._by_word = folded == whole, self._gives_for_probe(whole)
        if splitter := self._tokenizer.pre_tokenizer:
            spelled = (
                "".join(part for part, _ in splitter.pre_tokenize_str(c))
                for c in PLAIN_CHARS
            )
            self._spelling = dict(zip(map(ord, PLAIN_CHARS), spelled))
            if not self._gives_for_probe(whole):
                self._spelling = {}

    def _gives_for_probe(self, ids: bytes) -> bool:
        found = self._word_by_word(Texts.of(pa.array([PROBE_TEXT]))).data
        self._known.clear()
        return found == ids

    def _word_by_word(self, texts: Texts) -> Texts:
        words, offsets = texts.pieces(guaranteed_token_starts(texts))
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        ids = np.fromiter(map(self._known.get, distinct), object, len(distinct))
        unknown = np.flatnonzero(np.equal(ids, None))
        is_plain = np.fromiter(
            map(PLAIN_WORD.fullmatch, distinct[unknown]), bool, len(unknown)
        )
        is_plain &= bool(self._spelling)
        for places, encode in (
            (unknown[is_plain], self._plain),
            (unknown[~is_plain], self._each),
        ):
            ids[places] = np.array(encode(distinct[places].tolist()), object)
        self._known.update(zip(distinct[unknown], ids[unknown]))
        # The words that came last are the rarest.
        if len(self._known) > MAX_KNOWN_WORDS:
            self._known = dict(islice(self._known.items(), MAX_KNOWN_WORDS // 2))
        encoded = Texts.of(pa.array(ids, pa.large_binary()).take(words.indices))
        return Texts(encoded.data, encoded.offsets[offsets])

    def _plain(self, words: list[str]) -> list[bytes]:
        tokenize = self._tokenizer.model.tokenize
        tokenized = (tokenize(word.translate(self._spelling)) for word in words)
        return [_pack_ids([token.id for token in tokens]) for tokens in tokenized]

    def _each(self, texts: list[str]) -> list[bytes]:
        """A few at a time, since the library's results are many times the size of their ids."""
        groups = (
            texts[at : at + TEXTS_PER_CALL]
            for at in range(0, len(texts), TEXTS_PER_CALL)
        )
        results = (
            self._tokenizer.encode_batch_fast(g, add_special_tokens=False)
            for g in groups
        )
        return [_pack_ids(one.ids) for result in results for one in result]


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _normalize_case_and_whitespace(data: bytes) -> bytes:
    """Lower case and plain spaces, except before what might be a combining character."""
    written, folded = (
        np.frombuffer(b, np.uint8) for b in (data, data.translate(NORMALIZATION_TABLE))
    )
    return np.where(np.roll(written, -1) < 128, folded, written).tobytes()


def tokenize_into_pieces(
    docs: DataFrame,
    window: int,
    vocabulary: str | None = None,
    end_id: int = DEFAULT_END_ID,
) -> DataFrame:
    """Encode each whole `text`, add `end_id`, and cut what exceeds `window` into full windows.

    Gives one row per piece: `doc_id`, the `start` and `length` of the piece among its document's
    `doc_tokens`, and its `ids` as little-endian unsigned 32-bit numbers. A null or empty text is
    one piece of `end_id` alone. Rows with a null or repeated id are each cut like any other. Other
    columns are ignored, and no rows give no rows.
    """
    if window < 1:
        raise ValueError("window must be positive")
    encoder = broadcast_object(docs.sparkSession, WordEncoder(vocabulary))

    def cut(strings: pa.Array) -> list:
        ids, offsets = encoder.value.encode(strings)
        ids = np.insert(ids, offsets[1:], end_id)
        doc_tokens = np.diff(offsets) + 1
        n_pieces = -(-doc_tokens // window)
        owners, piece_no = ragged_indices(n_pieces)
        starts = piece_no * window
        lengths = np.minimum(doc_tokens[owners] - starts, window)
        content = Texts(
            ids.tobytes(), prefix_sums(lengths) * ID_TYPE.itemsize
        ).to_arrow()
        pieces = pa.StructArray.from_arrays(
            [starts, lengths, content.cast(pa.binary())], ["start", "length", "ids"]
        )
        return [doc_tokens, pa.ListArray.from_arrays(prefix_sums(n_pieces), pieces)]

    texts = docs.select("doc_id", "text")
    encoded = with_arrow_columns(
        texts, PIECES_SCHEMA, cut, text_of("text"), chunk_bytes=CHUNK_BYTES
    )
    return encoded.select("doc_id", inline_outer("pieces"), "doc_tokens")
