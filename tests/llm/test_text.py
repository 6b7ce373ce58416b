"""Test the byte-level text kernels against equivalent regular expressions."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from barsieve.llm.text import ALPHANUMERIC, NON_SPACE, Texts, chunk_slices

TEXTS = st.lists(
    st.none() | st.text("ab \n\x0b.\x00é𝒜\u00a0", max_size=40), min_size=1, max_size=8
)


@settings(deadline=None, database=None, derandomize=True)
@given(TEXTS)
def test_tokens_match_regex_and_hash_one_to_one(values):
    texts = Texts.of(pa.array(["cut off", *values], pa.string())[1:])
    for table, pattern in (
        (NON_SPACE, r"[^ \t-\r]+"),
        (ALPHANUMERIC, r"[^\0-/:-@\[-`{-\x7f]+"),
    ):
        expected, words = [
            re.findall(pattern, value or "") for value in values
        ], texts.runs(table)
        all_words = [word for doc_words in expected for word in doc_words]
        assert words.counts().tolist() == [len(doc_words) for doc_words in expected]
        assert words.to_arrow().to_pylist() == all_words
        assert (
            len(set(zip(all_words, words.hashes())))
            == len(set(all_words))
            == len(set(words.hashes()))
        )


def test_long_word_hashes_depend_on_every_byte_and_its_position():
    words = ["a" * n + "b" + "a" * (99 - n) for n in range(100)]
    words += ["a" + "\0" * n for n in range(20)]
    assert len(set(Texts.of(pa.array(words)).runs(NON_SPACE).hashes())) == len(words)


def test_chunks_cover_all_texts_in_order():
    strings = pa.array(["x" * 30, None, "", "y" * 500, "z", "z" * 99])
    parts = [strings[chunk] for chunk in chunk_slices(strings, 100)]
    assert len(parts) > 1 and pa.concat_arrays(parts) == strings
