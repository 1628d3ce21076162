"""Test vectorised tokenisation and hashing against a Python reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starload.llm.tokens import (
    LETTERS_AND_DIGITS,
    Words,
    window_coverage_mask,
    normalise_texts,
    batch_slices,
    window_hashes,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, split_words

TEXTS = st.lists(st.text(" \n\tab\0é\xa0\N{GRINNING FACE}", max_size=40), max_size=6)


@given(TEXTS)
@settings(database=None, deadline=None)
def test_word_offsets_and_hashes_match_reference(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    starts, ends = (
        words.code_points(offsets, words.text) for offsets in (words.starts, words.ends)
    )
    assert [
        texts[text_idx][start:end]
        for text_idx, start, end in zip(words.text, starts, ends)
    ] == expected
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


def test_no_collisions_on_words_crafted_to_break_polynomial_hashes():
    thue_morse = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    texts = pa.array(
        [
            thue_morse,
            thue_morse.translate(str.maketrans("ab", "ba")),
            "12345678abcdefgh",
            "abcdefgh12345678",
        ]
    )
    assert len(set(Words(texts).hashes())) == 4


def test_normalisation_preserves_offsets_and_splits_words_on_punctuation():
    texts = [text for text in EDGE_CASE_TEXTS if text]
    assert list(map(len, normalise_texts(pa.array(texts)).to_pylist())) == list(
        map(len, texts)
    )
    left, right = (
        Words(normalise_texts(pa.array([text])), LETTERS_AND_DIGITS)
        for text in ("«ÉTÉ»—l’an 2", "été, l'an: 2!")
    )
    assert left.hashes().tolist() == right.hashes().tolist()


def test_window_hashes_use_only_given_offsets_and_are_order_sensitive():
    hashes = Words(pa.array(["a b c a x c c b a"])).hashes()
    skipgram_hashes = window_hashes(hashes, [0, 2])
    assert skipgram_hashes[0] == skipgram_hashes[3] != skipgram_hashes[6]
    assert len(window_hashes(hashes, range(10))) == 0


def test_batch_slices_and_window_coverage_mask():
    assert batch_slices(np.array([4, 4, 4, 30, 1]), 10) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
    assert window_coverage_mask(np.array([-1, 4]), 2, 5).tolist() == [
        True,
        False,
        False,
        False,
        True,
    ]
