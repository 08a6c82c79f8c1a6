from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from shelflift.llm import tokenizing
from shelflift.llm.tokenizing import Encoder

TEXT_FRAGMENTS = [
    *"  \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000\u0301\0aAé語Σİ7.!©—😀",
    "'s",
    "'",
    "the",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", ["byte_vocabulary", "word_vocabulary"])
def test_per_word_encoding_matches_full_text_encoding_on_cache_overflow(
    request, monkeypatch, plain_ids, name
):
    vocabulary = request.getfixturevalue(name)
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 2000)
    encoder = Encoder(Path(vocabulary.path).read_text("utf-8"))

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.just(" "), max_size=30).map(
                "".join
            ),
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        column = pa.array(
            [b"not in the slice", *(text.encode() for text in texts)], pa.binary()
        )[1:]
        for encode in (encoder.encode, encoder.encode_by_words):
            ids, offsets = encode(column)
            actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
            assert actual == [plain_ids(vocabulary, text)[:-1] for text in texts]

    assert_matches_reference()


@pytest.mark.parametrize("name", ["byte_vocabulary", "word_vocabulary"])
def test_splitting_trailing_punctuation_caches_each_word_once_and_preserves_ids(
    request, plain_ids, name
):
    vocabulary = request.getfixturevalue(name)
    encoder = Encoder(Path(vocabulary.path).read_text("utf-8"))
    encoder.encode_by_words(
        pa.array([b" ab, ab. ab.\ncd ab,\ncd"], pa.binary()), marks_apart=True
    )
    assert sorted(encoder._memo["word"].to_pylist()) == [
        b"\n",
        b" ab",
        b",",
        b".",
        b"cd",
    ]

    @settings(deadline=None, max_examples=1000)
    @given(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.sampled_from(" \n\na.,;:!?"),
            max_size=30,
        ).map("".join)
    )
    @example("a\n\n")
    def assert_matches_reference(text):
        ids, _ = encoder.encode_by_words(
            pa.array([text.encode()] * 2, pa.binary()), marks_apart=True
        )
        assert ids.tolist() == plain_ids(vocabulary, text)[:-1] * 2

    assert_matches_reference()
