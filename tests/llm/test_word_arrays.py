import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shelflift.llm.word_arrays import Words

BYTE_FRAGMENTS = [
    b"a",
    b"A",
    b"b",
    b"\0",
    b"\x1f",
    "é".encode(),
    b"a" * 7,
    b"a" * 8,
    b" ",
    b"\t",
    b"\r\n",
    b"\x0b\x0c",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=30).map(b"".join), max_size=6
)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_hashes_are_equal_iff_lowercased_words_are_equal(texts):
    words = Words(texts)
    expected_words = [text.lower().split() for text in texts]
    assert words.counts.tolist() == list(map(len, expected_words))
    pairs = set(
        zip(
            (word for text_words in expected_words for word in text_words),
            words.hashes().tolist(),
            strict=True,
        )
    )
    assert len(pairs) == len(dict(pairs)) == len({word_hash for _, word_hash in pairs})


def test_excerpt_is_truncated_at_end_of_text():
    words = Words([b" One two\nthree ", b"", b"four five"])
    assert words.excerpts(*np.array([[0, 0, 2], [0, 1, 1], [1, 9, 2]])) == [
        b"one",
        b"two\nthree",
        b"five",
    ]
