"""Vectorized word splitting and hashing for batches of texts, without creating a Python object per word."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

from shelflift.llm.arrays import mix64


class Words:
    """The words in a batch of UTF-8 texts, split on ASCII whitespace and with ASCII letters lowercased.

    ``counts`` is the number of words in each text.
    """

    def __init__(self, texts: Sequence[bytes]) -> None:
        self._joined = b" ".join([b"", *texts, b" " * 8]).lower()
        content = np.frombuffer(self._joined, np.uint8)
        is_space = (content == ord(" ")) | (
            (content >= ord("\t")) & (content <= ord("\r"))
        )
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        self._firsts = np.searchsorted(
            self._starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
        )
        self.counts = np.diff(self._firsts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word. Words up to 16 bytes are hashed by length and first and last 8 bytes."""
        byte_windows = np.ndarray(
            len(self._joined) - 7, "<u8", self._joined, strides=(1,)
        )
        lengths = (self._ends - self._starts).view(np.uint64)
        hashes = (
            mix64(byte_windows[self._starts] << (64 - 8 * np.minimum(lengths, 8)))
            + lengths
        )
        long_idx = np.flatnonzero(lengths > 8)
        hashes[long_idx] = mix64(
            mix64(hashes[long_idx]) + byte_windows[self._ends[long_idx] - 8]
        )
        fallback_idx = long_idx[lengths[long_idx] > 16]
        hashes[fallback_idx] = np.fromiter(
            map(xxh3_64_intdigest, self._between(fallback_idx, fallback_idx)), np.uint64
        )
        return hashes

    def excerpts(
        self, text_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> list[bytes]:
        """Return the word spans ``[start, end)``, clipped to the end of each text. Each start must be in bounds."""
        return self._between(
            self._firsts[text_idx] + starts,
            self._firsts[text_idx] + ends.clip(max=self.counts[text_idx]) - 1,
        )

    def _between(self, first_idx: np.ndarray, last_idx: np.ndarray) -> list[bytes]:
        spans = zip(self._starts[first_idx].tolist(), self._ends[last_idx].tolist())
        return [self._joined[start:end] for start, end in spans]
