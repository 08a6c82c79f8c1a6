"""Tokenize documents without truncation, using a tokenizer file from the ``tokenizers`` library."""

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from shelflift.llm.arrays import (
    to_binary_array,
    rebatch_by_text_size,
    unpack_binary_array,
    chunk_slices,
)
from shelflift.llm.runtime import Batches, Columns, map_batches
from shelflift.llm.text import text_bytes

ID_TYPE = np.dtype("<u4")

_TEXT_BYTES_PER_CHUNK = 4 << 20
_BYTES_PER_CALL = 1 << 16
_MEMO_BYTES = 64 << 20

# In UTF-8, every whitespace character starts with a control byte, a space or one of these four lead bytes.
_MAY_BEGIN_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))
_PUNCTUATION = b".,;:!?"


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer settings: the path to a tokenizer file on the driver and the end-of-document token id.

    Set ``by_words`` if the tokenizer encodes a word and its leading space independently of context, as byte-level
    and word-level BPE do. Each distinct word is then encoded only once, which gives the same ids several times faster.
    ``marks_apart`` also splits off punctuation and newlines, leaving far fewer distinct words to encode. Set it if the
    tokenizer splits between a letter and a following punctuation mark, and around the last newline before a word.
    No special tokens are added, and special token strings in the input are encoded as plain text.
    """

    path: str
    end_id: int
    by_words: bool = False
    marks_apart: bool = False


@dataclass(frozen=True)
class EncodedDocuments:
    """Concatenated token ids for a batch of documents. Document ``n`` spans ``ids[bounds[n]:bounds[n + 1]]``."""

    doc_ids: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


def map_encoded(
    docs: DataFrame,
    vocabulary: Vocabulary,
    func: Callable[[Iterator[EncodedDocuments]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Tokenize each partition's documents in order and pass the batches to ``func`` in the same process."""
    # Safe to broadcast: the size of a tokenizer file depends only on its vocabulary.
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(vocabulary.path).read_text("utf-8")
    )

    def encode_batches(batches: Batches) -> Iterator[EncodedDocuments]:
        encoder = _load_encoder(definition.value)
        encode_by_words = partial(
            encoder.encode_by_words, marks_apart=vocabulary.marks_apart
        )
        for batch in rebatch_by_text_size(batches, _TEXT_BYTES_PER_CHUNK):
            ids, offsets = (encode_by_words if vocabulary.by_words else encoder.encode)(
                batch["text"]
            )
            ids_with_eos = np.insert(ids, offsets[1:], vocabulary.end_id)
            yield EncodedDocuments(
                batch["doc_id"], ids_with_eos, offsets + np.arange(len(offsets))
            )

    texts = docs.select(col("doc_id").cast("bigint"), text_bytes())
    return map_batches(texts, lambda batches: func(encode_batches(batches)), schema)


class Encoder:
    """Encodes an array of UTF-8 texts into concatenated token ids and per-text offsets."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = pa.record_batch(
            {"word": pa.array([], pa.binary()), "ids": pa.array([], pa.binary())}
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.empty(0, ID_TYPE)], [0]
        for chunk in chunk_slices(
            np.diff(unpack_binary_array(texts)[1]), _BYTES_PER_CALL
        ):
            strings = texts[chunk].cast(pa.string()).to_pylist()
            chunk_ids = [
                enc.ids
                for enc in self._tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(chunk_ids), ID_TYPE))
            lengths.extend(map(len, chunk_ids))
        return np.concatenate(ids), np.cumsum(lengths)

    def encode_by_words(
        self, texts: pa.Array, marks_apart: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        content, offsets = unpack_binary_array(texts)
        is_split = np.zeros(len(content) + 1, bool)
        spaces = np.flatnonzero(content[:-1] == ord(" "))
        is_split[spaces] = ~_MAY_BEGIN_SPACE[content[spaces + 1]]
        if marks_apart:
            is_split[_punctuation_split_offsets(content, offsets)] = True
        is_split[offsets] = True
        split_offsets = np.flatnonzero(is_split)
        words = to_binary_array(content, split_offsets).dictionary_encode()
        ids, word_offsets = unpack_binary_array(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            word_offsets[np.searchsorted(split_offsets, offsets)] // ID_TYPE.itemsize,
        )

    def _ids_of(self, unique_words: pa.Array) -> pa.Array:
        """Return each word's token ids, caching any misses. A full cache keeps its older, more frequent half."""
        word_indices = (
            pc.index_in(self._memo["word"], value_set=unique_words)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        new_words = unique_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._memo) + np.arange(len(new_words))
        ids, offsets = self.encode(new_words)
        new_entries = pa.record_batch(
            {"word": new_words, "ids": to_binary_array(ids, offsets * ID_TYPE.itemsize)}
        )
        self._memo = pa.concat_batches([self._memo, new_entries])
        result = self._memo["ids"].take(cache_indices)
        while self._memo.nbytes > _MEMO_BYTES:
            self._memo = self._memo[: len(self._memo) // 2]
        return result


def _punctuation_split_offsets(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return split offsets between a letter and a punctuation mark, and around the last newline before a word."""
    punctuation = (
        np.flatnonzero(
            np.logical_or.reduce([content[1:] == byte for byte in _PUNCTUATION])
        )
        + 1
    )
    newlines = np.flatnonzero(content[:-1] == ord("\n"))
    newlines = newlines[
        ~_MAY_BEGIN_SPACE[content[newlines + 1]] & ~np.isin(newlines + 1, offsets)
    ]
    return np.concatenate(
        [punctuation[_IS_LETTER[content[punctuation - 1]]], newlines, newlines + 1]
    )


@lru_cache(maxsize=1)
def _load_encoder(definition: str) -> Encoder:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
