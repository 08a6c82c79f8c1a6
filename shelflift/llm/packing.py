"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

The packing is planned for the whole corpus on the histogram of piece lengths, which has at most ``capacity`` entries.
The plan allocates slots by length and rank, so assigning pieces takes a single sort that excludes their token ids.
"""

from collections.abc import Iterator, Mapping
from functools import partial
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from shelflift.errors import InvalidInputError
from shelflift.llm.arrays import to_binary_array, expand_group_indices
from shelflift.llm.bin_slack import generate_bin_patterns
from shelflift.llm.runtime import Columns, materialize
from shelflift.llm.tokenizing import ID_TYPE, EncodedDocuments, Vocabulary, map_encoded
from shelflift.operators.joins import broadcast_if_small, lookup_join
from shelflift.operators.numbering import with_global_row_number
from shelflift.session import create_local_dataframe

_SORT_KEY = ("length", "doc_id", "piece")
_SLOTS_SCHEMA = "length long, first_position long, end_position long, first_sequence long, per_sequence long, first_offset long"


def tokenize_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 1024
) -> DataFrame:
    """Tokenize documents into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    A document of more than ``capacity`` tokens is split into full-length pieces; only the first may be shorter.
    ``start`` is the piece's token offset in the document, and ``ids`` holds little-endian unsigned 32-bit integers.

    A null or empty text produces one piece with only the end token. Rows with null or duplicate ids are tokenized
    normally. Other columns are ignored, and empty input returns an empty result.
    """
    if capacity < 1:
        raise InvalidInputError("a sequence must hold at least one token")
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_encoded(
        docs, vocabulary, partial(_split_encoded_documents, capacity), schema
    )


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within that sequence, without gaps.

    Pieces of equal ``length`` are assigned slots in order of ``doc_id`` and ``piece``; duplicate rows each get their
    own slot. All columns are preserved, except that existing ``sequence_id`` and ``offset`` columns are replaced.
    Raises ``InvalidInputError`` if a length is null or not between 1 and ``capacity``.
    """
    row_id = monotonically_increasing_id().alias("row")
    pieces = materialize(
        pieces.drop("sequence_id", "offset").select(
            *_SORT_KEY, row_id, struct("*").alias("carried")
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise InvalidInputError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    plan = list(_places(histogram, capacity))
    slots = broadcast_if_small(
        create_local_dataframe(pieces.sparkSession, plan, _SLOTS_SCHEMA), len(plan)
    )
    assignments = (
        lookup_join(
            with_global_row_number(pieces.drop("carried"), *_SORT_KEY),
            slots,
            "length",
            "inner",
        )
        .filter("position >= first_position AND position < end_position")
        .selectExpr(
            "row",
            "first_sequence + (position - first_position) DIV per_sequence AS sequence_id",
            "first_offset + (position - first_position) % per_sequence * length AS offset",
        )
    )
    return pieces.join(assignments, "row").select("carried.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence: its ``ids``, and each piece's ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    sequences = (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .withColumn("ids", token_ids)
    )
    return sequences.selectExpr(
        "sequence_id", "ids", "parts.doc_id AS doc_ids", "parts.offset AS offsets"
    )


def _split_encoded_documents(
    capacity: int, encoded: Iterator[EncodedDocuments]
) -> Iterator[Columns]:
    for documents in encoded:
        doc_lengths = np.diff(documents.bounds)
        piece_counts = -(-doc_lengths // capacity)
        doc_idx, piece_idx = expand_group_indices(piece_counts)
        ends = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
        starts = np.maximum(ends - capacity, 0)
        bounds = np.append(0, documents.bounds[doc_idx] + ends)
        yield {
            "doc_id": documents.doc_ids.take(doc_idx),
            "piece": piece_idx,
            "start": starts,
            "length": ends - starts,
            "ids": to_binary_array(documents.ids, bounds * ID_TYPE.itemsize),
        }


def _places(histogram: Mapping[int, int], capacity: int) -> Iterator[tuple[int, ...]]:
    """Yield a slot row per bin pattern and piece length, covering a position range of the pieces sorted by length."""
    lengths = sorted(histogram)
    position = dict(
        zip(lengths, accumulate((histogram[length] for length in lengths), initial=1))
    )
    sequence_id = 0
    for pattern, n_sequences in generate_bin_patterns(histogram, capacity):
        offset = 0
        for length, n_pieces in sorted(pattern.items(), reverse=True):
            yield length, position[length], position[
                length
            ] + n_pieces * n_sequences, sequence_id, n_pieces, offset
            position[length] += n_pieces * n_sequences
            offset += n_pieces * length
        sequence_id += n_sequences
