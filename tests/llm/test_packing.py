import math
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelflift.errors import InvalidInputError
from shelflift.llm.bin_slack import generate_bin_patterns, find_best_fit_subset
from shelflift.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from shelflift.llm.queries import read_table, sequence_packing
from shelflift.session import create_local_dataframe
from tests.llm.corpus import documents, edge_case_documents, sorted_rows, random_text


def reference_chunks(token_ids, capacity):
    ends = list(range(len(token_ids), 0, -capacity))[::-1]
    for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
        yield piece_index, start, end - start, struct.pack(
            f"<{end - start}I", *token_ids[start:end]
        )


def sequence_sizes(packed_rows):
    sizes = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sizes[row.sequence_id]
        sizes[row.sequence_id] += row.length
    return [sizes[sequence_id] for sequence_id in range(len(sizes))]


@given(st.lists(st.integers(1, 40), max_size=14), st.integers(0, 60))
def test_best_fit_subset_is_optimal(lengths, capacity):
    subset_sums = {0}
    for length in lengths:
        subset_sums |= {
            total + length for total in subset_sums if total + length <= capacity
        }
    subset = find_best_fit_subset(Counter(lengths), capacity)
    assert subset <= Counter(lengths) and sum(subset.elements()) == max(subset_sums)


@given(st.dictionaries(st.integers(1, 50), st.integers(0, 10**12)))
def test_bin_patterns_use_every_item_exactly_once(counts):
    packed_counts = Counter()
    for pattern, num_bins in generate_bin_patterns(counts, 50):
        assert sum(pattern.elements()) <= 50
        packed_counts.update(
            {length: count * num_bins for length, count in pattern.items()}
        )
    assert packed_counts == Counter(counts)


def test_uses_fewer_bins_than_first_fit_decreasing():
    assert (
        sum(
            num_bins
            for _, num_bins in generate_bin_patterns(Counter([5, 4, 4, 3, 2, 2]), 10)
        )
        == 2
    )


def test_edge_cases_are_chunked_packed_and_assembled_without_loss(
    spark, byte_vocabulary, plain_ids
):
    rows = [*edge_case_documents(), *((i, random_text(i, i), None) for i in range(30))]
    rows += [(100 + count, " a" * count, None) for count in (62, 63, 64, 127)]
    packed = pack_pieces(
        tokenize_into_pieces(documents(spark, rows), byte_vocabulary, 64), 64
    )
    pieces = packed.collect()
    expected = (
        (row[0], *piece)
        for row in rows
        for piece in reference_chunks(plain_ids(byte_vocabulary, row[1]), 64)
    )
    assert sorted_rows((*row[:4], bytes(row.ids)) for row in pieces) == sorted_rows(
        expected
    )
    assert all(0 < size <= 64 for size in sequence_sizes(pieces))
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    for row in pieces:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset : 4 * (row.offset + row.length)] == row.ids
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


def test_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    schema = "doc_id long, piece int, length long, position string, offset string"
    packed = pack_pieces(
        create_local_dataframe(spark, [(1, 0, 3, "kept", "replaced")], schema), 4
    )
    assert packed.collect() == [(1, 0, 3, "kept", 0, 0)]
    with pytest.raises(InvalidInputError, match="2 pieces"):
        pack_pieces(
            create_local_dataframe(
                spark, [(1, 0, 5, None, None), (2, 0, None, None, None)], schema
            ),
            4,
        )


def test_empty_input_returns_no_rows(spark, byte_vocabulary):
    assert (
        pack_pieces(
            tokenize_into_pieces(documents(spark, []), byte_vocabulary)
        ).collect()
        == []
    )


def test_sequence_packing_uses_near_minimal_sequence_count(
    spark, small_dir, byte_vocabulary, plain_ids
):
    report = sequence_packing(spark, small_dir).collect()
    expected = (
        (row.doc_id, *metadata, zlib.crc32(token_bytes))
        for row in read_table(spark, small_dir, "documents").collect()
        for *metadata, token_bytes in reference_chunks(
            plain_ids(byte_vocabulary, row.text), 1024
        )
    )
    assert sorted_rows(row[:5] for row in report) == sorted_rows(expected)
    sizes = sequence_sizes(report)
    assert max(sizes) == 1024 and len(sizes) <= 1.02 * math.ceil(sum(sizes) / 1024)
