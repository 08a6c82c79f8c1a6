import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from shelflift.llm.hamming_trie import find_hamming_pairs
from shelflift.llm.queries import read_table, simhash_dedup
from shelflift.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    simhash_groups,
)
from shelflift.session import create_local_dataframe
from tests.llm.corpus import (
    documents,
    replace_words,
    edge_case_documents,
    sorted_rows,
    random_text,
    reference_component_labels,
    split_words,
)


def reference_fingerprint(text):
    words = split_words(
        "".join(char.lower() if "A" <= char <= "Z" else char for char in text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxh64_intdigest(" ".join(shingle).encode(), seed=42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_pairs(fingerprints, max_distance=3):
    index_pairs = combinations(range(len(fingerprints)), 2)
    return [
        (i, j)
        for i, j in index_pairs
        if ((fingerprints[i] ^ fingerprints[j]) % 2**64).bit_count() <= max_distance
    ]


def reference_groups(rows):
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    labels = reference_component_labels(len(rows), reference_pairs(fingerprints))
    for row, fingerprint, label in zip(rows, fingerprints, labels):
        member_ids = [
            other[0]
            for other, other_label in zip(rows, labels)
            if other_label == label and other[0] is not None
        ]
        yield row[0], fingerprint, min(member_ids, default=None)


@settings(deadline=None, max_examples=50)
@given(
    st.integers(0, 2**64 - 1),
    st.lists(st.sets(st.integers(0, 63), max_size=4), min_size=1),
    st.integers(0, 5),
)
def test_trie_join_finds_each_pair_within_hamming_distance_once(
    base_fingerprint, bit_flips, max_distance
):
    fingerprints = sorted(
        {base_fingerprint ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    )
    batches = find_hamming_pairs(
        np.array(fingerprints, np.uint64), np.array([0]), max_distance
    )
    assert sorted(
        pair for left, right in batches for pair in zip(left, right)
    ) == reference_pairs(fingerprints, max_distance)


@pytest.mark.parametrize("max_trie_size", [100_000, 60])
def test_splitting_oversized_trie_preserves_connected_components(spark, max_trie_size):
    rng = random.Random(1)
    bit_flips = [rng.sample(range(63), rng.randint(2, 5)) for _ in range(300)]
    fingerprints = [
        *{-12345 ^ sum(1 << bit for bit in bits) for bits in bit_flips},
        -1,
        2**63 - 1,
    ]
    links_df = link_fingerprints(
        create_local_dataframe(
            spark, [(value,) for value in fingerprints], "fingerprint long"
        ),
        3,
        max_trie_size,
    )
    actual_pairs = [
        (fingerprints.index(left), fingerprints.index(right))
        for left, right in links_df.collect()
    ]
    assert reference_component_labels(
        len(fingerprints), actual_pairs
    ) == reference_component_labels(len(fingerprints), reference_pairs(fingerprints))


def test_groups_match_all_pairs_reference_on_edge_cases(spark):
    base_text = random_text(900, 1)
    rows = [
        *edge_case_documents(),
        (50, base_text.upper(), "web"),
        *((i, replace_words(base_text, *range(i)), "web") for i in range(40)),
    ]
    groups = simhash_groups(documents(spark, rows)).collect()
    assert sorted_rows(
        (doc_id, signed_hash % 2**64, group_id)
        for doc_id, signed_hash, group_id in groups
    ) == sorted_rows(reference_groups(rows))


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    text = random_text(300, 1)
    other_text = random_text(300, 2)
    rows = [
        (None, text, "a"),
        (3, text, "b"),
        (3, text, "b"),
        (4, text + " ", "c"),
        (3, other_text, "d"),
        (None, "", "e"),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows)).select(
        "doc_id", "source", "root"
    )
    assert sorted_rows(deduplicated_df.collect()) == [
        (3, "b", "extra"),
        (3, "d", "extra"),
        (None, "e", "extra"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert simhash_groups(documents(spark, [])).collect() == []


def test_report_formats_fingerprints_as_hex(spark, small_dir):
    expected = reference_groups(read_table(spark, small_dir, "documents").collect())
    assert sorted_rows(simhash_dedup(spark, small_dir).collect()) == sorted_rows(
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected
    )
