import hashlib
import random
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelflift.llm.queries import read_table, suffix_array_dedup
from shelflift.llm.repeats import RepeatedSubstrings
from shelflift.llm.suffix_array import enhanced_suffix_array, maximal_repeats
from tests.llm.corpus import (
    documents,
    replace_words,
    edge_case_documents,
    sorted_rows,
    random_text,
)


def reference_removal(texts, min_length):
    """Yield the removed byte spans and the remaining byte segments of each text."""
    encoded = [(text or "").encode() for text in texts]
    ngram_counts = Counter(
        data[i : i + min_length]
        for data in encoded
        for i in range(len(data) - min_length + 1)
    )
    for data in encoded:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - min_length + 1):
            if ngram_counts[data[i : i + min_length]] > 1:
                removal_mask[i : i + min_length] = b"\1" * min_length
        removed_spans, kept_spans, start = [], [], 0
        for is_removed, run in groupby(removal_mask):
            end = start + len(list(run))
            (removed_spans if is_removed else kept_spans).append((start, end))
            start = end
        yield removed_spans, [data[start:end] for start, end in kept_spans]


def assert_removal_is_exact(spark, rows, min_length, **options):
    cleaned = (
        RepeatedSubstrings(documents(spark, rows), min_length, **options)
        .remove()
        .collect()
    )
    expected = (
        (
            row[0],
            spans,
            b"".join(parts),
            "".join(part.decode(errors="ignore") for part in parts),
        )
        for row, (spans, parts) in zip(
            rows, reference_removal([row[1] for row in rows], min_length)
        )
    )
    actual = (
        (
            row.doc_id,
            list(map(tuple, row.removed_spans)),
            bytes(row.kept_bytes),
            row.kept_text,
        )
        for row in cleaned
    )
    assert sorted_rows(actual) == sorted_rows(expected)


def occurrences_by_repeat(spark, texts, min_length):
    groups = defaultdict(set)
    for row in (
        RepeatedSubstrings(
            documents(
                spark, [(doc_id, text, None) for doc_id, text in enumerate(texts)]
            ),
            min_length,
        )
        .groups()
        .collect()
    ):
        groups[
            bytes(row.repeat_id), texts[row.doc_id][row.start : row.start + row.length]
        ].add((row.doc_id, row.start))
    by_content = {content: occurrences for (_, content), occurrences in groups.items()}
    assert len(by_content) == len(groups) == len({repeat_id for repeat_id, _ in groups})
    return by_content


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.text("ab\0", min_size=3, max_size=14), st.integers(1, 2)),
        min_size=1,
        max_size=5,
    )
)
def test_maximal_repeats_match_brute_force(texts_with_counts):
    texts, copy_counts = zip(*texts_with_counts)
    positions_by_substring = defaultdict(set)
    for text_idx, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + 3, len(text) + 1):
                positions_by_substring[text[start:end]].add((text_idx, start))

    def is_diverse(neighbours):
        return "" in neighbours or len(neighbours) > 1

    expected = [
        (len(substring), sorted(positions))
        for substring, positions in positions_by_substring.items()
        if sum(copy_counts[text_idx] for text_idx, _ in positions) > 1
        and is_diverse({texts[text_idx][:start][-1:] for text_idx, start in positions})
        and is_diverse(
            {
                texts[text_idx][start + len(substring) :][:1]
                for text_idx, start in positions
            }
        )
    ]
    lengths = np.array([len(text) for text in texts])
    content = np.frombuffer("".join(texts).encode(), np.uint8)
    suffixes = enhanced_suffix_array(content, np.cumsum([0, *lengths]), lengths - 2)
    occurrences = list(zip(suffixes.string.tolist(), suffixes.offset.tolist()))
    actual = maximal_repeats(suffixes, np.array(copy_counts), 3)
    assert sorted(
        (length, sorted(occurrences[first:end])) for length, first, end in actual
    ) == sorted(expected)


def test_removal_matches_reference_on_synthetic_repeats_and_edge_cases(spark):
    passage = random_text(70, 1)
    letters = "".join(random.Random(1).choices("abcdefgh", k=600))
    texts = [
        f"{random_text(i, i)} {passage} {random_text(30, -i - 100)}"
        for i in range(2, 12)
    ]
    texts += [
        f"A{letters[:200]}B",
        f"C{letters[:200]}D",
        f"E{letters[200:399]}F",
        f"G{letters[200:399]}H",
    ]
    texts += [
        letters[400:500],
        letters[500:],
        letters[400:],
        "ab" * 100,
        "cd" * 101,
        random_text(50, 20) * 2,
    ]
    texts += [
        f"1é{random_text(50, 21)}é1",
        f"2©{random_text(50, 21)}è2",
        random_text(400, 22),
        replace_words(random_text(400, 22), 100, 120),
    ]
    texts += [random_text(40_000, 9007)[16_000:17_000]]
    assert_removal_is_exact(
        spark,
        [
            *edge_case_documents(),
            *((doc_id, text, None) for doc_id, text in enumerate(texts)),
        ],
        200,
    )


@pytest.mark.parametrize("max_variants", [1024, 2])
def test_splitting_hot_anchors_into_windows_preserves_results(spark, max_variants):
    rng = random.Random(2)
    rows = [
        (doc_id, "".join(rng.choices("aé\0", k=rng.randrange(60))), None)
        for doc_id in range(150)
    ]
    assert_removal_is_exact(spark, rows, 12, max_variants=max_variants)


def test_group_lists_all_occurrences_of_its_repeat(spark):
    texts = [
        "1-repeated-a",
        "22-repeated-b",
        "1-repeated-a",
        "3-repeated-c 4-repeated-d",
        "nothing to be found",
    ]
    assert occurrences_by_repeat(spark, texts, 10) == {
        "-repeated-": {(0, 1), (1, 2), (2, 1), (3, 1), (3, 14)},
        "1-repeated-a": {(0, 0), (2, 0)},
    }


def test_repeat_spanning_multiple_segments_forms_one_group(spark):
    first, second, third = (
        "".join(random.Random(seed).choices("abcdefgh", k=5000)) for seed in range(3)
    )
    texts = [
        f"1{first}2",
        f"33{first}4{first}",
        f"{second}5{third}",
        f"{second}6{third}",
        third[1000:1250],
        None,
        "",
    ]
    assert occurrences_by_repeat(spark, texts, 200) == {
        first: {(0, 1), (1, 2), (1, 5003)},
        second: {(2, 0), (3, 0)},
        third: {(2, 5001), (3, 5001)},
        third[1000:1250]: {(2, 6001), (3, 6001), (4, 0)},
    }


def test_overlapping_repeat_groups_are_complete_and_cover_removed_spans(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices("ab", k=rng.randrange(80))) for _ in range(40)] + [
        "ab" * 30
    ]
    covered = set()
    for content, occurrences in occurrences_by_repeat(spark, texts, 10).items():
        starts = (
            (doc_id, pos)
            for doc_id, text in enumerate(texts)
            for pos in range(len(text))
        )
        assert occurrences == {
            (doc_id, pos)
            for doc_id, pos in starts
            if texts[doc_id].startswith(content, pos)
        }
        covered |= {
            (doc_id, pos + offset)
            for doc_id, pos in occurrences
            for offset in range(len(content))
        }
    removed = enumerate(spans for spans, _ in reference_removal(texts, 10))
    assert covered == {
        (doc_id, pos)
        for doc_id, spans in removed
        for span in spans
        for pos in range(*span)
    }


def test_long_single_character_run_is_removed_as_one_span(spark):
    cleaned_df = RepeatedSubstrings(
        documents(spark, [(1, "<" + "a" * 3_000_000 + ">", None)])
    ).remove()
    assert cleaned_df.select("removed_spans", "kept_text").collect() == [
        ([(1, 3_000_001)], "<>")
    ]


def test_empty_input_returns_no_rows(spark):
    repeats = RepeatedSubstrings(documents(spark, []))
    assert repeats.remove().collect() == repeats.groups().collect() == []


def test_report_contains_removal_counts_and_hash_of_remaining_bytes(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").collect()
    expected = []
    for row, (spans, parts) in zip(
        docs, reference_removal([row.text for row in docs], 200)
    ):
        n_bytes = len(row.text.encode())
        kept_bytes = b"".join(parts)
        expected.append(
            (
                row.doc_id,
                n_bytes,
                n_bytes - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert sorted_rows(suffix_array_dedup(spark, small_dir).collect()) == sorted_rows(
        expected
    )
