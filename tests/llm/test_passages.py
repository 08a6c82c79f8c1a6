import random
from collections import defaultdict
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter

from shelflift.llm import parcels
from shelflift.llm import passages as passage_search
from shelflift.llm.alignment import SourceBlock, find_paired_spans
from shelflift.llm.compact_windows import find_compact_windows
from shelflift.llm.passages import (
    PassageSearchConfig,
    find_passages,
    remove_passages,
    compute_shingle_hashes,
    similar_stretches,
)
from shelflift.llm.queries import passage_dedup, read_table
from shelflift.llm.rare_shingles import select_probe_shingles
from tests.llm.corpus import (
    documents,
    replace_words,
    edge_case_documents,
    sorted_rows,
    random_text,
    split_words,
)


def shingles(text, start, end):
    words = text.encode().lower().split()[start:end]
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def assert_verified(passages, texts):
    for row in passages:
        target_shingles = shingles(texts[row.doc_id], row.start, row.end)
        source_shingles = shingles(
            texts[row.source_doc_id], row.source_start, row.source_end
        )
        assert row.similarity == pytest.approx(
            len(target_shingles & source_shingles)
            / len(target_shingles | source_shingles)
        )
        assert row.similarity >= 0.8 and row.source_doc_id < row.doc_id
        assert min(row.end - row.start, row.source_end - row.source_start) >= 50


@settings(deadline=None)
@given(st.lists(st.integers(0, 12), max_size=60), st.integers(1, 6))
def test_compact_windows_match_cartesian_tree_nodes_meeting_min_width(values, width):
    def reference_nodes(first, last):
        if last - first + 1 >= width:
            min_value = min(values[first : last + 1])
            splits = [i for i in range(first, last + 1) if values[i] == min_value]
            candidates = [
                split
                for prev_split, split in zip([first - 1, *splits], splits)
                if min_value and prev_split + width <= last
            ]
            for _, centres in groupby(candidates, lambda split: split // width):
                yield first, next(centres), last
            for prev_split, next_split in zip(
                [first - 1, *splits], [*splits, last + 1]
            ):
                yield from reference_nodes(prev_split + 1, next_split - 1)

    hashes = np.array(values, np.uint64) << np.uint64(40)
    assert sorted(zip(*find_compact_windows(hashes, hashes > 0, width))) == sorted(
        reference_nodes(0, len(values) - 1)
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 5), max_size=60), st.integers(1, 6))
def test_each_shortest_subsequence_belongs_to_one_window_with_its_minimum(
    values, width
):
    hashes = np.array(values, np.uint64) << np.uint64(40)
    windows = find_compact_windows(hashes, hashes > 0, width)
    assignments = [
        (max(first, centre - width + 1) + offset, values[centre])
        for first, centre, count in zip(
            windows.first, windows.centre, windows.count_shortest(width)
        )
        for offset in range(count)
    ]
    minima = [
        (start, min(values[start : start + width]))
        for start in range(len(values) - width + 1)
    ]
    assert sorted(assignments) == [
        (start, min_value) for start, min_value in minima if min_value
    ]


def test_finds_only_exact_and_near_duplicate_passages(spark):
    texts = {}
    for base_id in range(0, 100, 10):
        exact, near, short, dissimilar = (
            random_text(size, base_id + i) for i, size in enumerate((50, 110, 44, 120))
        )
        variants = [
            f"{exact} A {near} B {short} C {dissimilar}",
            exact.replace("a", "A"),
            replace_words(near, 36, 72),
            short,
        ]
        for doc_id, body in enumerate(
            [*variants, replace_words(dissimilar, *range(0, 120, 12)), ""], base_id
        ):
            texts[doc_id] = (
                f"{random_text(100, 1000 + doc_id)} <{doc_id} {body} {doc_id}> {random_text(150, 2000 + doc_id)}"
            )
    passages = find_passages(
        documents(spark, [(doc_id, text, None) for doc_id, text in texts.items()])
    ).collect()
    assert_verified(passages, texts)
    expected = {
        (base_id + i, 101, 101 + size, base_id)
        for base_id in range(0, 100, 10)
        for i, size in ((1, 50), (2, 110))
    }
    assert {
        (row.doc_id, row.start, row.end, row.source_doc_id) for row in passages
    } == expected


def test_duplicates_link_to_one_source_and_only_source_retains_passage(spark):
    passage = random_text(60, 1)
    rows = [
        (doc_id, f"start{doc_id}\n{passage} end{doc_id}", None) for doc_id in range(200)
    ]
    docs_df = documents(spark, rows)
    passages_df = find_passages(docs_df)
    links = passages_df.select("doc_id", "source_doc_id").collect()
    assert {(doc_id, 0) for doc_id in range(1, 200)} <= set(links) and len(
        links
    ) < 2 * len(rows)
    cleaned = dict(
        remove_passages(docs_df, passages_df).select("doc_id", "text").collect()
    )
    assert cleaned == {
        doc_id: f"start{doc_id}\nend{doc_id}" for doc_id in range(1, 200)
    } | {0: rows[0][1]}


@pytest.mark.parametrize("decoys", [1, 12])
def test_finds_passage_when_earlier_documents_contain_only_fragments(spark, decoys):
    passage = random_text(50, 1).split()
    phrases = [" ".join(passage[start : start + 10]) for start in range(0, 45, 5)]
    rows = [
        (doc_id, f" {random_text(30, 100 + doc_id)} ".join(phrases), None)
        for doc_id in range(decoys)
    ]
    rows += [
        (
            doc_id,
            f"{random_text(80, doc_id)} <{doc_id} {' '.join(passage)} {doc_id}>",
            None,
        )
        for doc_id in (50, 51)
    ]
    assert find_passages(documents(spark, rows)).collect() == [
        (51, 81, 131, 50, 81, 131, 1.0)
    ]


def test_finds_passage_when_many_documents_share_all_but_one_word(spark):
    rows = []
    for base_id in range(0, 500, 100):
        phrase = random_text(49, base_id)
        rows += [
            (doc_id, f"<{doc_id} {phrase} {doc_id}>", None)
            for doc_id in range(base_id, base_id + 12)
        ]
        rows += [
            (doc_id, f"<{doc_id} {phrase} ending {doc_id}>", None)
            for doc_id in (base_id + 50, base_id + 51, base_id + 51)
        ]
    expected = [
        (base_id + 51, 1, 51, base_id + 50, 1, 51, 1.0)
        for base_id in range(0, 500, 100)
    ]
    assert sorted(find_passages(documents(spark, rows)).collect()) == expected


def test_edit_chain_links_each_version_to_previous(spark):
    rows = [
        (doc_id, replace_words(random_text(58, 1), *(20, 36)[:doc_id]), None)
        for doc_id in range(3)
    ]
    assert sorted(
        find_passages(documents(spark, rows))
        .select("doc_id", "source_doc_id")
        .collect()
    ) == [(1, 0), (2, 1)]


def test_finds_edit_chain_when_first_version_has_duplicates(spark):
    rows, expected = [], set()
    for base_id in range(0, 3000, 100):
        versions = [0] * (4 + base_id % 3) + [1, 2]
        rows += [
            (doc_id, replace_words(random_text(58, base_id), *(20, 36)[:edits]), None)
            for doc_id, edits in enumerate(versions, base_id)
        ]
        expected.add((rows[-1][0], 0, 58, rows[-2][0]))
    assert (
        expected - {row[:4] for row in find_passages(documents(spark, rows)).collect()}
        == set()
    )


def test_large_clusters_have_full_recall_against_all_pairs_comparison(spark):
    rng, texts, expected = random.Random(0), {}, set()
    for base_id, cluster_size in zip(range(0, 2000, 100), (8, 15, 30, 60) * 5):
        n_words = rng.randrange(58, 130)
        cluster = [random_text(n_words, base_id)]
        while len(cluster) < cluster_size:
            cluster.append(
                replace_words(
                    rng.choice(cluster), *rng.sample(range(n_words), rng.randrange(3))
                )
            )
        texts.update(enumerate(cluster, base_id))
        shingle_hashes = [
            compute_shingle_hashes([text.encode()], 5)[0] for text in cluster
        ]
        for (_, source_hashes), (doc_id, target_hashes) in combinations(
            enumerate(shingle_hashes, base_id), 2
        ):
            for target_span, *_ in similar_stretches(
                target_hashes, source_hashes, PassageSearchConfig()
            ):
                expected.update((doc_id, pos) for pos in range(*target_span))
    passages = find_passages(
        documents(spark, [(i, text, None) for i, text in texts.items()])
    ).collect()
    assert_verified(passages, texts)
    covered = {
        (row.doc_id, pos) for row in passages for pos in range(row.start, row.end)
    }
    assert len(expected & covered) == len(expected)


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 15), st.booleans()), max_size=30),
    st.sets(st.integers(0, 15), max_size=4),
)
def test_source_without_probe_shingles_cannot_reach_similarity_threshold(
    entries, unseen
):
    values = [value for value, _ in entries]
    is_uncovered = np.array([flag for _, flag in entries], bool)
    doc_freqs = np.array([0 if value in unseen else 2 + value for value in values], int)
    unprobed = (
        set(values)
        - unseen
        - set(
            select_probe_shingles(
                np.array(values, int), doc_freqs, is_uncovered, 4, 0.8
            )
        )
    )
    for first, last in combinations(range(len(values)), 2):
        if (
            last - first >= 3
            and {values[first], values[last]} <= unprobed
            and is_uncovered[first : last + 1].any()
        ):
            passage = set(values[first : last + 1])
            assert len(passage & unprobed) / len(passage) < 0.8


def test_common_phrase_between_unseen_shingles_is_not_probed():
    doc_freqs = np.repeat([0, 10**6, 0], [60, 45, 60])
    assert not len(
        select_probe_shingles(np.arange(165), doc_freqs, np.ones(165, bool), 46, 0.8)
    )


def test_repeated_line_after_unseen_shingles_does_not_trigger_probes():
    values = np.concatenate([np.arange(100), np.tile(np.arange(100, 112), 60)])
    doc_freqs = np.repeat([1000, 0, 1000], [5, 95, 720])
    is_uncovered = np.arange(820) < 100
    assert not len(select_probe_shingles(values, doc_freqs, is_uncovered, 46, 0.8))


PHRASES = st.builds(
    lambda first, size: np.arange(first, first + size),
    st.integers(0, 20),
    st.integers(1, 9),
)
SHINGLES = st.lists(PHRASES, min_size=1, max_size=8).map(np.concatenate)


@settings(deadline=None, max_examples=500)
@given(SHINGLES, st.lists(SHINGLES, min_size=1, max_size=5), st.integers(0, 20))
def test_source_block_matches_pairwise_alignment(target, sources, n_covered):
    config = PassageSearchConfig(min_words=4, shingle_words=1, min_similarity=0.7)
    expected = [
        (start, end - 1, source_idx, source_start, source_end - 1, similarity)
        for source_idx, source in enumerate(sources)
        for (start, end), (source_start, source_end), similarity in similar_stretches(
            target, source, config
        )
        if end > n_covered
    ]
    block = SourceBlock(sources, config.min_shingles, config.min_similarity)
    actual = block.similar_stretches(
        target, np.arange(len(target)) >= n_covered, np.arange(len(sources))
    )
    assert sorted(row for spans in actual for row in zip(*spans)) == sorted(expected)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(*[SHINGLES | st.just(np.arange(0))] * 2), min_size=1, max_size=5)
)
def test_batched_verification_matches_pairwise_alignment(pairs):
    config = PassageSearchConfig(min_words=4, shingle_words=1, min_similarity=0.7)
    expected = [
        (start, end - 1, pair_idx, source_start, source_end - 1, similarity)
        for pair_idx, pair in enumerate(pairs)
        for (start, end), (source_start, source_end), similarity in similar_stretches(
            *pair, config
        )
    ]
    actual = find_paired_spans(*zip(*pairs), config.min_shingles, config.min_similarity)
    assert sorted(row for spans in actual for row in zip(*spans)) == sorted(expected)


def test_non_recurring_windows_are_not_written(spark, monkeypatch):
    original_parquet = DataFrameWriter.parquet
    row_counts = []

    def write_and_count(writer, path, **kwargs):
        original_parquet(writer, path, **kwargs)
        row_counts.append(spark.read.schema("doc_id long").parquet(path).count())

    rows = [(doc_id, random_text(20_000, doc_id), None) for doc_id in range(3)] + [
        (doc_id, random_text(60, 9), None) for doc_id in (3, 4)
    ]
    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    assert find_passages(documents(spark, rows)).collect() == [
        (4, 0, 60, 3, 0, 60, 1.0)
    ]
    assert 0 < sum(row_counts) < 100


def test_hot_windows_are_spread_across_buckets_and_still_detected_as_hot():
    config = PassageSearchConfig()
    text = random_text(50, 1).encode()
    duplicates = pa.record_batch({"doc_id": range(2000), "text": [text] * 2000})
    packed = [
        pa.record_batch(columns)
        for columns in passage_search._pack_windows(50, config, [duplicates])
    ]
    assert (
        max(map(len, parcels.iter_buckets(packed, passage_search._WINDOW_DTYPE))) < 400
    )
    recurring = map(
        pa.record_batch, passage_search._filter_recurring_windows(config, packed)
    )
    assert (
        sum(
            len(columns["doc_id"])
            for columns in passage_search._unpack_hot_windows(recurring)
        )
        == 2000 * config.hashes
    )


def test_cluster_search_avoids_pair_explosion_and_is_independent_of_block_count(
    spark, monkeypatch
):
    rng = random.Random(1)
    member_dfs = []
    original_block_members = passage_search._block_members

    def spy_block_members(*args):
        member_dfs.append(original_block_members(*args))
        return member_dfs[-1]

    rows = [
        (doc_id, replace_words(random_text(150, 1), *rng.sample(range(150), 6)), None)
        for doc_id in range(300)
    ]
    monkeypatch.setattr(passage_search, "_block_members", spy_block_members)
    baseline = sorted(find_passages(documents(spark, rows)).collect())
    assert len(rows) < member_dfs[0].count() < 10 * len(rows)
    monkeypatch.setattr(passage_search, "_TEXT_BYTES_PER_BLOCK", 10_000)
    assert sorted(find_passages(documents(spark, rows)).collect()) == baseline
    assert member_dfs[1].select("block").distinct().count() > 20


def test_duplicate_of_periodic_text_is_fully_removed(spark):
    docs_df = documents(
        spark, [(doc_id, "again and again " * 400, None) for doc_id in range(2)]
    )
    assert remove_passages(docs_df, find_passages(docs_df)).filter("text = ''").select(
        "doc_id"
    ).collect() == [(1,)]


def test_aligns_single_word_runs_at_different_offsets():
    target = f"{random_text(200, 1)} {'and ' * 60}"
    source = f"{'and ' * 20}{random_text(30, 2)} {'and ' * 60}"
    target_hashes, source_hashes = (
        compute_shingle_hashes([text.encode()], 5)[0] for text in (target, source)
    )
    assert list(
        similar_stretches(target_hashes, source_hashes, PassageSearchConfig())
    ) == [((200, 260), (50, 110), 1.0)]


def test_handles_edge_cases_and_passage_at_end_of_long_text(spark):
    tail = " ".join(split_words(random_text(40_000, 9007))[-60:])
    rows = [
        *edge_case_documents(),
        (9100, tail, None),
        (9100, tail, None),
        (9101, random_text(70, 9003), None),
    ]
    assert sorted_rows(find_passages(documents(spark, rows)).collect()) == [
        (9100, 0, 60, 9007, 39_940, 40_000, 1.0)
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_passages(documents(spark, [])).collect() == []


def test_report_covers_all_exact_duplicate_spans(spark, medium_dir):
    texts = dict(
        read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    passages = passage_dedup(spark, medium_dir).collect()
    assert_verified(passages, texts)
    first_doc_by_hash = {}
    duplicate_positions = defaultdict(set)
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        for start in range(len(words) - 49):
            if (
                first_doc_by_hash.setdefault(
                    hash(tuple(words[start : start + 50])), doc_id
                )
                != doc_id
            ):
                duplicate_positions[doc_id].update(range(start, start + 50))
    for row in passages:
        duplicate_positions[row.doc_id] -= set(range(row.start, row.end))
    assert duplicate_positions and not any(duplicate_positions.values())
