from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelflift.errors import InvalidInputError
from shelflift.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from shelflift.llm.mixing import DataMixture, MixConfig
from shelflift.llm.queries import TRAINING_MIX_CONFIG, source_mix
from shelflift.session import temporary_setting
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    sorted_rows,
    random_text,
    split_words,
)

SIZES = {"B": 100, "a": 2000, "é": 900, None: 1000}
ROWS = [
    (100 * source_index + i, random_text(size // 20, 100 * source_index + i), source)
    for source_index, (source, size) in enumerate(SIZES.items())
    for i in range(20)
]


@given(
    st.integers(0, 80),
    st.lists(st.tuples(st.integers(0, 12), st.integers(0, 40)), max_size=6),
)
def test_sainte_lague_matches_sequential_allocation(seats, parties):
    expected = [0] * len(parties)
    for _ in range(seats):
        eligible = [
            i
            for i, (votes, limit) in enumerate(parties)
            if votes and expected[i] < limit
        ]
        if eligible:
            expected[
                max(
                    eligible, key=lambda i: Fraction(parties[i][0], 2 * expected[i] + 1)
                )
            ] += 1
    assert (
        allocate_sainte_lague(
            seats,
            [Fraction(votes) for votes, _ in parties],
            [limit for _, limit in parties],
        )
        == expected
    )


def test_capped_shares_redistribute_excess_within_limits():
    assert allocate_capped_shares(
        Fraction(120), [Fraction(1)] * 3 + [Fraction(0)], [10, 50, 500, 500]
    ) == [10, 50, 60, 0]
    assert allocate_capped_shares(Fraction(120), [Fraction(1)] * 2, [10, 0]) == [10, 0]


def test_sources_meet_their_targets_in_every_shard(spark):
    mix = DataMixture(
        documents(spark, ROWS), replace(TRAINING_MIX_CONFIG, shards=4, block_words=10)
    )
    sampled_words = Counter()
    for row in mix.amounts().collect():
        assert row.source_size == SIZES[row.source] and row.taken <= 2 * row.size
        sampled_words[row.source, row.target] += row.taken
    assert sampled_words == {
        ("B", 200): 200,
        ("a", 2000): 2000,
        ("é", 1800): 1800,
        (None, 2000): 2000,
    }
    quotas = {
        (row.source, row.shard): row.blocks * row.block_words
        for row in mix.quotas().collect()
    }
    assert quotas == {
        (source, shard): target / 4
        for source, target in sampled_words
        for shard in range(4)
    }
    words_per_shard = Counter()
    for span in mix.spans().collect():
        words_per_shard[span.source, span.shard] += span.end - span.start
    assert words_per_shard == quotas


def test_tiny_source_is_fully_sampled_alongside_large_source(spark):
    rows = [
        *((doc_id, "word " * 5000, "large") for doc_id in range(200)),
        (200, random_text(20, 1), None),
    ]
    mix = DataMixture(documents(spark, rows), TRAINING_MIX_CONFIG)
    assert dict(mix.amounts().groupBy("source").sum("taken").collect()) == {
        None: 40,
        "large": 1_499_990,
    }
    assert [row.text for row in mix.documents().filter("source IS NULL").collect()] == [
        random_text(20, 1)
    ] * 2


@pytest.mark.parametrize("block_words", [7, 130, 950, 65_536])
def test_word_targets_are_met_exactly_for_any_block_size(spark, block_words):
    config = MixConfig(
        {"B": 500, "a": 700, "é": 1, None: 400},
        scale=1.3,
        max_passes=2,
        block_words=block_words,
    )
    sampled_words = Counter()
    for row in DataMixture(documents(spark, ROWS), config).amounts().collect():
        full_passes = row.target // row.source_size
        assert full_passes * row.size <= row.taken <= min(full_passes + 1, 2) * row.size
        sampled_words[row.source, row.target] += row.taken
    assert dict(sampled_words) == {
        (source, target): round(target) for source, target in sampled_words
    }


def test_sampling_depends_on_seed_but_not_partitioning_or_row_order(spark):
    config = MixConfig({"a": 1, None: 1}, scale=0.3, block_words=7)
    spans = sorted_rows(DataMixture(documents(spark, ROWS), config).spans().collect())
    assert {span[1] for span in spans} == {"a", None}
    with temporary_setting(spark, "spark.sql.shuffle.partitions", "3"):
        assert (
            sorted_rows(
                DataMixture(documents(spark, ROWS[::-1]).repartition(5), config)
                .spans()
                .collect()
            )
            == spans
        )
    assert (
        sorted_rows(
            DataMixture(documents(spark, ROWS), replace(config, seed=1))
            .spans()
            .collect()
        )
        != spans
    )


def test_output_word_counts_match_sampled_amounts_for_edge_cases(spark):
    rows = [*ROWS, *edge_case_documents(), (9100, None, "only nulls")]
    mix = DataMixture(documents(spark, rows), TRAINING_MIX_CONFIG)
    amounts = mix.amounts().collect()
    sampled_words = Counter()
    output_words = Counter()
    assert sorted_rows(row[:2] for row in amounts) == sorted_rows(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    for row in amounts:
        sampled_words[row.doc_id, row.source] += row.taken
    for row in mix.documents().collect():
        output_words[row.doc_id, row.source] += len(split_words(row.text))
        assert row.spans == "extra"
    assert output_words == sampled_words


def test_empty_input_returns_empty_mix(spark):
    mix = DataMixture(documents(spark, []), TRAINING_MIX_CONFIG)
    assert mix.amounts().collect() == mix.documents().collect() == []


def test_rejects_negative_weights(spark):
    with pytest.raises(InvalidInputError):
        DataMixture(documents(spark, ROWS), MixConfig({"a": -1}))


def test_source_mix_is_within_one_percent_of_every_target(spark, small_dir):
    by_source = defaultdict(list)
    for row in source_mix(spark, small_dir).collect():
        by_source[row.source, row.source_size, row.target].append(row.taken)
    assert sum(target for *_, target in by_source) == pytest.approx(
        1.5 * sum(size for _, size, _ in by_source)
    )
    assert all(
        sum(amounts) == pytest.approx(target, rel=0.01)
        for (*_, target), amounts in by_source.items()
    )
