from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from shelflift.llm.runtime import materialize
from tests.llm.corpus import (
    documents,
    replace_words,
    edge_case_documents,
    random_text,
    split_words,
)

PASSAGE = random_text(60, 100)
ORIGINAL = random_text(3000, 101)
ROWS = [
    *(
        (doc_id, f"Read our newsletter\n{random_text(200, doc_id)}", "web")
        for doc_id in range(10)
    ),
    (20, "too short", "web"),
    (21, "again and " * 60, "web"),
    (30, ORIGINAL, "news"),
    (31, ORIGINAL, "web"),
    (32, replace_words(ORIGINAL, 2999), "news"),
    (40, f"{random_text(80, 40)} [{PASSAGE}]", "news"),
    (41, f"({PASSAGE}) {random_text(80, 41)}", None),
    (42, PASSAGE, "books"),
    *edge_case_documents(),
]


def run_stages(spark, rows):
    docs_df = documents(spark, rows).withColumn("n_chars", lit(None).cast("bigint"))
    results = {"input": docs_df}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs_df = materialize(stage(spark, docs_df, "unused"))
    return results


@pytest.fixture(scope="module")
def results(spark):
    return run_stages(spark, ROWS)


def texts(docs_df):
    return dict(docs_df.select("doc_id", "text").collect())


def test_all_stages_except_last_preserve_schema(results):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert results[name].dtypes == results["input"].dtypes
        assert all(
            row.n_chars == len(row.text) and set(row[3:-1]) == {"extra"}
            for row in results[name].collect()
        )


def test_removes_low_quality_documents_and_boilerplate(results):
    filtered_texts = texts(results["quality_rules"])
    assert filtered_texts[3] == random_text(200, 3)
    assert set(filtered_texts) == {
        *range(10),
        30,
        31,
        32,
        40,
        41,
        42,
        None,
        9004,
        9005,
        9007,
    }


def test_keeps_one_document_per_duplicate_group(results):
    stages = "quality_rules", "simhash_dedup"
    before, after = (
        Counter(row.doc_id for row in results[name].collect()) for name in stages
    )
    assert before - after == {31: 1, 32: 1, 9004: 1}


def test_removes_repeated_passages_and_preserves_clean_documents(results):
    expected = texts(results["simhash_dedup"]) | {
        40: f"{random_text(80, 40)} []",
        41: f"() {random_text(80, 41)}",
    }
    actual = texts(results["suffix_array_dedup"])
    assert set(expected) - set(actual) == {42}
    assert all(
        text == expected[doc_id] for doc_id, text in actual.items() if doc_id != 9005
    )


def test_source_mix_upsamples_by_50_percent_and_all_tokens_are_packed(
    results, byte_vocabulary, plain_ids
):
    before, mixed = (
        results[name].collect() for name in ("suffix_array_dedup", "source_mix")
    )
    words_before, words_mixed = (
        sum(len(split_words(row.text)) for row in rows) for rows in (before, mixed)
    )
    assert words_mixed == pytest.approx(1.5 * words_before, rel=0.01)
    segments = results["sequence_packing"].collect()
    assert sum(row.length for row in segments) == sum(
        len(plain_ids(byte_vocabulary, row.text)) for row in mixed
    )
    assert len({(row.sequence_id, row.offset) for row in segments}) == len(segments)


def test_cut_repeats_preserves_null_and_blank_texts(spark):
    rows = [(1, None, None), (2, "", None), (3, " ", None)]
    assert texts(
        corpus_pipeline.cut_repeats(spark, documents(spark, rows), "unused")
    ) == {1: None, 2: "", 3: " "}


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
