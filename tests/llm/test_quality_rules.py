from collections import Counter

from shelflift.llm.quality_rules import QualityThresholds, apply_quality_rules
from shelflift.llm.queries import quality_rules, read_table
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    sorted_rows,
    random_text,
    split_words,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_statistics_match_reference_on_edge_cases(spark):
    phrase = random_text(25, 1)
    texts = [
        "a a a",
        "a a a a",
        "a b c d a b c",
        "x\nx\n \n \nx\r\n<#>|",
        random_text(49, 2),
        random_text(50, 3),
    ]
    texts += [
        f"{phrase} {random_text(50, 4)} {phrase}",
        f"{phrase} {random_text(49, 4)} {phrase}",
    ]
    rows = [
        *edge_case_documents(),
        *((doc_id, text, "web") for doc_id, text in enumerate(texts)),
    ]
    result_df = apply_quality_rules(documents(spark, rows))
    assert sorted_rows(result_df.select(*BASE_COLUMNS).collect()) == sorted_rows(
        (row[0], *reference_statistics(row[1])) for row in rows
    )
    assert len(set(result_df.columns)) == len(result_df.columns)


def test_removes_frequent_lines_per_host_and_rejects_mostly_boilerplate_documents(
    spark,
):
    boilerplate = random_text(60, 0)
    rows = [
        (
            doc_id,
            f"Page {doc_id * 7}  of\tMANY\n{random_text(70, doc_id)}\n\n{boilerplate}",
            None,
        )
        for doc_id in range(1, 6)
    ]
    rows += [
        (6, f"{boilerplate}\npage 3 of many\n{random_text(10, 6)}", None),
        (7, f"{random_text(60, 7)}\n{boilerplate}", "other"),
    ]
    results = {
        row.doc_id: row for row in apply_quality_rules(documents(spark, rows)).collect()
    }
    assert (
        results[1].clean_text,
        results[1].n_removed_lines,
        results[1].n_removed_words,
    ) == (random_text(70, 1) + "\n", 2, 64)
    assert results[7].clean_text == results[7].text
    assert [doc_id for doc_id, row in results.items() if not row.kept] == [6]
    assert not results[6].base_failed


def test_keeps_duplicate_documents_and_lines_below_host_frequency_threshold(spark):
    rows = [(doc_id, random_text(60, 0), "web") for doc_id in range(20)]
    rows += [
        (doc_id, random_text(60, doc_id) + "\nshared line" * (doc_id < 26), "web")
        for doc_id in range(20, 50)
    ]
    result_df = apply_quality_rules(
        documents(spark, rows), limits=QualityThresholds(max_line_share=0.2)
    )
    assert result_df.select("kept", "n_removed_lines").distinct().collect() == [
        (True, 0)
    ]


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []


def test_report_matches_reference_and_uses_no_python_udfs(spark, small_dir):
    report_df = quality_rules(spark, small_dir)
    docs = read_table(spark, small_dir, "documents").collect()
    assert sorted_rows(report_df.select(*BASE_COLUMNS).collect()) == sorted_rows(
        (row.doc_id, *reference_statistics(row.text)) for row in docs
    )
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas"))
