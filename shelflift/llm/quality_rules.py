"""Quality rules: repetition within a document, and boilerplate lines that recur across a host's documents.

All rules are Spark SQL expressions. Words are never shuffled; line frequencies are counted from one hash per line.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from shelflift.llm.runtime import materialize
from shelflift.llm.text import (
    ROW_KEY,
    WORD_PATTERN,
    let,
    text_or_empty,
    with_row_key,
    words,
)
from shelflift.operators.joins import lookup_join

# Characters that are common in markup, tables and spam, but rare in prose.
_SYMBOL = "[#*$%&|<>]"
_WINDOW_WORDS = 3
_STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for document filtering and boilerplate detection.

    A line is boilerplate for a host if it appears in more than ``max_line_docs`` of the host's documents and their
    share of the host's total exceeds ``max_line_share``. A document is rejected if less than ``min_remaining_percent``
    of its words remain after boilerplate removal.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_docs: int = 4
    max_line_share: float = 0.005
    min_remaining_percent: int = 50


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return every row with its text statistics, quality flags and text without boilerplate.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, code points in words, and markup characters.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line of the text.
    - ``n_repeat_words``: number of words covered by a word trigram that occurs more than once in the text.
    - ``base_failed``: the document has too few words or too many repeated words.
    - ``n_removed_lines``, ``n_removed_words``, ``clean_text``: boilerplate counts, and the text after removal.
    - ``kept``: the document passes the base rules and retains enough words after boilerplate removal.

    Boilerplate matching normalizes case, whitespace and numbers. Documents with identical text count once, so
    duplicates do not turn their own lines into boilerplate; each gets the same result. Null text is treated as empty
    and fails, null hosts are grouped as one host, and ids may be null. Texts are never truncated. Input columns that
    share a name with an output column are overwritten. Empty input returns an empty DataFrame.
    """
    keyed_df = with_row_key(docs, host)
    boilerplate_df = _find_boilerplate_lines(keyed_df, host, limits)
    stats_df = keyed_df.drop(*_STATISTICS, "_removed").select(
        "*", _compute_text_statistics(text_or_empty())
    )
    removed_lines = coalesce("_removed", array())
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > limits.max_repeat_percent * n_words
    has_excess_boilerplate = (
        100 * (n_words - col("n_removed_words"))
        < limits.min_remaining_percent * n_words
    )
    return (
        lookup_join(stats_df, boilerplate_df, ROW_KEY)
        .withColumns(
            {
                "base_failed": (n_words < limits.min_words) | is_repetitive,
                "n_removed_lines": size(removed_lines).cast("bigint"),
                "n_removed_words": _array_sum(removed_lines["line_words"]),
                "clean_text": _remove_lines(
                    text_or_empty(), removed_lines["line_number"]
                ),
            }
        )
        .withColumn("kept", ~col("base_failed") & ~has_excess_boilerplate)
        .drop("_removed", *ROW_KEY)
    )


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("bigint"), lambda acc, number: acc + number)


def _compute_text_statistics(text: Column) -> Column:
    """Return the statistics as a single-row generator, so downstream filters do not re-evaluate the expressions."""

    def build_stats(tokens: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        values = (
            size(tokens),
            length(concat_ws("", tokens)),
            regexp_count(text, lit(_SYMBOL)),
            let(lines, lambda arr: size(arr) - size(array_distinct(arr))),
            when(size(tokens) > _WINDOW_WORDS, _count_repeated_words(tokens)).otherwise(
                0
            ),
        )
        return struct(
            *(
                value.cast("bigint").alias(name)
                for name, value in zip(_STATISTICS, values)
            )
        )

    return inline(transform(array(words(text)), build_stats))


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting makes duplicates adjacent, so the cost is O(n log n)."""

    def hash_ngram(start: Column) -> Column:
        ngram_hash = xxhash64(
            *(tokens[start + offset] for offset in range(_WINDOW_WORDS))
        )
        return struct(ngram_hash.alias("content"), start.alias("at"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, idx: Column) -> Column:
            prev_ngram = get(sorted_ngrams, idx - 1)
            next_ngram = get(sorted_ngrams, idx + 1)
            return (prev_ngram["content"] == ngram["content"]) | (
                next_ngram["content"] == ngram["content"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["at"])

    def count_newly_covered_words(starts: Column) -> Column:
        return transform(
            starts,
            lambda start, idx: least(start - get(starts, idx - 1), lit(_WINDOW_WORDS)),
        )

    ngrams = transform(sequence(lit(0), size(tokens) - _WINDOW_WORDS), hash_ngram)
    return _array_sum(
        let(let(sort_array(ngrams), find_duplicate_starts), count_newly_covered_words)
    )


def _describe_line(line: Column, number: Column) -> Column:
    def build_line_struct(tokens: Column) -> Column:
        normalized = regexp_replace(lower(concat_ws(" ", tokens)), "[0-9]+", "0")
        return struct(
            number.alias("line_number"),
            size(tokens).alias("line_words"),
            xxhash64(normalized).alias("line"),
        )

    return let(words(line), build_line_struct)


def _find_boilerplate_lines(
    keyed_df: DataFrame, host: str, limits: QualityThresholds
) -> DataFrame:
    line_cols = inline(transform(split(text_or_empty(), "\n"), _describe_line))
    lines_df = materialize(
        keyed_df.select(*ROW_KEY, xxhash64(host).alias("host"), line_cols).filter(
            "line_words > 0"
        )
    )
    doc_count = count_distinct("_text_hash")
    host_counts_df = lines_df.groupBy("host").agg(doc_count.alias("host_docs"))
    line_counts_df = lines_df.groupBy("host", "line").agg(doc_count.alias("line_docs"))
    frequent_lines_df = (
        lookup_join(
            line_counts_df.filter(col("line_docs") > limits.max_line_docs),
            host_counts_df,
            "host",
            "inner",
        )
        .filter(col("line_docs") > limits.max_line_share * col("host_docs"))
        .select("host", "line")
    )
    boilerplate_df = lookup_join(
        lines_df, frequent_lines_df, ["host", "line"], "left_semi"
    )
    return boilerplate_df.groupBy(*ROW_KEY).agg(
        collect_set(struct("line_number", "line_words")).alias("_removed")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_numbers = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return concat_ws(
            "\n", transform(remaining_numbers, lambda number: lines[number])
        )

    return when(
        size(line_numbers) > 0, let(split(text, "\n"), join_remaining_lines)
    ).otherwise(text)
