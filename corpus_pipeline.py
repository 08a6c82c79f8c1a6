"""Pipeline that cleans, deduplicates, mixes and packs raw documents into training sequences.

Each stage takes the session, the previous stage's output and the source directory. All stages but the last preserve
the input columns and keep ``n_chars`` in sync with ``text``. Every stage handles nulls in any column, empty and very
long texts, duplicate rows, extra columns of any name, and empty input.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from shelflift.cli import main
from shelflift.llm.mixing import DataMixture
from shelflift.llm.packing import pack_pieces
from shelflift.llm.quality_rules import apply_quality_rules
from shelflift.llm.queries import (
    SEQUENCE_TOKENS,
    TRAINING_MIX_CONFIG,
    read_table,
    build_training_pieces,
)
from shelflift.llm.repeats import RepeatedSubstrings
from shelflift.llm.runtime import materialize
from shelflift.llm.simhash import drop_near_duplicates
from shelflift.llm.text import WORD_PATTERN


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate and drop documents that are null, short, repetitive or have too little text left."""
    return _apply_operator(
        docs,
        lambda df: apply_quality_rules(df)
        .filter("kept")
        .withColumn("text", col("clean_text")),
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate with SimHash, keeping the smallest id per cluster. Texts without words form one cluster."""
    return _apply_operator(
        docs, lambda df: drop_near_duplicates(df, shingle_words=3, max_distance=3)
    )


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every repeated 200-byte substring. Drop a document only if the removal leaves it with no words."""

    def remove_repeated_spans(df: DataFrame) -> DataFrame:
        is_unchanged = size("removed_spans") == 0
        text = when(is_unchanged, col("text")).otherwise(col("kept_text"))
        cleaned = (
            RepeatedSubstrings(df, min_bytes=200).remove().withColumn("text", text)
        )
        return cleaned.filter(is_unchanged | col("text").rlike(WORD_PATTERN))

    return _apply_operator(docs, remove_repeated_spans)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their weights. A document appears once per epoch that samples it, with the sampled words."""
    return _apply_operator(
        docs, lambda df: DataMixture(df, TRAINING_MIX_CONFIG).documents()
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's chunks with their token ids and sequence positions. Null text is treated as empty."""
    return pack_pieces(build_training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeats),
    ("source_mix", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _apply_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator that selects rows and edits text. Input columns are nested in a struct to avoid collisions."""
    transformed = operator(
        docs.select("doc_id", "text", "source", struct("*").alias("given"))
    )
    updated_columns = {"text": col("text"), "n_chars": length("text").cast("bigint")}
    return transformed.select(
        *(
            updated_columns.get(name, col("given")[name]).alias(name)
            for name in docs.columns
        )
    )


if __name__ == "__main__":
    raise SystemExit(main(jobs={"run": run}))
