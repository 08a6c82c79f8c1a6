"""Report queries that run each operator with production settings on a full table from a source directory."""

import os
import posixpath
import zlib
from collections.abc import Iterator, Sequence
from itertools import cycle, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, format_string, length

from shelflift.errors import ConfigurationError
from shelflift.llm.embeddings import cluster_embeddings
from shelflift.llm.extraction import extract_main_text
from shelflift.llm.mixing import DataMixture, MixConfig, Source
from shelflift.llm.packing import tokenize_into_pieces, pack_pieces
from shelflift.llm.passages import find_passages
from shelflift.llm.quality_classifier import score_quality, train_quality_model
from shelflift.llm.quality_rules import apply_quality_rules
from shelflift.llm.repeats import RepeatedSubstrings
from shelflift.llm.runtime import Batches, Columns, map_batches
from shelflift.llm.simhash import simhash_groups
from shelflift.llm.token_store import TokenStore
from shelflift.llm.tokenizing import ID_TYPE, Vocabulary
from shelflift.session import create_scratch_folder

SEQUENCE_TOKENS = 1024
MIN_QUALITY_SCORE = 0.3
FOLDS = 5


def rotating_weights(sources: Sequence[Source]) -> dict[Source, int]:
    """Assign weights to the sources by cycling through 3, 1, 2."""
    return dict(zip(sources, cycle((3, 1, 2))))


TRAINING_MIX_CONFIG = MixConfig(rotating_weights, scale=1.5, max_passes=2)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(folder, f"{name}.parquet"))


def _load_vocabulary(tokenizer_dir: str | None, name: str, end_id: int) -> Vocabulary:
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ConfigurationError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return Vocabulary(
        os.path.join(folder, name), end_id, by_words=True, marks_apart=True
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a source mixture 1.5 times the corpus size and report the words sampled from each document."""
    return DataMixture(
        read_table(spark, source_dir, "documents"), TRAINING_MIX_CONFIG
    ).amounts()


def suffix_array_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove repeated substrings of 200+ bytes and report each document's removal counts and output SHA-256."""
    deduped_df = RepeatedSubstrings(
        read_table(spark, source_dir, "documents").select("doc_id", "text")
    ).remove()
    return deduped_df.selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize the documents with byte-level BPE and split them into pieces that fit a training sequence."""
    return tokenize_into_pieces(
        docs,
        _load_vocabulary(tokenizer_dir, "byte_bpe_50k.json", end_id=2),
        SEQUENCE_TOKENS,
    )


def sequence_packing(
    spark: SparkSession, source_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences and report each piece's position and token id checksum."""
    pieces_df = build_training_pieces(
        read_table(spark, source_dir, "documents"), tokenizer_dir
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def simhash_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and near-duplicate group."""
    groups_df = simhash_groups(read_table(spark, source_dir, "documents"))
    return groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def passage_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report near-duplicate passages of at least 50 words, each with its source in an earlier document."""
    return find_passages(read_table(spark, source_dir, "documents"))


def token_parquet(
    spark: SparkSession,
    source_dir: str,
    *,
    store_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, then read back each one's offset, token count and checksum."""
    store = TokenStore(spark, store_dir or create_scratch_folder(spark))
    store.write(
        read_table(spark, source_dir, "documents"),
        _load_vocabulary(tokenizer_dir, "word_bpe_49k.json", end_id=1),
    )
    return map_batches(
        store.documents(),
        _checksum_ids,
        "doc_id long, start long, n_tokens long, ids_crc32 long",
    )


def _checksum_ids(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        ids = batch["ids"].values.to_numpy().view(ID_TYPE)
        checksums = [
            zlib.crc32(ids[start:end])
            for start, end in pairwise(batch["ids"].offsets.to_pylist())
        ]
        yield {name: batch[name] for name in ("doc_id", "start", "n_tokens")} | {
            "ids_crc32": checksums
        }


def html_extraction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted_df = extract_main_text(read_table(spark, source_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's statistics, its boilerplate counts (detected per source), and whether it is kept."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "source")
    quality_df = apply_quality_rules(docs, host="source")
    base_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    return quality_df.select(
        "doc_id", *base_cols, "kept", "n_removed_lines", "n_removed_words"
    )


def embedding_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each vector's near duplicates within its label, its cluster, and whether it is the representative."""
    return cluster_embeddings(read_table(spark, source_dir, "embeddings"))


def quality_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a quality model with a 20% holdout, then score every document and flag the held-out rows."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    is_held_out = (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)
    model = train_quality_model(
        docs, read_table(spark, source_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )
