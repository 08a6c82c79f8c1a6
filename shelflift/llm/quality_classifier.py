"""Score document quality with a byte-level CNN trained on a bounded sample of labelled documents."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, lit, xxhash64

from shelflift.llm.arrays import to_binary_array, unpack_binary_array, chunk_slices
from shelflift.llm.byte_cnn import CHUNK_BYTES, Network, sample_byte_chunks, train
from shelflift.llm.runtime import (
    Batches,
    Columns,
    map_batches,
    materialize,
    ship_package_to_executors,
)
from shelflift.llm.text import text_bytes
from shelflift.operators.joins import broadcast_if_small, lookup_join

_TEXT_BYTES_PER_CHUNK = 2 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Training sample limits and number of training steps.

    At most ``max_documents`` labelled documents are sampled by a hash of their ids. Each is represented by
    ``chunks_per_document`` chunks spread across its full text, about 1 KB in total by default.
    """

    max_documents: int = 8000
    chunks_per_document: int = 8
    updates: int = 600
    seed: int = 0


def train_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Network:
    """Train a model to predict ``labels.quality`` (0 or 1 per ``doc_id``) from text alone. Training is deterministic.

    Null and non-binary labels are ignored, as are ids that are null, have no document, or have conflicting labels. If
    no usable labels remain, the model scores every text 0.5.
    """
    mean_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
    )
    valid_labels = lookup_join(
        docs.select("doc_id").distinct(),
        mean_labels.filter("quality IN (0, 1)"),
        "doc_id",
        "inner",
    )
    sampled_labels = valid_labels.withColumn(
        "lot", xxhash64(lit(config.seed), "doc_id")
    )
    sampled_labels = materialize(
        sampled_labels.orderBy("lot").limit(config.max_documents)
    )
    texts = docs.select("doc_id", text_bytes()).join(
        broadcast_if_small(sampled_labels, config.max_documents), "doc_id"
    )
    sample_fn = partial(_sample_text_chunks, config.chunks_per_document)
    sampled_chunks = map_batches(
        texts, sample_fn, "lot long, quality double, chunks binary"
    )
    sample = (
        sampled_chunks.groupBy("lot", "quality")
        .agg(F.min("chunks").alias("chunks"))
        .toArrow()
        .sort_by("lot")
    )
    chunks, _ = unpack_binary_array(sample["chunks"].combine_chunks())
    examples = chunks.reshape(-1, config.chunks_per_document, CHUNK_BYTES)
    return train(examples, sample["quality"].to_numpy(), config.updates, config.seed)


def score_quality(docs: DataFrame, model: Network) -> DataFrame:
    """Add a ``score`` column with the probability of label 1, computed over the full ``text`` without a shuffle.

    Null text is scored as empty text, which is a single chunk of padding. Duplicate rows are each scored. An existing
    ``score`` column is overwritten, and empty input returns an empty DataFrame.
    """

    @arrow_udf("double")
    def predict_proba(texts: pa.Array) -> pa.Array:
        row_slices = chunk_slices(
            np.diff(unpack_binary_array(texts)[1]), _TEXT_BYTES_PER_CHUNK
        )
        return pa.array(
            np.concatenate(
                [
                    [],
                    *(
                        model.probabilities(*unpack_binary_array(texts[rows]))
                        for rows in row_slices
                    ),
                ]
            )
        )

    ship_package_to_executors(docs.sparkSession)
    return docs.withColumn("score", predict_proba(text_bytes()))


def _sample_text_chunks(count: int, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        chunks = sample_byte_chunks(
            *unpack_binary_array(batch["text"]), np.full(batch.num_rows, count)
        )
        offsets = np.arange(batch.num_rows + 1) * count * CHUNK_BYTES
        yield {
            "lot": batch["lot"],
            "quality": batch["quality"],
            "chunks": to_binary_array(chunks.ravel(), offsets),
        }
