"""Pack many small records into a few rows for shuffling: one binary row per hash bucket of their keys.

Spark's shuffle cost is mostly per row, which dominates when a text produces a record for every few words.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelflift.llm import arrays
from shelflift.llm.runtime import Batches, Columns
from shelflift.operators.joins import repartition_for_explode
from shelflift.session import shuffle_partitions

SCHEMA = "range long, records binary"

_BUCKETS_PER_TASK = 16


def get_bucket_count(spark: SparkSession) -> int:
    """Return a bucket count high enough that a task holds only a fraction of its records in memory at once."""
    return _BUCKETS_PER_TASK * shuffle_partitions(spark)


def to_structured_array(columns: Columns, dtype: np.dtype) -> np.ndarray:
    """Build a structured array from the columns named in ``dtype``. All but the first may be scalars."""
    records = np.empty(len(columns[dtype.names[0]]), dtype)
    for name in dtype.names:
        records[name] = columns[name]
    return records


def serialize_record_groups(records: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Serialize records into a binary column with one value per group, given each group's start index."""
    return arrays.to_binary_array(
        records.view(np.uint8), np.append(starts, len(records)) * records.itemsize
    )


def pack(records: np.ndarray, keys: np.ndarray, n_buckets: int) -> Columns:
    """Pack records into rows of ``SCHEMA``. Records with equal 64-bit keys go to the same bucket (``range``)."""
    buckets = ((arrays.mix64(keys.view(np.uint64)) >> 32) * n_buckets >> 32).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(buckets, kind="stable")
    starts = arrays.run_starts(buckets[order])
    return {
        "range": buckets[order[starts]].astype(np.int64),
        "records": serialize_record_groups(records.take(order), starts),
    }


def repartition_by_bucket(packed: DataFrame) -> DataFrame:
    """Repartition packed rows by bucket and sort each partition so that every bucket is contiguous."""
    return repartition_for_explode(packed, "range").sortWithinPartitions("range")


def unpack(batch: pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    return arrays.unpack_binary_array(batch["records"])[0].view(dtype)


def iter_buckets(batches: Batches, dtype: np.dtype) -> Iterator[np.ndarray]:
    """Yield unpacked records one bucket at a time. The input must come from :func:`repartition_by_bucket`."""
    for batch in arrays.rebatch_by_group(batches, "range"):
        starts = arrays.run_starts(batch["range"].to_numpy()).tolist()
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield unpack(batch[start:end], dtype)
