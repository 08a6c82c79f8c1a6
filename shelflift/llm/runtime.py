"""Helpers for running NumPy code in Spark tasks and materializing intermediate results that survive executor loss."""

import io
import posixpath
import zipfile
from collections.abc import Callable, Iterator, Mapping
from importlib import resources
from importlib.resources.abc import Traversable
from typing import Any
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelflift.session import create_scratch_folder, temporary_setting
from shelflift.sources import files

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, Any]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def _iter_module_files(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def ship_package_to_executors(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not have to be installed on them."""
    if spark.sparkContext in _shipped_contexts:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, code in _iter_module_files(resources.files("shelflift"), "shelflift"):
            archive.writestr(name, code)
    path = posixpath.join(create_scratch_folder(spark), "shelflift-modules.zip")
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, path))
    _shipped_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterator[Columns]], schema: str
) -> DataFrame:
    """Stream each partition through ``func``, which yields mappings of column name to list, NumPy or Arrow array."""
    ship_package_to_executors(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            result = pa.RecordBatch.from_pydict(dict(columns), schema=arrow_schema)
            if result.num_rows:
                yield result

    return df.mapInArrow(process_partition, spark_schema)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared scratch folder and read it back, so it is computed only once.

    Unlike a checkpoint, the files are compressed and support column pruning. They persist until the application ends.
    Upstream shuffle files are cleaned up immediately because they are no longer needed.
    """
    spark = df.sparkSession
    path = posixpath.join(create_scratch_folder(spark), "rows")
    with temporary_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
