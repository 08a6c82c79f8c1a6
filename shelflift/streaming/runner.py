"""Read source tables as streams and run streaming queries until all available data is processed."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shelflift.session import state_on_disk
from shelflift.sources import files
from shelflift.sources.raw import Sources
from shelflift.sources.schemas import TableSpec
from shelflift.sources.warehouse import Warehouse

# Target number of micro-batches for a backlog. More are used if a batch would exceed the file limit.
BATCHES = 3
_MAX_FILES_PER_BATCH = 10_000


class StreamJob:
    """A streaming query and its output table.

    Each run processes all available data and then stops. The checkpoint is stored in the warehouse, so the next run
    on that warehouse, or a restart after an interruption, resumes from the last committed batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        output: TableSpec,
        warehouse_dir: str | None,
        batches: int,
    ) -> None:
        self.sources = Sources(spark, source_dir)
        self.warehouse = Warehouse(spark, warehouse_dir)
        self.table = self.warehouse.table(output)
        self._spark = spark
        self._batches = batches

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a source table as a stream. A directory is monitored in place, so new files are picked up."""
        source_path = spec.path_in(self.sources.folder)
        if not files.is_folder(self._spark, source_path):
            source_path = self._cut_into_files(spec)
        file_count = files.count_input_files(
            self._spark.read.schema(spec.ddl).parquet(source_path)
        )
        files_per_batch = min(
            max(1, math.ceil(file_count / self._batches)), _MAX_FILES_PER_BATCH
        )
        reader = self._spark.readStream.schema(spec.ddl).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.parquet(source_path).selectExpr(*spec.columns)

    def append(self, stream_df: DataFrame) -> DataFrame:
        """Append each row exactly once, using the file sink's commit log, and return the table contents."""
        writer = (
            self.table.spec.conform(stream_df)
            .writeStream.format("parquet")
            .option("path", self.table.path)
        )
        return self._catch_up(writer)

    def upsert(self, aggregates_df: DataFrame) -> DataFrame:
        """Upsert the aggregates updated by each micro-batch and return the table contents."""
        return self.on_changes(
            aggregates_df, lambda batch_df, _: self.table.upsert(batch_df)
        )

    def on_changes(
        self, stream_df: DataFrame, write_batch: Callable[[DataFrame, int], object]
    ) -> DataFrame:
        """Call ``write_batch`` with each batch's new or updated rows and its ID, then return the table contents.

        An interrupted batch is replayed on restart, so ``write_batch`` must be idempotent.
        """
        return self._catch_up(
            stream_df.writeStream.outputMode("update").foreachBatch(write_batch)
        )

    def _catch_up(self, writer: DataStreamWriter) -> DataFrame:
        self.table.create_if_missing()
        with state_on_disk(self._spark):
            query = (
                writer.option("checkpointLocation", self._path("checkpoint"))
                .trigger(availableNow=True)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.table.read()

    def _cut_into_files(self, spec: TableSpec) -> str:
        """Copy a single-file table into several files, once, since a file stream cannot split a file across batches."""
        feed_dir = self._path("feeds", spec.name)
        if not files.exists(self._spark, f"{feed_dir}/_SUCCESS"):
            source_df = self.sources.read(spec)
            rows_per_file = max(1, math.ceil(source_df.count() / self._batches))
            source_df.write.mode("overwrite").option(
                "maxRecordsPerFile", rows_per_file
            ).parquet(feed_dir)
        return feed_dir

    def _path(self, *parts: str) -> str:
        return self.warehouse.path("streams", self.table.spec.name, *parts)
