"""Parquet tables with schema enforcement and idempotent writes.

A table is a plain, optionally partitioned Parquet directory that any reader can open. Concurrent writers are
not supported. Rows are only replaced through Spark's own overwrite, and only in tables the warehouse created.
"""

import logging
import posixpath
import secrets
from collections.abc import Collection
from datetime import date
from functools import partial, reduce
from operator import and_
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, count, expr, raise_error, when

from shelflift.errors import ConfigurationError, SchemaMismatchError, TableWriteError
from shelflift.functions.dates import optional_isin
from shelflift.session import (
    create_scratch_folder,
    shuffle_partitions,
    run_concurrently,
    small_tasks,
    temporary_setting,
)
from shelflift.sources import files
from shelflift.sources.schemas import TableSpec

log = logging.getLogger(__name__)

# Values of a table's partition column, which is never null. Where None is allowed, it means the whole table.
Partitions = Collection[date | int | str]

# About one shuffle partition per day of history lets Spark coalesce the days into evenly sized tasks.
_MIN_WRITE_SLOTS = 512


class Warehouse:
    """A directory of tables, models and job state. Defaults to a new temporary directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = folder or create_scratch_folder(spark)

    def table(self, spec: TableSpec) -> "Table":
        return Table(self, spec)

    def tables(self) -> dict[str, "Table"]:
        """Return all tables created in this warehouse, keyed by name."""
        state_keys = [
            name.removesuffix(".json")
            for name in files.list_names(self.spark, self.path("state"))
        ]
        specs = [
            TableSpec(**self.read_state(key))
            for key in state_keys
            if key.endswith(".declaration")
        ]
        return {spec.name: self.table(spec) for spec in specs}

    def path(self, *parts: str) -> str:
        return posixpath.join(self.folder, *parts)

    def read_state(self, key: str) -> Any:
        """Return the job state last saved under ``key``, or None."""
        return files.read_json(self.spark, self.path("state", f"{key}.json"))

    def write_state(self, key: str, state: Any) -> None:
        files.write_json(self.spark, self.path("state", f"{key}.json"), state)


class Table:
    """A warehouse table. Every write creates the table if it is missing and enforces its schema."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec) -> None:
        self.spec = spec
        self.path = spec.path_in(warehouse.folder)
        self._warehouse = warehouse
        self._spark = warehouse.spark

    def create_if_missing(self) -> None:
        """Create an empty table and save its metadata, or verify that the stored metadata matches the spec."""
        state_key = f"{self.spec.name}.declaration"
        metadata = {
            "name": self.spec.name,
            "ddl": self.spec.schema.toDDL(),
            "partition_by": self.spec.partition_by,
        }
        if self.spec.split_by:
            metadata["split_by"] = self.spec.split_by
        stored_metadata = self._warehouse.read_state(state_key)
        if stored_metadata is None:
            if files.list_names(self._spark, self.path):
                raise ConfigurationError(
                    f"{self.path} holds data that this warehouse did not write"
                )
            self._warehouse.write_state(state_key, metadata)
        elif stored_metadata != metadata:
            raise SchemaMismatchError(
                f"{self.path} was created with another declaration of {self.spec.name}"
            )
        files.make_folder(self._spark, self.path)

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the table, listing files only for the requested partitions.

        Partitions affected by an interrupted swap are read from its complete staged copy.
        """
        pending_dirs = self._pending_swap()
        if pending_dirs is None:
            if not files.exists(self._spark, self.path):
                raise ConfigurationError(
                    f"table {self.spec.name} has not been built in {self._warehouse.folder}"
                )
            return self._scan(
                None if partitions is None else self._stored_folders(partitions)
            )
        committed_df = self._scan(
            [
                name
                for name in self._stored_folders(partitions)
                if name not in pending_dirs
            ]
        )
        return committed_df.unionByName(
            self._staged("swap").filter(
                optional_isin(self.spec.partition_by, partitions)
            )
        )

    def read_audited(self, partitions: Partitions | None = None) -> DataFrame:
        """Read partitions back after a write and log their row counts."""
        df = self.read(partitions)
        counts = {
            str(partition): row_count
            for partition, row_count in sorted(self.count_rows(df).collect())
        }
        log.info(
            "%s holds %d rows; per %s: %s",
            self.spec.name,
            sum(counts.values()),
            self.spec.partition_by,
            counts,
        )
        return df

    def stored_days(self) -> set[date]:
        """Return every partition date ever written to a date-partitioned table."""
        return {
            date.fromisoformat(name.partition("=")[2])
            for name in self._stored_folders(None)
        }

    def count_rows(self, df: DataFrame) -> DataFrame:
        """Count the rows of ``df`` per table partition, as ``row_cnt``."""
        return df.groupBy(self.spec.partition_by).agg(count("*").alias("row_cnt"))

    def append(self, df: DataFrame) -> None:
        """Append rows. This is the only non-idempotent write: a retry creates duplicates."""
        self._open()
        self._write(df, "append")

    def replace(
        self,
        df: DataFrame,
        partitions: Partitions | None = None,
        *,
        arranged: bool = False,
    ) -> None:
        """Overwrite the given partitions with ``df``, leaving all others unchanged.

        A target partition with no new rows is truncated; a row outside the target partitions fails the write.
        New files are staged first, so a failed computation preserves the existing data.

        Rows are shuffled by the partition column before writing. Set ``arranged`` to skip the shuffle if they are
        already suitably distributed. Each task then writes one file per table partition it has rows for.
        """
        self._open()
        if self.spec.partition_by is None:
            self._swap_in(df, [])
        else:
            self._overwrite(df, self._stored_folders(partitions), partitions, arranged)

    def replace_present(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._open()
        self._write(df, "overwrite")

    def upsert(self, updates_df: DataFrame) -> Partitions:
        """Upsert rows by the table's key, using null-safe equality, and return the affected partitions.

        All existing rows for a key are replaced by its rows in ``updates_df``, which is evaluated only once. The key
        must determine the partition.
        """
        updates_df = self.stage(updates_df)
        affected_partitions = self.partitions_of(updates_df)
        self.exchange(
            updates_df.select(*self.spec.key), updates_df, affected_partitions
        )
        return affected_partitions

    def exchange(
        self, delete_keys_df: DataFrame, inserts_df: DataFrame, partitions: Partitions
    ) -> None:
        """Delete rows matching ``delete_keys_df`` on all its columns and insert ``inserts_df`` in a single step.

        Both operations are limited to ``partitions``.
        """
        self._open()
        if partition_dirs := self._stored_folders(partitions):
            self._swap_in(
                _anti_join(self._scan(partition_dirs), delete_keys_df).unionByName(
                    inserts_df
                ),
                partitions,
            )
        elif partitions:
            self._write(inserts_df, "overwrite", partitions)

    def insert_missing(self, df: DataFrame) -> Partitions:
        """Like :meth:`upsert`, but insert only new keys, so existing rows are never rewritten."""
        self._open()
        df = self.stage(df)
        affected_partitions = self.partitions_of(df)
        self._write(
            _anti_join(df, self.read(affected_partitions).select(*self.spec.key)),
            "append",
        )
        return affected_partitions

    def stage(self, df: DataFrame, apart: str | None = None) -> DataFrame:
        """Materialize ``df`` in the table's staging directory, which the next call overwrites.

        ``apart`` names a boolean column to partition the staged files by, so filters on it get partition pruning.
        """
        return self._stage(df, "incoming", apart)

    def partitions_of(self, df: DataFrame) -> Partitions:
        return [
            row[0] for row in df.select(self.spec.partition_by).distinct().collect()
        ]

    def _open(self) -> None:
        self.create_if_missing()
        if self._pending_swap() is not None:
            self._finish_swap()

    def _pending_swap(self) -> list[str] | None:
        """Return the partition directories targeted by a pending swap, or None if no swap is pending."""
        return self._warehouse.read_state(f"{self.spec.name}.swapping")

    def _swap_in(self, df: DataFrame, partitions: Partitions) -> None:
        """Overwrite via a staged copy, for cases where a crash could lose rows that cannot be recomputed.

        If the job is interrupted after staging completes, the next write finishes the swap from the staged copy.
        """
        self._stage(df, "swap")
        self._warehouse.write_state(
            f"{self.spec.name}.swapping", sorted(self._folders(partitions))
        )
        self._finish_swap()

    def _finish_swap(self) -> None:
        self._overwrite(
            self._staged("swap"),
            files.filter_existing_paths(self._spark, self.path, self._pending_swap()),
        )
        self._warehouse.write_state(f"{self.spec.name}.swapping", None)

    def _stage(
        self, df: DataFrame, staging_name: str, apart: str | None = None
    ) -> DataFrame:
        writer = self.spec.conform(df).write.mode("overwrite")
        staging_dir = self._staging_folder(staging_name)
        if apart is None:
            self._save(writer, staging_dir)
        else:
            # Each task writes two files. Unless the writer limit exceeds that, Spark sorts all its rows by the column.
            with temporary_setting(
                self._spark, "spark.sql.maxConcurrentOutputFileWriters", "3"
            ):
                self._save(
                    writer.partitionBy(apart).option(
                        "partitionOverwriteMode", "static"
                    ),
                    staging_dir,
                )
        return self._staged(staging_name)

    def _staged(self, staging_name: str) -> DataFrame:
        return self._spark.read.schema(self.spec.ddl).parquet(
            self._staging_folder(staging_name)
        )

    def _staging_folder(self, staging_name: str) -> str:
        return self._warehouse.path("staging", self.spec.name, staging_name)

    def _overwrite(
        self,
        df: DataFrame,
        partition_dirs: list[str],
        partitions: Partitions | None = None,
        arranged: bool = False,
    ) -> None:
        """Run a dynamic overwrite, then truncate directories that got no rows, detected by a surviving old file."""
        sampled_files = files.sample_file_per_leaf_folder(
            self._spark, self.path, partition_dirs
        )
        self._write(df, "overwrite", partitions, arranged)
        stale_dirs = map(
            posixpath.dirname,
            files.filter_existing_paths(self._spark, self.path, sampled_files),
        )
        run_concurrently(
            self._spark, *(partial(self._empty, stale_dir) for stale_dir in stale_dirs)
        )

    def _empty(self, partition_dir: str) -> None:
        empty_df = self._scan([]).drop(*self.spec.folder_columns)
        self._save(
            empty_df.write.mode("overwrite"), posixpath.join(self.path, partition_dir)
        )

    def _write(
        self,
        df: DataFrame,
        mode: str,
        partitions: Partitions | None = None,
        arranged: bool = False,
    ) -> None:
        spec = self.spec
        partition_col = self.spec.partition_by
        if partition_col is None:
            self._save(spec.conform(df).write.mode(mode), self.path)
            return
        spec.check_columns(df)
        partitioned_df = (
            self._check_in_place(df, partitions)
            if arranged
            else self._arrange(df, partitions)
        )
        # The partition column is validated before the sort and passed through unchanged to avoid a second sort.
        select_exprs = [
            name if name in spec.folder_columns else spec.checked_value(name)
            for name in spec.columns
        ]
        writer = partitioned_df.selectExpr(*select_exprs).write.partitionBy(
            *spec.folder_columns
        )
        with small_tasks(df.sparkSession):
            self._save(
                writer.mode(mode).option("partitionOverwriteMode", "dynamic"), self.path
            )

    def _arrange(self, df: DataFrame, partitions: Partitions | None) -> DataFrame:
        """Rebalance so that a small partition goes to one task and one file, while a large one is split across many."""
        column = self.spec.partition_by
        num_partitions = max(shuffle_partitions(self._spark), _MIN_WRITE_SLOTS)
        rebalanced_df = df.withColumn(column, self._checked_partition(partitions)).hint(
            "rebalance", num_partitions, column
        )
        return rebalanced_df.sortWithinPartitions(*self.spec.folder_columns)

    def _check_in_place(
        self, df: DataFrame, partitions: Partitions | None
    ) -> DataFrame:
        """Attach the partition check to a data column, so Spark still recognizes any sort by the partition column."""
        data_col = next(
            name for name in self.spec.columns if name not in self.spec.folder_columns
        )
        return df.withColumn(
            data_col,
            when(self._checked_partition(partitions).isNotNull(), col(data_col)),
        )

    def _checked_partition(self, partitions: Partitions | None) -> Column:
        column = self.spec.partition_by
        error_expr = raise_error(
            f"{self.spec.name} got a row outside the partitions being replaced"
        )
        return when(~optional_isin(column, partitions), error_expr).otherwise(
            expr(self.spec.checked_value(column))
        )

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        # With the default attempt ID of 0, the commit would also publish output from a killed job's completed tasks.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbelow(2**31 - 1) + 1
        )
        try:
            writer.parquet(path, compression="zstd")
        except (PySparkException, Py4JJavaError) as error:
            raise TableWriteError(
                f"writing {self.spec.name} to {path} failed: {error}"
            ) from error

    def _folders(self, partitions: Partitions) -> set[str]:
        return {f"{self.spec.partition_by}={value}" for value in partitions}

    def _stored_folders(self, partitions: Partitions | None) -> list[str]:
        prefix = f"{self.spec.partition_by}="
        partition_dirs = {
            name
            for name in files.list_names(self._spark, self.path)
            if name.startswith(prefix)
        }
        return sorted(
            partition_dirs
            if partitions is None
            else partition_dirs & self._folders(partitions)
        )

    def _scan(self, partition_dirs: list[str] | None) -> DataFrame:
        paths = (
            [self.path]
            if partition_dirs is None
            else [posixpath.join(self.path, name) for name in partition_dirs]
        )
        reader = self._spark.read.schema(self.spec.ddl).option("basePath", self.path)
        df = reader.parquet(*paths).selectExpr(*self.spec.columns)
        return df if paths else df.limit(0)


def _anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    join_condition = reduce(
        and_, (df[name].eqNullSafe(keys_df[name]) for name in keys_df.columns)
    )
    return df.join(keys_df, join_condition, "left_anti")
