"""Parquet storage for a tokenized corpus, optimized for point lookups and for reading only token counts.

Each shard is one file holding a sorted range of document ids. Token ids are stored in a list column. Row groups and
pages are kept small so that readers can use the ``doc_id`` statistics and page indexes to skip most pages.
"""

import posixpath
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)

from shelflift.errors import InvalidInputError
from shelflift.llm.runtime import Columns
from shelflift.llm.text import text_or_empty
from shelflift.llm.tokenizing import EncodedDocuments, Vocabulary, map_encoded
from shelflift.operators.joins import broadcast_if_small, lookup_join
from shelflift.session import shuffle_partitions


@dataclass(frozen=True)
class FileLayout:
    """Parquet writer settings: the token id encoding and the row group and page size limits."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256

    def writer_options(self) -> dict[str, str | int | bool]:
        if self.encoding not in ("dictionary", "delta"):
            raise InvalidInputError(f"unknown encoding: {self.encoding}")
        return {
            "compression": "zstd",
            # The v2 writer delta-encodes every integer column that is not dictionary-encoded.
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
        }


@dataclass(frozen=True)
class TokenStore:
    """Token shards in ``<folder>/tokens``, plus a per-shard manifest in ``<folder>/manifest`` that is written last."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        vocabulary: Vocabulary,
        shards: int | None = None,
        layout: FileLayout = FileLayout(),
    ) -> None:
        """Tokenize the documents without truncation and write a new store. Never overwrites an existing store.

        ``shards`` defaults to the session's shuffle partition count. Null or empty text is stored as just the
        end-of-document token. Null document ids sort first. Rows with duplicate ids are all kept, ordered by text
        hash. Other columns are ignored, and empty input produces an empty store.
        """
        texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
        # Use the input partition id as the final tiebreaker so that identical rows can still be split across shards.
        texts = texts.withColumns(
            {"content": xxhash64("text"), "origin": spark_partition_id()}
        )
        sharded = texts.repartitionByRange(
            shards or shuffle_partitions(self.spark), "doc_id", "content", "origin"
        )
        schema = (
            "doc_id long, shard int, shard_start long, n_tokens long, ids array<int>"
        )
        tokens = map_encoded(
            sharded.sortWithinPartitions("doc_id", "content"),
            vocabulary,
            _shard_rows,
            schema,
        )
        tokens.write.options(**layout.writer_options()).parquet(self._path("tokens"))
        self._summarize_shards().write.parquet(self._path("manifest"))

    def manifest(self) -> DataFrame:
        """Return ``first_doc_id``, ``last_doc_id``, ``n_documents``, ``n_tokens`` and ``first_token`` per ``shard``."""
        return self.spark.read.parquet(self._path("manifest"))

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids`` for each document.

        Filters on ``doc_id`` skip row groups and pages. Token data is not read unless ``ids`` is selected.
        """
        return self._with_starts(self._tokens())

    def token_range(self, start: int, end: int) -> DataFrame:
        """Return ``documents`` clipped to the global token offset range ``[start, end)``."""
        shards = self.manifest().filter(
            (col("first_token") < end) & (expr("first_token + n_tokens") > start)
        )
        min_shard, max_shard = shards.agg(F.min("shard"), F.max("shard")).first()
        docs = self._with_starts(
            self._tokens().filter(col("shard").between(min_shard, max_shard))
        )
        offset = greatest("start", lit(start))
        count = least(expr("start + n_tokens"), lit(end)) - offset
        ids = F.slice("ids", (offset - col("start") + 1).cast("int"), count.cast("int"))
        return docs.filter(count > 0).select(
            "doc_id", offset.alias("start"), count.alias("n_tokens"), ids.alias("ids")
        )

    def _path(self, name: str) -> str:
        return posixpath.join(self.folder, name)

    def _tokens(self) -> DataFrame:
        return self.spark.read.parquet(self._path("tokens"))

    def _with_starts(self, tokens: DataFrame) -> DataFrame:
        joined = lookup_join(
            tokens,
            broadcast_if_small(self.manifest().select("shard", "first_token")),
            "shard",
        )
        return joined.selectExpr(
            "doc_id", "first_token + shard_start AS start", "n_tokens", "ids"
        )

    def _summarize_shards(self) -> DataFrame:
        shards = (
            self._tokens()
            .groupBy("shard")
            .agg(
                F.min("doc_id").alias("first_doc_id"),
                F.max("doc_id").alias("last_doc_id"),
                F.count("*").alias("n_documents"),
                F.sum("n_tokens").alias("n_tokens"),
            )
        )
        return shards.withColumn(
            "first_token",
            F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens"),
        )


def _shard_rows(encoded: Iterator[EncodedDocuments]) -> Iterator[Columns]:
    shard_id = TaskContext.get().partitionId()
    token_offset = 0
    for batch in encoded:
        yield {
            "doc_id": batch.doc_ids,
            "shard": np.full(len(batch.doc_ids), shard_id),
            "shard_start": token_offset + batch.bounds[:-1],
            "n_tokens": np.diff(batch.bounds),
            "ids": pa.ListArray.from_arrays(
                batch.bounds.astype(np.int32), batch.ids.view(np.int32)
            ),
        }
        token_offset += len(batch.ids)
