"""Merge-on-read streaming aggregates whose update cost depends on batch size, not the age of the updated rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, when

from shelflift.functions.dates import optional_isin
from shelflift.operators.stacking import union_by_name
from shelflift.sources.schemas import TableSpec
from shelflift.sources.warehouse import Warehouse

COMPACTION_INTERVAL = 24


def newest(*columns: str) -> list[Column]:
    """Return merge expressions that take each column's value from the latest batch."""
    return [max_by(name, "batch").alias(name) for name in columns]


class JournaledTable:
    """A base table with a ``batch`` column, plus a journal of changes from recent micro-batches.

    Each batch overwrites one journal slot with only its own changes, so retries are idempotent. Reads merge the rows
    for each key using ``merge_exprs``. Once all ``fold_every`` slots are full, the journal is compacted into the base
    table and the slots are reused. Each base row records the last batch it includes, so no change is applied twice.
    ``fold_every`` only takes effect on the first run.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        spec: TableSpec,
        merge_exprs: Sequence[Column],
        fold_every: int,
    ) -> None:
        if fold_every < 1:
            raise ValueError("a journal needs at least one slot")
        self._table = warehouse.table(spec)
        self._journal = warehouse.table(build_journal_spec(spec))
        self._merge = merge_exprs
        self._journal.create_if_missing()
        state_key = f"{spec.name}.slots"
        self._slots = warehouse.read_state(state_key) or fold_every
        warehouse.write_state(state_key, self._slots)

    def record(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write a batch's changes, at most one row per key. Every batch must be recorded, in order."""
        slot = batch_id % self._slots
        entries_df = changes_df.withColumns({"batch": lit(batch_id), "slot": lit(slot)})
        # Stateful streams run without adaptive query execution, so a shuffle would send the whole slot to one task.
        self._journal.replace(
            entries_df.select(*self._journal.spec.columns), [slot], arranged=True
        )
        if slot == self._slots - 1:
            journal_df = self._journal.read()
            merged_df = self._merged(
                self._table.read(self._table.partitions_of(journal_df)), journal_df
            )
            self._table.upsert(merged_df.filter(col("batch") > batch_id - self._slots))

    def read(self) -> DataFrame:
        """Return the current aggregates. Only partitions with journal entries are shuffled."""
        base_df = self._table.read()
        journal_df = self._journal.read()
        is_affected = optional_isin(
            self._table.spec.partition_by, self._table.partitions_of(journal_df)
        )
        return union_by_name(
            [
                base_df.filter(~is_affected),
                self._merged(base_df.filter(is_affected), journal_df),
            ]
        ).drop("batch")

    def _merged(self, base_df: DataFrame, journal_df: DataFrame) -> DataFrame:
        spec = self._table.spec
        key_cols = list(dict.fromkeys([spec.partition_by, *spec.key]))
        is_base_row = col("slot").isNull()
        last_compacted_batch = F.max(
            when(is_base_row, col("batch")).otherwise(-1)
        ).over(Window.partitionBy(*key_cols))
        combined_df = (
            union_by_name([base_df, journal_df])
            .withColumn("included", last_compacted_batch)
            .filter(is_base_row | expr("batch > included"))
        )
        return (
            combined_df.groupBy(*key_cols)
            .agg(*self._merge, F.max("batch").alias("batch"))
            .select(*spec.columns)
        )


def build_journal_spec(spec: TableSpec) -> TableSpec:
    return TableSpec(
        f"{spec.name}_journal", f"{spec.ddl}, slot bigint NOT NULL", partition_by="slot"
    )
