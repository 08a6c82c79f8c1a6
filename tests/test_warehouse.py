"""Tests for warehouse tables: schema validation, overwrite semantics and failure recovery."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from shelflift.errors import ConfigurationError, SchemaMismatchError, TableWriteError
from shelflift.sources import files
from shelflift.sources.schemas import TableSpec
from shelflift.sources.warehouse import Table, Warehouse
from tests.support.tables import list_data_files, create_dataframe, values

SPEC = TableSpec(
    "amounts",
    "part bigint NOT NULL, name string, amount bigint",
    "part",
    ("part", "name"),
)
INITIAL_ROWS = [(1, None, 5), (1, "a", 10), (2, "b", 20), (3, "c", 30)]


@pytest.fixture
def rows(spark):
    return lambda *records: create_dataframe(
        spark, "part bigint, name string, amount bigint", list(records)
    )


@pytest.fixture
def table(spark, warehouse_dir, rows):
    table = Warehouse(spark, warehouse_dir).table(SPEC)
    table.replace(rows(*INITIAL_ROWS))
    return table


def test_new_table_is_empty_with_declared_schema(spark, warehouse_dir):
    table = Warehouse(spark, warehouse_dir).table(SPEC)
    with pytest.raises(ConfigurationError, match="has not been built"):
        table.read()
    table.create_if_missing()
    assert table.read().dtypes == [
        ("part", "bigint"),
        ("name", "string"),
        ("amount", "bigint"),
    ]
    assert table.read().isEmpty()


def test_replace_clears_target_partitions_without_new_rows_and_preserves_others(
    table, rows
):
    files_before = list_data_files(f"{table.path}/part=3")
    for _ in range(2):
        table.replace(rows((1, "z", 11)), [1, 2])
        assert values(table.read()) == [(1, "z", 11), (3, "c", 30)]
    assert list_data_files(f"{table.path}/part=3") == files_before


def test_dynamic_partition_overwrite_and_full_overwrite(table, rows):
    table.replace_present(rows((1, "z", 11)))
    assert values(table.count_rows(table.read())) == [(1, 1), (2, 1), (3, 1)]
    table.replace(rows((4, "d", 40)))
    assert values(table.read()) == [(4, "d", 40)]


def test_audit_logs_row_counts_per_partition(table, caplog):
    with caplog.at_level("INFO", "shelflift"):
        table.read_audited([1, 2])
    assert "amounts holds 3 rows; per part: {'1': 2, '2': 1}" in caplog.text


@pytest.mark.parametrize(
    "columns, complaint",
    [
        (["part", "name"], "missing column amount"),
        (["*", "1 AS extra"], "unexpected column extra"),
        (["part", "name", "amount / 2 AS amount"], "amount is double, not bigint"),
    ],
)
def test_replace_rejects_schema_mismatch(table, rows, columns, complaint):
    with pytest.raises(SchemaMismatchError, match=complaint):
        table.replace(rows((1, "z", 11)).selectExpr(*columns))


@pytest.mark.parametrize(
    "row, partitions, complaint",
    [((None, "z", 1), None, "must not be null"), ((2, "z", 1), [1], "outside")],
)
def test_invalid_row_fails_write_and_preserves_existing_rows(
    table, rows, row, partitions, complaint
):
    with pytest.raises(TableWriteError, match=complaint):
        table.replace(rows((1, "fine", 1), row).repartition(2), partitions)
    assert values(table.read()) == INITIAL_ROWS


@pytest.mark.parametrize(
    "row, partitions, complaint",
    [((None, None, 1), None, "must not be null"), ((2, None, 1), [1], "outside")],
)
def test_prepartitioned_rows_are_validated(table, rows, row, partitions, complaint):
    with pytest.raises(TableWriteError, match=complaint):
        table.replace(
            rows((1, "fine", 1), row).repartition(2), partitions, arranged=True
        )
    assert values(table.read()) == INITIAL_ROWS


def test_append_reorders_columns_and_widens_types(table, rows):
    table.append(rows((4, "d", 40)).select(col("amount").cast("int"), "name", "part"))
    assert values(table.read([4])) == [(4, "d", 40)]


def test_append_does_not_commit_orphaned_files_from_killed_job(table, rows):
    orphaned_task_dir = f"{table.path}/_temporary/0/task_202503010000_0001_m_000099"
    rows((4, "half-written", 1)).drop("part").write.parquet(
        f"{orphaned_task_dir}/part=4"
    )
    table.append(rows((4, "d", 40)))
    assert values(table.read([4])) == [(4, "d", 40)]


def test_existing_table_rejects_conflicting_spec(spark, warehouse_dir, table, rows):
    with pytest.raises(SchemaMismatchError, match="another declaration"):
        Warehouse(spark, warehouse_dir).table(
            replace(SPEC, partition_by="name")
        ).append(rows((1, "z", 1)))


def test_externally_written_data_is_not_overwritten(spark, warehouse_dir, rows):
    rows(*INITIAL_ROWS).write.partitionBy("part").parquet(SPEC.path_in(warehouse_dir))
    table = Warehouse(spark, warehouse_dir).table(SPEC)
    with pytest.raises(ConfigurationError, match="did not write"):
        table.replace(rows((1, "z", 1)))
    assert values(table.read()) == INITIAL_ROWS


def test_upsert_is_null_safe_and_idempotent(table, rows):
    files_before = list_data_files(f"{table.path}/part=2")
    for _ in range(2):
        assert sorted(table.upsert(rows((1, None, 6), (4, "d", 40)))) == [1, 4]
        assert values(table.read()) == [(1, None, 6), *INITIAL_ROWS[1:], (4, "d", 40)]
    assert list_data_files(f"{table.path}/part=2") == files_before


def test_upsert_interrupted_during_partition_swap_loses_no_rows(
    table, rows, monkeypatch
):
    def corrupt_partition_and_interrupt(_self):
        for path in list_data_files(f"{table.path}/part=1"):
            Path(path).write_bytes(b"")
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "_finish_swap", corrupt_partition_and_interrupt)
        table.upsert(rows((1, None, 6)))
    assert values(table.read()) == [(1, None, 6), *INITIAL_ROWS[1:]]
    assert values(table.read([2])) == [INITIAL_ROWS[2]]
    table.upsert(rows((1, None, 6)))
    assert values(table.read()) == [(1, None, 6), *INITIAL_ROWS[1:]]


def test_insert_missing_skips_existing_keys(table, rows):
    for _ in range(2):
        assert sorted(table.insert_missing(rows((1, None, 99), (2, "new", 1)))) == [
            1,
            2,
        ]
        assert values(table.read()) == [
            *INITIAL_ROWS[:3],
            (2, "new", 1),
            INITIAL_ROWS[3],
        ]


def test_unpartitioned_table_is_replaced_atomically(spark, warehouse_dir, rows):
    table = Warehouse(spark, warehouse_dir).table(replace(SPEC, partition_by=None))
    table.replace(rows(*INITIAL_ROWS))
    with pytest.raises(TableWriteError):
        table.replace(rows((None, "z", 1)).repartition(2))
    assert values(table.read()) == INITIAL_ROWS
    table.replace(rows((4, "d", 40)))
    assert values(table.read()) == [(4, "d", 40)]


@pytest.mark.parametrize("earlier", [None, ["first step"]])
@pytest.mark.parametrize("written_bytes", [0, 5])
def test_interrupted_state_write_preserves_previous_state(
    spark, warehouse_dir, monkeypatch, earlier, written_bytes
):
    warehouse = Warehouse(spark, warehouse_dir)
    original_write_bytes = files.write_bytes

    def write_partially_and_interrupt(session, path, content):
        original_write_bytes(session, path, content[:written_bytes])
        raise KeyboardInterrupt

    if earlier:
        warehouse.write_state("progress", earlier)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "write_bytes", write_partially_and_interrupt)
        warehouse.write_state("progress", ["first step", "second step"])
    assert warehouse.read_state("progress") == earlier
    warehouse.write_state("progress", ["third step"])
    assert warehouse.read_state("progress") == ["third step"]
