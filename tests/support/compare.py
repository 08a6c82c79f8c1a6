"""Compare Spark and DuckDB results, ignoring row order and rounding differences in floating-point sums."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelflift.definitions import get_sql_definition
from shelflift.sources.schemas import SOURCE_TABLES

# Floats are bucketed for sorting. This offset keeps bucket boundaries away from whole cents and percentages.
_SORT_OFFSET = 0.000031415


def run_sql(sql: str, source_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name, spec in SOURCE_TABLES.items():
            path = Path(spec.path_in(source_dir))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    non_float_columns = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    float_columns = [
        column for column in table.columns if pa.types.is_floating(column.type)
    ]
    sort_keys = [
        *non_float_columns,
        *(
            pc.floor(pc.multiply(pc.add(column, _SORT_OFFSET), 1000))
            for column in float_columns
        ),
    ]
    key_names = [f"key{i}" for i in range(len(sort_keys))]
    sort_indices = pc.sort_indices(
        pa.table(sort_keys, key_names), [(name, "ascending") for name in key_names]
    )
    return table.take(sort_indices).to_pandas(
        types_mapper={pa.int64(): pd.Int64Dtype()}.get
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, order and types match, and that rows match in any order, including duplicates."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    assert [column.null_count for column in actual.columns] == [
        column.null_count for column in expected.columns
    ]
    actual_pdf = _to_sorted_pandas(actual)
    expected_pdf = _to_sorted_pandas(expected)
    for field in actual.schema:
        tolerance = (
            {"rtol": 1e-9, "atol": 1e-7}
            if pa.types.is_floating(field.type)
            else {"check_exact": True}
        )
        pd.testing.assert_series_equal(
            actual_pdf[field.name],
            expected_pdf[field.name],
            obj=field.name,
            **tolerance,
        )


def assert_matches_sql_definition(
    actual: DataFrame, name: str, source_dir: str
) -> None:
    assert_same_rows(actual, run_sql(get_sql_definition(name), source_dir))
