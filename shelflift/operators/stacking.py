"""Helpers for unioning DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables, tagging each row with its source in a leading ``table_name`` column."""
    return union_by_name(
        df.select(lit(name).alias("table_name"), "*") for name, df in tables.items()
    )
