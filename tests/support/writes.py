"""Helpers for capturing table writes and inspecting physical plans."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from unittest import mock

from pyspark.sql import DataFrame, DataFrameWriter


class CapturedWrite(NamedTuple):
    rows: DataFrame
    settings: dict[str, str]


@contextmanager
def watched_writes(table_name: str) -> Iterator[list[CapturedWrite]]:
    """Capture the DataFrame and current session config for each Parquet write to the table's root path."""
    original_parquet = DataFrameWriter.parquet
    writes = []

    def capture_write(writer: DataFrameWriter, path: str, **options: object) -> None:
        if path.endswith(f"/{table_name}.parquet"):
            writes.append(
                CapturedWrite(writer._df, writer._df.sparkSession.conf.getAll)
            )
        original_parquet(writer, path, **options)

    with mock.patch.object(DataFrameWriter, "parquet", capture_write):
        yield writes


def get_operator_input_columns(operator_name: str, df: DataFrame) -> list[set[str]]:
    """Return the input columns of each matching physical plan operator, such as ``Exchange`` or ``Sort``."""
    input_columns = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.initialPlan()
        if node.nodeName() == operator_name:
            input_columns.append(
                set(re.findall(r"(\w+)#", node.child().output().mkString(" ")))
            )
        stack.extend(node.children().apply(i) for i in range(node.children().size()))
    return input_columns
