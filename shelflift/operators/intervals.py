"""Bucketed range join between dated rows and date intervals with the same key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from shelflift.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    lookup_join,
)

_BUCKET_DAYS = 32


def interval_join(
    df: DataFrame,
    intervals: DataFrame,
    key: str,
    date_col: str,
    start_col: str,
    end_col: str,
    how: str = "inner",
    total_days: int | None = None,
) -> DataFrame:
    """Join rows to intervals on ``key`` where ``date_col`` is between ``start_col`` and ``end_col``, inclusive.

    Each interval is exploded into the date buckets it overlaps, and the bucket is added to the join key. Rows
    are therefore compared only with nearby intervals, regardless of how many their key has, and hot keys are
    spread across buckets. The intervals should be narrow. If their combined length ``total_days`` is given and
    small enough, the row count for the broadcast check is skipped.
    """

    def to_bucket(column: str) -> str:
        return f"unix_date({column}) div {_BUCKET_DAYS}"

    bucketed = intervals.withColumnRenamed(key, "_key").withColumn(
        "_bucket",
        explode(expr(f"sequence({to_bucket(start_col)}, {to_bucket(end_col)})")),
    )
    condition = expr(
        f"{key} = _key AND {to_bucket(date_col)} = _bucket AND {date_col} BETWEEN {start_col} AND {end_col}"
    )
    max_rows = (
        total_days
        if total_days is not None and total_days <= MAX_BROADCAST_ROWS
        else None
    )
    return lookup_join(df, broadcast_if_small(bucketed, max_rows), condition, how).drop(
        "_key", "_bucket", start_col, end_col
    )
