"""Consecutive global row numbers and exact ntiles without a single-partition sort."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    spark_partition_id,
)

from shelflift.session import cut_lineage


def with_global_row_number(
    df: DataFrame, *order_by: Column | str, name: str = "position"
) -> DataFrame:
    """Add a 1-based global row number in the given order. Tied rows get consecutive numbers.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the row count of the
    preceding partitions. The input partition id breaks ties, so even large groups of tied rows are split.
    Range boundaries are sampled, so the partitions are checkpointed to keep them stable before counting.
    """
    partitioned = cut_lineage(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    # One row per shuffle partition, regardless of the input size.
    partition_stats = partitioned.groupBy("_range").agg(
        F.count("*").alias("_size"), F.max("_serial").alias("_last")
    )
    offsets = partition_stats.select(
        "_range",
        (F.sum("_size").over(Window.orderBy("_range")) - col("_last")).alias("_shift"),
    )
    with_offsets = partitioned.join(broadcast(offsets), "_range")
    return with_offsets.select(
        (col("_serial") + col("_shift")).alias(name), *df.columns
    )


def with_ntiles(
    df: DataFrame, measures: Mapping[str, Column], key: str, num_buckets: int
) -> DataFrame:
    """Add one ntile column per measure, from 1 for the lowest values up to ``num_buckets``.

    The unique ``key`` breaks ties, so bucket sizes differ by at most one row. Measures must not be null, and ``df``
    is scanned several times. All measures are ranked together to find the exact value and key at each bucket's
    upper boundary, and every row is then compared with this small set of boundaries.
    """
    count = df.count()
    boundary_ranks = [
        math.ceil(bucket * count / num_buckets)
        for bucket in range(1, num_buckets)
        if count
    ]
    values = df.select(
        posexplode(array(*(value.cast("double") for value in measures.values()))), key
    )
    ranked = with_global_row_number(values, "pos", "col", key).withColumn(
        "rank", expr(f"position - pos * {count}L")
    )
    boundaries = {
        (row.pos, row.rank): row
        for row in ranked.filter(col("rank").isin(boundary_ranks)).collect()
    }

    def exceeds_boundary(value: Column, boundary: Row) -> Column:
        return (
            (value > boundary.col)
            | ((value == boundary.col) & (col(key) > boundary[key]))
        ).cast("bigint")

    return df.withColumns(
        {
            name: sum(
                (
                    exceeds_boundary(value, boundaries[i, rank])
                    for rank in boundary_ranks
                ),
                lit(1).cast("bigint"),
            )
            for i, (name, value) in enumerate(measures.items())
        }
    )
