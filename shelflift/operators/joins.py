"""Join helpers for skewed keys and tables that are too large to broadcast."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence

from shelflift.session import shuffle_partitions

# A million rows with a few numeric and date columns produce a hash table of about 100 MB.
MAX_BROADCAST_ROWS = 1_000_000

# Matches the default of spark.sql.autoBroadcastJoinThreshold.
MAX_BROADCAST_FILE_BYTES = 10 * 2**20

_PARTITION_COUNT_UPPER_BOUND = 1 << 24


def _enable_skew_split(rows: DataFrame) -> DataFrame:
    """Keep a join with ``rows`` eligible for AQE skew join optimization.

    Spark splits a skewed partition only if both sides come directly from the join's own shuffle. A side
    that was just aggregated or joined on the same key would skip that shuffle, leaving the other side's
    hot key in a single task. This coalesce merges no partitions; it only clears the known output
    partitioning, which forces the shuffle.
    """
    return rows.coalesce(_PARTITION_COUNT_UPPER_BOUND)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "left",
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a lookup ``table`` with few rows per join key.

    Spark broadcasts the table if it is below the broadcast threshold. Otherwise both sides are shuffled
    and skewed keys, including null, are split across several tasks.
    """
    join_keys = on if isinstance(on, (str, Column)) else list(on)
    return rows.join(_enable_skew_split(table), join_keys, how)


def _is_broadcast_enabled(spark: SparkSession) -> bool:
    return not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")


def fits_broadcast(spark: SparkSession, file_bytes: int) -> bool:
    """Return whether a table of this size on disk can be broadcast."""
    return _is_broadcast_enabled(spark) and file_bytes <= MAX_BROADCAST_FILE_BYTES


def broadcast_if_small(
    table: DataFrame, row_count_bound: int | None = None
) -> DataFrame:
    """Hint a broadcast join for a narrow derived table if it is small enough, otherwise a sort-merge join.

    Triggers a count unless the caller supplies an upper bound. Spark's size estimate is unreliable here: it
    assumes that aggregated and exploded tables are the same size as their input. Never broadcasts if
    broadcast joins are disabled for the session.
    """
    if not _is_broadcast_enabled(table.sparkSession):
        return never_broadcast(table)
    row_count = table.count() if row_count_bound is None else row_count_bound
    return (
        broadcast(table) if row_count <= MAX_BROADCAST_ROWS else never_broadcast(table)
    )


def never_broadcast(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that grows with the fact data, even if its source files are small."""
    return table.hint("merge")


def repartition_for_explode(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition before an explode so that no single task expands an entire input file."""
    return rows.repartition(shuffle_partitions(rows.sparkSession), *keys)


def partitioned_cross_join(
    rows: DataFrame, axis: DataFrame, axis_key: str, axis_size: int
) -> DataFrame:
    """Cross join ``rows`` with ``axis``, for results that need every combination.

    ``axis`` is hashed into buckets and each input row is replicated once per bucket. The resulting equi-join
    does not require either side to fit in one task, and its cost is proportional to the output size.
    """
    num_buckets = max(1, min(axis_size, shuffle_partitions(rows.sparkSession)))
    replicated = rows.withColumn(
        "_slot", explode(sequence(lit(0), lit(num_buckets - 1)))
    )
    bucketed_axis = axis.withColumn("_slot", pmod(F.hash(axis_key), lit(num_buckets)))
    return lookup_join(replicated, bucketed_axis, "_slot", "inner").drop("_slot")
