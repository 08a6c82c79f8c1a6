"""Nearest-centroid assignment for points stored as arrays of doubles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    collect_list,
    expr,
    flatten,
    greatest,
    lit,
    pmod,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from shelflift.operators.feature_space import nested_literal
from shelflift.operators.joins import partitioned_cross_join, never_broadcast

Centroids = Mapping[int, Sequence[float]]

# Up to this many centroids are inlined in the query plan. Larger sets are joined in blocks of about this size.
BLOCK_SIZE = 4096


def squared_distance(point: Column, other: Column) -> Column:
    squared_diffs = zip_with(point, other, lambda a, b: (a - b) * (a - b))
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)


def distances_to(
    centroids: Centroids, *, squared: bool = False, dense_axes: int | None = None
) -> Column:
    """Return an array of each ``centroid_id`` and its Euclidean ``distance`` from the ``point`` column.

    If ``dense_axes`` is set, ``point`` holds only that many leading dimensions. The rest are sparse: 1 at the
    indices listed in the ``ones`` column and 0 elsewhere.
    """
    records = [
        {
            "centroid_id": centroid_id,
            "position": list(position),
            "rest": sum(x * x for x in position[dense_axes:]),
        }
        for centroid_id, position in centroids.items()
    ]
    block = nested_literal(
        records,
        "array<struct<centroid_id: bigint, position: array<double>, rest: double>>",
    )
    return _compute_distances(block, squared, dense_axes)


def with_nearest(
    points: DataFrame,
    centroids: Centroids,
    *,
    squared: bool = False,
    tie: float = 0.0,
    dense_axes: int | None = None
) -> DataFrame:
    """Add the ``centroid_id`` nearest to the ``point`` column and the Euclidean ``distance`` to it.

    Distances within the tolerance ``tie`` of the minimum are ties, broken by the smallest id. Both columns
    are null if there are no centroids. This is a projection, so it requires no shuffle.
    """
    candidates = distances_to(centroids, squared=squared, dense_axes=dense_axes)
    return _select_nearest_centroid(points.withColumn("_candidates", candidates), tie)


def with_nearest_of_table(
    points: DataFrame,
    key: str,
    centroids: DataFrame,
    *,
    tie: float = 0.0,
    block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Like :func:`with_nearest`, but for a table of any size with ``centroid_id`` and ``position`` columns.

    If the centroids exceed one block, each point, identified by ``key``, is cross joined with every block.
    The nearest centroid overall is then selected from the nearest candidates of each block.
    """
    head = centroids.select("centroid_id", "position").take(block_size + 1)
    if len(head) <= block_size:
        return with_nearest(points, dict(head), tie=tie)
    block_count = centroids.count() // block_size + 1
    blocks = centroids.groupBy(
        pmod(xxhash64("centroid_id"), lit(block_count)).alias("_block")
    ).agg(collect_list(struct("centroid_id", "position")).alias("_centroids"))
    candidates = (
        partitioned_cross_join(
            points.select(key, "point"), never_broadcast(blocks), "_block", block_count
        )
        .withColumn("_candidates", _compute_distances(col("_centroids"), squared=False))
        .transform(_filter_nearest_candidates, tie)
        .groupBy(key)
        .agg(flatten(collect_list("_candidates")).alias("_candidates"))
    )
    return _select_nearest_centroid(points.join(never_broadcast(candidates), key), tie)


def _compute_distances(
    centroids: Column, squared: bool, dense_axes: int | None = None
) -> Column:
    def build_candidate(centroid: Column) -> Column:
        position = centroid["position"]
        if dense_axes is None:
            distance = squared_distance(col("point"), position)
        else:
            sparse = aggregate(
                "ones", centroid["rest"], lambda acc, dim: acc + 1 - 2 * position[dim]
            )
            distance = squared_distance(
                col("point"), F.slice(position, 1, dense_axes)
            ) + greatest(sparse, lit(0))
        return struct(
            centroid["centroid_id"].alias("centroid_id"),
            (distance if squared else sqrt(distance)).alias("distance"),
        )

    return transform(centroids, build_candidate)


def _filter_nearest_candidates(rows: DataFrame, tie: float) -> DataFrame:
    with_limit = rows.withColumn("_limit", array_min("_candidates.distance") + tie)
    return with_limit.withColumn(
        "_candidates", expr("filter(_candidates, c -> c.distance <= _limit)")
    ).drop("_limit")


def _select_nearest_centroid(rows: DataFrame, tie: float) -> DataFrame:
    nearest = _filter_nearest_candidates(rows, tie).withColumn(
        "_winner", array_min("_candidates")
    )
    return nearest.select("*", "_winner.centroid_id", "_winner.distance").drop(
        "_candidates", "_winner"
    )
