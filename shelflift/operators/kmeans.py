"""K-means models bundled with their feature space, trained with Spark ML or from given initial centroids."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.ml.clustering import KMeans
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, posexplode

from shelflift.errors import InvalidInputError
from shelflift.operators.feature_space import FeatureSpace
from shelflift.operators.nearest import Centroids, distances_to, with_nearest
from shelflift.session import cached
from shelflift.sources import files

RANDOM_START, SPREAD_START = "random", "k-means||"

_MAX_ITERATIONS = 30
_POINTS_PER_TASK = 50_000


@dataclass(frozen=True)
class ClusterModel:
    """A feature space and its cluster centroids. Centroid ids start at 1."""

    space: FeatureSpace
    centroids: list[list[float]]

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add each row's nearest ``centroid_id`` and its ``distance``, breaking ties by the smallest id."""
        assigned = with_nearest(
            self._encode(rows),
            self._numbered_centroids(),
            dense_axes=len(self.space.scales),
        )
        return assigned.drop("point", "ones")

    def rank_centroids(self, rows: DataFrame) -> DataFrame:
        """Return one row per input row and ``centroid_id``, with ``distance`` and a 1-based ``closeness_rank``."""
        nearest_first = expr(
            "sort_array(transform(distances, each -> struct(each.distance, each.centroid_id)))"
        )
        return (
            self._encode(rows)
            .withColumn(
                "distances",
                distances_to(
                    self._numbered_centroids(), dense_axes=len(self.space.scales)
                ),
            )
            .select("*", posexplode(nearest_first).alias("place", "to"))
            .selectExpr(
                *rows.columns,
                "to.centroid_id",
                "to.distance",
                "place + 1L AS closeness_rank",
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self | None:
        """Load a saved model, or return None if it does not exist."""
        payload = files.read_json(spark, path)
        return payload and cls(FeatureSpace(**payload["space"]), payload["centroids"])

    def require_centroids_for(self, rows: DataFrame) -> None:
        """Raise if there are rows to score but the model was trained on an empty dataset."""
        if not self.centroids and not rows.isEmpty():
            raise InvalidInputError(
                "there are rows to score, but no model: it had no rows to be trained on"
            )

    def _encode(self, rows: DataFrame) -> DataFrame:
        self.require_centroids_for(rows)
        return self.space.encode(rows)

    def _numbered_centroids(self) -> Centroids:
        return dict(enumerate(self.centroids, 1))


@dataclass(frozen=True)
class TrainingSet:
    """Cached, encoded points that can be reused to train multiple models."""

    space: FeatureSpace
    points: DataFrame
    size: int

    def train(
        self, num_clusters: int, seed: int, init_mode: str = SPREAD_START
    ) -> ClusterModel:
        """Fit a model with ``num_clusters`` centroids, or fewer if there are not enough distinct points."""
        if self.size == 0:
            return ClusterModel(self.space, [])
        if num_clusters == 1:
            return ClusterModel(self.space, [self._mean()])
        # The default solver fails if initialization yields fewer than k distinct centroids.
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            initMode=init_mode,
            maxIter=_MAX_ITERATIONS,
            solver="row",
        )
        model = kmeans.fit(self.space.vectors(self.points))
        return ClusterModel(
            self.space, [center.tolist() for center in model.clusterCenters()]
        )

    def _mean(self) -> list[float]:
        (mean,) = (
            self.space.vectors(self.points)
            .select(Summarizer.mean(col("features")))
            .first()
        )
        return mean.toArray().tolist()


@contextmanager
def training_set(
    rows: DataFrame,
    key: Sequence[str],
    numeric: Sequence[str],
    categorical: Sequence[str] = (),
) -> Iterator[TrainingSet]:
    """Fit a feature space on ``rows`` and cache the encoded points. The input is scanned several times.

    Spark samples the initial centroids by row position. Partitioning and sorting by ``key`` makes the model
    reproducible for a given seed, regardless of the Spark cluster or the input order.
    """
    space = FeatureSpace.fit(rows, numeric, categorical)
    row_count = rows.count()
    num_partitions = max(1, math.ceil(row_count / _POINTS_PER_TASK))
    sorted_points = (
        space.encode(rows).repartition(num_partitions, *key).sortWithinPartitions(*key)
    )
    with cached(sorted_points.select("point", "ones")) as points:
        yield TrainingSet(space, points, row_count)


def refine_centroids(
    points: DataFrame, initial_centroids: Centroids, max_iter: int, tie: float = 0.0
) -> Centroids:
    """Run Lloyd's algorithm from custom initial centroids, which Spark ML does not support.

    ``points`` must have ``point`` and ``weight`` columns. Each iteration runs one aggregation and collects
    one row per centroid. The centroid of an empty cluster is left unchanged.
    """
    centroids = {
        centroid_id: list(position)
        for centroid_id, position in initial_centroids.items()
    }
    dims = range(max(map(len, centroids.values()), default=0))
    weighted_mean = array(
        *(expr(f"sum(point[{dim}] * weight) / sum(weight)") for dim in dims)
    )
    for _ in range(max_iter):
        assigned = with_nearest(points, centroids, squared=True, tie=tie)
        updated_centroids = centroids | dict(
            assigned.groupBy("centroid_id").agg(weighted_mean).collect()
        )
        if updated_centroids == centroids:
            break
        centroids = updated_centroids
    return centroids
