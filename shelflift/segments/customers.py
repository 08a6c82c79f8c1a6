"""Customer-level clustering by predefined profiles, shopping habits and campaign response."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    ln,
)

from shelflift.functions.vocabulary import sold_online
from shelflift.layers.offers import with_offer
from shelflift.operators.kmeans import refine_centroids, training_set
from shelflift.operators.nearest import Centroids, with_nearest, with_nearest_of_table
from shelflift.operators.numbering import with_global_row_number
from shelflift.segments.model import CLUSTERS, SEED
from shelflift.session import cut_lineage
from shelflift.sources.raw import Sources
from shelflift.sources.schemas import TableSpec
from shelflift.sources.warehouse import Warehouse

# Distances within this tolerance are ties, so floating-point summation order cannot change an assignment.
TIE_TOLERANCE = 1e-9

# Customer profile features, each mapped to the divisor that scales it to units of distance.
PROFILE_SCALES = {"age": 10, "family_size": 1, "annual_salary_estimate": 20_000}

CUSTOMER_CLUSTERS = TableSpec(
    "customer_response_clusters",
    """customer_id bigint NOT NULL, lines bigint, campaign_share double, online_share double, age bigint,
    family_size bigint, centroid_id bigint NOT NULL""",
    partition_by="centroid_id",
)

_RESPONSE_FEATURES = (
    "log_lines",
    "campaign_share",
    "online_share",
    "age",
    "family_size",
)


def assign_nearest_centroids(
    customers: DataFrame, centroids: DataFrame | None = None
) -> DataFrame:
    """Assign each customer with a complete profile to the nearest centroid.

    ``centroids`` has a ``centroid_id`` and a ``position`` scaled by ``PROFILE_SCALES``. It defaults to
    the mean profile of each ad audience.
    """
    coordinates = array(*(col(name) / scale for name, scale in PROFILE_SCALES.items()))
    points = customers.dropna(subset=list(PROFILE_SCALES)).withColumn(
        "point", coordinates
    )
    if centroids is None:
        mean_position = array(
            *(avg(name) / scale for name, scale in PROFILE_SCALES.items())
        )
        audiences = points.dropna(subset="ad_group").groupBy(
            col("ad_group").alias("centroid_id")
        )
        centroids = audiences.agg(mean_position.alias("position"))
    assignments = with_nearest_of_table(
        points, "customer_id", centroids, tie=TIE_TOLERANCE
    )
    return assignments.select("customer_id", "ad_group", "centroid_id", "distance")


def customer_nearest_centroid(
    spark: SparkSession, source_dir: str, *, centroids_path: str | None = None
) -> DataFrame:
    """Assign customers to centroids read from Parquet, defaulting to the mean ad audience profiles."""
    centroids = spark.read.parquet(centroids_path) if centroids_path else None
    return assign_nearest_centroids(Sources(spark, source_dir).customers, centroids)


def shopping_habits(lines: DataFrame) -> DataFrame:
    """Build a feature vector per buyer from order count, lines per order and online share."""
    return (
        lines.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(
            count("*").alias("lines"),
            count_distinct("date", "order_id").alias("orders"),
            count_if(sold_online()).alias("online_lines"),
        )
        .withColumn(
            "point",
            expr("array(ln(orders), ln(lines / orders), 3 * online_lines / lines)"),
        )
    )


def _evenly_spaced_centroids(habits: DataFrame, num_clusters: int) -> Centroids:
    """Pick initial centroids: the middle buyer of each equal-sized bucket, ordered by ascending line count."""
    num_buyers = habits.count()
    if num_buyers == 0:
        return {}
    positions = {
        i: (2 * i - 1) * num_buyers // (2 * num_clusters) + 1
        for i in range(1, num_clusters + 1)
    }
    seed_df = with_global_row_number(habits, "lines", "customer_id").filter(
        col("position").isin(*positions.values())
    )
    points = dict(seed_df.select("position", "point").collect())
    return {
        centroid_id: points[position] for centroid_id, position in positions.items()
    }


def customer_kmeans_fixed_start(
    spark: SparkSession,
    source_dir: str,
    *,
    clusters: int = CLUSTERS,
    iterations: int = 10,
) -> DataFrame:
    """Cluster all buyers by shopping habits, using deterministic initialisation for reproducible results."""
    habits = cut_lineage(shopping_habits(Sources(spark, source_dir).lines))
    # Features derive from three small counts, so duplicate points are common. Weighting them shrinks each iteration.
    weighted = cut_lineage(habits.groupBy("point").agg(count("*").alias("weight")))
    centroids = refine_centroids(
        weighted, _evenly_spaced_centroids(habits, clusters), iterations, TIE_TOLERANCE
    )
    assignments = with_nearest(habits, centroids, squared=True, tie=TIE_TOLERANCE)
    return assignments.selectExpr(
        "customer_id", "lines", "orders", "centroid_id", "distance AS squared_distance"
    )


def build_response_profiles(
    lines: DataFrame, customers: DataFrame, plan: DataFrame
) -> DataFrame:
    """Return the line count, campaign share, online share, age and family size of each known buyer."""
    activity = (
        with_offer(lines, plan)
        .groupBy("customer_id")
        .agg(
            count("*").alias("lines"),
            (count("campaigns") / count("*")).alias("campaign_share"),
            (count_if(sold_online()) / count("*")).alias("online_share"),
        )
    )
    return activity.join(
        customers.select("customer_id", "age", "family_size"), "customer_id"
    )


def customer_response_clusters(
    spark: SparkSession,
    source_dir: str,
    *,
    seed: int = SEED,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Cluster customers by profile and campaign response; save the model and a table partitioned by cluster."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    profiles = build_response_profiles(sources.lines, sources.customers, sources.plan)
    profiles = cut_lineage(profiles.withColumn("log_lines", ln("lines")))
    with training_set(profiles, ["customer_id"], _RESPONSE_FEATURES) as training_data:
        model = training_data.train(CLUSTERS, seed)
    model.save(spark, warehouse.path("models", "customer_clusters.json"))
    table = warehouse.table(CUSTOMER_CLUSTERS)
    table.replace(model.assign(profiles).select(*CUSTOMER_CLUSTERS.columns))
    return table.read()
