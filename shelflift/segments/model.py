"""K-means model of campaign response by customer segment: training, scoring and choosing k."""

from functools import partial
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, first

from shelflift.functions.vocabulary import SEGMENT_COLUMNS
from shelflift.operators.kmeans import RANDOM_START, ClusterModel, training_set
from shelflift.operators.stacking import union_by_name
from shelflift.reports.facts import ReportOptions
from shelflift.segments.features import FEATURES, segment_features
from shelflift.session import cut_lineage, run_concurrently
from shelflift.sources.schemas import TableSpec
from shelflift.sources.warehouse import Warehouse

CLUSTERS = 5
TRAINING_CAMPAIGN = 5
SEED = 42

CATEGORICAL = ("age_group", "occupation")
NUMERIC = tuple(name for name in FEATURES if name not in CATEGORICAL)

SEGMENT_ASSIGNMENTS = TableSpec(
    "segment_assignments",
    """campaign_id bigint NOT NULL, age_group string, is_vip_membership bigint, family_size bigint,
    occupation string, baseline_revenue double, total_campaign_cost double, centroid_id bigint NOT NULL,
    distance double NOT NULL""",
    partition_by="campaign_id",
    key=("campaign_id", *SEGMENT_COLUMNS),
)


def model_path(warehouse: Warehouse) -> str:
    return warehouse.path("models", "segment_clusters.json")


def train_segment_model(
    features: DataFrame, path: str, seed: int = SEED
) -> ClusterModel:
    """Train with random initialisation and save the model. Empty input leaves any existing model in place."""
    with training_set(
        features, SEGMENT_ASSIGNMENTS.key, NUMERIC, CATEGORICAL
    ) as training_data:
        model = training_data.train(CLUSTERS, seed, RANDOM_START)
    if model.centroids:
        model.save(features.sparkSession, path)
    return model


def _model_and_features(
    warehouse: Warehouse, source_dir: str, campaign_id: int, options: ReportOptions
) -> tuple[ClusterModel, DataFrame]:
    """Load the model, training it if missing, and return it with the features of the campaign to score."""

    def build_features(campaign: int) -> DataFrame:
        return cut_lineage(
            segment_features(
                warehouse.spark, source_dir, campaign_ids=[campaign], **options
            )
        )

    features = build_features(campaign_id)
    model = ClusterModel.load(warehouse.spark, model_path(warehouse))
    if model is None:
        training_df = (
            features
            if campaign_id == TRAINING_CAMPAIGN
            else build_features(TRAINING_CAMPAIGN)
        )
        model = train_segment_model(training_df, model_path(warehouse))
    return model, features


def segment_model_train(
    spark: SparkSession,
    source_dir: str,
    *,
    campaign_id: int = TRAINING_CAMPAIGN,
    seed: int = SEED,
    warehouse_dir: str | None = None,
    **options: Unpack[ReportOptions],
) -> DataFrame:
    """Train the five-cluster model on one campaign's segments, save it and return per-cluster statistics."""
    features = cut_lineage(
        segment_features(spark, source_dir, campaign_ids=[campaign_id], **options)
    )
    model = train_segment_model(
        features, model_path(Warehouse(spark, warehouse_dir)), seed
    )
    return (
        model.assign(features)
        .groupBy("centroid_id")
        .agg(
            count("*").alias("segment_count"),
            expr("sum(distance * distance) AS within_ss"),
            avg("total_campaign_cost").alias("mean_total_campaign_cost"),
        )
    )


def segment_model_predict(
    spark: SparkSession,
    source_dir: str,
    *,
    campaign_id: int = TRAINING_CAMPAIGN,
    warehouse_dir: str | None = None,
    **options: Unpack[ReportOptions],
) -> DataFrame:
    """Assign a campaign's segments to clusters using the saved model, training one only if none exists."""
    model, features = _model_and_features(
        Warehouse(spark, warehouse_dir), source_dir, campaign_id, options
    )
    return model.assign(features).select("centroid_id", *FEATURES)


def segment_centroid_distances(
    spark: SparkSession,
    source_dir: str,
    *,
    campaign_id: int = TRAINING_CAMPAIGN,
    warehouse_dir: str | None = None,
    **options: Unpack[ReportOptions],
) -> DataFrame:
    """Return each segment's distance to every centroid, to help identify borderline assignments."""
    model, features = _model_and_features(
        Warehouse(spark, warehouse_dir), source_dir, campaign_id, options
    )
    return model.rank_centroids(features).select(
        *SEGMENT_COLUMNS, "centroid_id", "distance", "closeness_rank"
    )


def segment_assignments_upsert(
    spark: SparkSession,
    source_dir: str,
    *,
    training_campaign_id: int = TRAINING_CAMPAIGN,
    warehouse_dir: str | None = None,
    **options: Unpack[ReportOptions],
) -> DataFrame:
    """Score all campaigns' segments with the saved model, upsert the assignments and return the table.

    The training campaign is upserted first, so its assignments are available before the others. The job fails
    without writing anything if there are segments to score but no saved model and no training data.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    features = cut_lineage(segment_features(spark, source_dir, **options))
    training_df = features.filter(col("campaign_id") == training_campaign_id)
    model = ClusterModel.load(spark, model_path(warehouse)) or train_segment_model(
        training_df, model_path(warehouse)
    )
    model.require_centroids_for(features)
    table = warehouse.table(SEGMENT_ASSIGNMENTS)
    for segments in (training_df, features):
        table.upsert(model.assign(segments).select(*SEGMENT_ASSIGNMENTS.columns))
    return table.read()


def segment_cluster_count_sweep(
    spark: SparkSession,
    source_dir: str,
    *,
    max_clusters: int = 8,
    seed: int = SEED,
    **options: Unpack[ReportOptions],
) -> DataFrame:
    """Compare models with 1 to ``max_clusters`` clusters on all campaigns' segments, to help choose k."""
    features = cut_lineage(segment_features(spark, source_dir, **options))
    k_values = range(1, max_clusters + 1)
    with training_set(
        features, SEGMENT_ASSIGNMENTS.key, NUMERIC, CATEGORICAL
    ) as training_data:
        models = run_concurrently(
            spark, *(partial(training_data.train, k, seed) for k in k_values)
        )
    assignments = union_by_name(
        model.assign(features).selectExpr(f"{k}L AS k", "centroid_id", "distance")
        for k, model in zip(k_values, models)
    )
    fit_metrics = (
        assignments.groupBy("k", "centroid_id")
        .agg(count("*").alias("size"), expr("sum(distance * distance) AS squares"))
        .groupBy("k")
        .agg(
            F.sum("size").alias("point_count"),
            count("*").alias("cluster_count"),
            F.min("size").alias("smallest_cluster"),
            F.max("size").alias("largest_cluster"),
            F.sum("squares").alias("within_ss"),
        )
    )
    # At k=1 the centroid is the global mean, so within_ss is total_ss. The window holds only one row per model.
    return fit_metrics.withColumn(
        "total_ss", first("within_ss").over(Window.orderBy("k"))
    )
