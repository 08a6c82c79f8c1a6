"""Tests for segment and customer clustering against NumPy reference implementations."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from shelflift.definitions import get_sql_definition
from shelflift.errors import InvalidInputError
from shelflift.functions.vocabulary import SEGMENT_COLUMNS
from shelflift.operators.kmeans import RANDOM_START, SPREAD_START, training_set
from shelflift.segments.by_date import segment_clusters_by_date
from shelflift.segments.customers import (
    customer_kmeans_fixed_start,
    customer_response_clusters,
)
from shelflift.segments.model import (
    CATEGORICAL,
    NUMERIC,
    model_path,
    segment_assignments_upsert,
    segment_centroid_distances,
    segment_cluster_count_sweep,
    segment_model_predict,
    segment_model_train,
)
from shelflift.sources.warehouse import Warehouse
from tests.support.compare import assert_matches_sql_definition, run_sql
from tests.support.jobs import SQL_DEFINITION_DATE_RANGE
from tests.support.tables import (
    day,
    create_dataframe,
    planned,
    product,
    make_sale,
    values,
)


def _build_feature_matrix(
    df: pd.DataFrame, training_df: pd.DataFrame, numeric, categorical=()
) -> np.ndarray:
    columns = []
    for name in numeric:
        mean = training_df[name].mean()
        scale = training_df[name].fillna(mean).std(ddof=0)
        columns.append(
            (df[name].fillna(mean) - mean) / scale
            if scale > 1e-12
            else np.zeros(len(df))
        )
    for name in categorical:
        columns += [
            df[name] == value for value in sorted(training_df[name].dropna().unique())
        ]
        if training_df[name].isna().any():
            columns.append(df[name].isna())
    return np.column_stack(columns).astype(float)


def _squared_distances(points: np.ndarray, centroids) -> np.ndarray:
    return np.square(points[:, None, :] - np.asarray(centroids)[None]).sum(axis=2)


def _total_sum_of_squares(points: np.ndarray) -> float:
    return np.square(points - points.mean(axis=0)).sum()


def _load_segment_features(source_dir: str) -> pd.DataFrame:
    return run_sql(get_sql_definition("segment_features"), source_dir).to_pandas()


@pytest.fixture(scope="module")
def trained(spark, odd_dir, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("model"))
    clusters_df = (
        segment_model_train(spark, odd_dir, warehouse_dir=model_dir)
        .toPandas()
        .set_index("centroid_id")
    )
    return (
        model_dir,
        clusters_df.sort_index(),
        Path(model_path(Warehouse(spark, model_dir))),
    )


def test_training_summary_matches_saved_centroids(odd_dir, trained):
    _, clusters_df, model_file = trained
    features_df = _load_segment_features(odd_dir).query("campaign_id == 5")
    points = _build_feature_matrix(features_df, features_df, NUMERIC, CATEGORICAL)
    distances = _squared_distances(
        points, json.loads(model_file.read_text())["centroids"]
    )
    by_cluster = features_df.assign(square=distances.min(axis=1)).groupby(
        distances.argmin(axis=1) + 1
    )

    assert len(features_df) >= 20 and len(clusters_df) >= 3
    assert clusters_df.segment_count.to_dict() == by_cluster.size().to_dict()
    np.testing.assert_allclose(
        clusters_df.within_ss, by_cluster.square.sum(), atol=1e-9
    )
    np.testing.assert_allclose(
        clusters_df.mean_total_campaign_cost, by_cluster.total_campaign_cost.mean()
    )
    assert clusters_df.within_ss.sum() <= 0.85 * _total_sum_of_squares(points)


def test_prediction_reuses_saved_model_or_trains_equivalent_model(
    spark, odd_dir, trained
):
    model_dir, clusters_df, model_file = trained
    original_mtime = model_file.stat().st_mtime_ns
    for warehouse_dir in (model_dir, None):
        predictions_df = segment_model_predict(
            spark, odd_dir, warehouse_dir=warehouse_dir
        ).toPandas()
        assert (
            predictions_df.groupby("centroid_id").size().to_dict()
            == clusters_df.segment_count.to_dict()
        )
    assert model_file.stat().st_mtime_ns == original_mtime


def test_ranks_all_centroids_by_distance_for_each_segment(spark, odd_dir, trained):
    model_dir, _, model_file = trained
    features_df = (
        _load_segment_features(odd_dir).query("campaign_id == 5").reset_index(drop=True)
    )
    points = _build_feature_matrix(features_df, features_df, NUMERIC, CATEGORICAL)
    distances = np.sqrt(
        _squared_distances(points, json.loads(model_file.read_text())["centroids"])
    )
    actual_df = segment_centroid_distances(
        spark, odd_dir, warehouse_dir=model_dir
    ).toPandas()
    actual_df = actual_df.merge(
        features_df.reset_index(), on=list(SEGMENT_COLUMNS)
    ).sort_values(["index", "closeness_rank"])
    np.testing.assert_array_equal(
        actual_df.centroid_id, distances.argsort(axis=1).ravel() + 1
    )
    np.testing.assert_allclose(
        actual_df.distance, np.sort(distances, axis=1).ravel(), atol=1e-7
    )


def test_upsert_scores_all_campaigns_in_training_feature_space_and_is_idempotent(
    spark, odd_dir, trained
):
    model_dir, _, model_file = trained
    for _ in range(2):
        assignments_df = segment_assignments_upsert(
            spark, odd_dir, history=SQL_DEFINITION_DATE_RANGE, warehouse_dir=model_dir
        ).toPandas()
    features_df = _load_segment_features(odd_dir)
    joined_df = features_df.merge(
        assignments_df,
        on=["campaign_id", *SEGMENT_COLUMNS],
        suffixes=("", "_stored"),
        validate="1:1",
    )
    points = _build_feature_matrix(
        joined_df, joined_df.query("campaign_id == 5"), NUMERIC, CATEGORICAL
    )
    distances = _squared_distances(
        points, json.loads(model_file.read_text())["centroids"]
    )

    assert len(joined_df) == len(features_df) == len(assignments_df)
    np.testing.assert_array_equal(joined_df.centroid_id, distances.argmin(axis=1) + 1)
    np.testing.assert_allclose(
        joined_df.distance, np.sqrt(distances.min(axis=1)), atol=1e-7
    )
    np.testing.assert_allclose(
        joined_df.baseline_revenue_stored, joined_df.baseline_revenue, atol=1e-7
    )


def test_more_clusters_explain_more_variance(spark, odd_dir):
    sweep_df = (
        segment_cluster_count_sweep(spark, odd_dir, history=SQL_DEFINITION_DATE_RANGE)
        .toPandas()
        .set_index("k")
        .sort_index()
    )
    features_df = _load_segment_features(odd_dir)
    assert list(sweep_df.index) == list(range(1, 9))
    assert (sweep_df.point_count == len(features_df)).all()
    assert (sweep_df.cluster_count <= sweep_df.index).all()
    np.testing.assert_allclose(
        sweep_df.total_ss,
        _total_sum_of_squares(
            _build_feature_matrix(features_df, features_df, NUMERIC, CATEGORICAL)
        ),
    )
    within_ss_ratio = sweep_df.within_ss / sweep_df.total_ss
    assert (
        within_ss_ratio[1] == 1
        and (within_ss_ratio.loc[2:] < 1).all()
        and (within_ss_ratio.loc[5:] <= 0.85).all()
    )


def test_seeded_training_is_independent_of_row_order(spark):
    rows = [(i, float(i * i % 97)) for i in range(200)]
    models = []
    for ordered_rows, num_partitions in ((rows, 1), (rows[::-1], 5)):
        with training_set(
            create_dataframe(spark, "id bigint, x double", ordered_rows).repartition(
                num_partitions
            ),
            ["id"],
            ["x"],
        ) as points:
            models.append(points.train(5, 1, RANDOM_START).centroids)
    np.testing.assert_allclose(*models)


@pytest.mark.parametrize("start", [RANDOM_START, SPREAD_START])
@pytest.mark.parametrize("positions", [[1.0], [None, None], [1.0, 1.0, 2.0]])
def test_one_centroid_per_distinct_point_when_k_exceeds_point_count(
    spark, start, positions
):
    df = create_dataframe(spark, "id bigint, x double", list(enumerate(positions)))
    with training_set(df, ["id"], ["x"]) as points:
        model = points.train(5, 1, start)
    assert len(model.centroids) == len(set(positions))
    assert values(model.assign(df), "distance") == [(0.0,)] * len(positions)


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_kmeans_with_fixed_initialization_matches_lloyds_algorithm(
    spark, request, tables
):
    source_dir = request.getfixturevalue(tables)
    buyers_df = (
        run_sql(get_sql_definition("shopping_habits"), source_dir)
        .to_pandas()
        .sort_values(["lines", "customer_id"])
    )
    points = np.stack(buyers_df.point)
    centroids = points[
        [(2 * centroid_id - 1) * len(points) // 10 for centroid_id in range(1, 6)]
    ]
    for _ in range(11):
        distances = _squared_distances(points, centroids)
        nearest = (distances <= distances.min(axis=1, keepdims=True) + 1e-9).argmax(
            axis=1
        )
        centroids = [
            points[nearest == i].mean(axis=0) if i in nearest else centroids[i]
            for i in range(5)
        ]

    actual_df = (
        customer_kmeans_fixed_start(spark, source_dir)
        .toPandas()
        .sort_values(["lines", "customer_id"])
    )
    columns = ["customer_id", "lines", "orders"]
    np.testing.assert_array_equal(actual_df[columns], buyers_df[columns])
    np.testing.assert_array_equal(actual_df.centroid_id, nearest + 1)
    np.testing.assert_allclose(
        actual_df.squared_distance, distances.min(axis=1), atol=1e-9
    )


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_response_clusters_are_compact_and_partitioned_by_centroid(
    spark, request, tables, warehouse_dir
):
    source_dir = request.getfixturevalue(tables)
    clustered_df = customer_response_clusters(
        spark, source_dir, warehouse_dir=warehouse_dir
    )
    assert_matches_sql_definition(
        clustered_df.drop("centroid_id"), "customer_response_profiles", source_dir
    )

    features_df = clustered_df.toPandas().assign(log_lines=lambda df: np.log(df.lines))
    points = _build_feature_matrix(
        features_df,
        features_df,
        ["log_lines", "campaign_share", "online_share", "age", "family_size"],
    )
    cluster_points = [
        points[features_df.centroid_id == centroid_id] for centroid_id in range(1, 6)
    ]
    nearest = (
        _squared_distances(
            points, [cluster.mean(axis=0) for cluster in cluster_points]
        ).argmin(axis=1)
        + 1
    )
    assert np.mean(nearest == features_df.centroid_id) >= 0.9
    assert sum(
        map(_total_sum_of_squares, cluster_points)
    ) <= 0.7 * _total_sum_of_squares(points)
    assert (
        len(
            list(
                Path(warehouse_dir).glob(
                    "customer_response_clusters.parquet/centroid_id=*"
                )
            )
        )
        == 5
    )
    assert Path(warehouse_dir, "models", "customer_clusters.json").exists()


def test_upsert_without_model_raises_and_writes_nothing(
    spark, make_sources, warehouse_dir
):
    source_dir = make_sources(dim_product=[product(1)], dwd_campaign=[planned(1, 1, 2)])
    with pytest.raises(InvalidInputError, match="no model"):
        segment_assignments_upsert(spark, source_dir, warehouse_dir=warehouse_dir)
    assert not Path(warehouse_dir).exists()


def test_clusters_by_date_uses_latest_active_campaign(
    spark, odd_dir, warehouse_dir, caplog
):
    actual_df = segment_clusters_by_date(
        spark, odd_dir, day=day(15), warehouse_dir=warehouse_dir
    ).toPandas()
    assert "[5, 4] all run" in caplog.text
    joined_df = (
        _load_segment_features(odd_dir)
        .query("campaign_id == 5")
        .merge(actual_df, on=["campaign_id", *SEGMENT_COLUMNS])
    )
    assert len(joined_df) == len(actual_df) >= 20
    for name in ("total_campaign_cost", "baseline_revenue"):
        np.testing.assert_allclose(
            joined_df[f"{name}_x"], joined_df[f"{name}_y"], atol=1e-7
        )
    (model_file,) = Path(warehouse_dir, "models").iterdir()
    points = _build_feature_matrix(actual_df, actual_df, NUMERIC, CATEGORICAL)
    distances = _squared_distances(
        points, json.loads(model_file.read_text())["centroids"]
    )
    np.testing.assert_array_equal(actual_df.centroid_id, distances.argmin(axis=1) + 1)
    assert actual_df.centroid_id.nunique() >= 3 and distances.min(
        axis=1
    ).sum() <= 0.85 * _total_sum_of_squares(points)


def test_clusters_by_date_uses_week_from_given_date_and_is_empty_without_campaign(
    spark, make_sources, caplog
):
    source_dir = make_sources(
        dim_product=[product(1)],
        dim_customer=[
            {
                "customer_id": 1,
                "age": 30,
                "is_vip_membership": 0,
                "family_size": 1,
                "occupation": "Cook",
            }
        ],
        dwd_campaign=[planned(1, 10, 12)],
        dwd_sale=[
            make_sale(day_number, items=2**i)
            for i, day_number in enumerate((9, 10, 11, 17, 18))
        ],
    )
    clustered_df = segment_clusters_by_date(spark, source_dir, day=day(11))
    assert values(
        clustered_df, "baseline_revenue", "campaign_revenue", "centroid_id"
    ) == [(10.0, 36.0 + 80, 1)]
    assert segment_clusters_by_date(spark, source_dir, day=day(13)).isEmpty()
    assert "no campaign runs on 2025-03-13" in caplog.text
