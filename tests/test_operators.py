"""Tests for the generic operators against brute-force reference implementations."""

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import asc_nulls_last, col

from shelflift.errors import InvalidInputError
from shelflift.operators.asof import asof_join
from shelflift.operators.feature_space import FeatureSpace
from shelflift.operators.intervals import interval_join
from shelflift.operators.joins import partitioned_cross_join
from shelflift.operators.keys import require_unique_ids
from shelflift.operators.least_squares import held_out_error, sum_products
from shelflift.operators.nearest import with_nearest, with_nearest_of_table
from shelflift.operators.numbering import with_global_row_number
from tests.support.tables import create_dataframe, values


def test_global_row_numbers_are_consecutive_with_duplicate_and_null_keys(spark):
    keys = [7] * 3000 + [None] * 10 + [i % 500 for i in range(3000)]
    df = create_dataframe(spark, "key bigint", [(key,) for key in keys]).repartition(8)
    numbered_df = with_global_row_number(df, asc_nulls_last("key"))
    sorted_keys = sorted(keys, key=lambda key: (key is None, key))
    assert values(numbered_df) == list(enumerate(sorted_keys, 1))


def test_asof_join_matches_brute_force(spark):
    rng = random.Random(1)

    def random_key_and_timestamp():
        return rng.choice([1, 1, 2, 3, None]), datetime(2025, 1, 1) + timedelta(
            minutes=20 * rng.randint(0, 250)
        )

    rows = [random_key_and_timestamp() for _ in range(400)]
    events = [(*random_key_and_timestamp(), rng.randint(0, 9)) for _ in range(300)] * 2
    joined_df = asof_join(
        create_dataframe(spark, "key bigint, at timestamp_ntz", rows),
        create_dataframe(spark, "key bigint, at timestamp_ntz, rank bigint", events),
        ["key"],
        "at",
    )
    expected = [
        (
            key,
            ts,
            max(
                (
                    e[1:]
                    for e in events
                    if key is not None and e[0] == key and e[1] <= ts
                ),
                default=None,
            ),
        )
        for key, ts in rows
    ]
    assert Counter(
        (row.key, row.at, row.event and tuple(row.event)) for row in joined_df.collect()
    ) == Counter(expected)


def test_interval_join_matches_brute_force(spark):
    rng = random.Random(8)

    def random_key_and_date():
        return rng.choice([1, 1, 2, None]), date(1970, 1, 1) + timedelta(
            rng.randint(-80, 80)
        )

    rows = [random_key_and_date() for _ in range(300)] * 2
    intervals = [
        (*random_key_and_date(), random_key_and_date()[1], interval_id)
        for interval_id in range(20)
    ]
    joined_df = interval_join(
        create_dataframe(spark, "key bigint, day date", rows),
        create_dataframe(
            spark, "key bigint, first date, last date, number bigint", intervals
        ),
        "key",
        "day",
        "first",
        "last",
        "left",
    )
    expected = [
        (key, day, interval_id)
        for key, day in rows
        for interval_id in [
            n
            for k, start, end, n in intervals
            if key and k == key and start <= day <= end
        ]
        or [None]
    ]
    assert Counter(values(joined_df)) == Counter(expected)


@pytest.mark.parametrize("size", [0, 1, 30])
def test_partitioned_cross_join_returns_each_pair_once(spark, size):
    right_df = spark.range(size).toDF("column")
    joined_df = partitioned_cross_join(
        spark.range(4).toDF("row"), right_df, "column", size
    )
    assert values(joined_df) == [
        (row, column) for row in range(4) for column in range(size)
    ]


@pytest.mark.parametrize(
    "ids, complaint",
    [([1, 2, 2], "things has the id 2 in 2 rows"), ([1, None], "null id")],
)
def test_duplicate_and_null_ids_are_rejected(spark, ids, complaint):
    tables = {
        "fine": spark.range(3),
        "things": create_dataframe(
            spark, "thing bigint", [(row_id,) for row_id in ids]
        ),
    }
    with pytest.raises(InvalidInputError, match=complaint):
        require_unique_ids(tables)


def test_ties_within_tolerance_resolve_to_smallest_centroid_id(spark):
    points_df = create_dataframe(spark, "point array<double>", [([0.0],)])
    centroids = {9: [1.0], 4: [-1.0 - 1e-10], 2: [1.5]}
    assert values(with_nearest(points_df, centroids), "centroid_id") == [(9,)]
    assert values(
        with_nearest(points_df, centroids, tie=1e-9), "centroid_id", "distance"
    ) == [(4, 1.0)]
    assert values(with_nearest(points_df, {}), "centroid_id", "distance") == [
        (None, None)
    ]


@pytest.mark.parametrize("block_size", [7, 100])
def test_nearest_centroid_matches_brute_force_across_block_sizes(spark, block_size):
    rng = random.Random(2)
    points, centroids = (
        [
            (i, [float(rng.randint(0, 6)), float(rng.randint(0, 6))])
            for i in range(count)
        ]
        for count in (80, 40)
    )
    nearest_df = with_nearest_of_table(
        create_dataframe(spark, "id bigint, point array<double>", points),
        "id",
        create_dataframe(
            spark, "centroid_id bigint, position array<double>", centroids
        ),
        tie=1e-9,
        block_size=block_size,
    )
    expected = [
        (
            point_id,
            *min(
                (round(math.dist(point, position), 6), centroid_id)
                for centroid_id, position in centroids
            ),
        )
        for point_id, point in points
    ]
    assert values(nearest_df, "id", "distance", "centroid_id") == expected


def test_feature_space_imputes_scales_and_one_hot_encodes(spark):
    schema = "size double, fixed double, blank double, kind string"
    train_df = create_dataframe(
        spark,
        schema,
        [(-3.0, 0.1, None, "b"), (None, 0.1, None, None), (3.0, 0.1, None, "a")],
    )
    feature_space = FeatureSpace.fit(train_df, ["size", "fixed", "blank"], ["kind"])
    unseen_df = create_dataframe(spark, schema, [(0.0, 5.0, 5.0, "c")])
    z_score = math.sqrt(1.5)
    expected = [
        [-z_score, 0, 0, 0, 1, 0],
        [0, 0, 0, 0, 0, 1],
        [z_score, 0, 0, 1, 0, 0],
        [0, 0, 0, 0, 0, 0],
    ]
    encoded_rows = feature_space.encode(train_df.union(unseen_df)).collect()
    np.testing.assert_allclose(
        [
            [*row.point, *(index in row.ones for index in (3, 4, 5))]
            for row in encoded_rows
        ],
        expected,
    )
    np.testing.assert_allclose(
        [
            row.features
            for row in feature_space.vectors(feature_space.encode(train_df)).collect()
        ],
        expected[:3],
    )


def test_feature_space_supports_high_cardinality_categories(spark):
    df = spark.range(120_000).selectExpr("double(id) AS size", "string(id) AS kind")
    feature_space = FeatureSpace.fit(df, ["size"], ["kind"])
    (vector,) = feature_space.vectors(feature_space.encode(df)).first()
    assert (len(vector), len(vector.values)) == (120_001, 2)


def test_least_squares_fit_and_held_out_error_match_numpy(spark):
    rng = np.random.default_rng(3)
    x = np.column_stack(
        [rng.normal(size=200) * 1e4, rng.normal(size=200) * 1e-3, np.zeros(200)]
    )
    y = x @ [0.002, 500.0, 0.0] + rng.normal(size=200)
    fold_ids = np.arange(200) % 2
    df = create_dataframe(
        spark,
        "a double, b double, c double, y double, half bigint",
        list(zip(*x.T, y, fold_ids)),
    )
    folds = sum_products(df, ["a", "b", "c"], "y", col("half"))

    np.testing.assert_allclose(
        (folds[0] + folds[1]).coefficients(), np.linalg.lstsq(x, y)[0], atol=1e-7
    )
    residuals = [
        y[fold_ids == k]
        - x[fold_ids == k] @ np.linalg.lstsq(x[fold_ids != k], y[fold_ids != k])[0]
        for k in (0, 1)
    ]
    assert held_out_error(folds) == pytest.approx(
        np.sqrt(np.mean(np.square(residuals)))
    )
