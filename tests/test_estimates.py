"""Tests comparing sketch-based estimates with exact results."""

import math

import pytest

from shelflift.definitions import get_sql_definition
from shelflift.functions.dates import DayRange
from shelflift.insights.audiences import campaign_reach_approx
from shelflift.insights.orders import QUANTILES, order_value_quantiles_approx
from shelflift.insights.stores import (
    estimate_trailing_buyers,
    build_buyer_sketches,
    trailing_buyers_approx,
)
from tests.support.compare import run_sql
from tests.support.tables import day, make_sale, values


@pytest.fixture(params=["odd_dir", "medium_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def _join_with_exact_results(estimates_df, definition_name, source_dir, join_keys):
    actual_df = estimates_df.toPandas()
    exact_df = run_sql(get_sql_definition(definition_name), source_dir).to_pandas()
    joined_df = actual_df.merge(
        exact_df, on=join_keys, suffixes=("", "_exact"), validate="1:1"
    )
    assert len(joined_df) == len(actual_df) == len(exact_df) > 0
    return joined_df


def _assert_close(joined_df, column, abs_tolerance):
    exact = joined_df[f"{column}_exact"]
    assert (
        (joined_df[column] - exact).abs() <= (0.05 * exact).clip(lower=abs_tolerance)
    ).all()


def test_campaign_reach(spark, source_dir):
    estimates_df = campaign_reach_approx(spark, source_dir)
    joined_df = _join_with_exact_results(
        estimates_df, "campaign_reach_exact", source_dir, ["campaign_id", "period"]
    )
    assert (joined_df.lines == joined_df.lines_exact).all()
    _assert_close(joined_df, "customers", 3)
    _assert_close(joined_df, "orders", 3)


def test_trailing_buyers(spark, source_dir):
    estimates_df = trailing_buyers_approx(spark, source_dir)
    joined_df = _join_with_exact_results(
        estimates_df, "trailing_buyers_exact", source_dir, ["store_id", "date"]
    )
    _assert_close(joined_df, "day_customers", 2)
    _assert_close(joined_df, "trailing_customers", 2)


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    sales_df = spark.range(600_000).selectExpr(
        "1L AS store_id",
        "date_add(DATE '2025-03-01', int(id div 200000)) AS date",
        "id % 300000 AS customer_id",
    )
    sketches_df = build_buyer_sketches(sales_df)
    assert max(len(row.buyers) for row in sketches_df.collect()) < 9000
    trailing_counts = [
        count
        for _, count in values(
            estimate_trailing_buyers(sketches_df), "date", "trailing_customers"
        )
    ]
    assert trailing_counts == pytest.approx([200_000, 300_000, 300_000], rel=0.05)


def test_trailing_window_uses_stored_sketches_for_earlier_days(
    spark, make_sources, warehouse_dir
):
    trailing_buyers_approx(
        spark,
        make_sources(dwd_sale=[make_sale(1), make_sale(1, customer_id=2)]),
        warehouse_dir=warehouse_dir,
    )
    incremental_dir = make_sources(dwd_sale=[make_sale(8), make_sale(8, customer_id=3)])
    trailing_df = trailing_buyers_approx(
        spark,
        incremental_dir,
        days=DayRange.single(day(8)),
        warehouse_dir=warehouse_dir,
    )
    assert values(trailing_df) == [(1, day(8), 2, 3)]


def test_order_value_quantiles(spark, source_dir):
    estimates_df = order_value_quantiles_approx(spark, source_dir)
    for group in _join_with_exact_results(
        estimates_df, "sorted_order_values", source_dir, ["month", "campaign_day"]
    ).itertuples():
        count = len(group.order_values)
        assert group.orders == count
        for name, quantile in QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = math.ceil((quantile + 0.01) * count)
            assert (
                group.order_values[min_rank - 1]
                <= getattr(group, name)
                <= group.order_values[max_rank - 1]
            )
