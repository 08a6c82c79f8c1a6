"""Tests for the daily layers: hand-calculated results and consistency across build methods."""

import pytest

from shelflift.errors import InvalidInputError
from shelflift.functions.dates import DayRange
from shelflift.layers.combined import campaign_cost_sale_product_daily, combine_sources
from shelflift.layers.costs import (
    budget_attribution_daily,
    campaign_cost_product_daily,
    campaign_cost_product_trailing,
)
from shelflift.layers.sales import sale_customer_product_daily
from shelflift.quality.reconciliation import revenue_reconciliation
from shelflift.sources.raw import Sources
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    ad,
    list_data_files,
    day,
    entry,
    planned,
    product,
    make_sale,
    values,
)


def test_duplicate_dimension_id_fails_sales_layer_before_write(
    spark, make_sources, warehouse_dir
):
    source_dir = make_sources(
        dwd_sale=[make_sale(1)], dim_product=[product(1), product(1, 12.0)]
    )
    with pytest.raises(InvalidInputError, match="dim_product has the id 1"):
        sale_customer_product_daily(spark, source_dir, warehouse_dir=warehouse_dir)
    assert not list_data_files(warehouse_dir)


def test_spend_is_divided_by_mean_list_length_across_activities(spark, make_sources):
    budget_log = [
        entry(1, 100, [1], product_list_len=10),
        entry(1, 60, [1], product_list_len=30, activity="Digital Push"),
    ]
    costs_df = budget_attribution_daily(spark, make_sources(budget_log=budget_log))
    assert values(costs_df, "cost_flyer", "cost_push", "cost_loyalty") == [
        (5.0, 3.0, 0.0)
    ]


def test_ads_require_matching_agency_budget_entry_and_fan_out_its_costs(
    spark, make_sources
):
    source_dir = make_sources(
        dwd_campaign=[planned(1, 1, 2)],
        budget_log=[entry(1, 8, [1])],
        dwd_ads=[
            ad(1, 1.0),
            ad(1, 2.0, ad_group=2),
            ad(1, 4.0, agency_or_specialist="south"),
            ad(2, 16.0),
        ],
    )
    costs_df = campaign_cost_product_daily(spark, source_dir)
    assert values(costs_df, "date", "ad_group", "cost_flyer", "cost_ad_total") == [
        (day(1), 1, 8.0, 1.0),
        (day(1), 2, 8.0, 2.0),
        (day(2), None, None, None),
    ]


def test_trailing_costs_look_back_before_report_date_range(spark, make_sources):
    source_dir = make_sources(
        dwd_campaign=[planned(1, 1, 2)],
        budget_log=[entry(1, 1, [1]), entry(2, 2, [1]), entry(3, 4, [1])],
    )
    report_df = campaign_cost_product_trailing(
        spark, source_dir, days=DayRange(day(2), day(9)), lookback=3
    )
    # On day 3 the campaign lies strictly inside the lookback window, so that day is not reported.
    assert values(report_df, "date", "cost_flyer") == [
        (day(2), 3.0),
        (day(4), 7.0),
        (day(5), 6.0),
    ]


def test_combined_layer_is_dense_and_repeats_costs_per_purchase_type(
    spark, make_sources
):
    source_dir = make_sources(
        dim_product=[product(1), product(2, 3.0)],
        dwd_sale=[
            make_sale(1, 1, 2),
            make_sale(1, 1, 5, purchase_type="online"),
            make_sale(1, 99),
        ],
        dwd_campaign=[planned(1, 1, 1)],
        budget_log=[entry(1, 8, [1])],
    )
    combined_df = campaign_cost_sale_product_daily(
        spark, source_dir, days=DayRange.single(day(1))
    )
    assert values(
        combined_df,
        "product_id",
        "purchase_type",
        "total_price",
        "total_discount_price",
        "cost_flyer",
    ) == [
        (1, "instore", 20.0, 18.0, 8.0),
        (1, "online", 50.0, 45.0, 8.0),
        (2, None, 0.0, None, None),
    ]


def test_incremental_build_from_stored_layers_matches_full_build_from_sources(
    spark, odd_dir, warehouse_dir
):
    date_range = DayRange(day(19), day(20))
    for build_layer in (sale_customer_product_daily, campaign_cost_product_daily):
        first_day_df, second_day_df = (
            build_layer(spark, odd_dir, days=batch, warehouse_dir=warehouse_dir)
            for batch in date_range.split(1)
        )
        assert_same_rows(
            first_day_df.union(second_day_df),
            build_layer(spark, odd_dir, days=date_range),
        )
    combined_df = campaign_cost_sale_product_daily(
        spark, odd_dir, days=date_range, layers_dir=warehouse_dir
    )
    assert_same_rows(combined_df, combine_sources(Sources(spark, odd_dir), date_range))


def test_price_change_does_not_restate_stored_sales(spark, make_sources, warehouse_dir):
    sales = [make_sale(1, 1, 2), make_sale(1, 2, None)]
    original_dir = make_sources(
        dim_product=[product(1), product(2, None)], dwd_sale=sales
    )
    for build_layer in (sale_customer_product_daily, campaign_cost_product_daily):
        build_layer(spark, original_dir, warehouse_dir=warehouse_dir)
    repriced_dir = make_sources(
        dim_product=[product(product_id, 99.0) for product_id in (1, 2, 3)],
        dwd_sale=sales,
    )
    combined_df = campaign_cost_sale_product_daily(
        spark, repriced_dir, layers_dir=warehouse_dir, warehouse_dir=warehouse_dir
    )
    assert values(combined_df, "product_id", "retail_price", "total_price") == [
        (1, 10, 20),
        (2, 99, 0),
        (3, 99, 0),
    ]
    assert values(
        revenue_reconciliation(spark, repriced_dir, layers_dir=warehouse_dir),
        "is_equal",
    ) == [(True,)]


def test_dense_table_requires_date_range_when_sales_are_empty(spark, empty_dir):
    with pytest.raises(InvalidInputError, match="days to work on"):
        campaign_cost_sale_product_daily(spark, empty_dir)
