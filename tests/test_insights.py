"""Tests for dashboard analyses against hand-calculated results."""

from shelflift.functions.dates import DayRange
from shelflift.insights.ads import ad_metrics
from shelflift.insights.budgets import campaign_catalog, campaign_real_spend
from shelflift.insights.stock import closing_stock
from shelflift.insights.stores import sales_by_day_type
from shelflift.reports.windows import campaign_windows
from tests.support.tables import (
    ad,
    day,
    create_dataframe,
    planned,
    product,
    make_sale,
    values,
)


def test_stock_is_floored_at_zero_and_equals_opening_stock_on_days_without_sales(
    spark, make_sources, tmp_path
):
    opening_path = str(tmp_path / "opening")
    create_dataframe(
        spark, "product_id bigint, opening_stock bigint", [(1, 10), (2, 0), (3, 4)]
    ).write.parquet(opening_path)
    sales = [
        make_sale(1, 1, 8),
        make_sale(1, 1, 7),
        make_sale(1, 3, -1),
        make_sale(2, 3, -2),
        make_sale(2, 9),
        make_sale(3, 1),
        make_sale(2, 1, None),
    ]
    source_dir = make_sources(
        dim_store=[{"store_id": 1}, {"store_id": 2}], dwd_sale=sales
    )
    assert values(
        closing_stock(
            spark, source_dir, opening_path=opening_path, days=DayRange(day(1), day(2))
        )
    ) == [
        (1, 1, 15, 0, 5.0, 10, 1),
        (1, 2, 0, 0, 0.0, 0, 2),
        (1, 3, -3, 5, 5.5, 6, 0),
        (2, 1, 0, 10, 10.0, 10, 0),
        (2, 2, 0, 0, 0.0, 0, 2),
        (2, 3, 0, 4, 4.0, 4, 0),
    ]


def test_cost_per_click_is_clamped_and_rounded_half_up(spark, make_sources):
    costs_and_clicks = [(0.29, 2), (0.01, 2), (1e30, 2), (1.0, 0), (None, 2)]
    ads = [
        ad(day_number, cost, clicks=clicks)
        for day_number, (cost, clicks) in enumerate(costs_and_clicks)
    ]
    metrics_df = ad_metrics(spark, make_sources(dwd_ads=ads))
    assert [
        row[1:] for row in values(metrics_df, "date", "bounded_cpc", "bounded_cost")
    ] == [
        (0.15, 0.29),
        (0.1, 0.2),
        (0.3, 0.6),
        (None, None),
        (None, None),
    ]


def test_holidays_are_configurable(spark, make_sources):
    source_dir = make_sources(dwd_sale=[make_sale(1), make_sale(2)])
    assert values(
        sales_by_day_type(spark, source_dir, holidays=[]), "day_type", "orders"
    ) == [("weekend", 2)]
    assert values(
        sales_by_day_type(spark, source_dir, holidays=[day(2)]), "day_type"
    ) == [("holiday",), ("weekend",)]


def test_conflicting_campaign_attributes_resolve_to_minimum(spark, make_sources):
    plan_rows = [
        planned(1, 2, 5, 1, approved_budget=70),
        planned(1, 1, 9, 2, campaign_type="Clearance"),
    ]
    source_dir = make_sources(
        dwd_campaign=plan_rows, dim_product=[product(1, brand="élan HOME")]
    )
    assert values(campaign_windows(spark, source_dir), "start_date", "end_date") == [
        (day(1), day(5))
    ]
    assert values(campaign_real_spend(spark, source_dir), "approved_budget") == [(70,)]
    assert values(campaign_catalog(spark, source_dir), "campaign_label") == [
        ("Clearance Élan home",)
    ]
