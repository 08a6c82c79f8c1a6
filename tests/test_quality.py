"""Tests for data quality checks against hand-calculated results."""

from shelflift.functions.dates import DayRange
from shelflift.quality.reconciliation import (
    reconcile_revenue,
    revenue_gap_by_product,
    revenue_reconciliation,
)
from shelflift.quality.sales import accepted_sales, quarantined_sales, sale_validation
from shelflift.sources.warehouse import Warehouse
from tests.support.tables import (
    day,
    create_dataframe,
    planned,
    product,
    make_sale,
    values,
)


def test_overlapping_campaigns_fail_reconciliation_with_excess_revenue(
    spark, make_sources
):
    source_dir = make_sources(
        dim_product=[product(1)],
        dwd_sale=[make_sale(1), make_sale(2)],
        dwd_campaign=[planned(1, 1, 2), planned(2, 2, 3)],
    )
    reconciliation_df = revenue_reconciliation(
        spark, source_dir, days=DayRange(day(1), day(3))
    )
    assert [tuple(row) for row in reconciliation_df.collect()] == [
        (day(1), 9.0, 10.0, 10.0, True),
        (day(2), 18.0, 20.0, 10.0, False),
        (day(3), 0.0, 0.0, None, False),
    ]
    assert values(
        revenue_gap_by_product(spark, source_dir), "date", "excess_revenue"
    ) == [(day(2), 10.0)]


def test_reconciliation_avoids_floating_point_drift_on_large_totals(spark):
    sales_df = spark.range(0, 100_001, 1, 1).selectExpr(
        "DATE '2025-03-01' AS date", "IF(id = 0, 1e12, 0.01D) total_price"
    )
    combined_df = create_dataframe(
        spark,
        "date date, total_price double, total_discount_price double",
        [(day(1), 1e12 + 1000, None)],
    )
    assert abs(sales_df.groupBy().sum("total_price").first()[0] - (1e12 + 1000)) > 0.005
    assert values(reconcile_revenue(combined_df, sales_df), "is_equal") == [(True,)]


def test_revalidation_releases_priced_sales_from_quarantine_without_duplicates(
    spark, make_sources, warehouse_dir
):
    tables = {
        "dwd_sale": [
            make_sale(1, 1, -1, customer_id=None),
            make_sale(1, 2),
            make_sale(2, 2),
            make_sale(2, 1, 0, store_id=9),
        ],
        "dim_store": [{"store_id": 1}],
        "dim_customer": [{"customer_id": 1}],
    }
    sale_validation(
        spark,
        make_sources(dim_product=[product(1)], **tables),
        warehouse_dir=warehouse_dir,
    )
    corrected_dir = make_sources(dim_product=[product(1), product(2)], **tables)
    sale_validation(
        spark, corrected_dir, days=DayRange.single(day(1)), warehouse_dir=warehouse_dir
    )

    accepted_df, quarantined_df = (
        read_sales(Warehouse(spark, warehouse_dir))
        for read_sales in (accepted_sales, quarantined_sales)
    )
    assert values(accepted_df, "sale_date", "product_id") == [(day(1), 1), (day(1), 2)]
    assert values(quarantined_df, "sale_date", "verdict") == [
        (day(2), "bad_product"),
        (day(2), "bad_quantity"),
    ]
