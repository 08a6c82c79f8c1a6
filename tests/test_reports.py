"""Tests for campaign reports: hand-calculated results and consistency across build options."""

import pyarrow.compute as pc
import pytest

from shelflift.definitions import get_sql_definition
from shelflift.functions.dates import DayRange
from shelflift.ingest.csv_loads import export_table
from shelflift.layers.combined import campaign_cost_sale_product_daily
from shelflift.layers.sales import sale_customer_product_daily
from shelflift.plans.adhoc import sql_query
from shelflift.quality.reconciliation import revenue_reconciliation, rows_by_campaign
from shelflift.reports.product_rows import campaign_product_cost
from shelflift.reports.products import campaign_product_report
from shelflift.reports.summary import (
    CAMPAIGN_REPORT,
    campaign_report,
    campaign_report_single_count,
)
from shelflift.reports.windows import campaign_windows
from shelflift.segments.features import segment_features
from shelflift.sources.warehouse import Warehouse
from tests.support.compare import (
    assert_matches_sql_definition,
    assert_same_rows,
    run_sql,
)
from tests.support.jobs import SQL_DEFINITION_DATE_RANGE
from tests.support.tables import day, entry, planned, product, make_sale, values

METRIC_COLUMNS = (
    "is_halo_effect",
    "cost_flyer",
    "baseline_revenue",
    "campaign_revenue",
    "estimated_incremental_revenue",
)


@pytest.fixture(scope="module")
def shop(make_sources):
    """Create sources where product 1 is promoted, 2 shares its brand, 3 shares its category and 4 is unrelated.

    Each product is priced at 10 and sells one unit in store before, during and after the campaign.
    """
    attributes = [("a", "x"), ("a", "y"), ("b", "x"), ("b", "y")]
    sales = [
        make_sale(day_number, product_id)
        for day_number in (9, 10, 12)
        for product_id in (1, 2, 3, 4)
    ]
    return make_sources(
        dim_product=[
            product(n, brand=brand, category=category)
            for n, (brand, category) in enumerate(attributes, 1)
        ],
        dwd_sale=[*sales, make_sale(10, 1, 100, purchase_type="online")],
        dwd_campaign=[planned(1, 10, 11), planned(2, 40, 41, 4)],
        budget_log=[entry(10, 6, [1])],
    )


@pytest.fixture(scope="module")
def stored_layers(spark, odd_dir, tmp_path_factory):
    layers_dir = str(tmp_path_factory.mktemp("layers"))
    sale_customer_product_daily(spark, odd_dir, warehouse_dir=layers_dir)
    campaign_cost_sale_product_daily(
        spark, odd_dir, days=SQL_DEFINITION_DATE_RANGE, warehouse_dir=layers_dir
    )
    return layers_dir


def test_baseline_window_is_one_day_longer_than_post_window(spark, shop):
    windows_df = campaign_windows(spark, shop, window_length=3).filter(
        "campaign_id = 1"
    )
    assert values(
        windows_df, "baseline_start", "baseline_end", "post_start", "post_end"
    ) == [(day(5), day(9), day(10), day(13))]


def test_product_cost_sets_halo_flags_and_counts_cost_once_across_purchase_types(
    spark, shop
):
    costs_df = campaign_product_cost(spark, shop, campaign_ids=[1])
    assert values(
        costs_df,
        "product_id",
        "is_brand_halo_effect",
        "is_category_halo_effect",
        "cost_flyer",
    ) == [
        (1, 1, 1, 6.0),
        (2, 1, 0, None),
        (3, 0, 1, None),
        (4, 0, 0, None),
    ]


def test_totals_double_count_campaign_product_except_in_single_count_report(
    spark, shop
):
    assert values(campaign_report(spark, shop, campaign_ids=[1]), *METRIC_COLUMNS) == [
        ("0", 6.0, 10.0, 9.0, 2.0),
        ("1", 6.0, 40.0, 9.0 + 3 * 20, 2.0),
        ("all", 6.0, 50.0, 9.0 + 4 * 20, 2.0),
    ]
    assert values(
        campaign_report_single_count(spark, shop, campaign_ids=[1]), *METRIC_COLUMNS
    ) == [
        ("0", 6.0, 10.0, 9.0, 2.0),
        ("1", 6.0, 30.0, 9.0 + 2 * 20, 2.0),
        ("all", 6.0, 40.0, 9.0 + 3 * 20, 2.0),
    ]


def test_rerun_overwrites_campaign_rows_and_append_adds_rows(
    spark, shop, warehouse_dir
):
    table = Warehouse(spark, warehouse_dir).table(CAMPAIGN_REPORT)
    campaign_report(spark, shop, warehouse_dir=warehouse_dir)
    short_window_df = campaign_report(
        spark, shop, campaign_ids=[1], window_length=1, warehouse_dir=warehouse_dir
    )
    assert values(short_window_df, "campaign_revenue") == [(9.0,), (29.0,), (39.0,)]
    campaign_report(
        spark, shop, campaign_ids=[2], warehouse_dir=warehouse_dir, append=True
    )
    assert values(table.count_rows(table.read())) == [(1, 3), (2, 6)]


def test_report_with_limited_history_can_be_queried_and_exported_by_name(
    spark, shop, warehouse_dir
):
    report_df = campaign_report(
        spark, shop, history=DayRange(day(1), day(11)), warehouse_dir=warehouse_dir
    )
    statement = "SELECT campaign_revenue, product_id FROM campaign_report JOIN dwd_campaign USING (campaign_id)"
    result_df = sql_query(spark, shop, statement=statement, layers_dir=warehouse_dir)
    assert values(result_df) == [(9.0, 1), (29.0, 1), (39.0, 1)]
    assert_same_rows(
        export_table(spark, warehouse_dir, table_name="campaign_report"), report_df
    )


@pytest.mark.parametrize(
    "report, campaign_ids",
    [
        (campaign_report, [5]),
        (campaign_report, [10, 404]),
        (campaign_product_report, [1, 6]),
    ],
)
def test_report_for_selected_campaigns_matches_filtered_full_report(
    spark, odd_dir, report, campaign_ids
):
    full_report = run_sql(get_sql_definition(report.__name__), odd_dir)
    id_column = "campaign_id" if report is campaign_report else "report_campaign_id"
    expected = full_report.filter(pc.field(id_column).isin(campaign_ids))
    assert_same_rows(
        report(
            spark, odd_dir, campaign_ids=campaign_ids, history=SQL_DEFINITION_DATE_RANGE
        ),
        expected,
    )


@pytest.mark.parametrize(
    "job", [campaign_report, revenue_reconciliation, segment_features]
)
def test_stored_layers_give_same_result_as_sources(spark, odd_dir, stored_layers, job):
    assert_matches_sql_definition(
        job(spark, odd_dir, layers_dir=stored_layers), job.__name__, odd_dir
    )


def test_logs_dates_missing_from_stored_layer(spark, odd_dir, stored_layers, caplog):
    campaign_product_cost(spark, odd_dir, campaign_ids=[9], layers_dir=stored_layers)
    assert "lacks 9 of the days 2025-04-06..2025-05-04" in caplog.text


def test_product_report_and_row_counts_from_stored_layers_match_sql(
    spark, odd_dir, empty_dir, stored_layers
):
    report_df = campaign_product_report(
        spark, odd_dir, layers_dir=stored_layers, warehouse_dir=stored_layers
    )
    assert_matches_sql_definition(report_df, "campaign_product_report", odd_dir)
    assert_matches_sql_definition(
        rows_by_campaign(spark, empty_dir, layers_dir=stored_layers),
        "rows_by_campaign",
        odd_dir,
    )


def test_reports_campaigns_from_any_year_by_default(spark, make_sources):
    plan = [planned(1, 100, 101), planned(2, -2000, -1999)]
    source_dir = make_sources(
        dim_product=[product(1)],
        dwd_campaign=plan,
        dwd_sale=[make_sale(99), make_sale(100), make_sale(-2000)],
    )
    non_halo_df = campaign_report(spark, source_dir).filter("is_halo_effect = '0'")
    assert values(
        non_halo_df, "campaign_id", "baseline_revenue", "campaign_revenue"
    ) == [(1, 10.0, 9.0), (2, None, 9.0)]
    assert values(
        segment_features(spark, source_dir), "campaign_id", "baseline_revenue"
    ) == [(1, 10.0), (2, None)]


@pytest.mark.parametrize("limited_by", ["history", "layers_dir"])
def test_campaign_outside_date_range_keeps_stored_rows_and_logs_warning(
    spark, shop, tmp_path, caplog, limited_by
):
    output_dir = str(tmp_path)
    days = DayRange(day(1), day(20))
    campaign_cost_sale_product_daily(spark, shop, days=days, warehouse_dir=output_dir)
    rows_before = values(campaign_report(spark, shop, warehouse_dir=output_dir))
    campaign_report(
        spark,
        shop,
        warehouse_dir=output_dir,
        **{limited_by: days if limited_by == "history" else output_dir}
    )
    assert (
        values(Warehouse(spark, output_dir).table(CAMPAIGN_REPORT).read())
        == rows_before
    )
    assert "figures cover fewer days" in caplog.text
