"""Tests for the physical plan properties that let jobs scale to large, skewed tables."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from shelflift.functions.dates import DayRange
from shelflift.insights.baskets import basket_product_pairs
from shelflift.insights.halo import campaign_halo_breakdown
from shelflift.insights.lift import campaign_lift_by_store, campaign_top_products
from shelflift.insights.orders import order_summary
from shelflift.layers.combined import campaign_cost_sale_product_daily, combine_sources
from shelflift.layers.costs import campaign_cost_product_trailing
from shelflift.layers.dimensions import with_prices
from shelflift.layers.offers import sale_campaign_discount, with_campaigns
from shelflift.layers.sales import sale_customer_product_daily
from shelflift.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    lookup_join,
)
from shelflift.operators.numbering import with_global_row_number
from shelflift.quality.overlaps import campaign_overlap_check
from shelflift.quality.reconciliation import count_combined_rows, revenue_reconciliation
from shelflift.quality.sales import sale_preview
from shelflift.reports.facts import ReportFacts
from shelflift.reports.products import campaign_product_report_zero_filled
from shelflift.segments.features import segment_features
from shelflift.session import apply_default_settings
from shelflift.sources.raw import Sources
from shelflift.sources.schemas import TableSpec
from shelflift.sources.warehouse import Warehouse
from shelflift.stock.shortages import campaign_stock_shortage
from shelflift.streaming.web import join_items_to_orders
from shelflift.web.attribution import product_view_attribution
from shelflift.web.sessions import web_sessions
from shelflift.web.traffic import traffic_product_views
from tests.support.compare import assert_same_rows
from tests.support.tables import list_data_files, day

# These thresholds make Spark plan a few megabytes as it would plan terabytes with the defaults.
NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def _plan(df: DataFrame) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _get_final_plan(df: DataFrame) -> str:
    df.collect()
    return _plan(df)


@pytest.fixture(scope="module")
def cluster(spark):
    session = apply_default_settings(spark.newSession())
    for key, value in {
        **NO_BROADCAST_OR_COALESCE_CONF,
        "spark.sql.maxMetadataStringLength": "1000",
    }.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="module")
def lopsided_lines(cluster):
    """Return skewed order lines where product 1 accounts for a third of the rows."""
    return cluster.range(0, 240_000, 1, 8).selectExpr(
        "xxhash64(id) AS order_id",
        "IF(id % 3 = 0, 1, id % 1000) AS product_id",
        "DATE '2025-03-20' AS date",
        "1L AS number_of_items",
    )


@pytest.mark.parametrize(
    "job",
    [
        sale_campaign_discount,
        campaign_cost_product_trailing,
        revenue_reconciliation,
        campaign_product_report_zero_filled,
        segment_features,
        campaign_overlap_check,
        campaign_halo_breakdown,
        campaign_lift_by_store,
        order_summary,
        product_view_attribution,
        basket_product_pairs,
        campaign_stock_shortage,
        web_sessions,
    ],
)
def test_plans_avoid_nested_loops_broadcasts_single_partitions_and_python_udfs(
    cluster, odd_dir, job
):
    assert not re.findall(
        "NestedLoop|Cartesian|Broadcast|SinglePartition|Python|Pandas",
        _plan(job(cluster, odd_dir)),
    )


@pytest.mark.parametrize(
    "job", [sale_customer_product_daily, campaign_cost_sale_product_daily]
)
def test_layers_match_with_auto_broadcast_disabled(spark, cluster, odd_dir, job):
    days = DayRange(day(19), day(20))
    assert_same_rows(job(cluster, odd_dir, days=days), job(spark, odd_dir, days=days))


def test_skew_join_applies_when_aggregating_by_join_key(lopsided_lines):
    counts_df = lopsided_lines.groupBy("product_id").count()
    joined_df = (
        lookup_join(lopsided_lines, counts_df, "product_id")
        .groupBy("product_id")
        .agg(F.max("order_id"), F.max("count"))
    )
    assert "skew=true" in _get_final_plan(joined_df)


def test_skew_join_applies_to_both_product_joins(cluster, odd_dir, lopsided_lines):
    sources = Sources(cluster, odd_dir)
    enriched_df = with_campaigns(
        with_prices(lopsided_lines, sources.products), sources.plan
    )
    plan = _get_final_plan(
        enriched_df.agg(F.max("order_id"), F.sum("total_price"), F.sum("discount"))
    )
    assert plan.count("SortMergeJoin(skew=true)") == 2


def test_skewed_partition_is_written_by_multiple_tasks(
    cluster, lopsided_lines, warehouse_dir
):
    table = Warehouse(cluster, warehouse_dir).table(
        TableSpec("orders", "order_id bigint, part bigint", "part")
    )
    table.replace(lopsided_lines.selectExpr("order_id", "least(product_id, 2) AS part"))
    assert len(list_data_files(f"{table.path}/part=1")) > 1


def test_global_row_number_spreads_duplicate_rows_across_partitions(lopsided_lines):
    numbered_df = with_global_row_number(
        lopsided_lines.select("product_id"), "product_id"
    )
    assert (
        numbered_df.where("product_id = 1")
        .select(spark_partition_id())
        .distinct()
        .count()
        > 1
    )


def test_derived_table_is_broadcast_only_within_row_limit(spark):
    df, at_limit_df, over_limit_df = (
        spark.range(size) for size in (100, MAX_BROADCAST_ROWS, MAX_BROADCAST_ROWS + 1)
    )
    assert "BroadcastHashJoin" in _plan(
        lookup_join(df, broadcast_if_small(at_limit_df), "id")
    )
    assert "SortMergeJoin" in _plan(
        lookup_join(df, broadcast_if_small(over_limit_df), "id")
    )
    assert "SortMergeJoin" in _plan(
        lookup_join(df, broadcast_if_small(at_limit_df, MAX_BROADCAST_ROWS + 1), "id")
    )


def test_scans_use_predicate_pushdown_and_column_pruning(cluster, odd_dir):
    single_day_plan = _plan(
        combine_sources(Sources(cluster, odd_dir), DayRange.single(day(20)))
    )
    assert "GreaterThanOrEqual(sale_date,2025-03-20)" in single_day_plan
    assert single_day_plan.count("GreaterThanOrEqual(date,2025-03-20)") == 2
    assert (
        "struct<sale_date:date,product_id:bigint,number_of_items:bigint,purchase_type:string>"
        in single_day_plan
    )
    views_plan = _plan(traffic_product_views(cluster, odd_dir))
    assert (
        "GreaterThanOrEqual(created_at,2025-01-01T00:00)" in views_plan
        and "EqualTo(event_type,product)" in views_plan
    )
    assert "GreaterThanOrEqual(sale_date,2025-02-20)" in _plan(
        segment_features(cluster, odd_dir, campaign_ids=[5])
    )


def test_top_n_limit_is_applied_per_partition_first(cluster, odd_dir):
    assert re.search(
        "WindowGroupLimit.*Partial", _plan(campaign_top_products(cluster, odd_dir))
    )
    assert "TakeOrderedAndProject" in _plan(sale_preview(cluster, odd_dir))


def test_sales_are_shuffled_once_before_segment_aggregation(cluster, odd_dir):
    plan = _plan(ReportFacts(Sources(cluster, odd_dir)).segment_sales)
    sales_subplan = plan[plan.index("partial_sum") :].partition("dwd_sale.parquet")[0]
    assert re.findall(r"Exchange hashpartitioning\((\w+)", sales_subplan) == [
        "customer_id"
    ]
    assert "GreaterThanOrEqual(sale_date," in plan


def test_combined_layer_checks_do_not_explode_product_days(cluster, odd_dir):
    days = DayRange(day(1), day(30))
    counts_df = count_combined_rows(Sources(cluster, odd_dir), days)
    for df in (revenue_reconciliation(cluster, odd_dir, days=days), counts_df):
        assert all("_bucket" in node for node in re.findall("Generate.*", _plan(df)))


def test_skewed_order_in_single_input_partition_is_spread_across_tasks(cluster):
    items_df = cluster.range(0, 60_000, 1, 1).selectExpr(
        "id DIV 59000 AS order_id", "1L AS user_id", "xxhash64(id) AS x"
    )
    matched_df = join_items_to_orders(
        items_df, cluster.range(2).selectExpr("id AS order_id", "1L AS user_id")
    )
    order_partitions = (
        matched_df.groupBy("order_id", spark_partition_id()).agg(F.max("x")).collect()
    )
    assert sum(row.order_id == 0 for row in order_partitions) > 1
