"""Tests that jobs shuffle few, narrow rows and that rows per task stay bounded as tables grow."""

import pytest
from pyspark.sql.functions import count, count_distinct, expr, lit

from shelflift import session
from shelflift.functions.dates import DayRange
from shelflift.ingest.csv_loads import LOADED_SALES, load_sales
from shelflift.insights.stock import summarize_stock
from shelflift.layers.combined import COMBINED_LAYER, campaign_cost_sale_product_daily
from shelflift.layers.costs import (
    COST_LAYER,
    build_cost_layer,
    campaign_cost_product_daily,
)
from shelflift.layers.sales import SALES_LAYER, sale_customer_product_daily
from shelflift.operators import joins, tiles
from shelflift.plans.daily import warehouse_backfill
from shelflift.plans.refresh import late_sales_refresh
from shelflift.quality.sales import CHECKED_SALES, sale_validation
from shelflift.sources.csv_files import export_csv
from shelflift.sources.raw import Sources
from shelflift.sources.warehouse import Warehouse
from tests.support.compare import assert_matches_sql_definition, assert_same_rows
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
from tests.support.writes import get_operator_input_columns, watched_writes


@pytest.fixture
def large_dimensions(monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_FILE_BYTES", 0)


def assert_no_wide_sales_shuffle_or_sort(writes):
    assert writes
    for write in writes:
        operator_inputs = get_operator_input_columns(
            "Exchange", write.rows
        ) + get_operator_input_columns("Sort", write.rows)
        assert operator_inputs and not any(
            {"order_id", "home_address"} <= columns for columns in operator_inputs
        )


def test_sales_are_not_shuffled_or_sorted_with_customer_columns(
    spark, odd_dir, large_dimensions
):
    with watched_writes(SALES_LAYER.name) as writes:
        assert_matches_sql_definition(
            sale_customer_product_daily(spark, odd_dir), SALES_LAYER.name, odd_dir
        )
    assert_no_wide_sales_shuffle_or_sort(writes)


def test_splits_skewed_partition_with_single_customer_and_product(
    spark, make_sources, warehouse_dir, monkeypatch
):
    monkeypatch.setattr(tiles, "ROWS_PER_TASK", 50)
    source_dir = make_sources(
        dwd_sale=[
            make_sale(1),
            *(make_sale(2) | {"order_id": order_id} for order_id in range(200)),
        ]
    )
    stored_df = sale_customer_product_daily(
        spark, source_dir, warehouse_dir=warehouse_dir
    )
    assert_matches_sql_definition(stored_df, SALES_LAYER.name, source_dir)
    assert [
        len(list_data_files(f"{SALES_LAYER.path_in(warehouse_dir)}/date={day(n)}"))
        for n in (1, 2)
    ] == [1, 4]


def test_activity_costs_are_not_shuffled_or_sorted_with_ad_columns(spark, odd_dir):
    with watched_writes(COST_LAYER.name) as writes:
        assert_matches_sql_definition(
            campaign_cost_product_daily(spark, odd_dir), COST_LAYER.name, odd_dir
        )
    (write,) = writes
    operator_inputs = get_operator_input_columns(
        "Exchange", write.rows
    ) + get_operator_input_columns("Sort", write.rows)
    assert operator_inputs and not any(
        {"cost_flyer", "cost_ad_total"} <= columns for columns in operator_inputs
    )


def test_splits_skewed_cost_partition_and_preserves_nulls_and_duplicates(
    spark, make_sources, warehouse_dir, monkeypatch
):
    monkeypatch.setattr(tiles, "ROWS_PER_TASK", 100)
    product_ids = [*range(30), 1]
    edge_case_entries = [
        entry(1, None, [2, None]),
        entry(1, 5),
        entry(1, 5, []),
        entry(1, 7, [1], agency_or_specialist=None),
    ]
    null_key_ads = [
        ad(1, 2.0, **{key: None})
        for key in ("product_id", "campaign_id", "ad_group", "agency_or_specialist")
    ]
    source_dir = make_sources(
        dwd_campaign=[planned(1, 1, 2, product_id) for product_id in product_ids],
        budget_log=[entry(1, 62, product_ids), *edge_case_entries] * 2,
        dwd_ads=[
            *(ad(1, 1.5, product_id=product_id) for product_id in product_ids),
            ad(1, None),
            ad(3, 1.0),
            *null_key_ads,
        ],
    )
    stored_df = campaign_cost_product_daily(
        spark, source_dir, warehouse_dir=warehouse_dir
    )
    sources = Sources(spark, source_dir)
    assert_same_rows(
        stored_df, build_cost_layer(sources.plan, sources.budget_log, sources.ads)
    )
    assert (
        len(list_data_files(f"{COST_LAYER.path_in(warehouse_dir)}/date={day(1)}")) > 1
    )


def test_preserves_all_stored_totals_and_shuffles_only_adjusted_ones(
    spark, make_sources, warehouse_dir, monkeypatch
):
    source_dir = make_sources(
        dim_product=[*map(product, (1, 2, 3, 4)), product(5, None)],
        dwd_sale=[
            *(make_sale(1, product_id, 2) for product_id in (1, 2, 3, 5, None)),
            make_sale(1, 4, None),
        ],
    )
    adjusted_price = expr(
        "CASE product_id WHEN 2 THEN 15D WHEN 3 THEN NULL ELSE total_price END"
    )
    sales_df = sale_customer_product_daily(spark, source_dir).withColumn(
        "total_price", adjusted_price
    )
    Warehouse(spark, warehouse_dir).table(SALES_LAYER).replace(sales_df)
    campaign_cost_product_daily(spark, source_dir, warehouse_dir=warehouse_dir)
    original_deal, shuffled_dfs = tiles.Tiles.deal, []
    monkeypatch.setattr(
        tiles.Tiles,
        "deal",
        lambda self, df: shuffled_dfs.append(df) or original_deal(self, df),
    )
    combined_df = campaign_cost_sale_product_daily(
        spark, source_dir, layers_dir=warehouse_dir
    )
    totals = values(combined_df, "product_id", "total_price", "total_cost")
    assert totals == [(1, 20, 8), (2, 15, 8), (3, 0, 8), (4, 0, 0), (5, 0, 8)]
    (shuffled_sales_df,) = (df for df in shuffled_dfs if "total_cost" in df.columns)
    assert values(shuffled_sales_df.filter("total_cost IS NOT NULL"), "product_id") == [
        (2,),
        (3,),
    ]


def assert_no_product_day_shuffle(writes):
    assert writes
    for write in writes:
        assert not any(
            {"date", "product_name"} <= columns
            for columns in get_operator_input_columns("Exchange", write.rows)
        )


def test_product_days_are_not_shuffled_and_do_not_depend_on_tile_size(
    spark, odd_dir, monkeypatch
):
    days = DayRange(day(12), day(21))
    expected_df = campaign_cost_sale_product_daily(spark, odd_dir, days=days)
    monkeypatch.setattr(tiles, "ROWS_PER_TASK", 40)
    with watched_writes(COMBINED_LAYER.name) as writes:
        assert_same_rows(
            campaign_cost_sale_product_daily(spark, odd_dir, days=days), expected_df
        )
    assert_no_product_day_shuffle(writes)


def test_backfill_avoids_wide_row_shuffles_and_counts_split_partitions_exactly(
    spark, odd_dir, warehouse_dir, large_dimensions, monkeypatch
):
    monkeypatch.setattr(tiles, "ROWS_PER_TASK", 10)
    with watched_writes(SALES_LAYER.name) as sales_writes, watched_writes(
        COMBINED_LAYER.name
    ) as combined_writes:
        summary_df = warehouse_backfill(
            spark, odd_dir, days=DayRange(day(19), day(20)), warehouse_dir=warehouse_dir
        )
    assert_no_wide_sales_shuffle_or_sort(sales_writes)
    assert_no_product_day_shuffle(combined_writes)
    expected = [
        (name, *row)
        for name, table in Warehouse(spark, warehouse_dir).tables().items()
        for row in table.read()
        .groupBy("date")
        .agg(count("*"), count_distinct("product_id"))
        .collect()
    ]
    assert sorted(summary_df.collect()) == sorted(expected)


def test_refresh_avoids_wide_row_shuffles_in_both_runs(
    spark, odd_dir, large_dimensions
):
    with watched_writes(SALES_LAYER.name) as writes:
        assert_matches_sql_definition(
            late_sales_refresh(spark, odd_dir), "late_sales_refresh", odd_dir
        )
    assert len(writes) == 2
    assert_no_wide_sales_shuffle_or_sort(writes)


def test_stock_summary_partitions_scale_with_sales_without_extra_shuffles(
    spark, monkeypatch
):
    monkeypatch.setattr(tiles, "ROWS_PER_TASK", 100)
    opening_df = spark.range(100).selectExpr("id AS product_id", "5L AS opening_stock")
    stores_df = spark.range(3)
    sales_df = spark.range(9000).selectExpr(
        "id % 3 AS store_id", "id % 100 AS product_id", "1L AS number_of_items"
    )
    days = DayRange(day(1), day(2))
    summary_df = summarize_stock(
        opening_df,
        stores_df.toDF("store_id"),
        sales_df.withColumn("date", lit(day(1))),
        days,
    )
    assert [row[2:] for row in summary_df.collect()] == [(30, 0, 2.5, 5, 1)] * 300
    assert summary_df.rdd.getNumPartitions() >= 90
    assert not any(
        "items_sold" in columns
        for columns in get_operator_input_columns("Exchange", summary_df)
    )


@pytest.mark.parametrize("own, used", [("1g", str(16 << 20)), ("1m", "1m")])
def test_sale_validation_caps_task_size_and_restores_session_config(
    spark, make_sources, own, used
):
    new_session = spark.newSession()
    new_session.conf.set(session.TASK_BYTES_SETTING, own)
    with watched_writes(CHECKED_SALES.name) as writes:
        assert (
            sale_validation(new_session, make_sources(dwd_sale=[make_sale(1)])).count()
            == 1
        )
    assert [write.settings[session.TASK_BYTES_SETTING] for write in writes] == [used]
    assert new_session.conf.get(session.TASK_BYTES_SETTING) == own


def test_load_sales_caps_task_size_during_concurrent_writes(
    spark, make_sources, tmp_path
):
    new_session = spark.newSession()
    csv_dir = str(tmp_path / "delivery")
    new_session.conf.unset(session.TASK_BYTES_SETTING)
    export_csv(
        Sources(new_session, make_sources(dwd_sale=[make_sale(1), make_sale(2)])).sales,
        csv_dir,
    )
    with watched_writes(LOADED_SALES.name) as writes:
        assert load_sales(new_session, csv_dir).count() == 2
    assert [write.settings.get(session.TASK_BYTES_SETTING) for write in writes] == [
        str(16 << 20)
    ]
    assert new_session.conf.get(session.TASK_BYTES_SETTING, None) is None


@pytest.mark.parametrize("own, used", [("128m", str(8 << 20)), ("1m", "1m")])
def test_small_tasks_caps_input_split_size_and_restores_session_config(
    spark, own, used
):
    new_session = spark.newSession()
    config_key = "spark.sql.files.maxPartitionBytes"
    new_session.conf.set(config_key, own)
    with session.small_tasks(new_session):
        assert new_session.conf.get(config_key) == used
    assert new_session.conf.get(config_key) == own
