"""Tests for nightly runs, backfills and refreshes: reruns, failure recovery and partition isolation."""

from datetime import datetime

import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrameWriter

from shelflift.definitions import get_sql_definition
from shelflift.errors import TableWriteError
from shelflift.functions.dates import DayRange
from shelflift.layers.combined import COMBINED_LAYER
from shelflift.layers.costs import COST_LAYER
from shelflift.layers.sales import SALES_LAYER
from shelflift.plans.campaigns import campaign_reports_backfill
from shelflift.plans.daily import nightly_warehouse_run, warehouse_backfill
from shelflift.plans.refresh import absorb_into_campaign_report, absorb_into_sales_layer
from shelflift.reports import product_rows
from shelflift.reports.products import PRODUCT_REPORT
from shelflift.reports.summary import CAMPAIGN_REPORT
from shelflift.sources.warehouse import Warehouse
from tests.support.compare import (
    assert_matches_sql_definition,
    assert_same_rows,
    run_sql,
)
from tests.support.failures import failing_write
from tests.support.jobs import SQL_DEFINITION_DATE_RANGE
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

CUTOFF = datetime(2025, 4, 20)


@pytest.fixture(scope="module")
def shop(make_sources):
    """Create sources with two campaigns a month apart. A late sale, loaded exactly at CUTOFF, affects the first."""
    return make_sources(
        dim_product=[product(1)],
        dwd_sale=[
            make_sale(1),
            make_sale(2, items=3),
            make_sale(40),
            make_sale(2, items=4, loaded_at=CUTOFF),
        ],
        dwd_campaign=[planned(1, 2, 3), planned(2, 40, 41)],
        budget_log=[entry(2, 6, [1])],
        dwd_ads=[ad(2, 1.5)],
    )


def _list_partition_files(warehouse_dir, spec, partition=None):
    table_dir = spec.path_in(warehouse_dir)
    files = list_data_files(
        table_dir
        if partition is None
        else f"{table_dir}/{spec.partition_by}={partition}"
    )
    assert files
    return files


def test_rerun_with_empty_source_clears_only_target_partition(
    spark, shop, empty_dir, warehouse_dir
):
    def run_nightly(source_dir, day_number):
        audit_df = nightly_warehouse_run(
            spark, source_dir, job_date=day(day_number), warehouse_dir=warehouse_dir
        )
        return values(audit_df, "table_name", "partition_id", "row_cnt", "amount")

    run_nightly(shop, 1)
    first_day_files = _list_partition_files(warehouse_dir, SALES_LAYER, day(1))
    assert run_nightly(shop, 2) == [
        (COST_LAYER.name, "20250302", 1, 1.5),
        (COMBINED_LAYER.name, "20250302", 1, 70.0),
        (SALES_LAYER.name, "20250302", 1, 70.0),
    ]
    assert [row[2:] for row in run_nightly(empty_dir, 2)] == [(0, 0.0)] * 3
    assert _list_partition_files(warehouse_dir, SALES_LAYER, day(1)) == first_day_files


def test_failed_write_blocks_downstream_layer(spark, shop, warehouse_dir):
    with failing_write(COST_LAYER), pytest.raises(TableWriteError):
        nightly_warehouse_run(spark, shop, job_date=day(2), warehouse_dir=warehouse_dir)
    assert not list_data_files(COMBINED_LAYER.path_in(warehouse_dir))


def test_backfill_resumes_after_failure_and_rebuilds_after_completion(
    spark, odd_dir, warehouse_dir
):
    date_range = DayRange(day(18), day(21))

    def run_backfill():
        warehouse_backfill(
            spark,
            odd_dir,
            days=date_range,
            days_per_step=2,
            warehouse_dir=warehouse_dir,
        )

    with failing_write(COMBINED_LAYER, at_call=2, after_writing=True), pytest.raises(
        TableWriteError
    ):
        run_backfill()
    completed_files = _list_partition_files(
        warehouse_dir, SALES_LAYER
    ) | _list_partition_files(warehouse_dir, COMBINED_LAYER, day(18))
    failed_step_files = _list_partition_files(warehouse_dir, COMBINED_LAYER, day(20))
    run_backfill()
    assert completed_files <= list_data_files(warehouse_dir)
    assert not failed_step_files & list_data_files(warehouse_dir)
    for spec in (SALES_LAYER, COST_LAYER, COMBINED_LAYER):
        expected = run_sql(get_sql_definition(spec.name), odd_dir).filter(
            pc.field("date").isin(list(date_range))
        )
        assert_same_rows(Warehouse(spark, warehouse_dir).table(spec).read(), expected)

    run_backfill()
    assert not completed_files & list_data_files(warehouse_dir)


def test_reports_backfill_resumes_with_unfinished_campaigns(spark, shop, warehouse_dir):
    def run_backfill(**options):
        return campaign_reports_backfill(
            spark, shop, campaigns_per_step=1, warehouse_dir=warehouse_dir, **options
        )

    with failing_write(PRODUCT_REPORT, at_call=2, after_writing=True), pytest.raises(
        TableWriteError
    ):
        run_backfill()
    first_campaign_files = _list_partition_files(warehouse_dir, PRODUCT_REPORT, 1)
    summary_files = _list_partition_files(warehouse_dir, CAMPAIGN_REPORT)
    assert_matches_sql_definition(run_backfill(), "campaign_reports_backfill", shop)
    assert first_campaign_files | summary_files <= list_data_files(warehouse_dir)

    assert values(run_backfill(first_id=2, last_id=9), "campaign_id") == [(2,), (2,)]
    assert first_campaign_files <= list_data_files(warehouse_dir)


def test_reports_share_one_fact_table_scan_and_preserve_edge_case_rows(
    spark, odd_dir, warehouse_dir, monkeypatch
):
    original_parquet = DataFrameWriter.parquet
    original_cut_lineage = product_rows.cut_lineage
    materialized_dfs = []

    def parquet_spy(writer, path, **options):
        materialized_dfs.append(writer._df)
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    monkeypatch.setattr(
        product_rows,
        "cut_lineage",
        lambda df: materialized_dfs.append(df) or original_cut_lineage(df),
    )
    campaign_reports_backfill(
        spark, odd_dir, history=SQL_DEFINITION_DATE_RANGE, warehouse_dir=warehouse_dir
    )
    for table_name in ("dwd_sale", "budget_log", "dwd_ads"):
        assert (
            sum(
                any(f"/{table_name}.parquet" in path for path in df.inputFiles())
                for df in materialized_dfs
            )
            == 1
        )
    for spec in (CAMPAIGN_REPORT, PRODUCT_REPORT):
        assert_matches_sql_definition(
            Warehouse(spark, warehouse_dir).table(spec).read(), spec.name, odd_dir
        )


def test_late_arriving_sales_rebuild_only_affected_partitions_after_failed_write(
    spark, shop, warehouse_dir
):
    def run_refresh(**options):
        return values(
            absorb_into_sales_layer(spark, shop, warehouse_dir=warehouse_dir, **options)
        )

    assert run_refresh(loaded_before=CUTOFF) == [(day(1), 1), (day(2), 1), (day(40), 1)]
    first_day_files = _list_partition_files(warehouse_dir, SALES_LAYER, day(1))
    with failing_write(SALES_LAYER), pytest.raises(TableWriteError):
        run_refresh()
    assert run_refresh() == [(day(2), 1)]
    assert run_refresh() == []
    assert _list_partition_files(warehouse_dir, SALES_LAYER, day(1)) == first_day_files
    assert_matches_sql_definition(
        Warehouse(spark, warehouse_dir).table(SALES_LAYER).read(),
        SALES_LAYER.name,
        shop,
    )


def test_late_arriving_sales_refresh_only_affected_campaigns(
    spark, shop, warehouse_dir
):
    def run_refresh(**options):
        return values(
            absorb_into_campaign_report(
                spark, shop, warehouse_dir=warehouse_dir, **options
            )
        )

    run_refresh(loaded_before=CUTOFF)
    second_campaign_files = _list_partition_files(warehouse_dir, CAMPAIGN_REPORT, 2)
    assert run_refresh() == [(1, 1)]
    refreshed_files = _list_partition_files(warehouse_dir, CAMPAIGN_REPORT)
    assert run_refresh() == []
    assert (
        second_campaign_files
        <= refreshed_files
        == _list_partition_files(warehouse_dir, CAMPAIGN_REPORT)
    )
    assert_matches_sql_definition(
        Warehouse(spark, warehouse_dir).table(CAMPAIGN_REPORT).read(),
        CAMPAIGN_REPORT.name,
        shop,
    )


@pytest.mark.parametrize(
    "absorb, spec",
    [
        (absorb_into_sales_layer, SALES_LAYER),
        (absorb_into_campaign_report, CAMPAIGN_REPORT),
    ],
)
def test_sales_with_same_load_timestamp_can_arrive_in_separate_runs(
    spark, make_sources, warehouse_dir, absorb, spec
):
    sales = [
        make_sale(day_number, items=items, loaded_at=CUTOFF)
        for day_number, items in ((2, 1), (2, 2), (3, 4))
    ]
    for available_sales, expected_new_count in ((sales[:1], 1), (sales, 2)):
        source_dir = make_sources(
            dim_product=[product(1)],
            dwd_campaign=[planned(1, 2, 3)],
            dwd_sale=available_sales,
        )
        assert (
            sum(
                row[1]
                for row in values(
                    absorb(spark, source_dir, warehouse_dir=warehouse_dir)
                )
            )
            == expected_new_count
        )
    assert_matches_sql_definition(
        Warehouse(spark, warehouse_dir).table(spec).read(), spec.name, source_dir
    )
    files_before = list_data_files(warehouse_dir)
    assert absorb(spark, source_dir, warehouse_dir=warehouse_dir).isEmpty()
    assert list_data_files(warehouse_dir) == files_before
