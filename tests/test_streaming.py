"""Tests that streaming jobs match their SQL definitions after incremental input, failures and restarts."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelflift.sources.schemas import (
    ADS,
    BUDGET_LOG,
    SALES,
    SOURCE_TABLES,
    WEB_EVENTS,
    WEB_ORDER_ITEMS,
    WEB_ORDERS,
)
from shelflift.sources.warehouse import Warehouse
from shelflift.streaming import sales, spend, web
from shelflift.streaming.journal import build_journal_spec
from tests.support.compare import assert_matches_sql_definition
from tests.support.failures import failing_write
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.tables import (
    list_data_files,
    day,
    entry,
    planned,
    make_sale,
    values,
    write_rows,
)


class StreamingSourceDir:
    """A source directory with one subdirectory per table. Each delivery adds a Parquet file."""

    def __init__(self, folder: Path) -> None:
        self.folder = str(folder)
        self._deliveries = 0

    def deliver(self, spec, rows) -> None:
        self._deliveries += 1
        write_rows(
            spec, rows, Path(spec.path_in(self.folder), f"{self._deliveries}.parquet")
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamingSourceDir(tmp_path / "inbox")


def _deliver_in_two_batches(inbox, streaming_specs):
    """Write the static tables and a random half of each streaming table, then write the rest when resumed."""
    tables = generate_edge_case_tables()
    for name, rows in tables.items():
        random.Random(6).shuffle(rows)
        inbox.deliver(
            SOURCE_TABLES[name],
            rows[::2] if SOURCE_TABLES[name] in streaming_specs else rows,
        )
    yield
    for spec in streaming_specs:
        inbox.deliver(spec, tables[spec.name][1::2])
    yield


@pytest.mark.parametrize(
    "job, streamed, output",
    [
        (
            sales.stream_product_sales_daily,
            SALES,
            build_journal_spec(sales.PRODUCT_SALES),
        ),
        (sales.stream_campaign_lift, SALES, build_journal_spec(sales.CAMPAIGN_LIFT)),
        (spend.stream_budget_alerts, BUDGET_LOG, spend.DAILY_SPEND),
        (spend.stream_ad_cost_trailing, ADS, spend.TRAILING_ADS),
        (web.stream_product_views, WEB_EVENTS, web.SEEN_VIEWS),
        (web.stream_order_item_match, WEB_ORDERS, web.MATCHED_ITEMS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_batch_replay_after_failure_is_idempotent(
    spark, inbox, warehouse_dir, job, streamed, output
):
    deliveries = _deliver_in_two_batches(inbox, [streamed])
    next(deliveries)
    job(spark, inbox.folder, warehouse_dir=warehouse_dir)
    next(deliveries)
    with failing_write(output, after_writing=True), pytest.raises(
        StreamingQueryException, match="made-up failure"
    ):
        job(spark, inbox.folder, warehouse_dir=warehouse_dir)
    assert_matches_sql_definition(
        job(spark, inbox.folder, warehouse_dir=warehouse_dir),
        job.__name__,
        inbox.folder,
    )


@pytest.mark.parametrize(
    "job, streamed",
    [
        (sales.stream_sale_enrichment, [SALES]),
        (web.stream_order_item_match, [WEB_ORDERS, WEB_ORDER_ITEMS]),
    ],
    ids=["enrichment", "match"],
)
def test_rows_are_appended_exactly_once_across_restarts(
    spark, inbox, warehouse_dir, job, streamed
):
    for _ in _deliver_in_two_batches(inbox, streamed):
        job(spark, inbox.folder, warehouse_dir=warehouse_dir)
    assert_matches_sql_definition(
        job(spark, inbox.folder, warehouse_dir=warehouse_dir),
        job.__name__,
        inbox.folder,
    )


def test_single_file_is_split_into_micro_batches_and_processed_once(
    spark, odd_dir, warehouse_dir
):
    for _ in range(2):
        result_df = sales.stream_sale_enrichment(
            spark, odd_dir, warehouse_dir=warehouse_dir, batches=4
        )
    assert_matches_sql_definition(result_df, "stream_sale_enrichment", odd_dir)
    assert (
        len(list(Path(warehouse_dir).glob("streams/*/checkpoint/commits/[0-9]*"))) == 4
    )


def test_uncommitted_output_files_are_ignored(spark, odd_dir, warehouse_dir):
    sales.stream_sale_enrichment(spark, odd_dir, warehouse_dir=warehouse_dir, batches=1)
    data_file = max(
        list_data_files(sales.ENRICHED_SALES.path_in(warehouse_dir)),
        key=lambda path: path.stat().st_size,
    )
    data_file.with_name("part-left-by-a-lost-executor.parquet").write_bytes(
        data_file.read_bytes()
    )
    result_df = sales.stream_sale_enrichment(
        spark, odd_dir, warehouse_dir=warehouse_dir
    )
    assert_matches_sql_definition(result_df, "stream_sale_enrichment", odd_dir)


def test_late_entries_update_and_retract_budget_alert(spark, inbox, warehouse_dir):
    def ingest_and_get_alerts(*entries):
        inbox.deliver(BUDGET_LOG, list(entries))
        alerts_df = spend.stream_budget_alerts(
            spark, inbox.folder, warehouse_dir=warehouse_dir
        )
        return values(alerts_df, "alert_date", "spent_at_alert", "spent_total")

    assert ingest_and_get_alerts(entry(2, 60, estimated_budget=100), entry(4, 60)) == [
        (day(4), 120, 120)
    ]
    assert ingest_and_get_alerts(entry(1, 50)) == [(day(2), 110, 170)]
    assert ingest_and_get_alerts(entry(1, -70)) == []


@pytest.mark.parametrize(
    "job, output",
    [
        (sales.stream_product_sales_daily, sales.PRODUCT_SALES),
        (sales.stream_campaign_lift, sales.CAMPAIGN_LIFT),
    ],
    ids=["newest", "sums"],
)
def test_journal_compaction_does_not_double_count_after_failure(
    spark, inbox, warehouse_dir, job, output
):
    deliveries = _deliver_in_two_batches(inbox, [SALES])
    next(deliveries)
    with failing_write(output, after_writing=True), pytest.raises(
        StreamingQueryException, match="made-up failure"
    ):
        job(spark, inbox.folder, warehouse_dir=warehouse_dir, fold_every=1)
    next(deliveries)
    assert_matches_sql_definition(
        job(spark, inbox.folder, warehouse_dir=warehouse_dir),
        job.__name__,
        inbox.folder,
    )


LATE_VIEW_EVENT = {
    "event_id": -1,
    "created_at": datetime(2025, 1, 1),
    "event_type": "product",
    "uri": "/product/1",
}


@pytest.mark.parametrize(
    "job, streamed, late_row",
    [
        (sales.stream_product_sales_daily, SALES, make_sale(2)),
        (web.stream_product_views, WEB_EVENTS, LATE_VIEW_EVENT),
    ],
    ids=["sales", "views"],
)
def test_single_late_row_writes_at_most_one_row_per_new_file(
    spark, inbox, warehouse_dir, job, streamed, late_row
):
    next(_deliver_in_two_batches(inbox, [streamed]))
    job(spark, inbox.folder, warehouse_dir=warehouse_dir)
    files_before = list_data_files(warehouse_dir)
    inbox.deliver(streamed, [late_row])
    assert_matches_sql_definition(
        job(spark, inbox.folder, warehouse_dir=warehouse_dir),
        job.__name__,
        inbox.folder,
    )
    assert {
        pq.read_metadata(path).num_rows
        for path in list_data_files(warehouse_dir) - files_before
    } <= {0, 1}


def test_no_state_is_retained_for_non_campaign_products_or_matched_items(
    spark, make_sources, warehouse_dir
):
    order = {
        "order_id": 1,
        "user_id": 1,
        "status": "Complete",
        "created_at": datetime(2025, 1, 1),
    }
    source_dir = make_sources(
        dwd_sale=[make_sale(1, product_id) for product_id in range(50)],
        dwd_campaign=[planned(1, 1, 2)],
        web_orders=[order],
        web_order_items=[order, order | {"order_id": 2}],
    )
    for job in (sales.stream_campaign_lift, web.stream_order_item_match):
        assert (
            job(spark, source_dir, warehouse_dir=warehouse_dir, batches=1).count() == 1
        )
    assert (
        max(
            table.read().count()
            for table in Warehouse(spark, warehouse_dir).tables().values()
        )
        == 1
    )
    assert not list(Path(warehouse_dir).glob("streams/*/checkpoint/state"))


def test_aggregated_batch_is_written_by_multiple_tasks(
    spark, make_sources, warehouse_dir
):
    source_dir = make_sources(
        dwd_sale=[make_sale(1, product_id) for product_id in range(400)]
    )
    sales.stream_product_sales_daily(
        spark, source_dir, warehouse_dir=warehouse_dir, batches=1
    )
    data_files = list_data_files(
        build_journal_spec(sales.PRODUCT_SALES).path_in(warehouse_dir)
    )
    row_counts = [pq.read_metadata(path).num_rows for path in data_files]
    assert sum(row_counts) == 400 and max(row_counts) < 200


def test_cluster_run_stores_state_on_disk_and_leaves_session_conf_unchanged(
    spark, odd_dir, warehouse_dir, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    conf_before = spark.conf.getAll
    result_df = sales.stream_product_sales_daily(
        spark, odd_dir, warehouse_dir=warehouse_dir, batches=2
    )
    assert_matches_sql_definition(result_df, "stream_product_sales_daily", odd_dir)
    assert list(Path(warehouse_dir).glob("streams/*/checkpoint/state/**/*.changelog"))
    assert spark.conf.getAll == conf_before
