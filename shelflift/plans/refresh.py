"""Incremental refreshes that rebuild only the data affected by new and late-arriving sale lines.

Schedule the ``absorb_*`` functions for incremental loads. The ``*_refresh`` jobs run them twice, first on the
lines loaded before a cutoff and then on all lines, and report what the later lines changed.
"""

from datetime import datetime
from functools import partial
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from shelflift.functions.dates import DayRange
from shelflift.functions.numbers import coalesce_zero, sums, sum_columns
from shelflift.layers.sales import SALES_LAYER, store_sales_layer
from shelflift.operators.stacking import union_by_name
from shelflift.plans.progress import new_arrivals
from shelflift.reports.facts import ReportFacts, ReportOptions
from shelflift.reports.summary import (
    ALL_PRODUCTS,
    CAMPAIGN_REPORT,
    build_campaign_report,
)
from shelflift.session import cut_lineage
from shelflift.sources.raw import Sources
from shelflift.sources.warehouse import Table, Warehouse

DEFAULT_CUTOFF = datetime(2025, 4, 1)


def absorb_into_sales_layer(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str,
    loaded_before: datetime | None = None,
) -> DataFrame:
    """Rebuild the sales layer for days with new lines since the last run, and return new line counts per day."""
    sources = Sources(spark, source_dir, loaded_before)
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.table(SALES_LAYER).create_if_missing()
    with new_arrivals(sources, warehouse, SALES_LAYER.name) as pending:
        if pending.days:
            store_sales_layer(sources, warehouse, pending.days)
    return pending.lines_per_day


def absorb_into_campaign_report(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str,
    loaded_before: datetime | None = None,
    **options: Unpack[ReportOptions],
) -> DataFrame:
    """Upsert the summaries of campaigns with new lines in their periods, and return new line counts per campaign.

    The first run is a full load of all campaigns. Any stored layers used as input must be refreshed first.
    """
    sources = Sources(spark, source_dir, loaded_before)
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table(CAMPAIGN_REPORT)
    facts = ReportFacts(sources, **options)
    calendar = facts.calendar.withColumnRenamed("report_campaign_id", "campaign_id")
    with new_arrivals(sources, warehouse, CAMPAIGN_REPORT.name) as pending:
        affected = (
            pending.lines_per_day.join(calendar, "date")
            .groupBy("campaign_id")
            .agg(*sums("new_lines"))
        )
        if pending.is_first_run:
            table.replace(build_campaign_report(facts), facts.reportable_ids)
        elif ids := [row.campaign_id for row in affected.collect()]:
            table.upsert(build_campaign_report(ReportFacts(sources, ids, **options)))
    return affected


def late_sales_refresh(
    spark: SparkSession,
    source_dir: str,
    *,
    cutoff: datetime = DEFAULT_CUTOFF,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Build the sales layer as of ``cutoff``, load the later lines, and compare daily row counts before and after."""
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table(SALES_LAYER)
    absorb_into_sales_layer(
        spark, source_dir, warehouse_dir=warehouse.folder, loaded_before=cutoff
    )
    before = cut_lineage(
        table.read().groupBy("date").agg(count("*").alias("rows_before"))
    )
    new_counts = absorb_into_sales_layer(
        spark, source_dir, warehouse_dir=warehouse.folder
    )
    after = table.read().selectExpr(
        "date", "1 AS rows_after", "number_of_items AS items_after"
    )
    by_date = union_by_name([new_counts, before, after]).groupBy("date")
    return by_date.agg(
        *sum_columns("new_lines", "rows_before", "rows_after"), *sums("items_after")
    ).selectExpr(
        "date",
        "new_lines",
        "new_lines > 0 AS rewritten",
        "rows_before",
        "rows_after",
        "items_after",
    )


def campaign_report_refresh(
    spark: SparkSession,
    source_dir: str,
    *,
    cutoff: datetime = DEFAULT_CUTOFF,
    history: DayRange | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Build the campaign summary as of ``cutoff``, load the later lines, and compare revenue before and after."""
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table(CAMPAIGN_REPORT)
    refresh = partial(
        absorb_into_campaign_report,
        spark,
        source_dir,
        warehouse_dir=warehouse.folder,
        history=history,
    )
    refresh(loaded_before=cutoff)
    before = cut_lineage(_assortment_revenue(table, "revenue_before"))
    affected = refresh()
    return (
        _assortment_revenue(table, "revenue_after")
        .join(before, "campaign_id", "left")
        .join(affected, "campaign_id", "left")
        .withColumn("new_lines", coalesce_zero("new_lines"))
        .selectExpr(
            "campaign_id",
            "new_lines",
            "new_lines > 0 AS refreshed",
            "revenue_before",
            "revenue_after",
        )
    )


def _assortment_revenue(report: Table, output_col: str) -> DataFrame:
    totals = report.read().filter(col("is_halo_effect") == ALL_PRODUCTS)
    return totals.select("campaign_id", col("campaign_revenue").alias(output_col))
