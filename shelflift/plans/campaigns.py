"""Resumable, batched backfill of both campaign report tables."""

from contextlib import nullcontext
from functools import partial
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from shelflift.functions.numbers import sums
from shelflift.operators.stacking import union_tables
from shelflift.plans.progress import Progress, resumable
from shelflift.reports.facts import ReportFacts, ReportOptions
from shelflift.reports.products import PRODUCT_REPORT, build_product_report
from shelflift.reports.summary import CAMPAIGN_REPORT, build_campaign_report
from shelflift.session import run_concurrently
from shelflift.sources.raw import Sources
from shelflift.sources.schemas import TableSpec
from shelflift.sources.warehouse import Warehouse

_REPORT_BUILDERS = {
    CAMPAIGN_REPORT: build_campaign_report,
    PRODUCT_REPORT: build_product_report,
}


def _campaign_ids(
    plan: DataFrame, first_id: int | None, last_id: int | None
) -> list[int]:
    ids = plan.select("campaign_id").distinct()
    if first_id is not None:
        ids = ids.filter(col("campaign_id") >= first_id)
    if last_id is not None:
        ids = ids.filter(col("campaign_id") <= last_id)
    return sorted(row.campaign_id for row in ids.collect())


def _write_report(spec: TableSpec, facts: ReportFacts, warehouse: Warehouse) -> None:
    warehouse.table(spec).replace(_REPORT_BUILDERS[spec](facts), facts.reportable_ids)


def _write_reports(
    facts: ReportFacts, warehouse: Warehouse, progress: Progress
) -> None:
    """Write both reports concurrently, sharing their aggregates unless a previous attempt finished either one."""
    steps = {f"{spec.name} {facts.campaign_ids}": spec for spec in _REPORT_BUILDERS}
    with (
        nullcontext(facts)
        if any(map(progress.has_finished, steps))
        else facts.summed_once()
    ) as shared_facts:
        writers = {
            name: partial(_write_report, spec, shared_facts, warehouse)
            for name, spec in steps.items()
        }
        run_concurrently(
            warehouse.spark,
            *(partial(progress.run, name, writer) for name, writer in writers.items()),
        )


def campaign_reports_backfill(
    spark: SparkSession,
    source_dir: str,
    *,
    first_id: int | None = None,
    last_id: int | None = None,
    campaigns_per_step: int = 25,
    warehouse_dir: str | None = None,
    **options: Unpack[ReportOptions],
) -> DataFrame:
    """Backfill both reports for a campaign id range (default: all) and return audit totals per table and campaign.

    If interrupted, rerunning with the same arguments resumes from each table's unfinished batches.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    ids = _campaign_ids(sources.plan, first_id, last_id)
    for spec in _REPORT_BUILDERS:
        warehouse.table(spec).create_if_missing()
    with resumable(
        warehouse, "reports", source_dir, first_id, last_id, sorted(options.items())
    ) as progress:
        for i in range(0, len(ids), campaigns_per_step):
            _write_reports(
                ReportFacts(sources, ids[i : i + campaigns_per_step], **options),
                warehouse,
                progress,
            )
    reports = {
        spec.name: warehouse.table(spec)
        .read(ids)
        .select(col(spec.partition_by).alias("campaign_id"), "campaign_revenue")
        for spec in _REPORT_BUILDERS
    }
    by_campaign = union_tables(reports).groupBy("table_name", "campaign_id")
    return by_campaign.agg(count("*").alias("row_cnt"), *sums("campaign_revenue"))
