"""The in-store product report: every product's costs, revenue, lift and halo costs, per campaign."""

from collections.abc import Collection
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr

from shelflift.functions.vocabulary import CAMPAIGN_HEADER_DDL, REPORT_COSTS, ddl
from shelflift.operators.joins import lookup_join
from shelflift.reports.facts import ReportFacts, ReportOptions
from shelflift.reports.product_rows import (
    flagged_product_costs,
    is_in_any_campaign,
    with_lift,
)
from shelflift.reports.publishing import publish
from shelflift.reports.windows import (
    RUNNING,
    campaign_headers,
    in_phase,
    in_post_period,
)
from shelflift.sources.raw import Sources
from shelflift.sources.schemas import TableSpec
from shelflift.sources.warehouse import Warehouse

_MEASURES = (
    *REPORT_COSTS,
    "baseline_revenue",
    "baseline_cost",
    "campaign_revenue",
    "campaign_cost",
    "estimated_revenue",
    "incremental_revenue",
    *(f"halo_{cost}" for cost in REPORT_COSTS),
)

PRODUCT_REPORT = TableSpec(
    "campaign_product_report",
    f"""report_campaign_id bigint NOT NULL, product_id bigint NOT NULL, product_name string, brand string,
    is_brand_halo_effect bigint, category string, is_category_halo_effect bigint,
    is_included_in_campaign bigint, campaign_id bigint NOT NULL, {CAMPAIGN_HEADER_DDL}, discount double,
    count_product bigint, {ddl(_MEASURES, "double")}""",
    partition_by="report_campaign_id",
    key=("report_campaign_id", "product_id", "campaign_id", "is_included_in_campaign"),
)


def halo_costs(costs: DataFrame) -> DataFrame:
    """Average the costs of promoted products by brand and category: the spend that related products benefit from."""
    avg_costs = [expr(f"avg({cost}) AS halo_{cost}") for cost in REPORT_COSTS]
    return (
        costs.filter(is_in_any_campaign())
        .groupBy("report_campaign_id", "brand", "category")
        .agg(*avg_costs)
    )


def build_product_report(facts: ReportFacts) -> DataFrame:
    """Build the product report.

    Costs cover the campaign's active dates. Sales cover its full post period, regardless of the active campaign.
    """
    costs = flagged_product_costs(facts, in_phase(RUNNING))
    report = with_lift(costs, facts, in_post_period())
    report = lookup_join(
        report, halo_costs(costs), ["report_campaign_id", "brand", "category"]
    )
    return (
        lookup_join(report, campaign_headers(facts.sources.plan), "campaign_id")
        .withColumn("campaign_id", coalesce("campaign_id", "report_campaign_id"))
        .withColumnRenamed("estimated_incremental_revenue", "estimated_revenue")
        .selectExpr(*PRODUCT_REPORT.columns)
    )


def campaign_product_report(
    spark: SparkSession,
    source_dir: str,
    *,
    campaign_ids: Collection[int] | None = None,
    warehouse_dir: str | None = None,
    append: bool = False,
    **options: Unpack[ReportOptions],
) -> DataFrame:
    """Write the product report for the selected campaigns (default: all) and return their stored rows."""
    facts = ReportFacts(Sources(spark, source_dir), campaign_ids, **options)
    table = Warehouse(spark, warehouse_dir).table(PRODUCT_REPORT)
    return publish(build_product_report(facts), table, facts.reportable_ids, append)


def campaign_product_report_zero_filled(
    spark: SparkSession,
    source_dir: str,
    *,
    campaign_ids: Collection[int] | None = None,
    **options: Unpack[ReportOptions],
) -> DataFrame:
    """Return the product report for dashboards, with null costs and revenues filled with 0."""
    facts = ReportFacts(Sources(spark, source_dir), campaign_ids, **options)
    return build_product_report(facts).fillna(0.0, list(_MEASURES))
