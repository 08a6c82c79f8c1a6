"""Product-level rows shared by both campaign reports: costs, halo flags, revenue and lift."""

from collections.abc import Collection
from typing import Unpack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from shelflift.functions.numbers import to_indicator, sums
from shelflift.functions.vocabulary import PLAN_TERMS, REPORT_COSTS
from shelflift.operators.joins import lookup_join, never_broadcast
from shelflift.reports.facts import ReportFacts, ReportOptions
from shelflift.reports.windows import BASELINE, RUNNING, in_phase, in_post_period
from shelflift.session import cut_lineage
from shelflift.sources.raw import Sources

REPORT_PRODUCT_KEY = ("report_campaign_id", "product_id")

_ATTRIBUTE_COLUMNS = (
    "product_name",
    "brand",
    "is_brand_halo_effect",
    "category",
    "is_category_halo_effect",
    "is_included_in_campaign",
    "campaign_id",
)


def is_in_any_campaign() -> Column:
    """Check whether the row's product is in any campaign, not necessarily the report campaign."""
    return col("campaign_id").isNotNull()


def is_in_report_campaign() -> Column:
    """Check whether the row's product is in the report campaign."""
    return col("campaign_id").eqNullSafe(col("report_campaign_id"))


def product_costs(facts: ReportFacts, days: Column) -> DataFrame:
    """Sum costs per report campaign, product and active campaign over the dates matching the ``days`` filter.

    Every product has a row. A row with a null ``campaign_id`` represents the days it was not in any campaign.
    """
    costs = (
        facts.period_costs.filter(days)
        .groupBy(*REPORT_PRODUCT_KEY, "campaign_id", *PLAN_TERMS)
        .agg(*sums(*REPORT_COSTS))
    )
    products = facts.sources.products.select(
        "product_id", "product_name", "brand", "category"
    )
    return lookup_join(costs, products, "product_id", "inner")


def flagged_product_costs(facts: ReportFacts, days: Column) -> DataFrame:
    """Return product costs with halo flags for products that share a brand or category with a promoted product."""
    costs = cut_lineage(product_costs(facts, days))
    flagged = costs.withColumn(
        "is_included_in_campaign", to_indicator(is_in_any_campaign())
    )
    for attribute in ("brand", "category"):
        flag_column = f"is_{attribute}_halo_effect"
        promoted = (
            costs.filter(is_in_any_campaign())
            .select("report_campaign_id", attribute)
            .distinct()
        )
        flagged = lookup_join(
            flagged,
            promoted.withColumn(flag_column, lit(True)),
            ["report_campaign_id", attribute],
        )
        flagged = flagged.withColumn(flag_column, to_indicator(col(flag_column)))
    return flagged.select(
        *REPORT_PRODUCT_KEY, *_ATTRIBUTE_COLUMNS, *PLAN_TERMS, *REPORT_COSTS
    )


def with_lift(
    rows: DataFrame, facts: ReportFacts, post_sales_filter: Column
) -> DataFrame:
    """Add each product's in-store revenue and cost for both periods, plus the estimated and actual lift.

    ``post_sales_filter`` selects the daily sales included in the post period. Rows with a campaign use discounted
    revenue, which excludes days without a discount; other rows use list-price revenue.
    """

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)))

    period_totals = facts.period_sales.groupBy(*REPORT_PRODUCT_KEY).agg(
        sum_if("total_price", in_phase(BASELINE)).alias("baseline_revenue"),
        sum_if("total_cost", in_phase(BASELINE)).alias("baseline_cost"),
        sum_if("total_price", post_sales_filter).alias("list_revenue"),
        sum_if("total_discount_price", post_sales_filter).alias("discounted_revenue"),
        sum_if("total_cost", post_sales_filter).alias("campaign_cost"),
    )
    baseline = col("baseline_revenue")
    revenue = when(is_in_any_campaign(), col("discounted_revenue")).otherwise(
        col("list_revenue")
    )
    return rows.join(
        never_broadcast(period_totals), list(REPORT_PRODUCT_KEY), "left"
    ).select(
        *rows.columns,
        "baseline_revenue",
        "baseline_cost",
        revenue.alias("campaign_revenue"),
        "campaign_cost",
        (col("estimated_sales_increase") / 100 * baseline).alias(
            "estimated_incremental_revenue"
        ),
        (revenue - baseline).alias("incremental_revenue"),
    )


def report_detail(facts: ReportFacts) -> DataFrame:
    """Build product rows for the post period. Post-period sales exclude those discounted by another campaign."""
    costs = flagged_product_costs(facts, in_post_period())
    return with_lift(
        costs,
        facts,
        in_post_period() & (is_in_report_campaign() | ~is_in_any_campaign()),
    )


def campaign_product_cost(
    spark: SparkSession,
    source_dir: str,
    *,
    campaign_ids: Collection[int] | None = None,
    **options: Unpack[ReportOptions],
) -> DataFrame:
    """Sum every product's costs over each campaign's active dates, and flag brand and category halo effects."""
    facts = ReportFacts(Sources(spark, source_dir), campaign_ids, **options)
    return flagged_product_costs(facts, in_phase(RUNNING))


def campaign_report_detail(
    spark: SparkSession,
    source_dir: str,
    *,
    campaign_ids: Collection[int] | None = None,
    **options: Unpack[ReportOptions],
) -> DataFrame:
    """Return the product rows behind the campaign summary, so each of its metrics can be traced."""
    return report_detail(
        ReportFacts(Sources(spark, source_dir), campaign_ids, **options)
    )
