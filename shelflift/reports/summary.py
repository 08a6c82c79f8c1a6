"""The campaign summary: three rows per campaign, for its own products, its halo products and all products."""

from collections.abc import Collection
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    col,
    explode,
    expr,
    lit,
    row_number,
    when,
)

from shelflift.functions.vocabulary import CAMPAIGN_HEADER_DDL, REPORT_COSTS, ddl
from shelflift.reports.facts import ReportFacts, ReportOptions
from shelflift.reports.product_rows import (
    REPORT_PRODUCT_KEY,
    is_in_report_campaign,
    report_detail,
)
from shelflift.reports.publishing import publish
from shelflift.reports.windows import campaign_headers
from shelflift.sources.raw import Sources
from shelflift.sources.schemas import TableSpec
from shelflift.sources.warehouse import Warehouse

# Values of is_halo_effect. The halo scope includes the campaign's own products, as they also match on brand and category.
OWN_PRODUCTS = "0"
HALO_PRODUCTS = "1"
ALL_PRODUCTS = "all"

_SUM_COLUMNS = (
    *REPORT_COSTS,
    "baseline_revenue",
    "baseline_cost",
    "campaign_revenue",
    "campaign_product_cost",
    "estimated_incremental_revenue",
    "incremental_revenue",
)

CAMPAIGN_REPORT = TableSpec(
    "campaign_report",
    f"""is_halo_effect string NOT NULL, campaign_id bigint NOT NULL, {CAMPAIGN_HEADER_DDL},
    count_product bigint, discount_avg double, {ddl(_SUM_COLUMNS, "double")}""",
    partition_by="campaign_id",
    key=("campaign_id", "is_halo_effect"),
)


def summarize(detail: DataFrame, plan: DataFrame) -> DataFrame:
    """Aggregate detail rows for all three scopes in one pass, omitting campaigns with no rows of their own."""
    scope = col("is_halo_effect")
    in_halo = (col("is_brand_halo_effect") == 1) | (col("is_category_halo_effect") == 1)
    in_scope = (
        when(scope == OWN_PRODUCTS, is_in_report_campaign())
        .when(scope == HALO_PRODUCTS, in_halo)
        .otherwise(True)
    )
    metrics = (
        detail.withColumnRenamed("campaign_cost", "campaign_product_cost")
        .withColumn(
            "is_halo_effect", explode(lit([OWN_PRODUCTS, HALO_PRODUCTS, ALL_PRODUCTS]))
        )
        .withColumn("in_scope", in_scope)
        .groupBy("report_campaign_id", "is_halo_effect")
        .agg(
            bool_or(is_in_report_campaign()).alias("has_own_rows"),
            expr("avg(discount) FILTER (WHERE in_scope) AS discount_avg"),
            *(
                expr(f"sum({name}) FILTER (WHERE in_scope) AS {name}")
                for name in _SUM_COLUMNS
            ),
        )
        .filter("has_own_rows")
        .withColumnRenamed("report_campaign_id", "campaign_id")
    )
    return metrics.join(campaign_headers(plan), "campaign_id").selectExpr(
        *CAMPAIGN_REPORT.columns
    )


def build_campaign_report(facts: ReportFacts) -> DataFrame:
    """Build the campaign summary, counting each product once per detail row.

    A campaign product has a second row for the days after the campaign, so its baseline is double-counted in the
    halo and all-products totals. Use :func:`deduplicate_products` to avoid this.
    """
    return summarize(report_detail(facts), facts.sources.plan)


def deduplicate_products(detail: DataFrame) -> DataFrame:
    """Keep one row per report campaign and product.

    Prefer the report campaign's row, then the row with no campaign, then the one with the lowest campaign ID.
    """
    dedup_window = Window.partitionBy(*REPORT_PRODUCT_KEY).orderBy(
        is_in_report_campaign().desc(), asc_nulls_first("campaign_id")
    )
    return (
        detail.withColumn("choice", row_number().over(dedup_window))
        .filter("choice = 1")
        .drop("choice")
    )


def campaign_report(
    spark: SparkSession,
    source_dir: str,
    *,
    campaign_ids: Collection[int] | None = None,
    warehouse_dir: str | None = None,
    append: bool = False,
    **options: Unpack[ReportOptions],
) -> DataFrame:
    """Write the summary for the selected campaigns (default: all) and return their stored rows."""
    facts = ReportFacts(Sources(spark, source_dir), campaign_ids, **options)
    table = Warehouse(spark, warehouse_dir).table(CAMPAIGN_REPORT)
    return publish(build_campaign_report(facts), table, facts.reportable_ids, append)


def campaign_report_single_count(
    spark: SparkSession,
    source_dir: str,
    *,
    campaign_ids: Collection[int] | None = None,
    **options: Unpack[ReportOptions],
) -> DataFrame:
    """Build the summary with each product counted once, so the halo and all-products totals are not inflated."""
    facts = ReportFacts(Sources(spark, source_dir), campaign_ids, **options)
    return summarize(deduplicate_products(report_detail(facts)), facts.sources.plan)
