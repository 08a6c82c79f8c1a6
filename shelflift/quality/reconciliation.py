"""Reconciliation checks across the built layers and reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_add, greatest, least, lit

from shelflift.functions.dates import DayRange, day_count
from shelflift.functions.numbers import exact_sum, coalesce_zero, sums, total
from shelflift.layers.combined import COMBINED_LAYER, with_revenue
from shelflift.layers.dimensions import with_prices
from shelflift.layers.offers import aggregate_daily_offers, with_campaigns
from shelflift.layers.sales import SALES_LAYER
from shelflift.operators.joins import broadcast_if_small, lookup_join
from shelflift.operators.stacking import union_by_name, union_tables
from shelflift.reports.facts import ReportFacts
from shelflift.reports.product_rows import product_costs
from shelflift.reports.products import PRODUCT_REPORT
from shelflift.reports.windows import RUNNING, in_phase
from shelflift.session import create_local_dataframe
from shelflift.sources.raw import Sources
from shelflift.sources.warehouse import Warehouse

# Revenues that differ by less than half a cent are treated as equal.
REVENUE_TOLERANCE = 0.005

# Sentinel for "no campaign" in row counts.
NO_CAMPAIGN_ID = 19999


def reconcile_revenue(combined: DataFrame, sales: DataFrame) -> DataFrame:
    """Compare daily revenue between the combined layer and the sales, ordered by date.

    Both sides use exact sums: over billions of rows, accumulated floating-point error alone would exceed the
    tolerance.
    """
    daily_combined = combined.groupBy("date").agg(
        total("total_discount_price").alias("discount_revenue"),
        exact_sum("total_price").alias("revenue"),
    )
    daily_sales = sales.groupBy("date").agg(
        exact_sum("total_price").alias("revenue_sale")
    )
    is_equal = coalesce(
        F.abs(col("revenue") - col("revenue_sale")) < REVENUE_TOLERANCE, lit(False)
    )
    return (
        daily_combined.join(daily_sales, "date", "left")
        .withColumn("is_equal", is_equal)
        .orderBy("date")
    )


def revenue_reconciliation(
    spark: SparkSession,
    source_dir: str,
    *,
    days: DayRange | None = None,
    layers_dir: str | None = None
) -> DataFrame:
    """Check that daily revenue in the combined layer matches the sales layer.

    If ``layers_dir`` is set, read the layers from that warehouse; otherwise compute revenue from the sources.
    """
    if layers_dir:
        warehouse = Warehouse(spark, layers_dir)
        return reconcile_revenue(
            warehouse.table(COMBINED_LAYER).read(days),
            warehouse.table(SALES_LAYER).read(days),
        )
    sources = Sources(spark, source_dir)
    days = days or sources.sale_days
    quantities = (
        sources.lines.filter(days.holds("date"))
        .groupBy("date", "product_id")
        .agg(*sums("number_of_items"))
    )
    sales = with_prices(quantities, sources.products, how="inner")
    # Unsold products do not affect the sum, so a single zero-revenue row per day represents them all.
    zero_rows = [] if sources.products.isEmpty() else [(day, 0.0) for day in days]
    unsold = create_local_dataframe(spark, zero_rows, "date date, total_price double")
    return reconcile_revenue(
        union_by_name([with_revenue(with_campaigns(sales, sources.plan)), unsold]),
        sales,
    )


def find_revenue_gaps(
    lines: DataFrame, products: DataFrame, plan: DataFrame
) -> DataFrame:
    """Find product days with sales under multiple campaigns, whose revenue is duplicated in the combined layer."""
    overlaps = broadcast_if_small(
        aggregate_daily_offers(plan).filter(col("campaigns") > 1)
    )
    columns = (
        "date",
        "product_id",
        "campaigns",
        "first_campaign_id",
        "last_campaign_id",
    )
    sales = (
        lookup_join(lines, overlaps, ["date", "product_id"], "inner")
        .groupBy(*columns)
        .agg(*sums("number_of_items"))
    )
    revenue = coalesce_zero("total_price")
    return with_prices(sales, products, how="inner").select(
        *columns,
        revenue.alias("revenue_sale"),
        (revenue * (col("campaigns") - 1)).alias("excess_revenue")
    )


def revenue_gap_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trace a failed reconciliation to the product days double-counted by overlapping campaigns."""
    sources = Sources(spark, source_dir)
    return find_revenue_gaps(sources.lines, sources.products, sources.plan)


def count_combined_rows(sources: Sources, days: DayRange) -> DataFrame:
    """Return partial ``row_cnt`` values by ``campaign_id`` that sum to the combined layer's row counts.

    The layer itself is not built. Each product day has one row per active campaign, or a single row if there is
    none. Each additional purchase type duplicates these rows.
    """
    products = sources.products.select("product_id")
    offers = (
        lookup_join(sources.plan, products, "product_id", "left_semi")
        .withColumn("first", greatest("start_date", lit(days.first)))
        .withColumn("last", least("end_date", lit(days.last)))
        .filter("first <= last")
    )
    preceding_window = (
        Window.partitionBy("product_id")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_uncovered_date = greatest(
        "first", date_add(F.max("last").over(preceding_window), 1)
    )
    newly_covered_days = greatest(day_count(first_uncovered_date, "last"), lit(0))
    purchase_types = (
        sources.lines.filter(days.holds("date"))
        .select("date", "product_id", "purchase_type")
        .distinct()
    )
    extra_counts = (
        purchase_types.groupBy("date", "product_id")
        .agg((count("*") - 1).alias("row_cnt"))
        .filter("row_cnt > 0")
    )
    extra_counts = with_campaigns(
        lookup_join(extra_counts, products, "product_id", "left_semi"), sources.plan
    )
    return union_by_name(
        [
            products.select(lit(len(days)).alias("row_cnt")),
            offers.select((-newly_covered_days).alias("row_cnt")),
            offers.select("campaign_id", day_count("first", "last").alias("row_cnt")),
            extra_counts.select("campaign_id", "row_cnt"),
        ]
    )


def rows_by_campaign(
    spark: SparkSession,
    source_dir: str,
    *,
    days: DayRange | None = None,
    layers_dir: str | None = None
) -> DataFrame:
    """Count the rows of the combined layer and the product report per campaign.

    If ``layers_dir`` is set, count the tables stored in that warehouse. Otherwise derive the counts from the
    sources for ``days``, which defaults to the range from the first sale through the last.
    """
    unit_count = lit(1).alias("row_cnt")
    if layers_dir:
        warehouse = Warehouse(spark, layers_dir)
        layer = (
            warehouse.table(COMBINED_LAYER).read(days).select("campaign_id", unit_count)
        )
        report = (
            warehouse.table(PRODUCT_REPORT).read().select("campaign_id", unit_count)
        )
    else:
        sources = Sources(spark, source_dir)
        days = days or sources.sale_days
        layer = count_combined_rows(sources, days)
        report = product_costs(ReportFacts(sources, history=days), in_phase(RUNNING))
        report = report.select(
            coalesce("campaign_id", "report_campaign_id").alias("campaign_id"),
            unit_count,
        )
    counts = union_tables(
        {COMBINED_LAYER.name: layer, PRODUCT_REPORT.name: report}
    ).fillna(NO_CAMPAIGN_ID, "campaign_id")
    return (
        counts.groupBy("table_name", "campaign_id")
        .agg(*sums("row_cnt"))
        .filter("row_cnt > 0")
    )
