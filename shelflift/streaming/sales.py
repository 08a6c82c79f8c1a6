"""Streaming sales jobs: line enrichment, daily aggregation, and campaign lift against baselines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shelflift.functions.dates import month_start
from shelflift.functions.numbers import coalesce_zero, sums
from shelflift.functions.vocabulary import sold_in_store
from shelflift.insights.periods import (
    baseline_revenue,
    pivot_items_by_phase,
    get_planned_lines,
    post_items,
    post_revenue,
)
from shelflift.layers.dimensions import select_product_prices, with_prices
from shelflift.operators.joins import lookup_join
from shelflift.reports.windows import derive_windows
from shelflift.sources.schemas import SALES, TableSpec
from shelflift.streaming.journal import COMPACTION_INTERVAL, JournaledTable, newest
from shelflift.streaming.runner import BATCHES, StreamJob

ENRICHED_SALES = TableSpec(
    "enriched_sales",
    """sale_date date NOT NULL, order_id bigint NOT NULL, customer_id bigint, store_id bigint,
    product_id bigint, number_of_items bigint, purchase_type string, category string, brand string,
    is_vip_membership bigint, ad_group bigint, city string, province string, total_price double,
    total_cost double""",
)

PRODUCT_SALES = TableSpec(
    "product_sales_daily",
    """month date NOT NULL, date date NOT NULL, product_id bigint, purchase_type string, lines bigint,
    number_of_items bigint, total_price double, total_cost double, batch bigint NOT NULL""",
    partition_by="month",
    key=("date", "product_id", "purchase_type"),
)

CAMPAIGN_LIFT = TableSpec(
    "campaign_product_lift",
    """campaign_id bigint NOT NULL, product_id bigint NOT NULL, baseline_items bigint, post_items bigint,
    baseline_revenue double, post_revenue double, batch bigint NOT NULL""",
    partition_by="campaign_id",
    key=("campaign_id", "product_id"),
)


def enrich_sales(
    sales_df: DataFrame,
    products_df: DataFrame,
    customers_df: DataFrame,
    stores_df: DataFrame,
) -> DataFrame:
    """Enrich sale lines with prices and product, customer and store attributes. This transformation is stateless."""
    enriched_df = with_prices(sales_df, products_df, "category", "brand")
    enriched_df = lookup_join(
        enriched_df,
        customers_df.select("customer_id", "is_vip_membership", "ad_group"),
        "customer_id",
    )
    return lookup_join(
        enriched_df, stores_df.select("store_id", "city", "province"), "store_id"
    ).select(*ENRICHED_SALES.columns)


def stream_sale_enrichment(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Enrich sale lines as they arrive and append each to the output table exactly once."""
    job = StreamJob(spark, source_dir, ENRICHED_SALES, warehouse_dir, batches)
    sources = job.sources
    return job.append(
        enrich_sales(
            job.read(SALES), sources.products, sources.customers, sources.stores
        )
    )


def stream_product_sales_daily(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    batches: int = BATCHES,
    fold_every: int = COMPACTION_INTERVAL,
) -> DataFrame:
    """Maintain daily sales aggregates per product and purchase type, including arbitrarily late data.

    The streaming state holds only counts. Each micro-batch prices and writes only the aggregates it updated.
    """
    job = StreamJob(spark, source_dir, PRODUCT_SALES, warehouse_dir, batches)
    merge_exprs = newest("lines", "number_of_items", "total_price", "total_cost")
    table = JournaledTable(job.warehouse, PRODUCT_SALES, merge_exprs, fold_every)
    quantities_df = (
        job.read(SALES)
        .groupBy(col("sale_date").alias("date"), "product_id", "purchase_type")
        .agg(count("*").alias("lines"), *sums("number_of_items"))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.record(
            with_prices(batch_df, job.sources.products).withColumn(
                "month", month_start("date")
            ),
            batch_id,
        )

    job.on_changes(quantities_df, write_batch)
    return table.read().drop("month")


def compute_lift_deltas(
    sales_df: DataFrame, products_df: DataFrame, plan_df: DataFrame
) -> DataFrame:
    """Compute metric deltas per campaign product. Sales are pre-aggregated to avoid skew by date or product."""
    daily_sales_df = sales_df.groupBy("date", "product_id").agg(
        *sums("number_of_items")
    )
    items_by_phase_df = pivot_items_by_phase(
        get_planned_lines(daily_sales_df, derive_windows(plan_df), plan_df), "discount"
    )
    return lookup_join(
        items_by_phase_df, select_product_prices(products_df), "product_id"
    ).select(
        *CAMPAIGN_LIFT.key,
        "baseline_items",
        post_items().alias("post_items"),
        coalesce_zero(baseline_revenue()).alias("baseline_revenue"),
        coalesce_zero(post_revenue()).alias("post_revenue"),
    )


def stream_campaign_lift(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    batches: int = BATCHES,
    fold_every: int = COMPACTION_INTERVAL,
) -> DataFrame:
    """Track each campaign product's in-store sales against its baseline as sales arrive.

    The query is stateless. Each micro-batch writes its deltas to the campaign product totals.
    """
    job = StreamJob(spark, source_dir, CAMPAIGN_LIFT, warehouse_dir, batches)
    # Prices and discounts have two decimals. Round to four so floating-point sums do not depend on batch boundaries.
    revenue_exprs = [
        F.round(F.sum(name), 4).alias(name)
        for name in ("baseline_revenue", "post_revenue")
    ]
    merge_exprs = [*sums("baseline_items", "post_items"), *revenue_exprs]
    table = JournaledTable(job.warehouse, CAMPAIGN_LIFT, merge_exprs, fold_every)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.record(
            compute_lift_deltas(batch_df, job.sources.products, job.sources.plan),
            batch_id,
        )

    job.on_changes(
        job.read(SALES).filter(sold_in_store()).withColumnRenamed("sale_date", "date"),
        write_batch,
    )
    return table.read()
