"""Stockouts of promoted products, by campaign and store."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    greatest,
    lead,
    least,
    when,
)

from shelflift.functions.dates import day_count
from shelflift.functions.numbers import discounted, to_indicator, coalesce_zero, total
from shelflift.operators.joins import partitioned_cross_join, lookup_join
from shelflift.reports.windows import campaign_headers
from shelflift.sources.raw import Sources
from shelflift.stock.ledger import (
    STORE_PRODUCT_KEY,
    build_stock_ledger,
    stock_movements,
    starting_stock,
)


def summarize_shortages(
    ledger_df: DataFrame,
    plan_df: DataFrame,
    products_df: DataFrame,
    stores_df: DataFrame,
) -> DataFrame:
    """Aggregate the output of ``build_stock_ledger`` into shortage metrics per campaign and store.

    Each ledger row also covers the idle days until the next movement for its store and product. In-stock days are
    counted from these intervals and subtracted from total product-days, which avoids exploding to one row per day.
    """
    campaigns_df = campaign_headers(plan_df).select(
        "campaign_id", "start_date", "end_date"
    )
    campaign_products_df = lookup_join(
        plan_df.select("campaign_id", "product_id", "discount"),
        products_df,
        "product_id",
        "inner",
    )
    price = discounted(coalesce_zero("retail_price"), coalesce_zero("discount")).alias(
        "price"
    )
    offers_df = lookup_join(
        campaign_products_df.select("campaign_id", "product_id", price),
        campaigns_df,
        "campaign_id",
        "inner",
    )
    next_movement_date = lead("date").over(
        Window.partitionBy(*STORE_PRODUCT_KEY).orderBy("date")
    )
    intervals_df = ledger_df.withColumn("idle_until", date_sub(next_movement_date, 1))

    movement_date = col("date")
    start_date = col("start_date")
    in_campaign = movement_date.between(start_date, col("end_date"))
    idle_start = greatest(date_add(movement_date, 1), start_date)
    idle_end = least("idle_until", "end_date")
    idle_in_stock = (col("carried_stock") > 0) & (idle_start <= idle_end)
    days_in_stock = to_indicator(
        in_campaign & (col("stock_quantity") > 0)
    ) + to_indicator(idle_in_stock) * day_count(idle_start, idle_end)
    in_stock_at_start = (movement_date == start_date) & (
        col("opening_stock") > 0
    ) | idle_in_stock & (idle_start == start_date)
    metrics_df = (
        lookup_join(intervals_df, offers_df, "product_id", "inner")
        .filter(in_campaign | idle_in_stock)
        .groupBy("campaign_id", "store_id")
        .agg(
            count_if(in_stock_at_start).alias("stocked_at_start"),
            F.sum(days_in_stock).alias("stocked_days"),
            total(when(in_campaign, col("items_sold"))).alias("items_sold"),
            total(when(in_campaign, col("shortfall"))).alias("shortfall"),
            total(when(in_campaign, col("shortfall") * col("price"))).alias(
                "shortfall_value"
            ),
        )
    )
    product_counts_df = campaign_products_df.groupBy("campaign_id").agg(
        count("*").alias("products")
    )
    return (
        partitioned_cross_join(
            campaigns_df.join(product_counts_df, "campaign_id", "left"),
            stores_df.select("store_id"),
            "store_id",
            stores_df.count(),
        )
        .join(metrics_df, ["campaign_id", "store_id"], "left")
        .fillna(0)
        .select(
            "campaign_id",
            "store_id",
            "products",
            (col("products") - col("stocked_at_start")).alias("empty_at_start"),
            (
                col("products") * day_count("start_date", "end_date")
                - col("stocked_days")
            ).alias("sold_out_days"),
            "items_sold",
            "shortfall",
            "shortfall_value",
        )
    )


def campaign_stock_shortage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report stockouts and the value of unmet demand for each campaign and store."""
    sources = Sources(spark, source_dir)
    promoted_ids_df = sources.plan.select("product_id").distinct()
    ledger_inputs = starting_stock(sources), stock_movements(sources)
    ledger_df = build_stock_ledger(
        *(
            lookup_join(df, promoted_ids_df, "product_id", "left_semi")
            for df in ledger_inputs
        )
    )
    return summarize_shortages(
        ledger_df, sources.plan, sources.products, sources.stores
    )
