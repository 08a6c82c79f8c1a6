"""Order-level sales metrics. Order IDs reset daily, so orders are keyed by ``(date, order_id)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, percentile_approx, when

from shelflift.functions.dates import date_sequence, month_start
from shelflift.functions.numbers import (
    discounted,
    coalesce_zero,
    sums,
    total,
    sum_columns,
)
from shelflift.layers.dimensions import with_prices
from shelflift.layers.offers import with_offer
from shelflift.operators.joins import broadcast_if_small, lookup_join
from shelflift.sources.raw import Sources

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def summarize_orders(
    lines: DataFrame, products: DataFrame, plan: DataFrame
) -> DataFrame:
    """Return one row per order. A line matching multiple campaigns is counted once, at the highest discount.

    Lines are pre-aggregated by order and product, so counting products does not require a distinct count.
    """
    id_aggs = [F.min(name).alias(name) for name in ("customer_id", "store_id")]
    order_products = lines.groupBy("date", "order_id", "product_id").agg(
        *id_aggs, count("*").alias("lines"), *sums("number_of_items")
    )
    return (
        with_offer(with_prices(order_products, products), plan)
        .groupBy(col("date").alias("sale_date"), "order_id")
        .agg(
            *id_aggs,
            *sums("lines"),
            count("product_id").alias("products"),
            *sum_columns("number_of_items"),
            total(when(col("campaigns").isNotNull(), col("lines"))).alias(
                "campaign_lines"
            ),
            *sum_columns("total_price"),
            total(discounted(col("total_price"), coalesce_zero("best_discount"))).alias(
                "total_discount_price"
            ),
        )
    )


def order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll sale lines up to orders, with order values and campaign line counts."""
    sources = Sources(spark, source_dir)
    return summarize_orders(sources.lines, sources.products, sources.plan)


def estimate_order_value_quantiles(
    lines: DataFrame, products: DataFrame, plan: DataFrame
) -> DataFrame:
    """Estimate order value quantiles with mergeable sketches to avoid shuffling a month's orders into one task."""
    orders = (
        with_prices(lines, products)
        .groupBy("date", "order_id")
        .agg(F.round(total("total_price"), 2).alias("value"))
    )
    campaign_days = (
        plan.select("start_date", "end_date")
        .distinct()
        .select(
            explode(date_sequence(col("start_date"), col("end_date"))).alias("date")
        )
        .distinct()
        .withColumn("has_campaign", lit(True))
    )
    estimates = percentile_approx("value", list(QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        lookup_join(orders, broadcast_if_small(campaign_days), "date")
        .groupBy(
            month_start("date").alias("month"),
            col("has_campaign").isNotNull().alias("campaign_day"),
        )
        .agg(
            count("*").alias("orders"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def order_value_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate monthly order value quantiles for campaign and non-campaign days."""
    sources = Sources(spark, source_dir)
    return estimate_order_value_quantiles(sources.lines, sources.products, sources.plan)
