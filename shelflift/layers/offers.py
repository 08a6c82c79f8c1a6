"""Active campaigns and their discounts, by product and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode

from shelflift.functions.dates import day_count, date_sequence
from shelflift.functions.numbers import discounted, coalesce_zero, total
from shelflift.functions.vocabulary import PLAN_TERMS
from shelflift.layers.dimensions import with_prices
from shelflift.operators.intervals import interval_join
from shelflift.operators.joins import (
    broadcast_if_small,
    lookup_join,
    repartition_for_explode,
)
from shelflift.sources.raw import Sources


def aggregate_daily_offers(plan: DataFrame) -> DataFrame:
    """Aggregate the plan into one row for each day and product with at least one active campaign."""
    days = explode(date_sequence(col("start_date"), col("end_date")))
    return (
        repartition_for_explode(plan, "product_id")
        .withColumn("date", days)
        .groupBy("date", "product_id")
        .agg(
            count("*").alias("campaigns"),
            F.min("campaign_id").alias("first_campaign_id"),
            F.max("campaign_id").alias("last_campaign_id"),
            F.max("discount").alias("best_discount"),
            total("discount").alias("summed_discount"),
        )
    )


def with_offer(
    df: DataFrame, plan: DataFrame, plan_days: int | None = None
) -> DataFrame:
    """Add the columns of :func:`aggregate_daily_offers`, with nulls where there is no offer.

    Overlapping campaigns never duplicate a row. Passing ``plan_days``, an upper bound on the total number of days
    across all plan rows, avoids a scan of the plan.
    """
    if plan_days is None:
        (plan_days,) = plan.agg(total(day_count("start_date", "end_date"))).first()
    return lookup_join(
        df,
        broadcast_if_small(aggregate_daily_offers(plan), plan_days),
        ["date", "product_id"],
    )


def with_campaigns(
    df: DataFrame, plan: DataFrame, how: str = "left", plan_days: int | None = None
) -> DataFrame:
    """Join each row to every campaign active for its product and date, adding the campaign's id and terms."""
    offers = plan.select(
        "product_id", "start_date", "end_date", "campaign_id", *PLAN_TERMS
    )
    return interval_join(
        df, offers, "product_id", "date", "start_date", "end_date", how, plan_days
    )


def sale_campaign_discount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tag every sale line with the campaign and discount active for its product on the sale date.

    A line appears once per matching campaign, or once with nulls if none matches.
    """
    sources = Sources(spark, source_dir)
    return with_campaigns(
        with_prices(sources.lines, sources.products), sources.plan
    ).select(
        col("date").alias("sale_date"),
        "order_id",
        "customer_id",
        "store_id",
        "product_id",
        "number_of_items",
        "purchase_type",
        "campaign_id",
        "discount",
        "total_price",
        discounted(col("total_price"), coalesce_zero("discount")).alias(
            "total_discount_price"
        ),
    )
