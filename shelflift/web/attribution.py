"""Sales attribution and conversion funnels by traffic source."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date, when

from shelflift.functions.dates import month_start
from shelflift.functions.numbers import sums, sum_columns
from shelflift.functions.web import is_complete, is_product_view
from shelflift.operators.asof import asof_join
from shelflift.operators.stacking import union_by_name
from shelflift.sources.raw import Sources
from shelflift.web.traffic import product_views

# Attribution window: a purchase can be attributed to a view up to one week earlier.
ATTRIBUTION_HOURS = 168

_FUNNEL_STAGES = ("viewers", "orderers", "buyers")


def attribute_to_last_view(
    items: DataFrame, events: DataFrame, hours: int = ATTRIBUTION_HOURS
) -> DataFrame:
    """Sum completed items by day and traffic source of the buyer's last view of the product within ``hours``."""
    join_keys = ["user_id", "product_id"]
    # Column order matters: event_id follows the timestamp, so it breaks ties between simultaneous views.
    views = product_views(events).select(
        *join_keys, "created_at", "event_id", "traffic_source"
    )
    purchases = (
        items.filter(is_complete())
        .groupBy(
            "user_id",
            col("product_id").cast("string").alias("product_id"),
            "created_at",
        )
        .agg(count("*").alias("units"), *sums("sale_price"))
    )
    in_window = col("view.created_at") >= col("created_at") - lit(
        timedelta(hours=hours)
    )
    attributed_view = when(in_window, col("view"))
    return (
        asof_join(purchases, views, join_keys, "created_at", "view")
        .groupBy(
            to_date("created_at").alias("item_day"),
            attributed_view.isNotNull().alias("viewed"),
            attributed_view["traffic_source"].alias("traffic_source"),
        )
        .agg(*sum_columns("units", "sale_price"))
    )


def product_view_attribution(
    spark: SparkSession, source_dir: str, *, hours: int = ATTRIBUTION_HOURS
) -> DataFrame:
    """Attribute completed web sales to the traffic source of the buyer's last view of that product."""
    sources = Sources(spark, source_dir)
    return attribute_to_last_view(sources.web_order_items, sources.web_events, hours)


def conversion_funnel(
    users: DataFrame, events: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Count users by sign-up month and traffic source, along with how many viewed, ordered and purchased.

    Activity is pre-aggregated to one row per user before the join to the users table.
    """
    completed_sales = (
        items.filter(is_complete())
        .groupBy("order_id", "user_id")
        .agg(*sums("sale_price"))
    )
    purchases = completed_sales.join(orders, ["order_id", "user_id"], "left_semi")
    funnel_events = union_by_name(
        [
            events.filter(is_product_view()).selectExpr("user_id", "1 AS viewers"),
            orders.selectExpr("user_id", "1 AS orderers"),
            purchases.selectExpr("user_id", "1 AS buyers", "sale_price"),
        ]
    )
    stage_flags = [F.max(stage).alias(stage) for stage in _FUNNEL_STAGES]
    user_stages = funnel_events.groupBy("user_id").agg(
        *stage_flags, *sums("sale_price")
    )
    return (
        users.withColumnRenamed("id", "user_id")
        .join(user_stages, "user_id", "left")
        .groupBy(month_start("created_at").alias("signup_month"), "traffic_source")
        .agg(count("*").alias("users"), *sum_columns(*_FUNNEL_STAGES, "sale_price"))
    )


def traffic_source_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the funnel from sign-up to product view, order and purchase, by sign-up month and traffic source."""
    sources = Sources(spark, source_dir)
    return conversion_funnel(
        sources.web_users,
        sources.web_events,
        sources.web_orders,
        sources.web_order_items,
    )
