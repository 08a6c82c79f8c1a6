"""Sign-ups, product views and completed sales for a date range."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from shelflift.functions.dates import DayRange
from shelflift.functions.numbers import sums
from shelflift.functions.web import is_complete, is_product_view, viewed_product
from shelflift.sources.raw import Sources

DEFAULT_SIGNUP_DAYS = DayRange(date(2024, 1, 1), date(2025, 1, 31))
DEFAULT_TRAFFIC_DAYS = DayRange(date(2025, 1, 1), date(2025, 1, 31))


def traffic_new_users(
    spark: SparkSession, source_dir: str, *, days: DayRange = DEFAULT_SIGNUP_DAYS
) -> DataFrame:
    """Return the web users who signed up in the date range, with their traffic source and profile."""
    users = Sources(spark, source_dir).web_users.filter(days.holds_time("created_at"))
    return users.selectExpr(
        "to_date(created_at) AS traffic_day",
        "id AS user_id",
        "* EXCEPT (id, created_at)",
    )


def product_views(events: DataFrame) -> DataFrame:
    """Return product page events with their ``event_day`` and the ``product_id`` parsed from the URI."""
    views = events.filter(is_product_view())
    return views.withColumns(
        {"event_day": to_date("created_at"), "product_id": viewed_product()}
    )


def traffic_product_views(
    spark: SparkSession, source_dir: str, *, days: DayRange = DEFAULT_TRAFFIC_DAYS
) -> DataFrame:
    """Return the product page events in the date range, with the id of the viewed product."""
    views = product_views(
        Sources(spark, source_dir).web_events.filter(days.holds_time("created_at"))
    )
    return views.select(
        "event_day", "user_id", "traffic_source", "event_type", "uri", "product_id"
    )


def order_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Sum completed sales by order day, product and user. Orders with no completed items are retained."""
    completed_sales = (
        items.filter(is_complete())
        .groupBy("order_id", "user_id", "product_id")
        .agg(*sums("sale_price"))
    )
    return (
        orders.join(completed_sales, ["order_id", "user_id"], "left")
        .groupBy(to_date("created_at").alias("order_day"), "product_id", "user_id")
        .agg(*sums("sale_price"))
    )


def traffic_order_revenue(
    spark: SparkSession, source_dir: str, *, days: DayRange = DEFAULT_TRAFFIC_DAYS
) -> DataFrame:
    """Sum completed sales whose order and item were both created in the date range, sorted by day."""
    sources = Sources(spark, source_dir)
    in_range = days.holds_time("created_at")
    revenue = order_revenue(
        sources.web_orders.filter(in_range), sources.web_order_items.filter(in_range)
    )
    # The secondary sort keys let Spark split a skewed day across several tasks.
    return revenue.orderBy("order_day", "product_id", "user_id")
