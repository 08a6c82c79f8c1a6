"""Consistency checks between web orders and their items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from shelflift.functions.numbers import coalesce_zero
from shelflift.sources.raw import Sources


def find_inconsistent_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per inconsistent order ID, with the first check it fails.

    Items are aggregated to one row per order before the join. If an order's items all share one user, comparing
    that single value with the order's user validates them all.
    """
    single_user_sql = "count(user_id) = 0 OR (count(user_id) = count(*) AND min(user_id) = max(user_id))"
    item_stats = items.groupBy("order_id").agg(
        count("*").alias("item_rows"),
        expr(single_user_sql).alias("has_one_user"),
        F.min("user_id").alias("item_user"),
    )
    problem = (
        when(col("is_order").isNull(), "no_order")
        .when(col("item_rows").isNull(), "no_items")
        .when(expr("NOT (has_one_user AND item_user <=> user_id)"), "user_mismatch")
        .when(expr("NOT (num_of_item <=> item_rows)"), "count_mismatch")
    )
    return (
        orders.withColumn("is_order", lit(True))
        .join(item_stats, "order_id", "full")
        .select(
            "order_id",
            problem.alias("problem"),
            "user_id",
            "num_of_item",
            coalesce_zero("item_rows").alias("item_rows"),
        )
        .dropna(subset="problem")
    )


def web_order_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find orphaned items and web orders with no items, an item count mismatch or a user mismatch."""
    sources = Sources(spark, source_dir)
    return find_inconsistent_orders(sources.web_orders, sources.web_order_items)
