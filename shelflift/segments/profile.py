"""Value metrics per customer segment, for campaign targeting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, count_distinct, expr

from shelflift.functions.numbers import sums, sum_columns
from shelflift.functions.vocabulary import SEGMENT_COLUMNS
from shelflift.layers.dimensions import get_customer_segments, with_prices
from shelflift.operators.stacking import union_by_name
from shelflift.sources.raw import Sources


def profile_segments(
    customers: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute size, activity, revenue and top category per segment, excluding guests and unknown buyers.

    Lines are pre-aggregated per customer before the customer join, so a hot key such as a house card causes no skew.
    """
    customer_segments = get_customer_segments(customers, "annual_salary_estimate")
    order_counts = lines.groupBy("customer_id").agg(
        count_distinct("date", "order_id").alias("orders")
    )
    segment_stats = (
        customer_segments.join(order_counts, "customer_id", "left")
        .groupBy(*SEGMENT_COLUMNS)
        .agg(
            count("*").alias("customers"),
            count("orders").alias("buyers"),
            avg("annual_salary_estimate").alias("salary_avg"),
            *sums("orders"),
        )
    )
    category_sales = (
        with_prices(lines, products, "category")
        .groupBy("customer_id", "category")
        .agg(count("*").alias("lines"), *sums("total_price"))
        .join(customer_segments, "customer_id")
        .groupBy(*SEGMENT_COLUMNS, "category")
        .agg(*sums("lines", "total_price"))
    )
    top_category = expr(
        "min(struct(-lines, category)) FILTER (WHERE category IS NOT NULL)"
    )["category"]
    return (
        union_by_name([segment_stats, category_sales])
        .groupBy(*SEGMENT_COLUMNS)
        .agg(
            *sums("customers", "buyers", "salary_avg"),
            *sum_columns("orders", "total_price"),
            top_category.alias("top_category"),
        )
    )


def customer_segment_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise each customer segment by its size, activity, revenue and top category."""
    sources = Sources(spark, source_dir)
    return profile_segments(sources.customers, sources.lines, sources.products)
