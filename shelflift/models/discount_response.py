"""Log-linear model of sale line quantity against discount: quantity = exp(intercept + slope * discount)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, expr, ln

from shelflift.functions.numbers import coalesce_zero
from shelflift.layers.offers import aggregate_daily_offers
from shelflift.operators.joins import lookup_join, never_broadcast
from shelflift.sources.raw import Sources

_REFERENCE_DISCOUNT = 0.1


def fit_discount_response(
    lines: DataFrame, products: DataFrame, plan: DataFrame
) -> DataFrame:
    """Fit a least-squares regression of log quantity on the best active discount for each category.

    Lines are pre-aggregated by product and date before the joins. All lines in a group have the same discount,
    so their count and sum of log quantities are sufficient statistics for the fit.
    """
    product_days = (
        lines.filter(col("number_of_items") > 0)
        .groupBy("date", "product_id")
        .agg(count("*").alias("n"), F.sum(ln("number_of_items")).alias("sum_y"))
        .join(
            never_broadcast(aggregate_daily_offers(plan)),
            ["date", "product_id"],
            "left",
        )
        .withColumn("x", coalesce_zero("best_discount"))
    )
    moments = (
        lookup_join(
            product_days,
            products.select("product_id", "category"),
            "product_id",
            "inner",
        )
        .groupBy("category")
        .agg(
            expr("sum(n) AS observations"),
            expr("sum(IF(x > 0, n, 0)) AS discounted"),
            expr("min(x) < max(x) AS x_varies"),
            expr("sum(n * x) / sum(n) AS mean_x"),
            expr("sum(sum_y) / sum(n) AS mean_y"),
            expr("sum(n * x * x) / sum(n) AS mean_xx"),
            expr("sum(x * sum_y) / sum(n) AS mean_xy"),
        )
    )
    slope = expr(
        "IF(x_varies, try_divide(mean_xy - mean_x * mean_y, mean_xx - mean_x * mean_x), NULL)"
    )
    return moments.select(
        "category",
        "observations",
        "discounted",
        (col("mean_y") - slope * col("mean_x")).alias("intercept"),
        slope.alias("slope"),
        exp(slope * _REFERENCE_DISCOUNT).alias("factor_at_ten_percent"),
    )


def discount_response_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the sensitivity of sale line quantity to discount for each category."""
    sources = Sources(spark, source_dir)
    return fit_discount_response(sources.lines, sources.products, sources.plan)
