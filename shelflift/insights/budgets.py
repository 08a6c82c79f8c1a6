"""Compare campaign plans and budgets with logged spend."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat_ws, count, count_distinct, expr, when

from shelflift.functions.numbers import sum_columns
from shelflift.functions.vocabulary import BUDGETS
from shelflift.operators.joins import lookup_join
from shelflift.reports.windows import campaign_headers
from shelflift.sources.raw import Sources

BUDGET_LINE_KEY = ("campaign_id", "budget_id")


def describe_campaigns(plan: DataFrame, products: DataFrame) -> DataFrame:
    """Return each campaign's product, brand and category counts, average discount, and type and brand label."""
    planned_products = lookup_join(plan, products, "product_id")
    plan_stats = planned_products.groupBy("campaign_id").agg(
        F.min("campaign_type").alias("campaign_type"),
        count("*").alias("count_product"),
        count_distinct("category").alias("count_category"),
        avg("discount").alias("discount_avg"),
    )
    brand_stats = (
        planned_products.dropna(subset="brand")
        .groupBy("campaign_id", "brand")
        .agg(count("*").alias("products"))
        .groupBy("campaign_id")
        .agg(
            count("*").alias("count_brand"),
            expr("min(struct(-products, brand)).brand AS leading_brand"),
        )
    )
    # Capitalize only the first letter, even in multi-word brand names.
    brand = expr(
        "upper(substr(leading_brand, 1, 1)) || lower(substr(leading_brand, 2))"
    )
    return (
        plan_stats.join(brand_stats, "campaign_id", "left")
        .fillna(0, ["count_brand"])
        .select(
            "campaign_id",
            "count_product",
            "count_brand",
            "count_category",
            "discount_avg",
            "leading_brand",
            concat_ws(" ", "campaign_type", brand).alias("campaign_label"),
        )
    )


def campaign_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize each campaign's product coverage, and label the campaign with its type and leading brand."""
    sources = Sources(spark, source_dir)
    return describe_campaigns(sources.plan, sources.products)


def compare_budgets(plan: DataFrame, budget_log: DataFrame) -> DataFrame:
    """Compare logged spend with the three budgets. Each entry counts once, regardless of its product list length."""
    logged_spend = budget_log.groupBy("campaign_id").agg(
        count("*").alias("entries"), F.sum("spent").alias("logged_spend")
    )
    return (
        campaign_headers(plan)
        .select("campaign_id", *BUDGETS)
        .join(logged_spend, "campaign_id", "left")
        .fillna(0, ["entries", "logged_spend"])
        .selectExpr(
            "*",
            "real_spent_budget - logged_spend AS booking_gap",
            "logged_spend > approved_budget AS over_approved",
        )
    )


def campaign_real_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each campaign's logged spend with its estimated, approved and booked budgets."""
    sources = Sources(spark, source_dir)
    return compare_budgets(sources.plan, sources.budget_log)


def aggregate_daily_spend(budget_log: DataFrame) -> DataFrame:
    """Return the total spend and maximum estimated budget per budget line and date."""
    max_estimate = F.max("estimated_budget").alias("estimated_budget")
    return budget_log.groupBy(*BUDGET_LINE_KEY, "date").agg(
        *sum_columns("spent"), max_estimate
    )


def compute_burn_down(daily_spend: DataFrame) -> DataFrame:
    """Compute cumulative spend and remaining budget per budget line.

    Expects the output of :func:`aggregate_daily_spend`, so each window partition has one row per day.
    """
    budget_line_window = Window.partitionBy(*BUDGET_LINE_KEY)
    running_totals = daily_spend.select(
        *BUDGET_LINE_KEY,
        "date",
        "spent",
        F.sum("spent")
        .over(budget_line_window.orderBy("date"))
        .alias("spent_cumulative"),
        F.max("estimated_budget").over(budget_line_window).alias("estimated_budget"),
    )
    balance = col("estimated_budget") - col("spent_cumulative")
    return running_totals.withColumn(
        "left_budget", when(balance < 0, 0).otherwise(balance)
    )


def budget_burn_down(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report cumulative spend and remaining budget for each budget line by day."""
    return compute_burn_down(
        aggregate_daily_spend(Sources(spark, source_dir).budget_log)
    )
