"""Customer loyalty: cohort retention and recency, frequency and monetary value (RFM) tiers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    first,
    months_between,
    unix_date,
)

from shelflift.functions.dates import month_start
from shelflift.functions.numbers import exact_sum, coalesce_zero, sum_columns
from shelflift.layers.dimensions import with_prices
from shelflift.layers.offers import with_offer
from shelflift.operators.numbering import with_ntiles
from shelflift.session import cut_lineage
from shelflift.sources.raw import Sources


def compute_cohort_activity(
    lines: DataFrame, products: DataFrame, customers: DataFrame, plan: DataFrame
) -> DataFrame:
    """Return active customers and list-price revenue by cohort and months since first purchase.

    Customers whose accounts predate the earliest sale line may have purchases that are not in the data. These
    ``established`` customers are grouped into separate cohorts from new customers.

    ``won_by_offer`` marks customers who bought a promoted product on their first purchase date. Lines are
    pre-aggregated by customer and month, so each customer's window partition has one row per month.
    """
    (first_sale_date,) = lines.agg(F.min("date")).first()
    accounts = customers.select(
        "customer_id",
        (col("account_created_date") < first_sale_date).alias("established"),
    )
    first_purchase = expr(
        "min(struct(date, campaigns IS NULL AS at_list_price)) AS first_day"
    )
    monthly_activity = (
        with_offer(with_prices(lines.dropna(subset="customer_id"), products), plan)
        .groupBy("customer_id", month_start("date").alias("month"))
        .agg(first_purchase, *sum_columns("total_price"))
        .withColumn("start", F.min("first_day").over(Window.partitionBy("customer_id")))
        .join(accounts, "customer_id", "left")
        .fillna(False, "established")
    )
    cohort_month = month_start("start.date")
    cohorts = monthly_activity.groupBy(
        cohort_month.alias("cohort_month"),
        "established",
        (~col("start.at_list_price")).alias("won_by_offer"),
        months_between("month", cohort_month).cast("bigint").alias("months_since"),
    ).agg(count("*").alias("active_customers"), *sum_columns("total_price"))
    cohort_window = Window.partitionBy(
        "cohort_month", "established", "won_by_offer"
    ).orderBy("months_since")
    return cohorts.withColumn(
        "retention",
        col("active_customers") / first("active_customers").over(cohort_window),
    )


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report monthly cohort retention, comparing customers acquired through an offer with all others."""
    sources = Sources(spark, source_dir)
    return compute_cohort_activity(
        sources.lines, sources.products, sources.customers, sources.plan
    )


def assign_rfm_tiers(
    lines: DataFrame, products: DataFrame, num_tiers: int
) -> DataFrame:
    """Return each buyer's last purchase date, order count and list-price revenue, with a tier for each metric.

    Tiers are equal in size and higher is better. Ties are broken by customer ID, with lower IDs in the lower tier.
    """
    buyers = (
        with_prices(lines.dropna(subset="customer_id"), products)
        .groupBy("customer_id")
        .agg(
            F.max("date").alias("last_visit"),
            count_distinct("date", "order_id").alias("orders"),
            coalesce_zero(exact_sum("total_price")).alias("total_price"),
        )
    )
    rfm_metrics = {
        "recency_tier": unix_date("last_visit"),
        "frequency_tier": col("orders"),
        "value_tier": col("total_price"),
    }
    return with_ntiles(cut_lineage(buyers), rfm_metrics, "customer_id", num_tiers)


def customer_value_tiers(
    spark: SparkSession, source_dir: str, *, tiers: int = 5
) -> DataFrame:
    """Assign all buyers to exact recency, frequency and value tiers (quintiles by default) for targeting."""
    sources = Sources(spark, source_dir)
    return assign_rfm_tiers(sources.lines, sources.products, tiers)
