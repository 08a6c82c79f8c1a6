"""Campaign reach and ad audience analytics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    xxhash64,
)

from shelflift.functions.numbers import safe_divide, sums, sum_columns
from shelflift.insights.periods import get_planned_lines
from shelflift.operators.joins import broadcast_if_small, lookup_join, never_broadcast
from shelflift.reports.windows import (
    BASELINE,
    WINDOW_LENGTH,
    derive_windows,
    in_phase,
    in_post_period,
    period,
)
from shelflift.sources.raw import Sources

# HyperLogLog sketches of 2^14 registers have a standard error of 0.8%.
_REACH_PRECISION = 14


def compute_buyer_flow(
    lines: DataFrame, customers: DataFrame, plan: DataFrame, windows: DataFrame
) -> DataFrame:
    """Count buyers of planned products: ``won`` (post period only), ``lost`` (baseline only) and ``kept`` (both)."""
    customer_lines = lines.dropna(subset="customer_id")
    buyers = (
        get_planned_lines(
            customer_lines.filter(col("number_of_items") > 0), windows, plan
        )
        .groupBy("campaign_id", "customer_id")
        .agg(
            bool_or(in_phase(BASELINE)).alias("before"),
            bool_or(in_post_period()).alias("after"),
        )
    )
    first_visits = customer_lines.groupBy("customer_id").agg(
        F.min("date").alias("first_visit")
    )
    customer_attrs = first_visits.join(
        customers.select("customer_id", "is_vip_membership"), "customer_id", "left"
    )
    enriched = lookup_join(
        buyers.join(never_broadcast(customer_attrs), "customer_id"),
        windows,
        "campaign_id",
        "inner",
    )
    return enriched.groupBy("campaign_id", "is_vip_membership").agg(
        expr("count_if(NOT before) AS won"),
        expr("count_if(before AND after) AS kept"),
        expr("count_if(NOT after) AS lost"),
        expr("count_if(first_visit >= start_date) AS first_time"),
    )


def campaign_buyer_flow(
    spark: SparkSession, source_dir: str, *, window_length: int = WINDOW_LENGTH
) -> DataFrame:
    """Count acquired, retained and churned buyers of each campaign's products, by VIP membership."""
    sources = Sources(spark, source_dir)
    return compute_buyer_flow(
        sources.lines,
        sources.customers,
        sources.plan,
        derive_windows(sources.plan, window_length),
    )


def estimate_reach(lines: DataFrame, plan: DataFrame, windows: DataFrame) -> DataFrame:
    """Estimate distinct customers and orders per campaign and period. Only fixed-size sketches are shuffled."""
    sketch_keys = {
        "customers": col("customer_id"),
        "orders": xxhash64("date", "order_id"),
    }
    estimates = [
        hll_sketch_estimate(hll_sketch_agg(key, _REACH_PRECISION)).alias(name)
        for name, key in sketch_keys.items()
    ]
    by_period = get_planned_lines(lines, windows, plan).groupBy("campaign_id", period())
    return by_period.agg(count("*").alias("lines"), *estimates)


def campaign_reach_approx(
    spark: SparkSession, source_dir: str, *, window_length: int = WINDOW_LENGTH
) -> DataFrame:
    """Estimate distinct customers and orders for each campaign's products, before and after the campaign starts."""
    sources = Sources(spark, source_dir)
    return estimate_reach(
        sources.lines, sources.plan, derive_windows(sources.plan, window_length)
    )


def compute_audience_response(
    ads: DataFrame, lines: DataFrame, customers: DataFrame
) -> DataFrame:
    """Join each audience's ad metrics with its customers' same-day purchases of the advertised products."""
    audience_key = ["campaign_id", "ad_group"]
    exposure_key = ["ad_group", "date", "product_id"]
    targeted_ads = ads.dropna(subset=audience_key).withColumnRenamed("cost", "ad_cost")
    ad_totals = targeted_ads.groupBy(*audience_key).agg(
        *sum_columns("ad_cost", "clicks", "conversions")
    )
    audience_sizes = customers.groupBy("ad_group").agg(count("*").alias("audience"))

    exposures = broadcast_if_small(
        targeted_ads.select("campaign_id", *exposure_key).distinct(), ads.count()
    )
    # Few sale lines match an advertised product and date, so filter before joining to customers.
    advertised_lines = lookup_join(
        lines, exposures, ["date", "product_id"], "left_semi"
    )
    audience_lines = lookup_join(
        advertised_lines,
        customers.select("customer_id", "ad_group"),
        "customer_id",
        "inner",
    )
    purchase_totals = (
        lookup_join(audience_lines, exposures, exposure_key, "inner")
        .groupBy(*audience_key)
        .agg(count_distinct("customer_id").alias("buyers"), *sums("number_of_items"))
    )
    return (
        ad_totals.join(audience_sizes, "ad_group", "left")
        .join(purchase_totals, audience_key, "left")
        .fillna(0, ["audience", "buyers", "number_of_items"])
        .withColumn("cost_per_buyer", safe_divide("ad_cost", "buyers"))
    )


def ad_group_response(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each audience's ad cost and reported conversions with its actual purchases."""
    sources = Sources(spark, source_dir)
    return compute_audience_response(sources.ads, sources.lines, sources.customers)
