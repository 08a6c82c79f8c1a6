"""Ad and agency performance metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, greatest, least, lit, when

from shelflift.functions.dates import month_start
from shelflift.functions.numbers import safe_divide, sum_columns
from shelflift.operators.stacking import union_by_name
from shelflift.sources.raw import Sources

# Agreed cost-per-click (CPC) bounds, in cents.
MIN_CLICK_CENTS, MAX_CLICK_CENTS = 10, 30


def derive_ad_metrics(ads: DataFrame) -> DataFrame:
    """Compute rates and clamped costs per ad line. Costs use integer cents for exact half-up rounding."""
    clicks = col("clicks")
    charged_cents = F.round(col("cost") * 100)
    clamped_cents = least(
        greatest(charged_cents, clicks * MIN_CLICK_CENTS), clicks * MAX_CLICK_CENTS
    )
    cents = when((clicks > 0) & charged_cents.isNotNull(), clamped_cents).cast("bigint")
    return ads.withColumn("cents", cents).select(
        "date",
        "campaign_id",
        "product_id",
        "ad_group",
        "ads_campaign_type",
        "impressions",
        "clicks",
        "cost",
        safe_divide("clicks", "impressions").alias("ctr"),
        safe_divide("conversions", "clicks").alias("conversion_rate"),
        expr("((2 * cents + clicks) div nullif(2 * clicks, 0)) / 100 AS bounded_cpc"),
        expr("cents / 100 AS bounded_cost"),
    )


def ad_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derive click-through rate, conversion rate and clamped cost per click for every ad line."""
    return derive_ad_metrics(Sources(spark, source_dir).ads)


def score_agencies(budget_log: DataFrame, ads: DataFrame) -> DataFrame:
    """Aggregate spend and ad metrics by agency and month. The logs are unioned so null agencies form one group."""
    entries = budget_log.withColumns({"entries": lit(1), "logged_spend": col("spent")})
    return (
        union_by_name([entries, ads.withColumnRenamed("cost", "ad_cost")])
        .groupBy("agency_or_specialist", month_start("date").alias("month"))
        .agg(
            count_distinct("campaign_id").alias("campaigns"),
            *sum_columns(
                "entries",
                "logged_spend",
                "ad_cost",
                "impressions",
                "clicks",
                "conversions",
            ),
        )
        .withColumns(
            {
                "ctr": safe_divide("clicks", "impressions"),
                "cost_per_conversion": safe_divide("ad_cost", "conversions"),
            }
        )
    )


def agency_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare agencies and specialists by monthly spend and ad performance."""
    sources = Sources(spark, source_dir)
    return score_agencies(sources.budget_log, sources.ads)
