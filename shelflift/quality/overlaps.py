"""Detection of overlapping campaigns. Lift metrics assume that only one campaign runs at a time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shelflift.operators.joins import lookup_join
from shelflift.reports.windows import (
    RUNNING,
    WINDOW_LENGTH,
    campaign_calendar,
    derive_windows,
    in_phase,
)
from shelflift.sources.raw import Sources

_CAMPAIGN_PAIR_KEY = ["campaign_id", "other_campaign_id"]


def find_overlaps(plan: DataFrame, window_length: int = WINDOW_LENGTH) -> DataFrame:
    """Return the other campaigns that run during each phase of each campaign.

    Shared products are counted only for campaigns with overlapping dates, not for every pair that shares a product.
    """
    calendar = campaign_calendar(derive_windows(plan, window_length))
    running_days = calendar.filter(in_phase(RUNNING)).selectExpr(
        "campaign_id AS other_campaign_id", "date"
    )
    overlaps = (
        calendar.join(running_days, "date")
        .filter("campaign_id != other_campaign_id")
        .groupBy("campaign_id", col("phase").alias("period"), "other_campaign_id")
        .agg(count("*").alias("shared_days"), F.min("date").alias("first_shared_day"))
    )
    other_plans = plan.selectExpr("campaign_id AS other_campaign_id", "product_id")
    shared_counts = (
        lookup_join(
            plan,
            overlaps.select(*_CAMPAIGN_PAIR_KEY).distinct(),
            "campaign_id",
            "inner",
        )
        .join(other_plans, ["other_campaign_id", "product_id"])
        .groupBy(*_CAMPAIGN_PAIR_KEY)
        .agg(count("*").alias("shared_products"))
    )
    return (
        overlaps.join(shared_counts, _CAMPAIGN_PAIR_KEY, "left")
        .select(*overlaps.columns, "shared_products")
        .fillna(0)
    )


def campaign_overlap_check(
    spark: SparkSession, source_dir: str, *, window_length: int = WINDOW_LENGTH
) -> DataFrame:
    """List the campaigns that run during another campaign's baseline, running or follow-up phase."""
    return find_overlaps(Sources(spark, source_dir).plan, window_length)
