"""In-store sales by customer segment, and the features used to cluster segments."""

from collections.abc import Collection
from functools import reduce
from operator import and_
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, when

from shelflift.functions.dates import DayRange, optional_isin
from shelflift.functions.numbers import sums, sum_columns
from shelflift.functions.vocabulary import ACTIVITY_COSTS, SEGMENT_COLUMNS
from shelflift.layers.offers import with_offer
from shelflift.operators.joins import lookup_join, never_broadcast
from shelflift.reports.facts import ReportFacts, ReportOptions
from shelflift.reports.product_rows import (
    REPORT_PRODUCT_KEY,
    is_in_any_campaign,
    product_costs,
)
from shelflift.reports.windows import (
    BASELINE,
    RUNNING,
    in_phase,
    in_post_period,
    period,
)
from shelflift.sources.raw import Sources

REVENUES = ("baseline_revenue", "campaign_revenue", "incremental_revenue")
FEATURES = (*SEGMENT_COLUMNS, *ACTIVITY_COSTS, "total_campaign_cost", *REVENUES)

_SALES_MEASURES = (
    "number_of_items",
    "total_price",
    "total_cost",
    "total_discount_price",
)


def daily_segment_sales(facts: ReportFacts) -> DataFrame:
    """Return daily in-store sales per product and segment for each report campaign's periods.

    While the report campaign is active, a known product's sales count once for each campaign that covers it, at
    that campaign's discount. Weighting the rows is equivalent to duplicating them per campaign.
    """
    matched_plan = facts.plan.join(facts.sources.products, "product_id", "left_semi")
    sales = lookup_join(
        with_offer(facts.segment_sales, matched_plan, facts.plan_days),
        facts.calendar,
        "date",
        "inner",
    )
    is_on_offer = in_phase(RUNNING) & col("campaigns").isNotNull()
    weight = when(is_on_offer, col("campaigns")).otherwise(1)
    discounts = when(is_on_offer, col("summed_discount")).otherwise(0)
    return sales.select(
        *REPORT_PRODUCT_KEY,
        "date",
        "phase",
        *SEGMENT_COLUMNS,
        *(
            (col(name) * weight).alias(name)
            for name in ("number_of_items", "total_price", "total_cost")
        ),
        (col("total_price") * (weight - discounts)).alias("total_discount_price"),
    )


def build_segment_features(
    facts: ReportFacts, post_days: DayRange | None = None
) -> DataFrame:
    """Compute costs, revenue and lift per campaign and segment, for both training and prediction.

    Each segment that bought a product in the baseline period is allocated that product's full cost.
    Products with no baseline sales are assigned to the segment whose four columns are all null.
    ``post_days`` restricts the response window; it does not affect the campaign's costs or baseline.
    """
    product_segments = product_costs(facts, in_phase(RUNNING)).join(
        never_broadcast(_baseline_segments(facts, post_days)),
        list(REPORT_PRODUCT_KEY),
        "left",
    )
    rev = when(is_in_any_campaign(), col("discounted_revenue")).otherwise(
        col("list_revenue")
    )
    return (
        product_segments.withColumns(
            {
                "campaign_revenue": rev,
                "incremental_revenue": rev - col("baseline_revenue"),
            }
        )
        .groupBy(col("report_campaign_id").alias("campaign_id"), *SEGMENT_COLUMNS)
        .agg(*sum_columns(*ACTIVITY_COSTS), *sums(*REVENUES))
        .withColumn("total_campaign_cost", expr(" + ".join(ACTIVITY_COSTS)))
        .select("campaign_id", *FEATURES)
    )


def _baseline_segments(facts: ReportFacts, post_days: DayRange | None) -> DataFrame:
    """Aggregate baseline and post-period revenue in one pass, per product and segment with baseline sales.

    A segment with a null key column cannot be matched across periods, so it has no post-period revenue.
    """
    is_matchable_post_sale = reduce(
        and_, (col(name).isNotNull() for name in SEGMENT_COLUMNS), in_post_period()
    )
    return (
        daily_segment_sales(facts)
        .filter(
            in_phase(BASELINE)
            | (is_matchable_post_sale & optional_isin("date", post_days))
        )
        .groupBy(*REPORT_PRODUCT_KEY, *SEGMENT_COLUMNS)
        .agg(
            bool_or(in_phase(BASELINE)).alias("bought_before"),
            F.sum(when(in_phase(BASELINE), col("total_price"))).alias(
                "baseline_revenue"
            ),
            F.sum(when(in_post_period(), col("total_price"))).alias("list_revenue"),
            F.sum(when(in_post_period(), col("total_discount_price"))).alias(
                "discounted_revenue"
            ),
        )
        .filter("bought_before")
    )


def segment_product_sales(
    spark: SparkSession,
    source_dir: str,
    *,
    campaign_ids: Collection[int] | None = None,
    **options: Unpack[ReportOptions],
) -> DataFrame:
    """Sum in-store sales per campaign, period, product and segment, at list and at discounted prices."""
    sales = daily_segment_sales(
        ReportFacts(Sources(spark, source_dir), campaign_ids, **options)
    )
    campaign_col = col("report_campaign_id").alias("campaign_id")
    return sales.groupBy(campaign_col, period(), "product_id", *SEGMENT_COLUMNS).agg(
        *sums(*_SALES_MEASURES)
    )


def segment_features(
    spark: SparkSession,
    source_dir: str,
    *,
    campaign_ids: Collection[int] | None = None,
    **options: Unpack[ReportOptions],
) -> DataFrame:
    """Build per-segment clustering features (costs, revenue and lift) for the given campaigns, or all by default."""
    return build_segment_features(
        ReportFacts(Sources(spark, source_dir), campaign_ids, **options)
    )
