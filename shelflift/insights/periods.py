"""Assign sale lines to campaign periods. Campaigns are measured independently, so a line may match several."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from shelflift.functions.numbers import discounted, coalesce_zero, total
from shelflift.operators.intervals import interval_join
from shelflift.operators.joins import lookup_join
from shelflift.reports.windows import (
    AFTER,
    BASELINE,
    RUNNING,
    campaign_calendar,
    in_phase,
    campaign_phase,
)


def get_period_lines(lines: DataFrame, windows: DataFrame) -> DataFrame:
    """Join each line to every campaign whose periods cover its date, adding ``campaign_id`` and ``phase``."""
    return lookup_join(lines, campaign_calendar(windows), "date", "inner")


def get_planned_lines(
    lines: DataFrame, windows: DataFrame, plan: DataFrame
) -> DataFrame:
    """Return the period lines for each campaign's planned products, with the plan's ``discount``.

    Periods are joined to the plan first, so a line only fans out to campaigns that include its product.
    """
    periods = windows.select(
        "campaign_id", "baseline_start", "start_date", "end_date", "post_end"
    )
    plan_periods = lookup_join(
        plan.select("campaign_id", "product_id", "discount"),
        periods,
        "campaign_id",
        "inner",
    )
    matched_lines = interval_join(
        lines, plan_periods, "product_id", "date", "baseline_start", "post_end"
    )
    return matched_lines.select(
        *lines.columns, "campaign_id", "discount", campaign_phase()
    )


def pivot_items_by_phase(lines: DataFrame, *keys: str) -> DataFrame:
    """Sum units sold by campaign, product and ``keys``, pivoted into one ``<phase>_items`` column per phase."""
    phase_totals = [
        total(when(in_phase(phase), col("number_of_items"))).alias(f"{phase}_items")
        for phase in (BASELINE, RUNNING, AFTER)
    ]
    return lines.groupBy("campaign_id", "product_id", *keys).agg(*phase_totals)


def post_items() -> Column:
    return col("campaign_items") + col("after_items")


def baseline_revenue() -> Column:
    return col("baseline_items") * col("retail_price")


def post_revenue() -> Column:
    """Return post-period revenue, using the discounted price during the campaign and the list price after it."""
    full_price_equivalent_items = discounted(
        col("campaign_items"), coalesce_zero("discount")
    ) + col("after_items")
    return full_price_equivalent_items * col("retail_price")
