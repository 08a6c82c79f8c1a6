"""Baseline and post periods for each campaign, as date bounds and as a daily calendar."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, date_add, date_sub, explode, expr, when

from shelflift.functions.dates import day_count, date_sequence, optional_isin
from shelflift.functions.vocabulary import CAMPAIGN_HEADER
from shelflift.operators.joins import broadcast_if_small
from shelflift.sources.raw import Sources

# Number of days to keep measuring a campaign's effect, counting its end date as day one.
WINDOW_LENGTH = 7

# Campaign calendar phases. RUNNING and AFTER together make up the post period.
BASELINE = "baseline"
RUNNING = "campaign"
AFTER = "after"
POST = "post"


def campaign_headers(plan: DataFrame) -> DataFrame:
    """Return one row per campaign with its name, type, dates, budgets and number of planned products."""
    header_columns = [expr(f"min({name}) AS {name}") for name in CAMPAIGN_HEADER]
    return plan.groupBy("campaign_id").agg(
        *header_columns, count("*").alias("count_product")
    )


def period_bounds(window_length: int) -> list[Column]:
    """Derive the campaign length and period bounds from ``start_date`` and ``end_date``.

    The baseline period is one day longer than the post period.
    """
    if window_length < 1:
        raise ValueError("the window length must be at least one day")
    campaign_length = day_count("start_date", "end_date")
    return [
        campaign_length.alias("campaign_length"),
        date_sub("start_date", campaign_length.cast("int") + window_length).alias(
            "baseline_start"
        ),
        date_sub("start_date", 1).alias("baseline_end"),
        col("start_date").alias("post_start"),
        date_add("end_date", window_length - 1).alias("post_end"),
    ]


def derive_windows(
    plan: DataFrame,
    window_length: int = WINDOW_LENGTH,
    campaign_ids: Collection[int] | None = None,
) -> DataFrame:
    """Return one row per campaign with its baseline and post period bounds."""
    headers = campaign_headers(plan.filter(optional_isin("campaign_id", campaign_ids)))
    return headers.select(
        "campaign_id", "start_date", "end_date", *period_bounds(window_length)
    )


def campaign_days(windows: DataFrame) -> DataFrame:
    """Explode each campaign's periods into one row per day, labeled with its ``phase``."""
    days = windows.withColumn(
        "date", explode(date_sequence(col("baseline_start"), col("post_end")))
    )
    return days.select("campaign_id", "date", campaign_phase())


def campaign_calendar(windows: DataFrame, row_bound: int | None = None) -> DataFrame:
    """Build the campaign calendar for an equi-join to facts on date. A range join would run as a nested loop."""
    return broadcast_if_small(campaign_days(windows), row_bound)


def campaign_phase() -> Column:
    """Derive the ``phase`` of a ``date`` from the campaign's ``start_date`` and ``end_date``."""
    day = col("date")
    phase = (
        when(day < col("start_date"), BASELINE)
        .when(day <= col("end_date"), RUNNING)
        .otherwise(AFTER)
    )
    return phase.alias("phase")


def in_phase(phase: str) -> Column:
    return col("phase") == phase


def in_post_period() -> Column:
    return col("phase") != BASELINE


def period() -> Column:
    """Map ``phase`` to its period: baseline or post."""
    return when(in_post_period(), POST).otherwise(BASELINE).alias("period")


def period_length_ratio() -> Column:
    """Return the ratio of post days to baseline days, which scales a baseline metric to the post period's length."""
    return day_count("post_start", "post_end") / day_count(
        "baseline_start", "baseline_end"
    )


def campaign_windows(
    spark: SparkSession, source_dir: str, *, window_length: int = WINDOW_LENGTH
) -> DataFrame:
    """List each campaign's baseline and post periods, which are the basis for all lift metrics."""
    return derive_windows(Sources(spark, source_dir).plan, window_length)
