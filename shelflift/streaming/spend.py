"""Streaming jobs for marketing spend: budget alerts and trailing ad metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr

from shelflift.functions.dates import LOOKBACK_DAYS, month_start, report_days
from shelflift.functions.numbers import sum_columns
from shelflift.functions.vocabulary import AD_BASE_METRICS
from shelflift.insights.budgets import (
    BUDGET_LINE_KEY,
    compute_burn_down,
    aggregate_daily_spend,
)
from shelflift.sources.schemas import ADS, BUDGET_LOG, TableSpec
from shelflift.streaming.runner import BATCHES, StreamJob

DAILY_SPEND = TableSpec(
    "budget_line_spend_daily",
    """campaign_id bigint NOT NULL, budget_id bigint NOT NULL, date date NOT NULL, spent bigint,
    estimated_budget bigint""",
    partition_by="campaign_id",
    key=(*BUDGET_LINE_KEY, "date"),
)

BUDGET_ALERTS = TableSpec(
    "budget_alerts",
    """campaign_id bigint NOT NULL, budget_id bigint NOT NULL, estimated_budget bigint, alert_date date,
    spent_at_alert bigint, spent_total bigint""",
    partition_by="campaign_id",
    key=BUDGET_LINE_KEY,
)

TRAILING_ADS = TableSpec(
    "ad_cost_trailing",
    """month date NOT NULL, report_date date NOT NULL, campaign_id bigint, ads_campaign_type string,
    ad_rows bigint, cost double, impressions bigint, clicks bigint, conversions bigint""",
    partition_by="month",
    key=("report_date", "campaign_id", "ads_campaign_type"),
)


def find_overspending(daily_spend: DataFrame) -> DataFrame:
    """Return the budget lines whose cumulative spend ever exceeds their estimate, with the first date it does."""
    is_over_budget = "spent_cumulative > estimated_budget"
    budget_lines = (
        compute_burn_down(daily_spend)
        .groupBy(*BUDGET_LINE_KEY, "estimated_budget")
        .agg(
            expr(f"min(date) FILTER (WHERE {is_over_budget}) AS alert_date"),
            expr(
                f"min_by(spent_cumulative, date) FILTER (WHERE {is_over_budget}) AS spent_at_alert"
            ),
            F.sum("spent").alias("spent_total"),
        )
    )
    return budget_lines.dropna(subset="alert_date")


def stream_budget_alerts(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain an alert for each budget line whose cumulative spend exceeds its estimate.

    Late-arriving data can change an alert's date or invalidate it, so each micro-batch recomputes the alerts of the
    affected campaigns from their stored daily spend.
    """
    job = StreamJob(spark, source_dir, BUDGET_ALERTS, warehouse_dir, batches)
    spend_table = job.warehouse.table(DAILY_SPEND)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        affected_campaigns = spend_table.upsert(batch_df)
        job.table.replace(
            find_overspending(spend_table.read(affected_campaigns)), affected_campaigns
        )

    return job.on_changes(aggregate_daily_spend(job.read(BUDGET_LOG)), process_batch)


def trailing_ad_metrics(
    ads: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Aggregate ad metrics by campaign and channel over each report date and the ``lookback_days`` before it."""
    return (
        ads.withColumn("report_date", explode(report_days("date", lookback_days)))
        .groupBy(*TRAILING_ADS.key)
        .agg(count("*").alias("ad_rows"), *sum_columns(*AD_BASE_METRICS))
    )


def stream_ad_cost_trailing(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain ad metrics by campaign and channel over an eight-day sliding window."""
    job = StreamJob(spark, source_dir, TRAILING_ADS, warehouse_dir, batches)
    metrics = trailing_ad_metrics(job.read(ADS)).withColumn(
        "month", month_start("report_date")
    )
    return job.upsert(metrics).drop("month")
