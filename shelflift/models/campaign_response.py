"""Predict who will buy the next campaign's products, using logistic regression trained on earlier campaigns."""

import logging
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, desc, lit, pmod, xxhash64

from shelflift.functions.dates import day_count
from shelflift.functions.numbers import coalesce_zero
from shelflift.layers.offers import with_campaigns
from shelflift.operators.joins import (
    broadcast_if_small,
    partitioned_cross_join,
    lookup_join,
    never_broadcast,
    repartition_for_explode,
)
from shelflift.operators.stacking import union_by_name
from shelflift.reports.windows import campaign_headers
from shelflift.session import cut_lineage, run_concurrently
from shelflift.sources import files
from shelflift.sources.raw import Sources
from shelflift.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FEATURES = {
    "log_lines": "log1p(earlier_lines)",
    "log_visits": "log1p(earlier_visits)",
    "log_days_known": "log1p(coalesce(datediff(start_date, first_visit), 0))",
    "log_days_away": "log1p(coalesce(datediff(start_date, last_visit), 0))",
    "is_new": "double(earlier_lines = 0)",
    "is_vip": "double(is_vip_membership <=> 1)",
    "log_campaign_days": "log1p(campaign_days)",
    "log_campaign_products": "log1p(count_product)",
}

# Fallback score for all customers when there is no earlier campaign to train on.
DEFAULT_SCORE = 0.5

# The model has only nine weights, so this many labelled rows is enough to estimate them accurately.
MAX_TRAINING_ROWS = 1_000_000

_REGULARIZATION = 0.001


def build_campaign_examples(
    campaigns: DataFrame, customers: DataFrame, lines: DataFrame, plan: DataFrame
) -> DataFrame:
    """Build one row per customer and campaign, with a response label and features as of the day before the start.

    Visits and campaign starts are unioned into one timeline per customer, so running aggregates compute the
    point-in-time features for all campaigns in one pass. A timeline has one row per visit date and one per
    campaign, regardless of how many sale lines the customer has.
    """
    members = repartition_for_explode(
        customers.select("customer_id", "is_vip_membership"), "customer_id"
    )
    campaign_starts = partitioned_cross_join(
        members, campaigns, "campaign_id", campaigns.count()
    ).withColumn("date", col("start_date"))
    visits = (
        lines.dropna(subset="customer_id")
        .groupBy("customer_id", "date")
        .agg(count("*").alias("lines"))
        .withColumn("visit", col("date"))
    )
    # Sort campaign starts before same-day visits so that those visits do not leak into the features.
    history_window = Window.partitionBy("customer_id").orderBy(
        "date", asc_nulls_first("visit")
    )
    history_cols = {
        "earlier_lines": coalesce_zero(F.sum("lines").over(history_window)),
        "earlier_visits": count("visit").over(history_window),
        "first_visit": F.min("visit").over(history_window),
        "last_visit": F.max("visit").over(history_window),
    }
    responses = (
        with_campaigns(lines.filter(col("number_of_items") > 0), plan, "inner")
        .select("customer_id", "campaign_id", lit(True).alias("responded"))
        .distinct()
    )
    return (
        union_by_name([campaign_starts, visits])
        .withColumns(history_cols)
        .dropna(subset="campaign_id")
        .join(never_broadcast(responses), ["customer_id", "campaign_id"], "left")
        .fillna(False, ["responded"])
        .selectExpr(
            "customer_id",
            "campaign_id",
            "earlier_lines",
            "responded",
            "double(responded) AS label",
            *(f"{expression} AS {name}" for name, expression in FEATURES.items()),
        )
    )


def sample_training_examples(
    campaigns: DataFrame, sources: Sources, max_rows: int
) -> DataFrame:
    """Build at most ``max_rows`` examples across all campaigns, sampling customers by id hash to fit the limit."""
    campaigns = cut_lineage(
        campaigns.orderBy(desc("start_date"), desc("campaign_id")).limit(max_rows)
    )
    sample_size = max_rows // max(campaigns.count(), 1)
    num_customers = max(sources.customers.count(), 1)
    bucket = pmod(xxhash64("customer_id"), lit(num_customers))
    sample = cut_lineage(
        sources.customers.filter(bucket < sample_size)
        .orderBy(bucket, "customer_id")
        .limit(sample_size)
    )
    lines = lookup_join(
        sources.lines,
        broadcast_if_small(sample.select("customer_id"), sample_size),
        "customer_id",
        "left_semi",
    )
    return build_campaign_examples(campaigns, sample, lines, sources.plan)


def train_response_model(examples: DataFrame) -> PipelineModel:
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    regression = LogisticRegression(family="binomial", regParam=_REGULARIZATION)
    return Pipeline(stages=[assembler, regression]).fit(examples)


def area_under_roc(examples: DataFrame, score: str) -> float:
    """Return the ROC AUC of the given score column, where 0.5 is random and 1 is a perfect ranking."""
    predictions = examples.select(
        "label", col(score).cast("double").alias("rawPrediction")
    )
    return BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(
        predictions
    )


def _save_model_with_metrics(
    model: PipelineModel, scored: DataFrame, campaign_id: int, warehouse: Warehouse
) -> None:
    _, model_auc, baseline_auc = run_concurrently(
        warehouse.spark,
        partial(
            model.write().overwrite().save,
            warehouse.path("models", "campaign_response"),
        ),
        partial(area_under_roc, scored, "score"),
        partial(area_under_roc, scored, "earlier_lines"),
    )
    metrics = {
        "campaign_id": campaign_id,
        "auc_of_score": model_auc,
        "auc_of_earlier_lines": baseline_auc,
    }
    files.write_json(
        warehouse.spark,
        warehouse.path("models", "campaign_response_quality.json"),
        metrics,
    )
    log.info("quality of the response model: %s", metrics)


def campaign_response_model(
    spark: SparkSession,
    source_dir: str,
    *,
    max_training_rows: int = MAX_TRAINING_ROWS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Score every customer for the latest campaign, using a model trained on campaigns that ended before it.

    Training uses at most ``max_training_rows`` customer-campaign pairs. The model is saved with its AUC on the
    latest campaign and the AUC of a baseline that ranks by prior activity alone.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    headers = campaign_headers(sources.plan)
    latest = headers.select("start_date", "campaign_id").orderBy(
        desc("start_date"), desc("campaign_id")
    )
    target_start, target_id = latest.first() or (None, None)
    is_target = col("campaign_id") == lit(target_id)
    campaigns = headers.filter(
        is_target | (col("end_date") < lit(target_start))
    ).select(
        "campaign_id",
        "start_date",
        day_count("start_date", "end_date").alias("campaign_days"),
        "count_product",
    )
    target_inputs = (
        campaigns.filter(is_target),
        sources.customers,
        sources.lines,
        sources.plan.filter(is_target),
    )
    train_df, target_df = run_concurrently(
        spark,
        lambda: cut_lineage(
            sample_training_examples(
                campaigns.filter(~is_target), sources, max_training_rows
            )
        ),
        lambda: cut_lineage(build_campaign_examples(*target_inputs)),
    )

    if train_df.isEmpty():
        log.warning("there is no earlier campaign to learn from")
        target_df = target_df.withColumn("score", lit(DEFAULT_SCORE))
    else:
        model = train_response_model(train_df)
        target_df = model.transform(target_df).withColumn(
            "score", vector_to_array("probability")[1]
        )
        _save_model_with_metrics(model, target_df, target_id, warehouse)
    return target_df.select(
        "customer_id", "campaign_id", "earlier_lines", "responded", "score"
    )
