"""Reconciliation of logged spend against attributed spend and the cost layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    try_divide,
    when,
)

from shelflift.functions.numbers import sums, sum_columns
from shelflift.functions.vocabulary import ACTIVITIES, ACTIVITY_COSTS
from shelflift.ingest.lists import list_length, explode_budget_lists
from shelflift.layers.costs import PLAN_DAY_KEY, attribute_budget, build_cost_layer
from shelflift.operators.joins import lookup_join, never_broadcast
from shelflift.operators.stacking import union_by_name
from shelflift.sources.raw import Sources

_AGENCY_DAY_KEY = (*PLAN_DAY_KEY, "agency_or_specialist")


def trace_ad_spend(ads: DataFrame, plan: DataFrame, budget_log: DataFrame) -> DataFrame:
    """Aggregate ad row counts, cost and clicks by campaign and attribution outcome.

    The outcome is the first reason a row is excluded from the cost layer, or ``attributed`` if there is none.
    """
    agency_day_keys = (
        explode_budget_lists(budget_log).select(*_AGENCY_DAY_KEY).distinct()
    )
    plan_day_keys = agency_day_keys.select(*PLAN_DAY_KEY).distinct()
    ad_spend = ads.groupBy(*_AGENCY_DAY_KEY).agg(
        count("*").alias("ad_rows"), *sums("cost", "clicks")
    )
    ad_spend = lookup_join(ad_spend, plan, ["campaign_id", "product_id"])
    ad_spend = lookup_join(
        ad_spend,
        never_broadcast(plan_day_keys.withColumn("is_listed", lit(True))),
        PLAN_DAY_KEY,
    )
    ad_spend = lookup_join(
        ad_spend,
        never_broadcast(agency_day_keys.withColumn("has_entry", lit(True))),
        _AGENCY_DAY_KEY,
    )
    outcome = (
        when(col("start_date").isNull(), "unplanned")
        .when(~col("date").between(col("start_date"), col("end_date")), "outside_dates")
        .when(col("agency_or_specialist").isNull(), "no_agency")
        .when(col("is_listed").isNull(), "no_budget_line")
        .when(col("has_entry").isNull(), "other_agency")
        .otherwise("attributed")
    )
    return ad_spend.groupBy("campaign_id", outcome.alias("outcome")).agg(
        *sum_columns("ad_rows", "cost", "clicks")
    )


def unattributed_ad_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure how much ad cost is excluded from the daily cost layer, and why."""
    sources = Sources(spark, source_dir)
    return trace_ad_spend(sources.ads, sources.plan, sources.budget_log)


def compare_attribution(
    plan: DataFrame, budget_log: DataFrame, cost_layer: DataFrame
) -> DataFrame:
    """Compare logged, attributed and cost layer spend per campaign and activity."""
    campaign_activities = (
        plan.select("campaign_id")
        .distinct()
        .withColumn("activity", explode(lit(list(ACTIVITIES))))
    )
    stages = [
        budget_log.selectExpr("campaign_id", "activity", "spent AS logged_spend"),
        _spend_by_activity(attribute_budget(budget_log), "attributed_spend"),
        _spend_by_activity(cost_layer, "layer_spend"),
    ]
    spend_columns = ("logged_spend", "attributed_spend", "layer_spend")
    spend = (
        union_by_name(stages)
        .groupBy("campaign_id", "activity")
        .agg(*sums(*spend_columns))
    )
    comparison = campaign_activities.join(
        spend, ["campaign_id", "activity"], "left"
    ).fillna(0, list(spend_columns))
    return comparison.withColumn(
        "layer_ratio", try_divide("layer_spend", "logged_spend")
    )


def _spend_by_activity(costs: DataFrame, value_column: str) -> DataFrame:
    cost_by_activity = map_from_arrays(lit(list(ACTIVITIES)), array(*ACTIVITY_COSTS))
    campaign_costs = costs.groupBy("campaign_id").agg(*sums(*ACTIVITY_COSTS))
    return campaign_costs.select(
        "campaign_id", explode(cost_by_activity).alias("activity", value_column)
    )


def budget_attribution_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each activity's logged spend against its attributed spend and the cost layer."""
    sources = Sources(spark, source_dir)
    cost_layer = build_cost_layer(sources.plan, sources.budget_log, sources.ads)
    return compare_attribution(sources.plan, sources.budget_log, cost_layer)


def check_budget_lists(budget_log: DataFrame, plan: DataFrame) -> DataFrame:
    """Count invalid product lists per campaign and agency."""
    group_key = ("campaign_id", "agency_or_specialist")
    length = list_length("product_id_list")
    product_ids = array_compact("product_id_list")
    list_stats = budget_log.groupBy(*group_key).agg(
        count("*").alias("entries"),
        count_if(length == 0).alias("empty_lists"),
        count_if(~length.eqNullSafe(col("product_list_len"))).alias("wrong_lengths"),
        count_if(
            array_size(array_distinct(product_ids)) < array_size(product_ids)
        ).alias("lists_with_repeats"),
        F.max(length).alias("longest_list"),
    )
    unplanned = (
        explode_budget_lists(budget_log)
        .groupBy(*group_key, "product_id")
        .agg(count("product_id").alias("unplanned_elements"))
        .join(plan, ["campaign_id", "product_id"], "left_anti")
    )
    counts = sum_columns(
        "entries",
        "empty_lists",
        "wrong_lengths",
        "lists_with_repeats",
        "unplanned_elements",
    )
    return (
        union_by_name([list_stats, unplanned])
        .groupBy(*group_key)
        .agg(*counts, F.max("longest_list").alias("longest_list"))
    )


def budget_list_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the budget log's product lists against their declared lengths and the campaign plan."""
    sources = Sources(spark, source_dir)
    return check_budget_lists(sources.budget_log, sources.plan)
