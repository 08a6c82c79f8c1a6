"""Lift of each campaign's planned products: margin ROI and breakdowns by store, product and day."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, row_number, weekday, when

from shelflift.functions.numbers import safe_divide, sums, total
from shelflift.functions.vocabulary import sold_in_store
from shelflift.insights.periods import (
    baseline_revenue,
    pivot_items_by_phase,
    get_planned_lines,
    post_items,
    post_revenue,
)
from shelflift.layers.dimensions import select_product_prices
from shelflift.operators.joins import lookup_join, never_broadcast
from shelflift.reports.windows import (
    BASELINE,
    RUNNING,
    WINDOW_LENGTH,
    campaign_days,
    derive_windows,
    in_phase,
    in_post_period,
    period_length_ratio,
)
from shelflift.sources.raw import Sources

_PLAN_KEY = ["campaign_id", "product_id"]

# ROI is rounded to this many decimal places before ranking, so near-equal values tie.
_RANK_DECIMALS = 6


def rank_campaigns(
    lines: DataFrame,
    products: DataFrame,
    plan: DataFrame,
    budget_log: DataFrame,
    windows: DataFrame,
) -> DataFrame:
    """Return each campaign's margin lift over a length-adjusted baseline, its ROI and its ROI rank."""
    sales = pivot_items_by_phase(get_planned_lines(lines, windows, plan), "discount")
    unit_cost = col("retail_cost")
    margins = (
        lookup_join(sales, select_product_prices(products), "product_id")
        .groupBy("campaign_id")
        .agg(
            F.sum(baseline_revenue() - col("baseline_items") * unit_cost).alias(
                "baseline_margin"
            ),
            F.sum(post_revenue() - post_items() * unit_cost).alias("post_margin"),
        )
    )
    spend = budget_log.groupBy("campaign_id").agg(F.sum("spent").alias("spend"))
    campaign_roi = (
        windows.join(margins, "campaign_id", "left")
        .join(spend, "campaign_id", "left")
        .fillna(0, ["baseline_margin", "post_margin", "spend"])
        .withColumn(
            "margin_lift",
            col("post_margin") - col("baseline_margin") * period_length_ratio(),
        )
        .withColumn("roi", safe_divide(col("margin_lift") - col("spend"), "spend"))
        .select(
            "campaign_id",
            "baseline_margin",
            "post_margin",
            "margin_lift",
            "spend",
            "roi",
        )
    )
    # The unpartitioned window is safe: it holds one row per campaign regardless of sales volume.
    rank = F.rank().over(
        Window.orderBy(F.round("roi", _RANK_DECIMALS).desc_nulls_last())
    )
    return campaign_roi.withColumn(
        "roi_rank", when(col("roi").isNotNull(), rank).cast("bigint")
    )


def campaign_return_ranking(
    spark: SparkSession, source_dir: str, *, window_length: int = WINDOW_LENGTH
) -> DataFrame:
    """Rank campaigns by incremental margin per unit of spend."""
    sources = Sources(spark, source_dir)
    windows = derive_windows(sources.plan, window_length)
    return rank_campaigns(
        sources.lines, sources.products, sources.plan, sources.budget_log, windows
    )


def compute_lift_by_store(
    lines: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    plan: DataFrame,
    windows: DataFrame,
) -> DataFrame:
    """Return each campaign's baseline and post-period revenue and length-adjusted lift per store and purchase type."""
    group_keys = ("store_id", "purchase_type")
    sales = pivot_items_by_phase(
        get_planned_lines(lines, windows, plan), "discount", *group_keys
    )
    revenues = (
        lookup_join(sales, select_product_prices(products), "product_id")
        .groupBy("campaign_id", *group_keys)
        .agg(
            total(baseline_revenue()).alias("baseline_revenue"),
            total(post_revenue()).alias("post_revenue"),
        )
    )
    lift = col("post_revenue") - col("baseline_revenue") * period_length_ratio()
    return lookup_join(
        revenues.join(windows, "campaign_id"), stores, "store_id"
    ).select(
        "campaign_id",
        *group_keys,
        "city",
        "province",
        "baseline_revenue",
        "post_revenue",
        lift.alias("revenue_lift")
    )


def campaign_lift_by_store(
    spark: SparkSession, source_dir: str, *, window_length: int = WINDOW_LENGTH
) -> DataFrame:
    """Report each campaign's revenue lift per store and purchase type, including online sales."""
    sources = Sources(spark, source_dir)
    windows = derive_windows(sources.plan, window_length)
    return compute_lift_by_store(
        sources.lines, sources.products, sources.stores, sources.plan, windows
    )


def get_top_products(
    lines: DataFrame, products: DataFrame, plan: DataFrame, windows: DataFrame, top: int
) -> DataFrame:
    """Return each campaign's ``top`` planned products by gain in units sold, including products with no sales.

    Spark pushes the ``row_number`` limit down into each task, so no single task sorts a campaign's entire plan.
    """
    sales = pivot_items_by_phase(get_planned_lines(lines, windows, plan)).withColumn(
        "post_items", post_items()
    )
    rank_window = Window.partitionBy("campaign_id").orderBy(
        desc("item_gain"), "product_id"
    )
    top_products = (
        plan.join(never_broadcast(sales), _PLAN_KEY, "left")
        .fillna(0, ["baseline_items", "post_items"])
        .withColumn("item_gain", col("post_items") - col("baseline_items"))
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top)
    )
    return lookup_join(top_products, products, "product_id").select(
        "campaign_id",
        col("position").cast("bigint"),
        "product_id",
        "product_name",
        "brand",
        "discount",
        "baseline_items",
        "post_items",
        "item_gain",
    )


def campaign_top_products(
    spark: SparkSession,
    source_dir: str,
    *,
    top: int = 10,
    window_length: int = WINDOW_LENGTH
) -> DataFrame:
    """List each campaign's products with the largest gain in units sold in stores."""
    sources = Sources(spark, source_dir)
    windows = derive_windows(sources.plan, window_length)
    return get_top_products(
        sources.lines.filter(sold_in_store()),
        sources.products,
        sources.plan,
        windows,
        top,
    )


def compute_daily_lift_curve(
    lines: DataFrame, plan: DataFrame, windows: DataFrame
) -> DataFrame:
    """Compare daily post-period units with the baseline mean for the same weekday, zero-filling days with no sales."""
    daily_sales = (
        get_planned_lines(lines, windows, plan)
        .groupBy("campaign_id", "date")
        .agg(*sums("number_of_items"))
    )
    weekday_window = Window.partitionBy("campaign_id", weekday("date"))
    cumulative_window = Window.partitionBy("campaign_id").orderBy("date")
    expected_items = avg(when(in_phase(BASELINE), col("number_of_items"))).over(
        weekday_window
    )
    return (
        campaign_days(windows)
        .join(daily_sales, ["campaign_id", "date"], "left")
        .fillna(0, ["number_of_items"])
        .withColumn("expected_items", expected_items)
        .filter(in_post_period())
        .select(
            "campaign_id",
            "date",
            (count("*").over(cumulative_window) - 1).alias("day_no"),
            in_phase(RUNNING).alias("in_campaign"),
            "number_of_items",
            "expected_items",
            F.sum("number_of_items").over(cumulative_window).alias("running_items"),
            F.sum("expected_items").over(cumulative_window).alias("running_expected"),
        )
    )


def campaign_daily_curve(
    spark: SparkSession, source_dir: str, *, window_length: int = WINDOW_LENGTH
) -> DataFrame:
    """Report each campaign's daily and cumulative units sold against its same-weekday baseline."""
    sources = Sources(spark, source_dir)
    return compute_daily_lift_curve(
        sources.lines, sources.plan, derive_windows(sources.plan, window_length)
    )
