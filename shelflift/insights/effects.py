"""Additional campaign lift analyses: forecast accuracy and the effect on the rest of the basket."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, lit, when

from shelflift.functions.numbers import (
    exact_sum,
    coalesce_zero,
    safe_divide,
    sums,
    total,
)
from shelflift.insights.periods import get_period_lines
from shelflift.layers.dimensions import with_prices
from shelflift.operators.joins import lookup_join
from shelflift.reports.windows import (
    AFTER,
    BASELINE,
    RUNNING,
    WINDOW_LENGTH,
    derive_windows,
    in_phase,
)
from shelflift.sources.raw import Sources


def _flag_planned(df: DataFrame, plan: DataFrame) -> DataFrame:
    planned_products = plan.select(
        "campaign_id", "product_id", lit(True).alias("is_planned")
    )
    return lookup_join(df, planned_products, ["campaign_id", "product_id"]).fillna(
        False, ["is_planned"]
    )


def evaluate_forecasts(
    lines: DataFrame, products: DataFrame, plan: DataFrame, windows: DataFrame
) -> DataFrame:
    """Return the forecast and actual sales increase per campaign, both in percent.

    The actual increase is the growth in the planned products' list-price revenue from the baseline to the
    campaign phase, relative to the growth of all other products. Seasonality and unequal period lengths
    affect both groups equally and cancel out.
    """

    def sum_revenue_if(name: str, condition: Column) -> Column:
        return coalesce_zero(exact_sum(when(condition, col("total_price")))).alias(name)

    grouped_lines = (
        get_period_lines(lines, windows)
        .filter(~in_phase(AFTER))
        .groupBy("campaign_id", "product_id", "phase")
    )
    is_planned = col("is_planned")
    revenues = (
        _flag_planned(
            with_prices(grouped_lines.agg(*sums("number_of_items")), products), plan
        )
        .groupBy("campaign_id")
        .agg(
            sum_revenue_if("planned_before", is_planned & in_phase(BASELINE)),
            sum_revenue_if("planned_during", is_planned & in_phase(RUNNING)),
            sum_revenue_if("others_before", ~is_planned & in_phase(BASELINE)),
            sum_revenue_if("others_during", ~is_planned & in_phase(RUNNING)),
        )
    )
    relative_growth = safe_divide(
        safe_divide("planned_during", "planned_before"),
        safe_divide("others_during", "others_before"),
    )
    return (
        plan.groupBy("campaign_id")
        .agg(F.min("estimated_sales_increase").alias("forecast_increase"))
        .join(revenues, "campaign_id", "left")
        .fillna(0)
        .withColumn("real_increase", 100 * (relative_growth - 1))
        .withColumn("forecast_error", col("forecast_increase") - col("real_increase"))
    )


def campaign_forecast_check(
    spark: SparkSession, source_dir: str, *, window_length: int = WINDOW_LENGTH
) -> DataFrame:
    """Compare each campaign's forecast and actual sales increase, adjusted for the trend in other products."""
    sources = Sources(spark, source_dir)
    return evaluate_forecasts(
        sources.lines,
        sources.products,
        sources.plan,
        derive_windows(sources.plan, window_length),
    )


def compare_baskets(
    lines: DataFrame, products: DataFrame, plan: DataFrame, windows: DataFrame
) -> DataFrame:
    """Return order counts and mean list-price values per campaign and phase, with and without a planned product.

    Phases differ in length, so compare ``order_share`` (the fraction of the phase's orders) rather than raw counts.
    """
    is_planned = col("is_planned")
    return (
        _flag_planned(get_period_lines(with_prices(lines, products), windows), plan)
        .groupBy("campaign_id", "phase", "date", "order_id")
        .agg(
            bool_or(is_planned).alias("has_planned_product"),
            total(when(is_planned, col("total_price"))).alias("planned_value"),
            total(when(~is_planned, col("total_price"))).alias("other_value"),
        )
        .groupBy("campaign_id", "phase", "has_planned_product")
        .agg(
            count("*").alias("orders"),
            avg("planned_value").alias("mean_planned_value"),
            avg("other_value").alias("mean_other_value"),
        )
        .withColumn(
            "order_share",
            col("orders")
            / F.sum("orders").over(Window.partitionBy("campaign_id", "phase")),
        )
    )


def campaign_basket_effect(
    spark: SparkSession, source_dir: str, *, window_length: int = WINDOW_LENGTH
) -> DataFrame:
    """Measure each campaign's effect on basket penetration and on the value of the rest of the basket."""
    sources = Sources(spark, source_dir)
    return compare_baskets(
        sources.lines,
        sources.products,
        sources.plan,
        derive_windows(sources.plan, window_length),
    )
