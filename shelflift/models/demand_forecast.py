"""Forecast weekly demand per product.

Each product has a baseline daily sales rate, multiplied on offer days by an uplift factor that grows with the discount.
The uplift is fitted across all products. The rate is an exponentially weighted mean, adjusted for past offers and with
rare bulk orders clipped, as neither is predictive of demand in the coming weeks.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    least,
    lit,
    percentile,
    pmod,
    when,
)

from shelflift.functions.dates import DayRange
from shelflift.functions.numbers import coalesce_zero, safe_divide, total
from shelflift.layers.offers import aggregate_daily_offers
from shelflift.operators.joins import lookup_join, never_broadcast
from shelflift.operators.least_squares import sum_products
from shelflift.operators.stacking import union_by_name
from shelflift.session import cut_lineage, create_local_dataframe
from shelflift.sources.raw import Sources

FORECAST_HORIZON_WEEKS = 4
TRAINING_DAYS = 364
HALF_LIFE_DAYS = 56

# Sales line quantities are clipped at this quantile of their absolute values.
_OUTLIER_QUANTILE = 0.99

_RESULT_SCHEMA = "product_id bigint, week_start date, actual_items bigint, last_week_items bigint, forecast_items double"


def forecast_demand(
    lines: DataFrame, products: DataFrame, plan: DataFrame, first_day: date
) -> DataFrame:
    """Forecast demand per product and week from ``first_day`` on, training only on sales before that day."""
    horizon = DayRange(first_day, first_day + timedelta(7 * FORECAST_HORIZON_WEEKS - 1))
    week_start = date_sub("date", pmod(datediff("date", lit(first_day)), 7)).alias(
        "week_start"
    )
    offers = aggregate_daily_offers(plan).select(
        "date", "product_id", coalesce_zero("best_discount").alias("discount")
    )
    rates, uplift = _fit_demand_model(lines.filter(col("date") < first_day), offers)

    weekly_uplift = (
        offers.filter(horizon.holds("date"))
        .groupBy("product_id", week_start)
        .agg(F.sum(uplift).alias("uplift"))
    )
    weekly_sales = lines.filter(horizon.starting_earlier(7).holds("date")).groupBy(
        "product_id", week_start
    )
    weekly_sales = weekly_sales.agg(total("number_of_items").alias("actual_items"))
    last_week_sales = weekly_sales.filter(col("week_start") < first_day).selectExpr(
        "product_id", "actual_items AS last_week_items"
    )
    return (
        products.select("product_id")
        .join(rates, "product_id", "left")
        .join(last_week_sales, "product_id", "left")
        .withColumn(
            "week_start", explode(lit([week.first for week in horizon.split(7)]))
        )
        .join(never_broadcast(weekly_sales), ["product_id", "week_start"], "left")
        .join(never_broadcast(weekly_uplift), ["product_id", "week_start"], "left")
        .fillna(0)
        .withColumn("forecast_items", expr("greatest(rate * (7 + uplift), 0)"))
        .select(
            "product_id",
            "week_start",
            "actual_items",
            "last_week_items",
            "forecast_items",
        )
    )


def _fit_demand_model(
    training_lines: DataFrame, offers: DataFrame
) -> tuple[DataFrame, Column]:
    """Return each product's baseline daily ``rate`` and the relative offer uplift as an expression of ``discount``."""
    min_date, max_date = training_lines.agg(F.min("date"), F.max("date")).first()
    if max_date is None:
        return create_local_dataframe(
            training_lines.sparkSession, [], "product_id bigint, rate double"
        ), lit(0.0)
    training_range = DayRange(
        max(min_date, max_date - timedelta(TRAINING_DAYS - 1)), max_date
    )
    history = cut_lineage(
        union_by_name(
            [
                _trim_outliers(training_lines.filter(training_range.holds("date"))),
                offers.filter(training_range.holds("date")),
            ]
        )
        .groupBy("date", "product_id")
        .agg(total("items").alias("items"), F.max("discount").alias("discount"))
    )
    uplift = _fit_uplift(history, len(training_range))
    decay_weight = F.pow(lit(0.5), datediff(lit(max_date), "date") / HALF_LIFE_DAYS)
    exposure = sum(
        0.5 ** (age / HALF_LIFE_DAYS) for age in range(len(training_range))
    ) + total(decay_weight * uplift)
    return (
        history.groupBy("product_id").agg(
            (F.sum(decay_weight * col("items")) / exposure).alias("rate")
        ),
        uplift,
    )


def _trim_outliers(lines: DataFrame) -> DataFrame:
    non_null_lines = lines.dropna(subset="number_of_items")
    (threshold,) = non_null_lines.agg(
        coalesce_zero(percentile(F.abs("number_of_items"), _OUTLIER_QUANTILE))
    ).first()
    clipped_items = greatest(least("number_of_items", lit(threshold)), lit(-threshold))
    return non_null_lines.select("date", "product_id", clipped_items.alias("items"))


def _fit_uplift(history: DataFrame, days: int) -> Column:
    """Fit a linear regression of relative offer-day uplift on discount, weighted by each product's baseline sales."""
    on_offer = col("discount").isNotNull()
    baseline = safe_divide(
        total(when(~on_offer, col("items"))), days - count_if(on_offer)
    ).alias("usual")
    offer_days = lookup_join(
        history.filter(on_offer),
        history.groupBy("product_id").agg(baseline),
        "product_id",
    )
    weighted_samples = offer_days.filter("usual > 0").selectExpr(
        "sqrt(usual) AS level",
        "sqrt(usual) * discount AS slope",
        "(items - usual) / sqrt(usual) AS gain",
    )
    cross_products = sum_products(
        weighted_samples, ["level", "slope"], "gain", lit("all")
    )
    intercept, slope = (
        cross_products[0].coefficients().tolist() if cross_products else (0.0, 0.0)
    )
    return when(on_offer, greatest(intercept + slope * col("discount"), lit(0.0)))


def product_demand_forecast(
    spark: SparkSession, source_dir: str, *, first_day: date | None = None
) -> DataFrame:
    """Forecast four weeks of unit sales per product, alongside actuals for those weeks and the preceding week.

    By default this is a backtest ending on the last sale date. Pass a later ``first_day`` to forecast future demand.
    """
    sources = Sources(spark, source_dir)
    if sources.sales.isEmpty():
        return create_local_dataframe(spark, [], _RESULT_SCHEMA)
    first_day = first_day or sources.sale_days.last - timedelta(
        7 * FORECAST_HORIZON_WEEKS - 1
    )
    return forecast_demand(sources.lines, sources.products, sources.plan, first_day)
