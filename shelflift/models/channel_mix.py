"""Marketing mix model: incremental revenue per unit of spend for each activity and ad channel.

A product's daily revenue at list price is modelled as

    baseline revenue per unit of traffic x daily traffic x (1 + offer and discount effects)
    + the sum over channels of (return on spend x adstocked spend on that product).

Traffic is a proxy for weekday, holiday and seasonal effects. For the retail chain it is the order count. The
marketplace does not report orders, so it uses average non-promoted sales per product on that weekday instead.

Adstock spreads spend over the spend date and the next six days with geometric decay. The weights sum to 1,
so each coefficient is the total revenue per unit of spend. Spend is not randomized, so the coefficients are
associations rather than causal effects and should be read with their standard errors.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    date_add,
    lit,
    pmod,
    posexplode,
    weekday,
    when,
    xxhash64,
)

from shelflift.functions.numbers import coalesce_zero, safe_divide, sum_columns
from shelflift.functions.vocabulary import ACTIVITIES, AD_CHANNELS
from shelflift.layers.costs import attribute_budget, pivot_ads
from shelflift.layers.dimensions import with_prices
from shelflift.layers.offers import aggregate_daily_offers, with_campaigns
from shelflift.operators.joins import (
    lookup_join,
    never_broadcast,
    repartition_for_explode,
)
from shelflift.operators.least_squares import ProductSums, held_out_error, sum_products
from shelflift.operators.stacking import union_by_name
from shelflift.reports.windows import (
    RUNNING,
    campaign_calendar,
    derive_windows,
    in_phase,
)
from shelflift.session import cut_lineage
from shelflift.sources.raw import Sources

ADSTOCK_DAYS = 7

# Maps each channel to its spend column.
CHANNELS = {
    **ACTIVITIES,
    **{ad_type: f"cost_ad_{suffix}" for ad_type, suffix in AD_CHANNELS.items()},
}

_CONTROLS = {
    "usual": "usual",
    "usual_on_offer": "IF(on_offer, usual, 0)",
    "usual_discounted": "usual * discount",
}

_FOLDS = 5

_RESULT_SCHEMA = pa.schema(
    {
        "channel": pa.string(),
        "channel_kind": pa.string(),
        "spend": pa.float64(),
        "revenue_per_spend": pa.float64(),
        "standard_error": pa.float64(),
        "added_revenue": pa.float64(),
        "product_days": pa.int64(),
        "held_out_error": pa.float64(),
        "held_out_error_without_spend": pa.float64(),
    }
)


def channel_spend(budget_log: DataFrame, ads: DataFrame) -> DataFrame:
    """Aggregate spend by date and product, with one column per channel."""
    costs = union_by_name([attribute_budget(budget_log), pivot_ads(ads)]).dropna(
        subset="product_id"
    )
    return costs.groupBy("date", "product_id").agg(*sum_columns(*CHANNELS.values()))


def apply_adstock(spend: DataFrame, retention: float) -> DataFrame:
    """Spread each day's spend over the adstock window, using ``retention`` as the daily carryover rate."""
    if not 0 <= retention <= 1:
        raise ValueError("the retention must lie between 0 and 1")
    decay_factors = [retention**lag for lag in range(ADSTOCK_DAYS)]
    weights = lit([factor / sum(decay_factors) for factor in decay_factors])
    return (
        repartition_for_explode(spend, "product_id")
        .select("*", posexplode(weights).alias("lag", "weight"))
        .selectExpr(
            "date_add(date, lag) AS date",
            "product_id",
            *(f"{name} * weight AS {name}" for name in CHANNELS.values()),
        )
    )


def build_panel(
    lines: DataFrame,
    traffic: DataFrame,
    products: DataFrame,
    plan: DataFrame,
    adstocked_spend: DataFrame,
) -> DataFrame:
    """Build one row per product and trading day that has adstocked spend or falls in one of its campaign windows.

    Each product's baseline revenue is estimated from its panel days with no offer and no spend.
    """
    campaign_days = lookup_join(
        repartition_for_explode(plan, "product_id"),
        campaign_calendar(derive_windows(plan)),
        "campaign_id",
        "inner",
    )
    offer = when(in_phase(RUNNING), coalesce_zero("discount"))
    panel = (
        union_by_name(
            [
                campaign_days.select("date", "product_id", offer.alias("offer")),
                adstocked_spend,
            ]
        )
        .groupBy("date", "product_id")
        .agg(F.max("offer").alias("offer"), *sum_columns(*CHANNELS.values()))
    )
    daily_sales = lines.groupBy("date", "product_id").agg(
        *sum_columns("number_of_items")
    )
    panel = panel.join(never_broadcast(daily_sales), ["date", "product_id"], "left")
    panel = lookup_join(panel, traffic, "date", "inner")
    panel = with_prices(
        panel, products.dropna(subset="retail_price"), how="inner"
    ).withColumns(
        {
            "revenue": coalesce_zero("total_price"),
            "on_offer": col("offer").isNotNull(),
            "discount": coalesce_zero("offer"),
        }
    )
    is_baseline_day = F.expr(
        " AND ".join(["NOT on_offer", *(f"{name} = 0" for name in CHANNELS.values())])
    )
    baseline = coalesce(
        _revenue_per_traffic(is_baseline_day), _revenue_per_traffic(lit(True))
    ) * col("traffic")
    return panel.withColumn("usual", baseline).selectExpr(
        "product_id",
        "revenue",
        *CHANNELS.values(),
        *(f"{expr} AS {name}" for name, expr in _CONTROLS.items()),
    )


def _revenue_per_traffic(condition: Column) -> Column:
    product_window = Window.partitionBy("product_id")
    revenue, traffic = (
        F.sum(when(condition, col(name))).over(product_window)
        for name in ("revenue", "traffic")
    )
    return revenue / traffic


def fit_channel_mix(
    lines: DataFrame,
    traffic: DataFrame,
    products: DataFrame,
    plan: DataFrame,
    spend: DataFrame,
    retention: float,
) -> DataFrame:
    """Estimate the return on spend for each channel, or null if the channel has no spend in the panel.

    The two held-out errors come from cross-validation grouped by product, with and without the spend features.
    If they are about equal, spend has little explanatory power.
    """
    features = [*CHANNELS.values(), *_CONTROLS]
    spend = cut_lineage(spend)
    panel = build_panel(lines, traffic, products, plan, apply_adstock(spend, retention))
    folds = sum_products(
        panel, features, "revenue", pmod(xxhash64("product_id"), lit(_FOLDS))
    )
    spend_totals = spend.agg(*sum_columns(*CHANNELS.values())).first()
    pooled_sums = sum(folds, ProductSums.empty(len(features)))
    controls_only = [
        fold.keeping(range(len(CHANNELS), len(features))) for fold in folds
    ]
    metrics = {
        "product_days": pooled_sums.rows,
        "held_out_error": held_out_error(folds),
        "held_out_error_without_spend": held_out_error(controls_only),
    }
    rows = []
    for channel, amount, sum_of_squares, coef, std_error in zip(
        CHANNELS,
        spend_totals,
        pooled_sums.matrix.diagonal(),
        pooled_sums.coefficients(),
        pooled_sums.standard_errors(),
    ):
        row = {
            "channel": channel,
            "channel_kind": "activity" if channel in ACTIVITIES else "ads",
            "spend": amount,
        }
        if sum_of_squares > 0:
            row |= {
                "revenue_per_spend": coef,
                "standard_error": std_error,
                "added_revenue": coef * amount,
            }
        rows.append(row | metrics)
    return lines.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, _RESULT_SCHEMA)
    )


def channel_mix_model(
    spark: SparkSession, source_dir: str, *, retention: float = 0.6
) -> DataFrame:
    """Estimate incremental revenue per unit of spend for each activity and ad channel, with a seven-day adstock."""
    sources = Sources(spark, source_dir)
    spend = channel_spend(sources.budget_log, sources.ads)
    traffic = sources.lines.groupBy("date").agg(
        count_distinct("order_id").alias("traffic")
    )
    return fit_channel_mix(
        sources.lines, traffic, sources.products, sources.plan, spend, retention
    )


def weekday_demand(lines: DataFrame, products: DataFrame, plan: DataFrame) -> DataFrame:
    """Estimate daily ``traffic`` as the weekday's mean units per product, excluding offer and adstock periods."""
    extended_plan = plan.withColumn("end_date", date_add("end_date", ADSTOCK_DAYS - 1))
    base_sales = (
        with_campaigns(lines, extended_plan, "left_anti")
        .groupBy("date")
        .agg(*sum_columns("number_of_items"))
    )
    daily_totals = base_sales.join(
        aggregate_daily_offers(extended_plan).groupBy("date").count(), "date", "left"
    )
    units_per_product = safe_divide(
        "number_of_items", products.count() - coalesce_zero("count")
    )
    traffic = avg(units_per_product).over(Window.partitionBy(weekday("date")))
    return daily_totals.select("date", traffic.alias("traffic")).filter("traffic > 0")


def marketplace_channel_mix(
    spark: SparkSession, source_dir: str, *, retention: float = 0.6
) -> DataFrame:
    """Estimate incremental external marketplace revenue per unit of spend for each activity and ad channel."""
    sources = Sources(spark, source_dir)
    lines = sources.marketplace_lines
    spend = channel_spend(sources.budget_log, sources.ads)
    traffic = weekday_demand(lines, sources.products, sources.plan)
    return fit_channel_mix(
        lines, traffic, sources.products, sources.plan, spend, retention
    )
