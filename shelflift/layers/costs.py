"""The daily cost layer: campaign spend per planned product, by agency and ad audience."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_union, col, date_add, explode, expr

from shelflift.functions.dates import (
    LOOKBACK_DAYS,
    DayRange,
    date_sequence,
    optional_isin,
    report_days,
)
from shelflift.functions.numbers import sums
from shelflift.functions.vocabulary import (
    ACTIVITIES,
    ACTIVITY_COSTS,
    AD_CHANNELS,
    AD_COSTS,
    AD_COUNTS,
    AD_BASE_METRICS,
    AD_MEASURES,
    CAMPAIGN_HEADER_DDL,
    ddl,
)
from shelflift.ingest.lists import explode_budget_lists
from shelflift.operators.joins import (
    lookup_join,
    never_broadcast,
    repartition_for_explode,
)
from shelflift.operators.stacking import union_by_name
from shelflift.operators.tiles import TILE, Tiles, count_rows_per_day
from shelflift.sources.raw import Sources
from shelflift.sources.schemas import TableSpec
from shelflift.sources.warehouse import Table, Warehouse

COST_LAYER = TableSpec(
    "campaign_cost_product_daily",
    f"""date date NOT NULL, campaign_id bigint NOT NULL, product_id bigint NOT NULL, {CAMPAIGN_HEADER_DDL},
    discount double, estimated_sales_increase double, count_product bigint, agency_or_specialist string,
    {ddl(ACTIVITY_COSTS, "double")}, ad_group bigint, {ddl(AD_COSTS, "double")}, {ddl(AD_COUNTS, "bigint")}""",
    partition_by="date",
    key=("date", "campaign_id", "product_id", "agency_or_specialist", "ad_group"),
)

PLAN_DAY_KEY = ("date", "campaign_id", "product_id")

# Tiles are sized for narrow rows. A cost row has a column per activity or channel, so it counts as this many of them.
_ROW_WEIGHT = 2


def attribute_budget(budget_log: DataFrame) -> DataFrame:
    """Allocate each day's spend evenly across the listed products, with one cost column per activity.

    Spend is divided by the mean declared list length of all the agency's entries for that product and day,
    regardless of activity.
    """
    costs = [
        expr(
            f"try_divide(sum(IF(activity = '{activity}', spent, 0)), avg(product_list_len)) AS {column}"
        )
        for activity, column in ACTIVITIES.items()
    ]
    lines = explode_budget_lists(budget_log).filter(col("product_id").isNotNull())
    return lines.groupBy(
        "date", "campaign_id", "agency_or_specialist", "product_id"
    ).agg(*costs)


def pivot_ads(ads: DataFrame) -> DataFrame:
    """Sum each ad metric overall and per channel. Ad types without a channel count only toward the totals."""
    measures = []
    for metric in AD_BASE_METRICS:
        measures.append(expr(f"sum({metric}) AS {metric}_ad_total"))
        measures.extend(
            expr(
                f"sum(IF(ads_campaign_type = '{ad_type}', {metric}, 0)) AS {metric}_ad_{channel}"
            )
            for ad_type, channel in AD_CHANNELS.items()
        )
    return ads.groupBy(*PLAN_DAY_KEY, "ad_group", "agency_or_specialist").agg(*measures)


def build_cost_layer(
    plan: DataFrame,
    budget_log: DataFrame,
    ads: DataFrame,
    days: DayRange | None = None,
    lookback: int = 0,
    tiles: Tiles | None = None,
) -> DataFrame:
    """Return each planned product per report day, with spend over that day and the previous ``lookback`` days.

    Tiles from :func:`build_cost_tiles` co-partition the plan, activity costs and ad metrics, so joined rows are
    never shuffled.
    """
    spend = aggregate_agency_spend(budget_log, ads, days, lookback, tiles)
    daily_plan = _explode_plan_by_day(plan, days, lookback)
    if tiles:
        daily_plan = tiles.deal(daily_plan)
    return daily_plan.join(never_broadcast(spend), _join_key(tiles), "left").selectExpr(
        *COST_LAYER.columns
    )


def aggregate_agency_spend(
    budget_log: DataFrame,
    ads: DataFrame,
    days: DayRange | None,
    lookback: int = 0,
    tiles: Tiles | None = None,
) -> DataFrame:
    """Aggregate activity costs and ad metrics by day, campaign, product, agency and ad group, planned or not.

    Ads are joined to budget entries of the same agency, so unmatched ads are dropped and an agency's
    activity costs repeat for each of its ad groups.
    """
    date_filter = optional_isin("date", days and days.starting_earlier(lookback))
    activities = _compute_trailing_sums(
        attribute_budget(budget_log.filter(date_filter)), ACTIVITY_COSTS, days, lookback
    )
    channels = _compute_trailing_sums(
        pivot_ads(ads.filter(date_filter)), AD_MEASURES, days, lookback
    )
    if tiles:
        activities = tiles.deal(activities)
        channels = tiles.deal(channels)
    return activities.join(
        never_broadcast(channels), [*_join_key(tiles), "agency_or_specialist"], "left"
    )


def _join_key(tiles: Tiles | None) -> list[str]:
    return [*PLAN_DAY_KEY, TILE] if tiles else list(PLAN_DAY_KEY)


def _compute_trailing_sums(
    daily: DataFrame, measures: Sequence[str], days: DayRange | None, lookback: int
) -> DataFrame:
    """Sum the daily measures over each report day's lookback window, including report days with no fact rows.

    Each series has one row per day and is repartitioned before the explode, so the aggregation needs no shuffle.
    """
    if lookback == 0:
        return daily
    keys = [name for name in daily.columns if name not in ("date", *measures)]
    exploded = repartition_for_explode(daily, *keys).withColumn(
        "date", explode(report_days("date", lookback, days))
    )
    return exploded.groupBy("date", *keys).agg(*sums(*measures))


def _explode_plan_by_day(
    plan: DataFrame, days: DayRange | None, lookback: int
) -> DataFrame:
    """Explode each plan row into one row per report day and add the campaign's product count for that day."""
    day = explode(_campaign_report_days(days, lookback))
    product_counts = (
        plan.groupBy("campaign_id", "start_date", "end_date")
        .agg(F.count("*").alias("count_product"))
        .withColumn("date", day)
        .groupBy("campaign_id", "date")
        .agg(*sums("count_product"))
    )
    daily_plan = repartition_for_explode(plan, "campaign_id", "product_id").withColumn(
        "date", day
    )
    return lookup_join(daily_plan, product_counts, ["campaign_id", "date"])


def _campaign_report_days(days: DayRange | None, lookback: int) -> Column:
    """Return the campaign's active days, plus the days whose lookback window starts on an active day."""
    active_days = date_sequence(col("start_date"), col("end_date"), days)
    if lookback == 0:
        return active_days
    shifted_days = date_sequence(
        date_add("start_date", lookback), date_add("end_date", lookback), days
    )
    return array_union(active_days, shifted_days)


def build_cost_tiles(sources: Sources, days: DayRange | None) -> Tiles:
    """Build tiles sized by the daily row counts of planned products, budget lines and ads."""
    planned = sources.plan.select(explode(_campaign_report_days(days, 0)).alias("date"))
    dates = union_by_name(
        df.select("date")
        for df in (planned, explode_budget_lists(sources.budget_log), sources.ads)
    )
    counts = count_rows_per_day(dates.filter(optional_isin("date", days)))
    return Tiles(
        sources.spark,
        {day: count * _ROW_WEIGHT for day, count in counts.items()},
        "product_id",
    )


def store_cost_layer(
    sources: Sources, warehouse: Warehouse, days: DayRange | None
) -> Table:
    """Overwrite the cost layer's partitions for ``days``, or the whole table if ``days`` is None."""
    table = warehouse.table(COST_LAYER)
    df = build_cost_layer(
        sources.plan,
        sources.budget_log,
        sources.ads,
        days,
        tiles=build_cost_tiles(sources, days),
    )
    table.replace(df, days, arranged=True)
    return table


def budget_attribution_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute each day's activity spend to products, per campaign and agency."""
    return attribute_budget(Sources(spark, source_dir).budget_log)


def ad_channel_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum daily ad cost, impressions, clicks and conversions per product, audience and channel."""
    return pivot_ads(Sources(spark, source_dir).ads)


def campaign_cost_product_daily(
    spark: SparkSession,
    source_dir: str,
    *,
    days: DayRange | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Write the cost layer for the given days (all by default) and return the stored rows."""
    table = store_cost_layer(
        Sources(spark, source_dir), Warehouse(spark, warehouse_dir), days
    )
    return table.read_audited(days)


def campaign_cost_product_trailing(
    spark: SparkSession,
    source_dir: str,
    *,
    days: DayRange | None = None,
    lookback: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Report each planned product's spend over the report day and the ``lookback`` days before it."""
    sources = Sources(spark, source_dir)
    return build_cost_layer(
        sources.plan, sources.budget_log, sources.ads, days, lookback
    )
