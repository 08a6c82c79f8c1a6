"""Categorical values from the source systems, and the column groups derived from them."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# Purchase types of a sale line.
IN_STORE = "instore"
ONLINE = "online"

# Budget activities that are attributed to products, mapped to their cost columns.
ACTIVITIES = {
    "In-store Setup": "cost_in_store",
    "Flyer Launch": "cost_flyer",
    "Local Community Events": "cost_community",
    "Loyalty Program": "cost_loyalty",
    "Digital Push": "cost_push",
}

# Online ad types, mapped to their column suffixes.
AD_CHANNELS = {
    "online-search": "search",
    "online-displays": "display",
    "online-event": "event",
    "retargeting-ads": "retargeting",
    "email-ads": "email",
}

# Age group labels keyed by inclusive upper bound, plus the label for all older customers.
AGE_GROUPS = {19: "<19", 29: "20 - 29", 39: "30 - 39", 59: "40 - 59"}
OLDEST_AGE_GROUP = "60+"

AD_BASE_METRICS = ("cost", "impressions", "clicks", "conversions")


def _ad_columns(*metrics: str) -> tuple[str, ...]:
    return tuple(
        f"{metric}_ad_{suffix}"
        for metric in metrics
        for suffix in ("total", *AD_CHANNELS.values())
    )


ACTIVITY_COSTS = tuple(ACTIVITIES.values())
AD_COSTS = _ad_columns("cost")
AD_COUNTS = _ad_columns("impressions", "clicks", "conversions")
AD_MEASURES = (*AD_COSTS, *AD_COUNTS)
REPORT_COSTS = (*ACTIVITY_COSTS, "cost_ad_total")

BUDGETS = ("estimated_budget", "approved_budget", "real_spent_budget")
CAMPAIGN_HEADER = ("campaign_name", "campaign_type", "start_date", "end_date", *BUDGETS)
CAMPAIGN_HEADER_DDL = """campaign_name string, campaign_type string, start_date date, end_date date,
    estimated_budget bigint, approved_budget bigint, real_spent_budget bigint"""
PLAN_TERMS = ("discount", "estimated_sales_increase")

SEGMENT_COLUMNS = ("age_group", "is_vip_membership", "family_size", "occupation")


def ddl(columns: tuple[str, ...], data_type: str) -> str:
    """Build a DDL fragment for columns that share a data type."""
    return ", ".join(f"{name} {data_type}" for name in columns)


def sold_in_store() -> Column:
    return col("purchase_type") == IN_STORE


def sold_online() -> Column:
    return col("purchase_type") == ONLINE


def age_group(age: str = "age") -> Column:
    """Return the age group label, or null if the age is null."""
    label = when(col(age) > max(AGE_GROUPS), OLDEST_AGE_GROUP)
    for max_age, name in AGE_GROUPS.items():
        label = label.when(col(age) <= max_age, name)
    return label
