"""Halo analysis: a campaign's effect on planned products, related products and an unrelated control group."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, create_map, explode, lit, when

from shelflift.functions.numbers import sums, sum_columns
from shelflift.functions.vocabulary import sold_in_store
from shelflift.insights.periods import (
    baseline_revenue,
    pivot_items_by_phase,
    get_period_lines,
    post_items,
)
from shelflift.operators.joins import lookup_join
from shelflift.operators.stacking import union_by_name
from shelflift.reports.windows import WINDOW_LENGTH, derive_windows, period_length_ratio
from shelflift.sources.raw import Sources

PLANNED, UNRELATED = "campaign", "unrelated"

# Baseline revenue below half a cent is too small to use as a denominator.
_MIN_BASELINE = 0.005


def _category_relation() -> Column:
    return when(col("shares_category"), "category").otherwise(UNRELATED)


def _brand_category_relation() -> Column:
    same_brand_relation = when(col("shares_category"), "brand_and_category").otherwise(
        "brand"
    )
    return when(col("shares_brand"), same_brand_relation).otherwise(
        _category_relation()
    )


class _PromotedScope:
    """The products, brands and categories that each campaign promotes."""

    def __init__(self, plan: DataFrame, products: DataFrame) -> None:
        self.plan = plan.select(
            "campaign_id", "product_id", lit(True).alias("is_planned")
        )
        self.products = lookup_join(self.plan, products, "product_id", "inner")
        self.brands, self.categories = self._traits("brand"), self._traits("category")

    def _traits(self, attribute: str) -> DataFrame:
        return self.products.select(
            "campaign_id", attribute, lit(True).alias(f"shares_{attribute}")
        ).distinct()

    def flag_category(self, df: DataFrame) -> DataFrame:
        return lookup_join(df, self.categories, ["campaign_id", "category"])

    def flag_traits(self, df: DataFrame) -> DataFrame:
        return self.flag_category(
            lookup_join(df, self.brands, ["campaign_id", "brand"])
        )


def _count_products(
    products: DataFrame, promoted: _PromotedScope, windows: DataFrame
) -> DataFrame:
    """Return ``products`` deltas that sum to each relation's product count, avoiding a campaign-product cross join.

    All products start as unrelated. Promoted categories, promoted brands and planned products, in that order,
    then transfer their counts from their previous relation to a more specific one.
    """

    def transfer_count(
        df: DataFrame, product_count: Column, source: Column, target: Column
    ) -> DataFrame:
        deltas = create_map(source, -product_count, target, product_count)
        return df.select("campaign_id", explode(deltas).alias("relation", "products"))

    total_products = lit(products.count())
    brand_category_sizes = products.groupBy("brand", "category").agg(
        count("*").alias("size")
    )
    category_sizes = promoted.categories.join(
        brand_category_sizes.groupBy("category").agg(*sums("size")), "category"
    )
    promoted_brand_sizes = promoted.flag_category(
        promoted.brands.join(brand_category_sizes, "brand")
    )
    return union_by_name(
        [
            windows.select(
                "campaign_id",
                lit(UNRELATED).alias("relation"),
                total_products.alias("products"),
            ),
            transfer_count(
                category_sizes, col("size"), lit(UNRELATED), _category_relation()
            ),
            transfer_count(
                promoted_brand_sizes,
                col("size"),
                _category_relation(),
                _brand_category_relation(),
            ),
            transfer_count(
                promoted.flag_traits(promoted.products),
                lit(1),
                _brand_category_relation(),
                lit(PLANNED),
            ),
        ]
    )


def compute_halo_breakdown(
    lines: DataFrame, products: DataFrame, plan: DataFrame, windows: DataFrame
) -> DataFrame:
    """Return product counts and baseline and post-period list-price revenue per campaign and relation to its plan."""
    promoted = _PromotedScope(plan, products)
    sales = lookup_join(
        pivot_items_by_phase(get_period_lines(lines, windows)),
        products,
        "product_id",
        "inner",
    )
    revenues = promoted.flag_traits(
        lookup_join(sales, promoted.plan, ["campaign_id", "product_id"])
    ).select(
        "campaign_id",
        when(col("is_planned"), PLANNED)
        .otherwise(_brand_category_relation())
        .alias("relation"),
        baseline_revenue().alias("baseline_revenue"),
        (post_items() * col("retail_price")).alias("post_revenue"),
    )
    relation_totals = (
        union_by_name([_count_products(products, promoted, windows), revenues])
        .groupBy("campaign_id", "relation")
        .agg(*sum_columns("products", "baseline_revenue", "post_revenue"))
        .filter(col("products") > 0)
    )
    valid_baseline = when(
        col("baseline_revenue") >= _MIN_BASELINE, col("baseline_revenue")
    )
    daily_ratio = col("post_revenue") / (valid_baseline * period_length_ratio())
    return relation_totals.join(windows, "campaign_id").select(
        *relation_totals.columns, daily_ratio.alias("daily_ratio")
    )


def campaign_halo_breakdown(
    spark: SparkSession, source_dir: str, *, window_length: int = WINDOW_LENGTH
) -> DataFrame:
    """Separate a campaign's in-store effect on planned products from halo or cannibalisation effects on others."""
    sources = Sources(spark, source_dir)
    windows = derive_windows(sources.plan, window_length)
    return compute_halo_breakdown(
        sources.lines.filter(sold_in_store()), sources.products, sources.plan, windows
    )
