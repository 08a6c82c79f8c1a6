"""Market basket analysis: products that are frequently bought together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
)

from shelflift.operators.joins import lookup_join, repartition_for_explode
from shelflift.session import cut_lineage
from shelflift.sources.raw import Sources

_ORDER_KEY = ("date", "order_id")

# Large orders are split across tasks in chunks of this size. Each chunk pairs its products with all later ones.
_PRODUCTS_PER_CHUNK = 64


def find_product_pairs(
    lines: DataFrame, products: DataFrame, min_orders: int
) -> DataFrame:
    """Return pairs of known products that co-occur in at least ``min_orders`` orders, with confidence and lift.

    Sale lines are shuffled once, into a sorted array per order. Pairs are generated from the arrays and aggregated
    map-side, so a product that appears in every order does not skew the final shuffle.
    """
    purchases = lookup_join(
        lines.filter(col("number_of_items") > 0), products, "product_id", "left_semi"
    )
    baskets = cut_lineage(
        purchases.groupBy(*_ORDER_KEY).agg(
            sort_array(collect_set("product_id")).alias("held")
        )
    )
    order_counts = (
        baskets.select(explode("held").alias("product_id"))
        .groupBy("product_id")
        .agg(count("*").alias("orders"))
    )
    frequent_products = order_counts.filter(col("orders") >= min_orders).join(
        products, "product_id"
    )

    chunk_starts = explode(
        sequence(lit(1), size("held") - 1, lit(_PRODUCTS_PER_CHUNK))
    ).alias("start")
    chunks = repartition_for_explode(
        baskets.filter(size("held") > 1).select("*", chunk_starts), *_ORDER_KEY, "start"
    )
    pairs = (
        chunks.select(
            "*",
            posexplode(F.slice("held", "start", _PRODUCTS_PER_CHUNK)).alias(
                "at", "product_a"
            ),
        )
        .select(
            "product_a",
            explode(expr("slice(held, start + at + 1, size(held))")).alias("product_b"),
        )
        .groupBy("product_a", "product_b")
        .agg(count("*").alias("orders_both"))
        .filter(col("orders_both") >= min_orders)
    )
    for side in "ab":
        aliases = (
            f"{name}_{side}" for name in ("product", "orders", "brand", "category")
        )
        product_attrs = frequent_products.select(
            "product_id", "orders", "brand", "category"
        ).toDF(*aliases)
        pairs = lookup_join(pairs, product_attrs, f"product_{side}")
    return pairs.selectExpr(
        "product_a",
        "product_b",
        "orders_both",
        "orders_a",
        "orders_b",
        "orders_both / orders_a AS confidence_a_to_b",
        "orders_both / orders_b AS confidence_b_to_a",
        f"orders_both / orders_a * {baskets.count()} / orders_b AS lift",
        "coalesce(brand_a = brand_b OR category_a = category_b, false) AS is_related",
    )


def basket_product_pairs(
    spark: SparkSession, source_dir: str, *, min_orders: int = 5
) -> DataFrame:
    """Find products that are bought together, to plan bundles and identify halo effects beyond brand and category."""
    sources = Sources(spark, source_dir)
    return find_product_pairs(sources.lines, sources.products, min_orders)
