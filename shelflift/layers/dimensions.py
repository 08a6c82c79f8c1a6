"""Dimension table projections for joining to facts, and helpers for pricing quantities."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelflift.functions.vocabulary import SEGMENT_COLUMNS, age_group
from shelflift.operators.joins import lookup_join


def select_product_prices(products: DataFrame, *attributes: str) -> DataFrame:
    """Select ``product_id``, the requested attributes, ``retail_price`` and ``retail_cost``."""
    return products.selectExpr(
        "product_id", *attributes, "retail_price", "cost AS retail_cost"
    )


def select_product_columns(products: DataFrame) -> DataFrame:
    """Select the product attributes and prices stored in the daily layers."""
    return select_product_prices(products, "product_name", "category", "brand")


def with_totals(quantities: DataFrame) -> DataFrame:
    """Add ``total_price`` and ``total_cost`` to rows that have a quantity and unit prices."""
    return quantities.selectExpr(
        "*",
        "number_of_items * retail_price AS total_price",
        "number_of_items * retail_cost AS total_cost",
    )


def with_prices(
    quantities: DataFrame, products: DataFrame, *attributes: str, how: str = "left"
) -> DataFrame:
    """Add unit prices, totals and product attributes. With the default left join, unmatched products get nulls."""
    return with_totals(
        lookup_join(
            quantities, select_product_prices(products, *attributes), "product_id", how
        )
    )


def get_city_coordinates(cities: DataFrame) -> DataFrame:
    """Deduplicate cities by name, which is not unique, keeping the smallest coordinates (nulls last)."""
    min_position = expr("min(struct(lat IS NULL, lat, long IS NULL, long)) AS position")
    positions = cities.groupBy("city").agg(min_position)
    return positions.selectExpr(
        "city", "position.lat AS city_lat", "position.long AS city_long"
    )


def get_customer_segments(customers: DataFrame, *attributes: str) -> DataFrame:
    """Return ``customer_id``, the four segment columns and the requested attributes."""
    return customers.withColumn("age_group", age_group()).select(
        "customer_id", *SEGMENT_COLUMNS, *attributes
    )
