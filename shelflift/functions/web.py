"""Column expressions for web shop events and order items."""

from pyspark.sql import Column
from pyspark.sql.functions import col, get, split

# The event type of a product page view and the status of a delivered item.
PRODUCT_PAGE = "product"
COMPLETE = "Complete"


def is_product_view() -> Column:
    return col("event_type") == PRODUCT_PAGE


def is_complete() -> Column:
    return col("status") == COMPLETE


def viewed_product(uri: str = "uri") -> Column:
    """Extract the raw id string from ``/product/<id>``. Return null if the URI has too few segments."""
    return get(split(uri, "/", 4), 2)
