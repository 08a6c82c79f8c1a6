"""Sum, ratio, indicator and price expressions with consistent null handling across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, rint, try_divide, when


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def sums(*columns: str) -> list[Column]:
    """Sum each column, keeping its name. The sum is null if all values are null."""
    return [expr(f"sum({name}) AS {name}") for name in columns]


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its name. The sum is 0 if there are no non-null values."""
    return [expr(f"coalesce(sum({name}), 0) AS {name}") for name in columns]


def total(value: Column | str) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return coalesce_zero(F.sum(value))


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null unless the denominator is positive."""
    return when(_to_column(denominator) > 0, try_divide(numerator, denominator))


def to_indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0).cast("bigint")


def discounted(amount: Column, discount: Column) -> Column:
    """Apply a fractional discount to the amount. Return null if either input is null."""
    return amount * (1 - discount)


def exact_sum(amount: Column | str) -> Column:
    """Sum two-decimal amounts as whole cents, so floating-point addition is exact and order-independent."""
    return F.sum(rint(_to_column(amount) * 100)) / 100
