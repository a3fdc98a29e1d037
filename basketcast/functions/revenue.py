"""Column expressions for session revenue."""

from pyspark.sql import Column

from basketcast.functions.numeric import finite_or_null

# Multiplier that converts `discount` to a fraction of the price, by unit.
DISCOUNT_UNITS = {"percent": 0.01, "fraction": 1.0}


def discounted_price(unit: str = "percent") -> Column:
    """Return the discounted price, or null if the price or discount is missing."""
    return finite_or_null("price") * (
        1 - finite_or_null("discount") * DISCOUNT_UNITS[unit]
    )
