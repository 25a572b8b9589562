"""Column expressions for prices, which arrive as doubles and may be NaN, infinite or out of range."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def is_finite(price: str) -> Column:
    """Check that a price is neither NaN nor infinite. Spark orders NaN above infinity, so one comparison suffices."""
    return expr(f"abs({price}) < double('Infinity')")


def is_tradable(price: str) -> Column:
    """Check that a price is positive and finite."""
    return expr(f"{price} > 0 AND {price} < double('Infinity')")


def to_cents(price: str) -> Column:
    """Convert a price to integer cents, rounding half away from zero; null for NaN or a magnitude of 1e15 or more."""
    return expr(
        f"CASE WHEN abs({price}) < 1e15 THEN cast(round({price} * 100) AS bigint) END"
    )
