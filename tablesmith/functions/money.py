"""Exact decimal arithmetic."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Data type for sums of monetary amounts.
TOTAL_TYPE = "decimal(38,2)"


def line_amount(
    price_col: str = "unit_price", quantity_col: str = "quantity"
) -> Column:
    """Return price times quantity, or null if either is null."""
    return expr(f"`{price_col}` * `{quantity_col}`")


def rounded_ratio(dividend: str, divisor: str, scale: int) -> Column:
    """Divide two exact numeric SQL expressions, rounding half away from zero to ``scale`` decimal places.

    Spark already rounds the last digit of a decimal quotient, so rounding again can incorrectly round ...4999 up.
    Using the remainder avoids this double rounding. The divisor must be a positive integer; zero yields null.
    """
    scale_factor = 10**scale
    safe_divisor = f"CAST(nullif({divisor}, 0) AS decimal(20,0))"
    numerator = f"(abs({dividend}) * {2 * scale_factor}BD + {safe_divisor})"
    magnitude = f"({numerator} - {numerator} % (2 * {safe_divisor})) / ({2 * scale_factor} * {safe_divisor})"
    return expr(f"CAST(IF({dividend} < 0, -1, 1) * {magnitude} AS decimal(38,{scale}))")


def to_cents(amount_col: str) -> Column:
    """Convert an amount with two decimal places to integer cents."""
    return expr(f"bigint(`{amount_col}` * 100)")


def from_cents(cents_col: str) -> Column:
    """Convert integer cents to an amount with two decimal places."""
    return expr(f"CAST(`{cents_col}` * 0.01 AS decimal(18,2))")
