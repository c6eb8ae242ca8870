"""Period codes that let a single fact table store monthly, yearly and quarterly grains.

Codes 1 to 12 are the months and 0 is the unknown month, 13 is the whole year, 14 to 17 are the quarters.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    expr,
    isnull,
    lit,
    when,
    zeroifnull,
)

UNKNOWN_MONTH = 0
WHOLE_YEAR = 13
QUARTERS = (14, 15, 16, 17)


def quarter_of(month_col: str) -> Column:
    """Return the period code of a month's quarter, or null if the month is unknown."""
    return expr(
        f"IF(`{month_col}` = {UNKNOWN_MONTH}, NULL, {WHOLE_YEAR} + int((`{month_col}` + 2) div 3))"
    )


def covering_periods(month_col: str) -> Column:
    """Return the period codes a month rolls up to: the month itself, its year and, if known, its quarter."""
    year = lit(WHOLE_YEAR)
    quarter = quarter_of(month_col)
    return when(isnull(quarter), array(month_col, year)).otherwise(
        array(month_col, year, quarter)
    )


def encode_period_bitmask(month_col: str) -> Column:
    """Encode ``covering_periods`` as an integer bitmask that can be aggregated across rows with ``bit_or``."""
    periods = (col(month_col), lit(WHOLE_YEAR), quarter_of(month_col))
    return sum(
        zeroifnull(call_function("shiftleft", lit(1), period)) for period in periods
    )


def decode_period_bitmask(bitmask_col: str) -> Column:
    """Decode a bitmask into an array of period codes."""
    return expr(
        f"filter(sequence(0, {QUARTERS[-1]}), period -> bit_get(`{bitmask_col}`, period) = 1)"
    )


def grain_sort_key(period_col: str) -> Column:
    """Return a sort key that orders months first, then years, then quarters."""
    return expr(f"sign(`{period_col}` - {WHOLE_YEAR})")


def quarter_label(period_col: str) -> Column:
    """Format a quarter's period code as ``Q1`` to ``Q4``."""
    return expr(f"concat('Q', string(`{period_col}` - {WHOLE_YEAR}))")
