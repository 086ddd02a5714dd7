"""Exact integer arithmetic. Spark's `/` returns a double, losing precision for large integers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from keelsync.functions.columns import as_column

Count = Column | str | int


def floor_div(dividend: Count, divisor: Count) -> Column:
    """Divide a non-negative integer by `divisor`, rounding down."""
    return F.call_function("div", as_column(dividend), as_column(divisor))


def ceil_div(dividend: Count, divisor: Count) -> Column:
    """Divide a non-negative integer by `divisor`, rounding up."""
    return floor_div(as_column(dividend) + as_column(divisor) - 1, divisor)


def bit_mask(index: Column) -> Column:
    """Return a 64-bit mask with only the bit at position `index & 63` set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), index.bitwiseAND(63).cast("int")
    )
