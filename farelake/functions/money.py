"""Monetary sums that are deterministic regardless of partitioning.

Dollar amounts such as 0.10 are not exactly representable as doubles, so summing billions of them
accumulates whole dollars of floating-point error. Whole cents are exact as doubles, as are their
sums up to tens of trillions of dollars, without the overhead of decimal arithmetic.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_cents(amount: str) -> Column:
    """Convert dollars to cents. The result is exact for whole cents and for half cents, which are rounding ties."""
    half_cents = f"rint({amount} * 200)"
    return F.expr(
        f"if({half_cents} / 200 = {amount}, {half_cents} / 2, {amount} * 100)"
    )


def money_sum(amount: str) -> Column:
    """Sum a dollar column without rounding, so partial sums can be re-aggregated."""
    return F.sum(to_cents(amount)) / 100


def rounded_money_sum(amount: str) -> Column:
    """Sum a dollar column and round the total to cents."""
    return F.round(F.sum(to_cents(amount))) / 100
