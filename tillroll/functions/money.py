"""Exact money arithmetic.

Line revenues are summed as exact decimals (8 decimal places), never as
doubles, whose sums depend on the order in which partitions are merged.
A sum is rounded half away from zero to cents once, at the end; a mean is
rounded from the exact ratio of sum to count, using an exact decimal
remainder, so no intermediate rounding can move a value across a half cent.
Only the final value is turned back into a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Together 38 digits, so that a product is exact for every 64-bit quantity and prices below ten billion.
PRICE_TYPE = "decimal(18,8)"
QUANTITY_TYPE = "decimal(19,0)"


def exact_price(price: Column) -> Column:
    """A price as an exact decimal (the double's shortest decimal form, to 8 places)."""
    return price.cast(PRICE_TYPE)


def line_revenue(quantity: Column, price: Column) -> Column:
    """Revenue of one line as a double: quantity times price, unrounded, null if either is null."""
    return quantity * price


def line_amount(quantity: Column, price: Column) -> Column:
    """Revenue of one line as an exact decimal number of dollars."""
    return quantity.cast(QUANTITY_TYPE) * exact_price(price)


def to_double(amount: Column) -> Column:
    """An exact decimal amount as the nearest double."""
    return amount.cast("double")


def rounded_ratio(amount: Column, count: Column) -> Column:
    """amount / count in dollars, rounded half away from zero to cents; null for a null or zero count.

    The whole number of cents is the truncated quotient plus one when twice
    the exact remainder reaches the divisor.
    """
    cents = F.abs(amount * 100)
    divisor = F.when(count != 0, count.cast("decimal(20,0)"))
    remainder = cents % divisor
    whole = (cents - remainder) / divisor
    bump = F.when(remainder * 2 >= divisor, F.lit(1)).otherwise(F.lit(0))
    signed = F.signum(amount) * (whole + bump)
    return (signed.cast("decimal(38,0)") / 100).cast("double")


def rounded_amount(amount: Column) -> Column:
    """An exact amount rounded half away from zero to cents, as a double."""
    return rounded_ratio(amount, F.lit(1))


def round_half_up(value: Column, digits: int) -> Column:
    """Round a double half away from zero (Spark's ROUND semantics) to `digits` places."""
    return F.round(value, digits)
