"""Exact rounding helpers.

Ratios are rounded half up (half away from zero for negative values) with
integer arithmetic, so the result never depends on how a binary double
happens to sit next to a decimal tie, nor on the order partitions are summed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealbook.functions.parse import MONEY

# Amounts from here on are added as doubles, which no longer hold them to the cent.
LARGE_AMOUNT = 1e15


def ratio_half_up(num: Column, den: Column, digits: int) -> Column:
    """num / den rounded half up to `digits` decimals as a DOUBLE; NULL when
    den is 0 or either side is NULL. num may be an integer or an exact decimal
    and may be negative; den must be a positive count."""
    scale = 10 ** digits
    n = num.cast("decimal(38,10)")
    d = den.cast("decimal(38,0)")
    # Integral division is exact on decimals, unlike '/', whose result is
    # rounded to a limited scale before any floor could be taken.
    q = F.call_function("div", F.abs(n) * F.lit(2 * scale) + d, d * F.lit(2))
    signed = F.when(n < 0, -q).otherwise(q)
    return F.when(d > 0, signed.cast("double") / F.lit(float(scale)))


def money_sum(c: Column) -> Column:
    """Exact sum of a DOUBLE amount column, as a decimal; NULL when no
    non-NULL value is summed."""
    return F.sum(c.try_cast(MONEY))


def money_parts(c: Column) -> Column:
    """Sum of a DOUBLE amount column in two parts, which can be added up further
    before `money_value` rounds them: amounts below 1e15 exactly, as a decimal,
    and larger ones, which a double no longer holds to the cent, as a DOUBLE. A
    part without amounts is NULL."""
    small = F.abs(c) < F.lit(LARGE_AMOUNT)
    return F.struct(money_sum(F.when(small, c)).alias("exact"), F.sum(F.when(~small, c)).alias("large"))


def money_value(exact: Column, large: Column) -> Column:
    """A total in two parts, rounded half up to cents, as a DOUBLE; NULL when
    both parts are."""
    rounded = money_round(exact)
    return F.when(large.isNull(), rounded).otherwise(F.coalesce(rounded, F.lit(0.0)) + large)


def money_mean(parts: Column, count: Column) -> Column:
    """A total of `money_parts` over `count`, rounded half up to cents; NULL when
    count is 0."""
    exact, large = parts["exact"], parts["large"]
    total = F.coalesce(exact.cast("double"), F.lit(0.0)) + large
    return F.when(large.isNull(), ratio_half_up(exact, count, 2)).otherwise(F.round(total / count, 2))


def money_total(c: Column) -> Column:
    """Sum of a DOUBLE amount column, rounded half up to cents, as a DOUBLE;
    NULL when no non-NULL value is summed. No amount is lost, however large."""
    parts = money_parts(c)
    return money_value(parts["exact"], parts["large"])


def money_round(total: Column, digits: int = 2) -> Column:
    """Round an exact decimal total half up and return it as a DOUBLE."""
    return F.round(total, digits).cast("double")
