"""Strict text-to-value parsers as Spark column expressions.

Each parser accepts only a precise textual form and yields NULL for anything
else, so a bad value never raises and never depends on row order or on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. '1e3', '-300', '4821.0', '.5' pass; '1,250',
# '12d', 'NaN' and 'inf' do not.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# An integer: optional sign then digits only.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# A calendar date written year-month-day with a four-digit year and one- or
# two-digit month and day.
LOOSE_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# The same with exactly two-digit month and day.
ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Exact decimal type used to sum money without floating-point drift.
MONEY = "decimal(38,10)"


def parse_double(s: Column) -> Column:
    """A finite double when the text is a plain decimal, else NULL."""
    d = F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def parse_whole_long(s: Column) -> Column:
    """A BIGINT when the text is a plain decimal whose value is a whole number
    within 64 bits ('1996.0' gives 1996); a fraction, other text or an out of
    range value gives NULL."""
    dec = F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("decimal(38,18)"))
    return F.when(dec == F.floor(dec), dec.try_cast("bigint"))


def parse_long_strict(s: Column) -> Column:
    """A BIGINT when the text is a sign and digits within 64 bits, else NULL."""
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("decimal(38,0)").try_cast("bigint"))


def parse_date(s: Column, pattern: str = LOOSE_DATE_PATTERN) -> Column:
    """A DATE when the text matches the pattern and names a real calendar day
    ('2025-02-30' and '2017' give NULL)."""
    return F.when(s.rlike(pattern), F.try_to_date(s, "yyyy-M-d"))
