"""Exact percentages, rounding and number rendering.

Rates are computed from exact counts as decimals and rounded half up to six
places, so the same inputs always give the same digits.
"""

from __future__ import annotations

from functools import reduce
from operator import mul

from pyspark.sql import Column
from pyspark.sql import functions as F

from otifkit.functions.text import col_
from otifkit.schemas import DEC_SQL


def dec(c: Column | str) -> Column:
    """Cast to the result decimal type decimal(24,6)."""
    return col_(c).cast(DEC_SQL)


def round6(c: Column | str) -> Column:
    """Round half up to 6 places and cast to decimal(24,6)."""
    return F.round(col_(c), 6).cast(DEC_SQL)


def safe_percent(k: Column | str, n: Column | str) -> Column:
    """100 * k / n rounded half up to 6 places; null when n is 0 or null."""
    k, n = col_(k), col_(n)
    num = (k.cast("decimal(20,0)") * F.lit(100)).cast("decimal(22,0)")
    return round6(F.try_divide(num, F.when(n != 0, n).cast("decimal(20,0)")))


def dec_percent(num: Column | str, den: Column | str) -> Column:
    """100 * num / den for decimal quantities, rounded half up; null when den is 0."""
    num, den = col_(num), col_(den)
    return round6(F.try_divide(num.cast("decimal(38,6)") * F.lit(100), F.when(den != 0, den).cast("decimal(38,6)")))


def rounded_ratio(tops: list[Column], bottoms: list[Column]) -> Column:
    """A product of whole numbers over one of positive whole numbers, rounded to 6 places, halves away from zero.

    Exact while the products have up to 38 digits; larger ones are divided as doubles.
    """
    wide = lambda factors: reduce(F.try_multiply, [c.cast("decimal(38,0)") for c in factors])
    top, bottom = wide([*tops, F.lit(2_000_000)]), wide(bottoms)
    millionths = F.call_function("div", F.try_add(F.abs(top), bottom), F.try_multiply(bottom, F.lit(2).cast("decimal(38,0)")))
    exact = (F.signum(top).cast("int") * millionths).cast("decimal(19,0)") * F.lit("0.000001").cast("decimal(7,6)")
    near = reduce(mul, [c.cast("double") for c in tops]) / reduce(mul, [c.cast("double") for c in bottoms])
    return F.coalesce(exact.cast(DEC_SQL), round6(near))


def count_when(cond: Column) -> Column:
    """Rows where ``cond`` is true; null (not 0) over no rows, like SUM(CASE ...)."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def number_text(c: Column | str) -> Column:
    """Plain text of a decimal: no exponent, trailing zeros after the point dropped.

    ``50.000000`` prints ``50``, ``-36.666667`` stays, ``0.000000`` prints ``0``.
    """
    s = col_(c).cast(DEC_SQL).cast("string")
    stripped = F.regexp_replace(F.regexp_replace(s, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return F.when(s.contains("."), stripped).otherwise(s)
