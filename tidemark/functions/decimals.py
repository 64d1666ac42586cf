"""Exact decimal arithmetic on Spark columns.

Money is decimal(20,6).  Spark widens ``decimal(20,6) * decimal(20,6)`` past
38 digits and then silently drops scale, so products here are made of two parts
that fit, which gives an exact ``decimal(38,12)``; quotients are computed on
integers so that rounding to six places happens exactly once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tidemark.types import MONEY

WIDE = DecimalType(38, 12)
INTEGER = DecimalType(38, 0)
# Two of these add up to an exact WIDE value.
_TERM = DecimalType(37, 12)
_MICRO = Decimal("0.000001")


def exact_product(a: Column, b: Column) -> Column:
    """``a * b`` of any two money values with no rounding, as decimal(38,12).

    The whole and the decimal part of ``a`` are multiplied on their own: either
    product keeps all its digits.  Only a result of 1e25 or more doesn't fit and
    raises under ANSI mode.
    """
    a, b = a.cast(MONEY), b.cast(MONEY)
    whole = F.floor(a)
    rest = (a - whole).cast(DecimalType(7, 6))
    return (whole * b).cast(_TERM) + (rest * b).cast(_TERM)


def round_money(x: Column) -> Column:
    """Round to six decimals, half away from zero, as decimal(20,6)."""
    return F.round(x, 6).cast(MONEY)


def _scaled_integer(x: Column, scale: int) -> Column:
    """``x * 10**scale`` as an exact decimal(38,0); x must have at most ``scale`` decimals."""
    if scale == 0:
        return x.cast(INTEGER)
    return (x * F.lit(10**scale).cast(DecimalType(scale + 1, 0))).cast(INTEGER)


def _round_half_away_quotient(n: Column, d: Column) -> Column:
    """round(n / d) to an integer, half away from zero, for decimal(38,0) n and d.

    floor((2|n| + |d|) / (2|d|)) is computed with Spark's decimal division and
    then corrected by one when the division rounded up across an integer, so
    the result is exact.  NULL when d is 0 or NULL.
    """
    # Nothing but the last choices depends on a condition, so Spark computes each repeated part once.
    an = F.abs(n)
    ad = F.abs(F.nullif(d, F.lit(0).cast(INTEGER)))
    t = (an * F.lit(2) + ad).cast(INTEGER)
    u = (ad * F.lit(2)).cast(INTEGER)
    q0 = F.floor(t / u).cast(INTEGER)
    q = F.when((q0 * u).cast(INTEGER) > t, q0 - F.lit(1)).otherwise(q0).cast(INTEGER)
    return (q * F.when((n < 0) != (d < 0), -1).otherwise(1).cast(DecimalType(1, 0))).cast(INTEGER)


def ratio_money(num: Column, den: Column, num_scale: int = 6, den_scale: int = 6) -> Column:
    """Exact ``num / den`` rounded once to six decimals, half away from zero.

    ``num`` must carry at most ``num_scale`` decimals and ``den`` at most
    ``den_scale``.  Returns decimal(20,6), NULL when ``den`` is 0 or NULL.
    """
    shift = 6 + den_scale - num_scale
    n = _scaled_integer(num, num_scale)
    if shift > 0:
        n = (n * F.lit(10**shift).cast(DecimalType(shift + 1, 0))).cast(INTEGER)
    d = _scaled_integer(den, den_scale)
    if shift < 0:
        d = (d * F.lit(10 ** (-shift)).cast(DecimalType(-shift + 1, 0))).cast(INTEGER)
    q = _round_half_away_quotient(n, d)
    return (q * F.lit(_MICRO)).cast(MONEY)


def _micro_product(a: Column, b: Column) -> Column:
    """``a * b`` of two money values in units of 1e-12, an exact decimal(38,0) for products below 1e26."""
    a, b = (_scaled_integer(x.cast(MONEY), 6).cast(DecimalType(20, 0)) for x in (a, b))
    return a * b


def product_money(a: Column, b: Column) -> Column:
    """``a * b`` of any two money values, rounded once to six decimals, half away from zero."""
    return (_round_half_away_quotient(_micro_product(a, b), F.lit(Decimal(10**6)).cast(INTEGER)) * F.lit(_MICRO)).cast(MONEY)


def product_ratio_money(a: Column, b: Column, den: Column) -> Column:
    """``a * b / den`` of any money values, rounded once to six decimals; NULL when ``den`` is 0 or NULL."""
    return (_round_half_away_quotient(_micro_product(a, b), _scaled_integer(den, 6)) * F.lit(_MICRO)).cast(MONEY)
