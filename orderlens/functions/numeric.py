"""Exact decimal ratios.

Spark's decimal division keeps a limited number of places and ``avg`` of a
decimal rounds to six places before a later ``round`` sees it, so a rounded
ratio can be off by a cent.  ``ratio2`` divides exactly instead: it scales both
operands to whole hundredths and uses integer division, rounding half away
from zero once.  All expressions are built-in, so they stay JVM-side and inside
whole-stage codegen.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.schema import MONEY



def _hundred() -> Column:
    return F.lit(100).cast("decimal(3,0)")


def _col(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def money(x) -> Column:
    """Cast a value with at most two places to ``decimal(38,2)``."""
    return _col(x).cast(MONEY)


def _hundredths(x) -> Column:
    """Value times 100 as a whole ``decimal(38,0)``; exact for up to 2 places."""
    return (_col(x).cast(MONEY) * _hundred()).cast("decimal(38,0)")


def ratio2(numerator, denominator) -> Column:
    """``numerator / denominator`` rounded half away from zero to 2 places.

    Both operands may have at most two decimal places.  A zero or NULL
    denominator gives NULL.  The result is ``decimal(38,2)``.
    """
    n = _hundredths(numerator)
    d = _hundredths(denominator)
    abs_n = F.abs(n)
    abs_d = F.abs(d)
    # round(100 * |n| / |d|) = floor((200|n| + |d|) / (2|d|)), in whole numbers
    top = (abs_n * F.lit(200).cast("decimal(3,0)") + abs_d).cast("decimal(38,0)")
    bottom = (abs_d * F.lit(2).cast("decimal(1,0)")).cast("decimal(38,0)")
    whole = F.when(d != 0, F.call_function("div", top, bottom))
    signed = F.when((n < 0) != (d < 0), -whole).otherwise(whole)
    return (signed.cast("decimal(38,0)") * F.lit(Decimal("0.01"))).cast(MONEY)


def pct(numerator, denominator) -> Column:
    """``100 * numerator / denominator`` rounded half away from zero to 2 places."""
    return ratio2(_col(numerator).cast(MONEY) * _hundred(), denominator)
