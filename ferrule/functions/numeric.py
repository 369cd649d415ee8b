"""Rounding and division conventions shared by all operators.

Money stays decimal from parsing to output.  ``round`` in Spark is half-up for
both decimals and doubles, so rounding is exact for decimal inputs.  Ratios
return null on a zero or null divisor instead of failing under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up(col: Column, scale: int, precision: int = 18) -> Column:
    """Round half-up to ``scale`` places and type as decimal(precision, scale)."""
    return F.round(col, scale).cast(f"decimal({precision},{scale})")


def d2(col: Column) -> Column:
    return half_up(col, 2)


def d4(col: Column) -> Column:
    return half_up(col, 4)


def ratio(num: Column, den: Column, scale: int, precision: int = 18) -> Column:
    """num / den rounded half-up; null when den is 0 or null."""
    return half_up(F.try_divide(num, den), scale, precision)


def pct(num: Column, den: Column, scale: int = 2, precision: int = 10) -> Column:
    """num / den x 100 rounded half-up; null when den is 0 or null."""
    return half_up(F.try_divide(num * F.lit(100), den), scale, precision)


def int_div(num: Column, den: Column) -> Column:
    """Integer division truncated toward zero (SQL ``div``); null when den is 0."""
    return F.when(den != 0, F.call_function("div", num, den))


def exact_mean(total: Column, count: Column) -> Column:
    """Mean from a decimal or integer sum and a count, kept exact as a decimal."""
    return F.try_divide(total.cast("decimal(38,6)"), count.cast("decimal(20,0)"))
