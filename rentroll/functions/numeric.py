"""Numeric helpers: money stays decimal, ratios are computed in double and then rounded.

Rounding a double ratio goes through ``round(x * 10^s) / 10^s`` before the decimal cast, so
a value such as 1.005 (stored as 1.00499...) becomes 1.00, as a binary-exact rounding would
give, instead of the 1.01 that a direct text-based cast produces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def col_or(c: Column | str) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """Cast to decimal(18,2)."""
    return col_or(c).cast(MONEY)


def dbl(c: Column | str) -> Column:
    """Cast to double."""
    return col_or(c).cast("double")


def safe_div(num: Column | str, den: Column | str) -> Column:
    """Double quotient, NULL when the denominator is 0 or NULL."""
    n, d = dbl(num), dbl(den)
    return F.when(d != 0, n / d)


def round_to(x: Column | str, scale: int, precision: int = 18) -> Column:
    """Round a double to ``scale`` places and type it as ``decimal(precision, scale)``."""
    factor = float(10**scale)
    return (F.round(dbl(x) * F.lit(factor)) / F.lit(factor)).cast(f"decimal({precision},{scale})")


def ratio(num: Column | str, den: Column | str, scale: int = 6, precision: int = 18) -> Column:
    """``num / den`` rounded to ``scale`` places; NULL on a zero or NULL denominator."""
    return round_to(safe_div(num, den), scale, precision)


def pct(num: Column | str, den: Column | str, scale: int = 2, precision: int = 7) -> Column:
    """``100 * num / den`` rounded; NULL on a zero or NULL denominator."""
    return round_to(safe_div(dbl(num) * F.lit(100.0), den), scale, precision)


def zero_money() -> Column:
    """A decimal(18,2) zero."""
    return F.lit(0).cast(MONEY)


def sum_money(c: Column | str) -> Column:
    """Sum typed as decimal(18,2)."""
    return F.sum(col_or(c)).cast(MONEY)


def largest_of(values: dict[str, Column], results: dict[str, Column]) -> Column:
    """The result that belongs to the largest positive value, the first of equal ones; NULL if none is positive."""
    entries = [
        F.struct(values[name].alias("value"), F.lit(-place).alias("place"), results[name].alias("result"))
        for place, name in enumerate(values)
    ]
    return F.array_max(F.filter(F.array(*entries), lambda entry: entry["value"] > 0))["result"]
