"""Exact ratios and rounding.

Shares, percentages and means are rounded half away from zero from the exact
quotient of two integers (counts, cents or microseconds).  Dividing doubles or
wide decimals first would round twice, and an exact half could land on either
side.  The integer form is

    round(a / b, k) = sign(a / b) * ((2 * |a| * 10^k + |b|) div (2 * |b|)) / 10^k

computed in DECIMAL(38,0), so it stays exact far beyond 64-bit counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _rounded_quotient(num: Column, den: Column, places: int) -> Column:
    """round(num / den * 10^places) half away from zero, as an exact integer."""
    n = _col(num).cast(_WIDE)
    d = _col(den).cast(_WIDE)
    scale = F.lit(10 ** places).cast(_WIDE)
    magnitude = F.call_function("div", F.lit(2) * F.abs(n) * scale + F.abs(d), F.lit(2) * F.abs(d))
    negative = (n < 0) != (d < 0)
    return F.when(d != 0, F.when(negative & (n != 0), -magnitude).otherwise(magnitude))


def ratio_half_up(num: str | Column, den: str | Column, places: int) -> Column:
    """num / den rounded half away from zero to ``places`` decimals, as DOUBLE.

    Both operands must hold whole numbers.  NULL when ``den`` is 0 or NULL.
    """
    return _rounded_quotient(_col(num), _col(den), places).cast("double") / F.lit(float(10 ** places))


def percent_half_up(num: str | Column, den: str | Column, places: int) -> Column:
    """num / den * 100 rounded half away from zero to ``places`` decimals."""
    return _rounded_quotient(_col(num), _col(den), places + 2).cast("double") / F.lit(float(10 ** places))


def growth_pct_half_up(compare: str | Column, base: str | Column, places: int = 2) -> Column:
    """(compare / base - 1) * 100, rounded half away from zero; NULL for a 0 or NULL base.

    Written as (compare - base) / base so the quotient stays exact.
    """
    c, b = _col(compare), _col(base)
    return percent_half_up(c - b, b, places)


def cents(money: str | Column) -> Column:
    """A DECIMAL amount with 2 decimals as a whole number of cents."""
    return (_col(money) * 100).cast(_WIDE)


def mean_money_half_up(total: str | Column, count: str | Column) -> Column:
    """The mean amount total / count as DECIMAL(38,2), rounded half up to the cent."""
    return (_rounded_quotient(cents(total), _col(count), 0).cast("decimal(38,0)") / 100).cast("decimal(38,2)")


def money(c: str | Column) -> Column:
    """A money sum as DECIMAL(38,2), rounded half up to the cent."""
    return F.round(_col(c), 2).cast("decimal(38,2)")
