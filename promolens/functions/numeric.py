"""Rounding and ratio expressions shared by the reports.

Three roundings appear in the reports: half to even (``half_even``), half away
from zero (``half_up``) and truncation toward zero (``truncate``). Ratios never
raise on a zero denominator: they return null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(x: ColumnOrName) -> Column:
    return F.col(x) if isinstance(x, str) else x


def half_even(x: ColumnOrName, decimals: int = 0) -> Column:
    """Round half to even. Decimals stay exact; integers come back as long."""
    r = F.bround(_c(x), decimals)
    return r.cast("long") if decimals == 0 else r.cast("double")


def quotient(num: ColumnOrName, den: ColumnOrName, decimals: int = 0) -> Column:
    """``num / den`` of decimals, rounded half to even once: the remainder is
    compared with half the divisor, so no digit is cut before. Null when ``den`` is
    zero or null; a long, or a double where ``decimals`` is given."""
    n, d = _c(num) * F.lit(10**decimals), F.nullif(_c(den), F.lit(0))
    whole = F.call_function("div", n, d)
    twice = 2 * F.abs(n % d)
    up = (twice > F.abs(d)) | ((twice == F.abs(d)) & (whole % 2 != 0))
    rounded = whole + F.when(up, F.signum(n.cast("double")) * F.signum(d.cast("double"))).otherwise(0).cast("long")
    return rounded if decimals == 0 else rounded / F.lit(10.0**decimals)


def half_up(x: ColumnOrName, decimals: int = 0) -> Column:
    """Round half away from zero, as SQL ``ROUND`` does."""
    r = F.round(_c(x), decimals)
    return r.cast("long") if decimals == 0 else r.cast("double")


def truncate(x: ColumnOrName) -> Column:
    """Truncate toward zero to a long."""
    return _c(x).cast("long")


def pct(num: ColumnOrName, den: ColumnOrName, decimals: int = 1) -> Column:
    """``num / den * 100`` of whole numbers or decimals, rounded half to even once; null on a zero denominator."""
    return quotient(_c(num) * 100, den, decimals)


def int_pct(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num * 100`` integer-divided by ``den`` (29 of 100 gives 29), null on zero."""
    n = _c(num).cast("long") * F.lit(100)
    d = _c(den).cast("long")
    return F.when(d != 0, F.floor(F.try_divide(n, d)).cast("long"))


def round_pct(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num * 100 / den`` rounded half to even to an integer, null on zero."""
    n = _c(num).cast("decimal(20,0)") * F.lit(100)
    return F.bround(F.try_divide(n, _c(den).cast("decimal(20,0)")), 0).cast("long")


def scaled(x: ColumnOrName, scale: float, decimals: int = 0) -> Column:
    """``x / scale`` rounded half to even (exact for decimal inputs)."""
    return quotient(x, F.lit(int(scale)).cast("decimal(12,0)"), decimals)
