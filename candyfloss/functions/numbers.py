"""Rounding and guarded ratios for KPIs.

KPIs are computed on doubles taken from exact decimal sums.  Rounding follows
"halves go up" (``-2.5`` rounds to ``-2``), which is not what ``round`` does in
Spark (it rounds halves away from zero), so it is written out with ``floor``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_double(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def r0(x: Column) -> Column:
    """Round to a whole number, halves up: ``floor(x + 0.5)`` as a double."""
    return F.floor(x + F.lit(0.5)).cast("double")


def r2(x: Column) -> Column:
    """Round to two places, halves up: ``r0(100 x) / 100``."""
    return r0(x * F.lit(100.0)) / F.lit(100.0)


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` on doubles; the caller guards the denominator."""
    return as_double(num) / as_double(den)


def half_up_integer(x: Column) -> Column:
    """Round a double to a bigint, halves up; NULL stays NULL."""
    return F.floor(x + F.lit(0.5)).cast("bigint")
