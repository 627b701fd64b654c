"""Exact rounding of ratios, percentages and means.

Every rate in this library is ``100 * n / d`` rounded half up, computed in
integers so that no binary float is ever rounded twice. A zero denominator
gives NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def _idiv(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def ratio_half_up(num, den, places: int) -> Column:
    """``num / den`` rounded half up (away from zero) to ``places`` decimals.

    ``num`` and ``den`` must be integral (long or decimal with scale 0);
    ``den`` must be positive, and zero or NULL gives NULL. The result is a
    decimal of scale ``places``.
    """
    num = _c(num).cast("decimal(38,0)")
    den = F.nullif(_c(den).cast("decimal(38,0)"), F.lit(0))
    scale = F.lit(10 ** places).cast("decimal(38,0)")
    q = _idiv(F.abs(num) * scale * 2 + den, den * 2)
    signed = F.when(num < 0, -q).otherwise(q)
    return (signed.cast("decimal(38,0)") / scale).cast(f"decimal(38,{places})")


def pct(n, d) -> Column:
    """``100 * n / d`` rounded half up to 2 places, as a double; NULL when d is 0."""
    n = _c(n).cast("long")
    d = F.nullif(_c(d).cast("long"), F.lit(0))
    return (_idiv(n * 20000 + d, d * 2) / F.lit(100.0)).cast("double")


def mean_half_up(total, count, places: int) -> Column:
    """Exact mean of integral values (``total`` over ``count``) rounded half up, as a double."""
    return ratio_half_up(total, count, places).cast("double")


def decimal_mean_half_up(total, count, places: int = 2, precision: int = 16) -> Column:
    """Exact mean of a decimal column from its sum and count, rounded half up.

    ``total`` is a decimal sum; it is scaled to an integer at ``places`` so the
    division is exact before the single rounding step.
    """
    scaled = (_c(total) * F.lit(10 ** places)).cast("decimal(38,0)")
    units = ratio_half_up(scaled, count, 0)
    return (units / F.lit(10 ** places)).cast(f"decimal({precision},{places})")


def count_if(predicate: Column) -> Column:
    """Rows where ``predicate`` is true; 0 on empty input."""
    return F.count_if(predicate)
