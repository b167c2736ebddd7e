"""Exact rates and means, rounded half away from zero once.

Spark's decimal division keeps a limited number of digits, so rounding its
result again to 2 places can round twice on very large groups. These helpers do
the division in integers: with ``n`` and ``d`` integral and ``d > 0``,
``round(n / d)`` half away from zero is ``sign(n) * floor((2|n| + d) / (2d))``.
The floor is taken as ``(a - a % b) / b``, which is an exact integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_up_quotient(num, den) -> Column:
    """Integral num / integral den, rounded half away from zero; NULL if den is 0 or NULL."""
    n = _col(num).cast(_WIDE)
    d = _col(den).cast(_WIDE)
    ad = F.abs(d)
    a = F.abs(n) * 2 + ad
    b = ad * 2
    q = ((a - a % b) / b).cast(_WIDE)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d != 0, signed)


def scaled_ratio(num, den, scale: int, multiplier: int = 1, precision: int = 38) -> Column:
    """``multiplier * num / den`` rounded half away from zero to ``scale`` places.

    ``num`` may be an integer or a decimal with at most ``num_scale`` places; it is
    converted to integral units first (see :func:`exact_mean`).
    """
    units = half_up_quotient(_col(num).cast(_WIDE) * (multiplier * 10 ** scale), den)
    return (units.cast(f"decimal(38,{scale})") / 10 ** scale).cast(f"decimal({precision},{scale})")


def percent(part, whole, scale: int = 2, precision: int = 5) -> Column:
    """``100 * part / whole`` to ``scale`` places; NULL when whole is 0."""
    return scaled_ratio(part, whole, scale, multiplier=100, precision=precision)


def exact_mean(total, count, value_scale: int, scale: int, precision: int) -> Column:
    """Mean ``total / count`` to ``scale`` places, where ``total`` is an exact sum with
    ``value_scale`` decimal places; NULL when count is 0."""
    unscaled = (_col(total) * 10 ** value_scale).cast(_WIDE)
    units = half_up_quotient(unscaled * 10 ** scale, _col(count) * 10 ** value_scale)
    return (units.cast(f"decimal(38,{scale})") / 10 ** scale).cast(f"decimal({precision},{scale})")


def round_money(c, precision: int = 20, scale: int = 2) -> Column:
    """Round an exact decimal half away from zero and give it a fixed type."""
    return F.round(_col(c), scale).cast(f"decimal({precision},{scale})")
