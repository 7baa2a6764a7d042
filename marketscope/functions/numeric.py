"""Exact numeric helpers built from Spark expressions.

Scores and percent changes are rounded at fixed points, and a tier can flip on the last
hundredth. Rounding a floating quotient is not reproducible (1.005 may become 1.00 or 1.01
depending on the engine), so the helpers here round an exact integer quotient instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def int_div(num: Column, den: Column) -> Column:
    """Integer quotient of two integer-valued columns (truncated toward zero)."""
    return F.call_function("div", num, den)


def round_ratio(num: Column, den: Column, scale: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` decimals, as a double.

    ``num`` and ``den`` must hold whole numbers (integers or decimals of scale 0). The result is
    NULL when either is NULL or ``den`` is 0.
    """
    factor = 10**scale
    n = F.abs(num).cast(_WIDE)
    d = F.abs(den).cast(_WIDE)
    units = int_div(n * F.lit(2 * factor) + d, d * F.lit(2))
    negative = (num < 0) != (den < 0)
    signed = F.when(negative & (units != 0), -units).otherwise(units)
    return F.when(den != 0, signed.cast("double") / F.lit(float(factor)))


def round_ratio_decimal(num: Column, den: Column, scale: int = 2, precision: int = 38) -> Column:
    """Like :func:`round_ratio` but returns ``decimal(precision, scale)``."""
    factor = 10**scale
    n = F.abs(num).cast(_WIDE)
    d = F.abs(den).cast(_WIDE)
    units = int_div(n * F.lit(2 * factor) + d, d * F.lit(2))
    negative = (num < 0) != (den < 0)
    signed = F.when(negative & (units != 0), -units).otherwise(units)
    scaled = signed.cast(f"decimal({precision},0)") / F.lit(factor)
    return F.when(den != 0, scaled.cast(f"decimal({precision},{scale})"))


def unscaled(col: Column, scale: int) -> Column:
    """A decimal with ``scale`` places as the whole number of its smallest unit."""
    return (col * F.lit(10**scale)).cast(_WIDE)


def pct_change_rounded(x: Column, prev: Column, scale_in: int = 0) -> Column:
    """``round(100 * (x - prev) / prev, 2)``; NULL when ``prev`` is NULL or 0.

    ``scale_in`` is the number of decimal places of ``x`` and ``prev`` (both exact).
    """
    xi = unscaled(x, scale_in) if scale_in else x.cast(_WIDE)
    pi = unscaled(prev, scale_in) if scale_in else prev.cast(_WIDE)
    return F.when(prev != 0, round_ratio((xi - pi) * F.lit(100), pi, 2))


def pct_change(x: Column, prev: Column) -> Column:
    """Unrounded ``100 * (x - prev) / prev`` in doubles; NULL when ``prev`` is NULL or 0."""
    xd = x.cast("double")
    pd_ = prev.cast("double")
    return F.when(pd_ != 0, F.lit(100.0) * (xd - pd_) / pd_)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` in doubles, NULL unless ``den > 0``."""
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def round9(x: Column) -> Column:
    """Round a double to 9 decimals so float noise cannot break ties between equal values."""
    return F.round(x * F.lit(1e9), 0) / F.lit(1e9)


def clamp(x: Column, lo: float, hi: float) -> Column:
    """Clamp a non-NULL value into ``[lo, hi]``; NULL stays NULL."""
    return F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def weighted_percent(terms: list[tuple[Column, int]], den: Column, scale: int = 2) -> Column:
    """Round ``sum(weight_i * rank_i) / den`` where weights are whole percent points.

    Components of one peer group are ``100 * (rank - 1) / (n - 1)``, so a blend of them with
    weights ``w_i / 100`` is ``sum(w_i * (rank_i - 1)) / (n - 1)``: one exact quotient.
    """
    num = None
    for col, weight in terms:
        term = col.cast(_WIDE) * F.lit(weight)
        num = term if num is None else num + term
    return F.when(den == 0, F.lit(0.0)).otherwise(round_ratio(num, den, scale))


def percent_points(weight: float) -> int:
    """A weight given as a fraction, as whole percent points (weights must be multiples of 0.01)."""
    pts = round(weight * 100)
    if abs(pts - weight * 100) > 1e-9:
        raise ValueError(f"weight {weight} is not a multiple of 0.01")
    return pts


def decimal_blend(terms: list[tuple[Column, float]], neutral: float, lo: float = 0, hi: float = 100) -> Column:
    """Exact decimal ``sum(w * coalesce(score, neutral))``, clamped and rounded to 2 places."""
    total = None
    for col, weight in terms:
        value = F.coalesce(col.cast("decimal(10,2)"), F.lit(neutral).cast("decimal(10,2)"))
        term = F.lit(weight).cast("decimal(6,4)") * value
        total = term if total is None else total + term
    lo_d = F.lit(lo).cast("decimal(10,2)")
    hi_d = F.lit(hi).cast("decimal(10,2)")
    clamped = F.least(F.greatest(total, lo_d), hi_d)
    return F.round(clamped, 2).cast("double")


def trailing_stats(values: list[Column]) -> tuple[Column, Column, Column]:
    """Count, mean and sample deviation of a short list of values (NULLs skipped).

    Evaluated in a fixed order with plain arithmetic (sum, then two-pass squared deviations), so
    the result is the same in any engine that follows IEEE doubles; used for trailing frames of a
    few rows, where a window aggregate's internal summation order is not specified.
    """
    n = None
    total = None
    for v in values:
        c = F.when(v.isNotNull(), F.lit(1)).otherwise(F.lit(0))
        t = F.coalesce(v.cast("double"), F.lit(0.0))
        n = c if n is None else n + c
        total = t if total is None else total + t
    mean = F.when(n > 0, total / n.cast("double"))
    ssd = None
    for v in values:
        d = F.when(v.isNotNull(), (v.cast("double") - mean) * (v.cast("double") - mean)).otherwise(F.lit(0.0))
        ssd = d if ssd is None else ssd + d
    std = F.when(n >= 2, F.sqrt(ssd / (n - 1).cast("double")))
    return n, mean, std
