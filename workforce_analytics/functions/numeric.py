"""Exact decimal arithmetic as column expressions.

Spark's ``avg`` on decimals rounds to six places before any later ``round``,
and plain decimal division rounds at a fixed scale, so rounding those results
again can land on the wrong side of a tie.  The helpers here round a ratio of
two exact values half away from zero in integer arithmetic, which is exact for
any group size Spark can count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _unscaled(col: Column, scale: int) -> Column:
    """The value times 10**scale as a whole decimal (exact for decimals)."""
    return (col * F.lit(10**scale)).cast("decimal(38,0)")


def round_ratio_half_away(
    numerator: Column, numerator_scale: int, denominator: Column, scale: int
) -> Column:
    """Round ``numerator / denominator`` half away from zero to ``scale`` places.

    ``numerator`` is an exact decimal with ``numerator_scale`` places and
    ``denominator`` a positive whole number.  The result is a decimal with
    ``scale`` places, NULL when either side is NULL or the denominator is 0.
    """
    num = _unscaled(numerator, numerator_scale)
    den = F.nullif(denominator.cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
    shift = scale - numerator_scale
    if shift >= 0:
        scaled = F.abs(num) * F.lit(10**shift).cast("decimal(38,0)")
        div = den
    else:
        scaled = F.abs(num)
        div = den * F.lit(10 ** (-shift)).cast("decimal(38,0)")
    # What is left after the remainder divides without a fraction, so no division here rounds.
    rest = scaled % div
    quotient = ((scaled - rest) / div).cast("decimal(38,0)") + F.when(rest * 2 >= div, 1).otherwise(0)
    signed = F.when(num < 0, -quotient).otherwise(quotient)
    result = signed / F.lit(10**scale).cast("decimal(38,0)")
    return F.when(den > 0, result.cast(f"decimal(38,{scale})"))


def mean_from_parts(total: Column, count: Column, value_scale: int, scale: int, out_type: str) -> Column:
    """Exact mean from a decimal sum and a count, rounded half away from zero.

    Aggregate ``sum`` and ``count`` first (both merge partially before the
    shuffle), then combine them here.
    """
    return round_ratio_half_away(total, value_scale, count, scale).cast(out_type)


def fits_decimal(col: Column, precision: int, scale: int) -> Column:
    """True when a number, rounded half away from zero to ``scale`` places,
    has at most ``precision - scale`` integer digits; NULL stays NULL."""
    rounded = F.round(col.cast("decimal(38,10)"), scale)
    return F.abs(rounded) < F.lit(10 ** (precision - scale))
