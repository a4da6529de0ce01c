"""Engagement metrics computed as exact decimal quotients.

Counts are BIGINT.  Every quotient is rounded once, half away from zero, with
integer arithmetic on DECIMAL(38,0) operands, so no double and no
intermediate rounding can move a value across a rounding boundary.  A rounded
value that does not fit its DECIMAL(5, d) column becomes NULL instead of
aborting the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_D = "decimal(38,0)"


def _dec(c: Column) -> Column:
    return c.cast(_D)


def _lit(v: int) -> Column:
    return F.lit(v).cast(_D)


def round_quotient(num: Column, den: Column, scale: int, precision: int = 5) -> Column:
    """num / den rounded half away from zero to ``scale`` places, as DECIMAL(precision, scale).

    NULL when num or den is NULL, when den is 0, or when the rounded value has
    too many integer digits for the type.
    """
    n, d = _dec(num), _dec(den)
    an = F.abs(n) * _lit(10**scale)
    ad = F.abs(d)
    top, bottom = an * _lit(2) + ad, ad * _lit(2)
    # The rounded magnitude, in units of 10^-scale, is top div bottom; it fits
    # when it is below 10^precision.  The guard keeps ``div`` from overflowing.
    fits = top < bottom * _lit(10**precision)
    magnitude = F.when(n.isNotNull() & d.isNotNull() & (d != 0) & fits, F.call_function("div", top, bottom))
    signed = magnitude * F.signum(n).cast("long") * F.signum(d).cast("long")
    return (signed.cast(f"decimal({precision + 1},0)") / F.lit(10**scale)).cast(f"decimal({precision},{scale})")


def engagement_rate(views: Column, likes: Column, comments: Column) -> Column:
    """100 * (likes + comments) / views as DECIMAL(5,2); NULL when views is 0 or a count is NULL."""
    return round_quotient((_dec(likes) + _dec(comments)) * _lit(100), views, 2)


def like_ratio(views: Column, likes: Column) -> Column:
    """likes / views as DECIMAL(5,4); NULL when views is 0 or either count is NULL."""
    return round_quotient(likes, views, 4)


def engagement_fraction(views: Column, likes: Column, comments: Column) -> Column:
    """(likes + comments) / views as DECIMAL(5,4), the fraction rather than the percentage."""
    return round_quotient(_dec(likes) + _dec(comments), views, 4)


def performance_score(views: Column, likes: Column, comments: Column) -> Column:
    """min(100, 5000 * (likes + comments) / views) as DECIMAL(5,2).

    Exactly 100 when views is 0 or any count is NULL: the score's minimum
    ignores a missing quotient, so such a video scores full marks.
    """
    v, eng = _dec(views), _dec(likes) + _dec(comments)
    hundred = F.lit(100).cast("decimal(5,2)")
    missing = views.isNull() | likes.isNull() | comments.isNull() | (v == 0)
    # quotient >= 100  <=>  50 * eng >= v for positive v, <= v for negative v
    at_cap = F.when(v > 0, eng * _lit(50) >= v).otherwise(eng * _lit(50) <= v)
    return (
        F.when(missing, hundred)
        .when(at_cap, hundred)
        .otherwise(round_quotient(eng * _lit(5000), views, 2))
    )
