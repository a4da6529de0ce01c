"""ISO 8601 video durations (``PT#H#M#S``) as seconds, clock text and classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matched from the first character; text after the match is ignored, and an
# absent part counts 0.  Parts are not carried over, so PT90M is 90 minutes.
DURATION_PREFIX = r"^PT(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?"

# A duration that is wholly of the form PT[nH][nM][nS]; a bare PT passes.
DURATION_WHOLE = r"\APT(?:[0-9]+H)?(?:[0-9]+M)?(?:[0-9]+S)?\z"

# Length classes by duration in seconds: (label, exclusive upper bound); the
# last label takes everything else.
LENGTH_CLASSES = [
    ("Short (<1min)", 60),
    ("Medium (1-5min)", 300),
    ("Long (5-20min)", 1200),
    ("Extended (20min+)", None),
]


def _part(duration: Column, group: int) -> Column:
    text = F.regexp_extract(duration, DURATION_PREFIX, group)
    return F.coalesce(F.nullif(text, F.lit("")).try_cast("long"), F.lit(0))


def duration_parts(duration: Column) -> tuple[Column, Column, Column]:
    """Hours, minutes and seconds of the prefix match; 0 for absent parts and for NULL."""
    return _part(duration, 1), _part(duration, 2), _part(duration, 3)


def duration_seconds(duration: Column) -> Column:
    """3600*H + 60*M + S as an INT; NULL, empty, non-matching and too long durations give 0."""
    h, m, s = duration_parts(duration)
    total = F.try_add(F.try_add(F.try_multiply(h, F.lit(3600)), F.try_multiply(m, F.lit(60))), s)
    return F.coalesce(total.try_cast("int"), F.lit(0)).cast("int")


def duration_readable(duration: Column) -> Column:
    """``H:MM:SS`` when hours are positive, else ``M:SS``; ``0:00`` when nothing matches."""
    h, m, s = duration_parts(duration)
    return F.when(h > 0, F.format_string("%d:%02d:%02d", h, m, s)).otherwise(
        F.format_string("%d:%02d", m, s)
    )


def length_category(seconds: Column, classes=LENGTH_CLASSES) -> Column:
    """Label a duration in seconds with the first class whose bound it is under; NULL counts 0."""
    secs = F.coalesce(seconds, F.lit(0))
    expr = None
    for label, bound in classes:
        if bound is None:
            expr = F.lit(label) if expr is None else expr.otherwise(F.lit(label))
        else:
            expr = F.when(secs < bound, F.lit(label)) if expr is None else expr.when(secs < bound, F.lit(label))
    return expr


def is_iso_duration(duration: Column) -> Column:
    """True when the text is wholly ``PT[nH][nM][nS]``; NULL stays NULL."""
    return duration.rlike(DURATION_WHOLE)
