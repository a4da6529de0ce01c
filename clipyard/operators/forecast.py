"""A forecast of each recent upload's views, from how fast videos grow at each age."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipyard.config import as_timestamp, checkpoint_root
from clipyard.operators.history import ORDER
from clipyard.operators.trending import ntz, quantile_ranks

CUTOFF = dt.datetime(2024, 5, 24)
HORIZON = dt.timedelta(days=7)
RECENT = dt.timedelta(days=30)
# Growth is measured between observations this many days apart.
SHORTEST_GAP, LONGEST_GAP = 1 / 24, 3.0
# Age classes per doubling of (1 + age in days), and the oldest age that matters, in days.
CLASSES_PER_DOUBLING = 4
OLDEST = 120
RATE_UNIT = 1e-9


def _days(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end) / 86_400_000_000


def growth_by_age(observed: DataFrame) -> list[tuple[float, float, float]]:
    """(from age, to age, usual growth of ln(1 + views) per day) for each age class, youngest first.

    The usual growth is the exact median over pairs of successive observations
    of a video.  There are at most ``CLASSES_PER_DOUBLING * log2(1 + OLDEST)`` classes.
    """
    checkpoint_root(observed.sparkSession)
    after = Window.partitionBy("video_id").orderBy(*ORDER)
    pairs = observed.select(
        _days(F.col("published_at"), F.col("observed_at")).alias("age"), F.log1p("view_count").alias("y"),
        F.lead(F.struct("observed_at", "view_count")).over(after).alias("next"), "observed_at")
    gap = _days(F.col("observed_at"), F.col("next.observed_at"))
    middle = F.col("age") + gap / 2
    rates = pairs.filter((F.col("age") >= 0) & gap.between(SHORTEST_GAP, LONGEST_GAP) & (middle < OLDEST)).select(
        F.floor(F.log2(1 + middle) * CLASSES_PER_DOUBLING).cast("int").alias("age_class"),
        F.round((F.log1p("next.view_count") - F.col("y")) / gap / RATE_UNIT).cast("long").alias("rate")).checkpoint()
    medians = quantile_ranks(rates, "rate", ["age_class"], [(1, 2)]).select("age_class", F.col("lo")[0].alias("rate")).collect()
    known = {row.age_class: max(0.0, row.rate * RATE_UNIT) for row in medians}
    classes, rate = [], known[min(known)] if known else 0.0
    for k in range(max(known, default=-1) + 1):
        rate = known.get(k, rate)
        classes.append((2 ** (k / CLASSES_PER_DOUBLING) - 1, 2 ** ((k + 1) / CLASSES_PER_DOUBLING) - 1, rate))
    return classes


def view_forecast(observed: DataFrame, cutoff=CUTOFF, horizon: dt.timedelta = HORIZON) -> DataFrame:
    """The views expected at ``cutoff + horizon`` of every video published in the 30 days before ``cutoff``.

    ``observed`` are records that state views.  Only those landed before
    ``cutoff`` are used.  A video grows from its last observation as videos of
    its age usually do, and never shrinks.
    """
    cutoff = as_timestamp(cutoff)
    known = observed.filter(F.col("landed_at") < ntz(cutoff))
    last = known.groupBy("video_id").agg(F.max(F.struct(*ORDER, "published_at", "view_count")).alias("l")).select("video_id", "l.*")
    recent = last.filter((F.col("published_at") >= ntz(cutoff - RECENT)) & (F.col("published_at") <= F.col("observed_at")))
    age, later = _days(F.col("published_at"), F.col("observed_at")), _days(F.col("published_at"), ntz(cutoff + horizon))
    growth = F.lit(0.0)
    for start, end, rate in growth_by_age(known):
        growth = growth + F.greatest(F.lit(0.0), F.least(later, F.lit(end)) - F.greatest(age, F.lit(start))) * rate
    views = F.col("view_count").cast("double")
    return recent.select("video_id", F.col("observed_at").alias("last_observed"), F.col("view_count").alias("last_views"),
                         F.greatest(views, (views + 1) * F.exp(growth) - 1).alias("forecast_views"))
