"""Trending threshold: the exact interpolated 90th percentile of recent views.

With the ``n`` window values sorted ascending (``v0 .. v(n-1)``) and
``9*(n-1) = 10*i + r``, the threshold is ``v_i + r/10 * (v_(i+1) - v_i)``.  A
video trends when ``10*views >= 10*v_i + r*(v_(i+1) - v_i)``, compared in
integers so that no rounding error can flip a video sitting on the bar.

Exact order statistics at scale
-------------------------------
Spark's exact ``percentile`` gathers every value of a group into one task.
Instead, ``percentile_approx`` (a mergeable sketch with partial aggregation)
brackets the two wanted ranks with a value band a few hundred-thousandths of
the group wide.  One pass counts the rows below and inside the band, and only
the band is sorted to read the exact ranks.  When the sketch's band misses the
ranks, which only happens for groups smaller than the sketch, the whole (small)
group is used instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipyard.config import DEFAULT_AS_OF, as_timestamp

# The percentile as the fraction P_NUM / P_DEN.
P_NUM, P_DEN = 9, 10
# Days back from the run date whose publications form the recent window.
WINDOW_DAYS = 30
# Sketch accuracy: the value band holds about 6 / ACCURACY of a group's rows.
ACCURACY = 100_000
_MARGIN = 3.0 / ACCURACY
# Ranges of views in a histogram between a number and its double: each is less than a thousandth wide.
RANGES_PER_DOUBLING = 1024

_D = "decimal(38,0)"


def ntz(value) -> Column:
    """A TIMESTAMP_NTZ literal that Catalyst folds, so comparisons reach the Parquet scan."""
    return F.lit(as_timestamp(value).isoformat(sep=" ")).cast("timestamp_ntz")


def window_start(as_of=DEFAULT_AS_OF) -> dt.datetime:
    """Midnight at the start of the day ``WINDOW_DAYS`` before the run date."""
    day = as_timestamp(as_of).date() - dt.timedelta(days=WINDOW_DAYS)
    return dt.datetime(day.year, day.month, day.day)


def recent_window(stage: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Staged rows with a view count published strictly after the window start; no upper bound."""
    return stage.filter((F.col("published_at") > ntz(window_start(as_of))) & F.col("view_count").isNotNull())


def quantile_ranks(df: DataFrame, value: str, by: list[str] | None, fractions: list[tuple[int, int]]) -> DataFrame:
    """Per group of ``by`` and fraction q = num/den: n and the values at ranks i_q and i_q + 1.

    ``i_q = (num*(n-1)) div den`` and ``r_q = (num*(n-1)) mod den``; ``hi`` is ``lo``
    when rank i_q is the last.  Returns one row per group with ``window_rows``
    and arrays ``lo``, ``hi``, ``r`` indexed like ``fractions``.  Groups with no
    values are absent (one row with n = 0 when ``by`` is empty).

    One sketch pass, one counting pass, and one sort of the distinct values in
    the bands (a few hundred-thousandths of each group per fraction).  A group
    smaller than the sketch whose band missed has all its distinct values sorted.
    """
    by = list(by or [])
    single = not by
    if single:
        # One group: its statistics are one row, joined back by an explicit broadcast.
        df, by = df.withColumn("_g", F.lit(0)), ["_g"]
    nq = len(fractions)
    vals = df.select(*by, F.col(value).alias("_v")).filter(F.col("_v").isNotNull())
    probes = []
    for num, den in fractions:
        probes += [max(0.0, num / den - _MARGIN), min(1.0, num / den + _MARGIN)]
    sketch = vals.groupBy(*by).agg(
        F.count("*").alias("n"), F.percentile_approx("_v", probes, ACCURACY).alias("_bounds")
    )
    ks = [(F.col("n") - 1) * num for num, _ in fractions]
    sketch = sketch.select(
        *by, "n", "_bounds",
        F.array(*[F.call_function("div", k, F.lit(den).cast("long")) for k, (_, den) in zip(ks, fractions)]).alias("_i"),
        F.array(*[(k % den).cast("long") for k, (_, den) in zip(ks, fractions)]).alias("_r"),
    )

    def attach(rows: DataFrame, stats: DataFrame, cols: list[str]) -> DataFrame:
        side = stats.select(*by, *cols)
        return rows.join(F.broadcast(side) if single else side, on=by, how="inner")

    def a(q):
        return F.col("_bounds")[2 * q]

    def b(q):
        return F.col("_bounds")[2 * q + 1]

    def in_band(q):
        return (F.col("_v") >= a(q)) & (F.col("_v") <= b(q))

    with_bounds = attach(vals, sketch, ["n", "_bounds", "_i"])
    # The bounds travel with the counts: a sketch is not bound to give the same
    # answer if it were evaluated again, and the band must be the counted one.
    counted = with_bounds.groupBy(*by).agg(
        F.first("n").alias("n"), F.first("_i").alias("_i"), F.first("_bounds").alias("_bounds"),
        F.array(*[F.count_if(F.col("_v") < a(q)) for q in range(nq)]).alias("_below"),
        F.array(*[F.count_if(in_band(q)) for q in range(nq)]).alias("_inband"),
    )
    valid = F.array(*[
        (F.col("_below")[q] <= F.col("_i")[q])
        & (F.col("_below")[q] + F.col("_inband")[q] >= F.least(F.col("_i")[q] + 2, F.col("n")))
        for q in range(nq)
    ])
    counted = counted.select(*by, "n", "_i", "_bounds", "_below", valid.alias("_valid"))

    # Each value joins the bands it falls in (all of them when its group's band missed).
    member = F.array_compact(F.array(*[
        F.when(~F.col("_valid")[q] | in_band(q), F.lit(q)) for q in range(nq)
    ]))
    banded = attach(vals, counted, ["n", "_i", "_bounds", "_below", "_valid"]).select(
        *by, "_v", "n", "_i", "_below", "_valid", F.explode(member).alias("_q")
    ).withColumn("_base", F.when(F.col("_valid")[F.col("_q")], F.col("_below")[F.col("_q")]).otherwise(F.lit(0)))
    # Tied values are counted before the shuffle: only distinct values are ranked.
    tied = banded.groupBy(*by, "_q", "_v").agg(
        F.count(F.lit(1)).alias("_of"), F.first("n").alias("n"), F.first(F.col("_i")[F.col("_q")]).alias("_iq"), F.first("_base").alias("_base"))
    order = Window.partitionBy(*by, "_q").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = tied.withColumn("_end", F.col("_base") + F.sum("_of").over(order))
    i_q = F.col("_iq")
    hi_rank = F.least(i_q + 1, F.col("n") - 1)

    def holds(rank):
        return (rank < F.col("_end")) & (rank >= F.col("_end") - F.col("_of"))

    picked = ranked.filter(holds(i_q) | holds(hi_rank)).groupBy(*by, "_q").agg(
        F.max(F.when(holds(i_q), F.col("_v"))).alias("lo"),
        F.max(F.when(holds(hi_rank), F.col("_v"))).alias("hi"),
    ).groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("_q", F.struct("lo", "hi")))).alias("_m"))
    # collect_list gathers one entry per fraction of a group: bounded by len(fractions).
    out = sketch.select(*by, "n", "_r").join(picked, on=by, how="left")
    keys = [] if single else by
    return out.select(
        *keys, F.col("n").alias("window_rows"),
        F.array(*[F.col("_m")[q].getField("lo") for q in range(nq)]).alias("lo"),
        F.array(*[F.col("_m")[q].getField("hi") for q in range(nq)]).alias("hi"),
        F.col("_r").alias("r"),
    )


def order_statistics(df: DataFrame, value: str, by: list[str] | None = None,
                     p_num: int = P_NUM, p_den: int = P_DEN) -> DataFrame:
    """Per group of ``by``: n, the values at ranks i and i+1 (``lo``, ``hi``) and the remainder r.

    ``i = (p_num*(n-1)) div p_den`` and ``r = (p_num*(n-1)) mod p_den``; ``hi`` is ``lo``
    when rank i is the last.  The interpolated quantile is ``lo + r/p_den*(hi-lo)``.
    """
    by = list(by or [])
    q = quantile_ranks(df, value, by, [(p_num, p_den)])
    return q.select(*by, "window_rows", F.col("lo")[0].alias("lo"), F.col("hi")[0].alias("hi"), F.col("r")[0].alias("r"))


def threshold_value(lo: Column, hi: Column, r: Column) -> Column:
    """lo + r/10 * (hi - lo) as a DOUBLE."""
    return lo.cast("double") + (hi - lo).cast("double") * r.cast("double") / P_DEN


def reaches(views: Column, lo: Column, hi: Column, r: Column) -> Column:
    """Exact integer test of ``views >= threshold``; false when views or the threshold is NULL."""
    left = views.cast(_D) * F.lit(P_DEN).cast(_D)
    right = lo.cast(_D) * F.lit(P_DEN).cast(_D) + r.cast(_D) * (hi.cast(_D) - lo.cast(_D))
    return F.coalesce(left >= right, F.lit(False))


def threshold_stats(stage: DataFrame, as_of=DEFAULT_AS_OF, by: list[str] | None = None) -> DataFrame:
    """Recent-window order statistics of view_count, globally or per group of ``by``."""
    return order_statistics(recent_window(stage, as_of), "view_count", by)


def trending_threshold(stage: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row: window_rows and the threshold (NULL for an empty window)."""
    window = recent_window(stage, as_of)
    stats = order_statistics(window, "view_count").withColumn("_g", F.lit(0))
    # A global count always yields one row, also for an empty window.
    total = window.agg(F.count(F.lit(1)).alias("window_rows")).withColumn("_g", F.lit(0))
    return total.join(F.broadcast(stats.drop("window_rows")), on="_g", how="left").select(
        "window_rows", threshold_value(F.col("lo"), F.col("hi"), F.col("r")).alias("threshold")
    )


def trending_bars(threshold_source: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row with ``bar``, the exact ``10*lo + r*(hi - lo)``: a video trends when ``10*views`` reaches it.  NULL for an empty window."""
    stats = threshold_stats(threshold_source, as_of)
    bar = (F.col("lo").cast(_D) * F.lit(P_DEN).cast(_D)
           + F.col("r").cast(_D) * (F.col("hi").cast(_D) - F.col("lo").cast(_D)))
    return stats.agg(F.max(bar).cast(_D).alias("bar"))


def view_histogram(stage: DataFrame) -> DataFrame:
    """Videos per publication day and narrow range of views, with the least and most views found in the range.

    Histograms of separate rows add up, so that of a growing table needs its new
    rows only.  A day includes the midnight that ends it, because the recent
    window begins just after one.
    """
    views = F.col("view_count").cast("double")
    return stage.where("published_at is not null and view_count is not null").groupBy(
        F.to_date(F.col("published_at") - F.expr("interval 1 microsecond")).alias("day"),
        F.floor(F.signum(views) * F.log2(F.abs(views) + 1) * RANGES_PER_DOUBLING).alias("views_range"),
    ).agg(F.count(F.lit(1)).alias("n"), F.min("view_count").alias("least"), F.max("view_count").alias("most"))


def _holding(counted: DataFrame, order: str, before, first, last) -> DataFrame:
    """The entries of (``order``, n) that hold the ranks ``first`` to ``last``, when ``before`` rows precede them all."""
    start = F.sum("n").over(Window.orderBy(order)) - F.col("n") + before
    return counted.withColumn("before", start).where((F.col("before") <= last) & (F.col("before") + F.col("n") > first))


def bar_from_histogram(histogram: DataFrame, stage: DataFrame, as_of=DEFAULT_AS_OF) -> int | None:
    """The ``bar`` of ``trending_bars``, reading only the staged rows whose views lie near it; None for an empty window.

    The histogram says exactly which range holds the wanted ranks and how many
    videos lie below.  Its rows come to one task: at most one per range.
    """
    ranges = histogram.where(F.col("day") >= F.lit(window_start(as_of).date())).groupBy("views_range").agg(
        F.sum("n").alias("n"), F.min("least").alias("least"), F.max("most").alias("most")
    ).withColumn("of", F.sum("n").over(Window.partitionBy()))
    rank = F.call_function("div", P_NUM * (F.col("of") - 1), F.lit(P_DEN))
    band = _holding(ranges, "views_range", F.lit(0), rank, F.least(rank + 1, F.col("of") - 1)).agg(
        F.min("before").alias("before"), F.min("least").alias("least"), F.max("most").alias("most"), F.first("of").alias("of")).first()
    if band["of"] is None:
        return None
    rank, r = divmod(P_NUM * (band["of"] - 1), P_DEN)
    near = recent_window(stage, as_of).where(F.col("view_count").between(band["least"], band["most"]))
    values = near.groupBy("view_count").agg(F.count(F.lit(1)).alias("n"))
    lo, hi = _holding(values, "view_count", band["before"], rank, min(rank + 1, band["of"] - 1)).agg(
        F.min("view_count"), F.max("view_count")).first()
    return P_DEN * lo + r * (hi - lo)


def reaches_bar(views: Column, bar: Column) -> Column:
    """Whether a view count reaches the threshold; never NULL."""
    return F.coalesce(views.cast(_D) * F.lit(P_DEN).cast(_D) >= bar.cast(_D), F.lit(False))


def trending_flag_column(threshold_source: DataFrame, as_of=DEFAULT_AS_OF) -> Column:
    """Whether ``view_count`` reaches the threshold of ``threshold_source``; never NULL.

    The threshold is an uncorrelated scalar subquery: evaluated once per query,
    and pruned with the flag from any query that does not use it.
    """
    return reaches_bar(F.col("view_count"), trending_bars(threshold_source, as_of).scalar())


def with_trending_flag(rows: DataFrame, threshold_source: DataFrame, as_of=DEFAULT_AS_OF,
                       name: str = "is_trending") -> DataFrame:
    """``rows`` with a column testing view_count against the threshold of ``threshold_source``."""
    return rows.withColumn(name, trending_flag_column(threshold_source, as_of))


def flag_trending(stage: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """video_id and is_trending for every staged row, of any publication date."""
    return with_trending_flag(stage.select("video_id", "view_count"), stage, as_of).select("video_id", "is_trending")


def channel_trending_threshold(stage: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per channel: its own recent window size, threshold and how many of its videos reach it.

    The per-channel statistics have one row per channel; the join back to the
    channel's rows is a shuffle on the handle, where AQE broadcasts the small
    side when its measured size allows and splits a hot channel otherwise.
    """
    by = ["channel_handle"]
    keyed = stage.filter(F.col("channel_handle").isNotNull())
    stats = threshold_stats(keyed, as_of, by)
    channels = keyed.select("channel_handle").distinct()
    per_channel = channels.join(stats, on=by, how="left")
    hits = keyed.join(stats.select(*by, "lo", "hi", "r"), on=by, how="inner").groupBy(*by).agg(
        F.count_if(reaches(F.col("view_count"), F.col("lo"), F.col("hi"), F.col("r"))).alias("trending")
    )
    return per_channel.join(hits, on=by, how="left").select(
        "channel_handle",
        F.coalesce(F.col("window_rows"), F.lit(0)).cast("long").alias("window_rows"),
        threshold_value(F.col("lo"), F.col("hi"), F.col("r")).alias("threshold"),
        F.coalesce(F.col("trending"), F.lit(0)).cast("long").alias("trending"),
    )
