"""Approximate aggregates for very large tables, each within a stated error.

These use Spark's mergeable sketches, which aggregate partially on every
partition and merge small states in the shuffle, so a hot key costs no more
than a cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.config import DEFAULT_AS_OF
from clipyard.operators.records import record_id
from clipyard.operators.trending import P_DEN, order_statistics, quantile_ranks, recent_window

# HyperLogLog++ relative standard deviation; the promise is 5 %.
DISTINCT_RSD = 0.01
# Channels at or above this share of all records are reported as hot.
HOT_SHARE = 0.05
DECILES = [i / 10 for i in range(1, 10)]


def approx_trending_threshold(stage: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Exact window size and the window value at the rank nearest to the 90th percentile, without interpolation."""
    window = recent_window(stage, as_of)
    total = window.agg(F.count(F.lit(1)).alias("window_rows")).withColumn("_g", F.lit(0))
    nearest = F.when(F.col("r") * 2 > P_DEN, F.col("hi")).otherwise(F.col("lo")).cast("long")
    stats = order_statistics(window, "view_count").select(F.lit(0).alias("_g"), nearest.alias("threshold_approx"))
    return total.join(F.broadcast(stats), on="_g", how="left").select("window_rows", "threshold_approx")


def approx_view_quantiles_by_category(core: DataFrame) -> DataFrame:
    """Per content category: the count of views and its view deciles.

    Each decile is the value at the rank nearest p*(n-1), read from the
    banded order statistics: a sketch pass, a counting pass and a sort of
    thin bands, so the answer is within half a rank -- inside the stated error
    whenever any value can be -- at the cost of an approximate aggregate.
    """
    fractions = [(k, 10) for k in range(1, 10)]
    ranks = quantile_ranks(core, "view_count", ["content_category"], fractions)
    nearest = F.array(*[
        F.when(F.col("r")[q] * 2 > 10, F.col("hi")[q]).otherwise(F.col("lo")[q]) for q in range(len(fractions))
    ])
    present = core.select("content_category").distinct()
    return present.join(ranks, on="content_category", how="left").select(
        "content_category",
        F.coalesce(F.col("window_rows"), F.lit(0)).cast("long").alias("n"),
        F.when(F.col("window_rows") > 0, nearest).cast("array<bigint>").alias("deciles"),
    )


def approx_distinct_videos_per_channel(records: DataFrame) -> DataFrame:
    """Per channel: exact record count and a HyperLogLog estimate of distinct video ids."""
    return records.filter(F.col("channel_handle").isNotNull()).groupBy("channel_handle").agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct(record_id(), rsd=DISTINCT_RSD).cast("long").alias("distinct_videos_approx"),
    )


def approx_hot_channels(records: DataFrame, min_share: float = HOT_SHARE) -> DataFrame:
    """Channels holding at least ``min_share`` of all records, with their counts and shares.

    Counting per channel is a grouped count with map-side partial sums: one
    small state per channel and partition, exact, and cheaper than a sketch.
    The total is an uncorrelated scalar subquery.
    """
    total = records.agg(F.count(F.lit(1))).scalar()
    counts = records.filter(F.col("channel_handle").isNotNull()).groupBy("channel_handle").agg(
        F.count(F.lit(1)).alias("approx_records")
    )
    return counts.select(
        "channel_handle", "approx_records", (F.col("approx_records") / total).cast("double").alias("share")
    ).filter(F.col("share") >= min_share)
