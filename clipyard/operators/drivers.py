"""Which labels, weekdays and channels go with more views when the others are held equal.

A ridge regression of log views on four factors.  Channels number as many as
the data brings, the levels of the other three are few and fixed.  The channel
effects can be written in terms of the others, which leaves about twenty
equations whose coefficients are sums over channels: one grouped pass, a solve
on the driver, and the channel effects follow row by row.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.config import checkpoint_root
from clipyard.functions.categories import CATEGORY_KEYWORDS, DEFAULT_CATEGORY
from clipyard.functions.durations import LENGTH_CLASSES

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
FACTORS = {
    "category": [*dict.fromkeys(label for label, _ in CATEGORY_KEYWORDS), DEFAULT_CATEGORY],
    "length": [label for label, _ in LENGTH_CLASSES],
    "weekday": WEEKDAYS,
}
EFFECT_SCHEMA = "factor string, level string, videos long, multiplier double"


def view_drivers(core: DataFrame) -> DataFrame:
    """One row per factor and level that occurs: its videos, and the factor it multiplies views by.

    The effects minimise the squared errors of ln(1 + views) plus the squared
    effects.  Rows without views, publication time or channel are left out.
    """
    checkpoint_root(core.sparkSession)
    rows = core.filter("view_count >= 0 and published_at is not null and channel_handle is not null").select(
        F.col("channel_handle").alias("level"), F.log1p("view_count").alias("y"), F.col("content_category").alias("category"),
        F.col("video_length_category").alias("length"),
        F.element_at(F.array(*map(F.lit, WEEKDAYS)), F.weekday("published_at") + 1).alias("weekday"))
    levels = [(factor, level) for factor, labels in FACTORS.items() for level in labels]
    # At most one cell per combination of labels.
    cells = rows.groupBy(*FACTORS).agg(F.count(F.lit(1)).alias("videos"), F.sum("y").alias("y")).collect()
    if not cells:
        return core.sparkSession.createDataFrame([], EFFECT_SCHEMA)
    member = np.array([[1.0] + [float(cell[factor] == level) for factor, level in levels] for cell in cells])
    videos, y = np.array([float(cell.videos) for cell in cells]), np.array([cell.y for cell in cells])

    # Per channel, its videos and how many of them have each level.
    counts = F.array(F.count(F.lit(1)), *[F.count_if(F.col(factor) == level) for factor, level in levels]).alias("x")
    channels = rows.groupBy("level").agg(F.count(F.lit(1)).alias("videos"), F.sum("y").alias("y"), counts).checkpoint()
    shrunk = F.col("n") / (F.col("videos") + 1)
    shares = channels.select(F.posexplode("x").alias("i", "n"), "x", "y", "videos").groupBy("i").agg(
        *[F.sum(shrunk * F.col("x")[j]).alias(f"x{j}") for j in range(len(levels) + 1)], F.sum(shrunk * F.col("y")).alias("y"))
    explained = np.array([row[1:] for row in sorted(shares.collect())])

    penalty = np.diag([0.0] + [1.0] * len(levels))
    matrix = member.T @ (member * videos[:, None]) + penalty - explained[:, :-1]
    solution = np.linalg.solve(matrix, member.T @ y - explained[:, -1])

    expected = sum((F.col("x")[i] * float(effect) for i, effect in enumerate(solution)), F.lit(0.0))
    by_channel = channels.select(F.lit("channel").alias("factor"), "level", "videos",
                                 F.exp((F.col("y") - expected) / (F.col("videos") + 1)).alias("multiplier"))
    totals = member.T @ videos
    fixed = [(factor, level, int(totals[i]), float(np.exp(solution[i]))) for i, (factor, level) in enumerate(levels, 1) if totals[i]]
    return core.sparkSession.createDataFrame(fixed, EFFECT_SCHEMA).unionByName(by_channel)
