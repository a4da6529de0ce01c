"""What later snapshots tell about earlier data: repaired records and withdrawn videos."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipyard.operators.records import record_id

# Reasons that a later record of the same video can repair.
REPAIRABLE = ["bad_count", "bad_published_at"]


def repaired_records(cast: DataFrame) -> DataFrame:
    """Rejected records with a bad count or publication text, each with the first later accepted record of its video.

    Later means in a file that landed later, or at the same time under a greater
    path.  Rejected records that nothing repairs give no row.

    Only videos with such a rejected record are looked at.  Their files are
    scanned once per video from the newest back, carrying the accepted record
    passed last; a video has at most one row per file that lists it.
    """
    bad = cast.filter(F.col("reason").isin(REPAIRABLE)).select("snapshot_path", "pos", "landed_at", "video_id", "reason")
    good = cast.filter(F.col("reason").isNull()).join(bad.select("video_id").distinct(), "video_id", "left_semi")
    place = ["video_id", "landed_at", "snapshot_path"]
    rows = good.select(*place, "pos").unionByName(bad.select(*place, F.lit(None).cast("int").alias("pos")))
    files = rows.groupBy(*place).agg(F.min("pos").alias("pos"))
    newer = Window.partitionBy("video_id").orderBy(F.desc("landed_at"), F.desc("snapshot_path")).rowsBetween(
        Window.unboundedPreceding, -1)
    repair = F.when(F.col("pos").isNotNull(), F.struct("landed_at", "snapshot_path", "pos"))
    next_good = files.select(*place, F.last(repair, ignorenulls=True).over(newer).alias("repair")).filter("repair is not null")
    hours = F.timestamp_diff("MICROSECOND", F.col("landed_at"), F.col("repair.landed_at")) / 3_600_000_000
    return bad.join(next_good, place).select(
        "snapshot_path", "pos", "video_id", "reason", F.col("repair.snapshot_path").alias("repair_path"),
        F.col("repair.pos").alias("repair_pos"), hours.alias("hours_to_repair"))


def repair_totals(cast: DataFrame, repaired: DataFrame) -> DataFrame:
    """Per repairable reason: rejected records, repaired records and distinct repaired videos."""
    rejected = cast.filter(F.col("reason").isin(REPAIRABLE)).groupBy("reason").agg(F.count(F.lit(1)).alias("rejected"))
    mended = repaired.groupBy("reason").agg(F.count(F.lit(1)).alias("repaired"), F.count_distinct("video_id").alias("repaired_videos"))
    return rejected.join(mended, "reason", "left").fillna(0)


def withdrawn_videos(stage: DataFrame, records: DataFrame, cast: DataFrame) -> DataFrame:
    """Staged videos that their channel's later snapshots should list but do not.

    ``records`` are a further extraction's snapshot records and ``cast`` the same
    typed.  A snapshot lists a channel's newest uploads, so a video published
    after the oldest listed one (by accepted records) and not listed was
    withdrawn.  Records without a channel, and staged rows without a channel or
    publication time, say nothing.
    """
    horizon = cast.filter(F.col("reason").isNull()).groupBy("channel_handle").agg(F.min("published_at").alias("oldest"))
    listed = records.select("channel_handle", record_id().alias("video_id")).distinct()
    due = stage.join(horizon, "channel_handle").filter(F.col("published_at") > F.col("oldest"))
    return due.join(listed, ["channel_handle", "video_id"], "left_anti").select(
        "video_id", "channel_handle", "title", "published_at", "view_count")
