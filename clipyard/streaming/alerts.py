"""Alerts for videos that pass a view milestone, kept right when files land late."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clipyard.operators.history import ORDER, stated_views
from clipyard.operators.records import ACCEPTED_SQL
from clipyard.plans.warehouse import Warehouse
from clipyard.streaming.jobs import DEFAULT_FILES_PER_TRIGGER, record_stream, run_to_end
from clipyard.streaming.sinks import AppendTable

MILESTONES = (1_000, 10_000, 100_000, 1_000_000, 10_000_000)
OBSERVATION_SCHEMA = "video_id string, observed_at timestamp_ntz, snapshot_path string, pos int, view_count long"
ALERT_COLUMNS = ["video_id", "milestone", "reached_at", "view_count", "previous_at", "previous_views"]
ALERT_SCHEMA = ("video_id string, milestone long, reached_at timestamp_ntz, view_count long, previous_at timestamp_ntz, "
                "previous_views long, batch long")


def milestones_passed(observed: DataFrame, milestones=MILESTONES) -> DataFrame:
    """Per video and milestone reached, the first record at or above it and the record just before.

    ``previous_at`` is NULL where that record is the video's first: the
    milestone was passed before watching began.
    """
    order = Window.partitionBy("video_id").orderBy(*ORDER)
    steps = observed.withColumn("previous", F.lag(F.struct("observed_at", "view_count")).over(order))
    # Only records that rise above the one before can be the first at a milestone.
    reached = F.filter(F.array(*[F.lit(m).cast("long") for m in milestones]), lambda m: (m <= F.col("view_count")) & (
        F.col("previous").isNull() | (m > F.col("previous.view_count"))))
    first = steps.select("video_id", F.explode(reached).alias("milestone"), F.struct(*ORDER, "view_count", "previous").alias("r")).groupBy(
        "video_id", "milestone").agg(F.min("r").alias("r"))
    return first.select("video_id", "milestone", F.col("r.observed_at").alias("reached_at"), "r.view_count",
                        F.col("r.previous.observed_at").alias("previous_at"), F.col("r.previous.view_count").alias("previous_views"))


def milestone_alerts(spark: SparkSession, landing_dir: str, work_dir: str, milestones=MILESTONES,
                     files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """One alert per video and milestone passed while it was watched.

    Each micro-batch adds its observations to the videos' history, works out the
    milestones of the videos it touches, and appends those that are new or
    changed.  The newest entry of a video and milestone counts, so a late file
    corrects or withdraws alerts.  Both tables are committed per batch: a
    restart resumes from them, and a replayed batch or file changes nothing.
    """
    wh = Warehouse(spark, f"{work_dir}/tables")
    history, log = AppendTable(wh, "observations", OBSERVATION_SCHEMA), AppendTable(wh, "alerts", ALERT_SCHEMA)

    def newest(before: int | None = None) -> DataFrame:
        entries = log.read(before).groupBy("video_id", "milestone").agg(F.max(F.struct("batch", *ALERT_COLUMNS[2:])).alias("a"))
        return entries.select("video_id", "milestone", *[f"a.{c}" for c in ALERT_COLUMNS[2:]])

    def fold(batch: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            return
        history.write_batch(stated_views(batch).select("video_id", *ORDER, "view_count"), batch_id)
        touched = spark.read.schema(OBSERVATION_SCHEMA).parquet(wh.version_path("observations", batch_id + 1)).select("video_id").distinct()
        found = milestones_passed(history.read(before=batch_id + 2).join(touched, "video_id", "left_semi"), milestones)
        old = newest(before=batch_id + 1).alias("old")
        same = reduce(lambda a, b: a & b, [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in ALERT_COLUMNS])
        changed = found.alias("new").join(old, same, "left_anti")
        log.write_batch(changed.withColumn("batch", F.lit(batch_id).cast("long")), batch_id)

    writer = record_stream(spark, landing_dir, files_per_trigger).writeStream.foreachBatch(fold).option(
        "checkpointLocation", f"{work_dir}/checkpoints/milestone_alerts")
    run_to_end(writer, "milestone_alerts")
    return newest().filter("previous_at is not null").select(*ALERT_COLUMNS)


# DuckDB statement of the final alerts with the default milestones.
MILESTONE_ALERTS_SQL = f"""
WITH o AS (
  SELECT r.video_id, r.observed_at, r.snapshot_path, r.pos, r.view_count, row_number() OVER w AS rn,
         lag(r.observed_at) OVER w AS previous_at, lag(r.view_count) OVER w AS previous_views
  FROM {ACCEPTED_SQL} r JOIN snapshot_videos s USING (snapshot_path, pos)
  WHERE coalesce(s.views, s.view_count) IS NOT NULL AND r.view_count >= 0
  WINDOW w AS (PARTITION BY r.video_id ORDER BY r.observed_at, r.snapshot_path, r.pos)),
f AS (
  SELECT * FROM o JOIN (SELECT unnest([1000, 10000, 100000, 1000000, 10000000])::BIGINT AS milestone) ON view_count >= milestone
  QUALIFY row_number() OVER (PARTITION BY video_id, milestone ORDER BY rn) = 1)
SELECT video_id, milestone, observed_at AS reached_at, view_count, previous_at, previous_views FROM f WHERE rn > 1"""
