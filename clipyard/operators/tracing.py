"""Where listed uploads end up: each one followed from its playlist page to core."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.operators.extraction import requested_ids, video_items
from clipyard.operators.records import CAST_RECORDS_SQL, LANDING_ORDER
from clipyard.sources.api_pages import with_body


def listed_uploads(pages: DataFrame) -> DataFrame:
    """Per video id on usable playlist pages: how many playlists list it, and since when."""
    usable = with_body(pages, "playlistItems").filter("usable")
    ids = usable.select("request_key", "fetched_at", F.explode("parsed.items").alias("item")).select(
        F.col("item.contentDetails.videoId").alias("video_id"), "request_key", "fetched_at").filter("video_id is not null")
    per_playlist = ids.groupBy("video_id", "request_key").agg(F.min("fetched_at").alias("first_listed"))
    return per_playlist.groupBy("video_id").agg(
        F.count("request_key").alias("playlists"), F.min("first_listed").alias("first_listed"))


def trace_uploads(pages: DataFrame, cast: DataFrame, stage: DataFrame) -> DataFrame:
    """One row per listed upload with the last step it reached.

    ``cast`` are the typed snapshot records, rejected ones included.  An upload
    is in core when it was staged before or has an accepted record.  Otherwise
    the outcome names the step that lost it: rejected by the load (with the
    reason of its last record), never recorded in a snapshot, incomplete
    details, no details in the answer, only failed requests, or no request.
    """
    recorded = cast.groupBy("video_id").agg(
        F.bool_or(F.col("reason").isNull()).alias("accepted"),
        F.max(F.struct(*LANDING_ORDER, "reason")).alias("last_record"))
    staged = stage.select("video_id").distinct().withColumn("staged", F.lit(True))
    complete = F.col("has_statistics")
    for column in ("title", "published_at", "duration"):
        complete = complete & F.col(column).isNotNull()
    answered = video_items(pages).groupBy("video_id").agg(F.bool_or(complete).alias("complete"))
    asked = with_body(pages, "videos").select(F.explode(requested_ids()).alias("video_id"), "usable").groupBy("video_id").agg(
        F.bool_or(F.coalesce("usable", F.lit(False))).alias("answered"))

    traced = listed_uploads(pages)
    for step in (staged, recorded, answered, asked):
        traced = traced.join(step, "video_id", "left")
    outcome = (
        F.when(F.col("staged") | F.col("accepted"), "loaded")
        .when(F.col("accepted").isNotNull(), "rejected")
        .when(F.col("complete"), "not_recorded")
        .when(F.col("complete").isNotNull(), "incomplete")
        .when(F.col("answered"), "no_item")
        .when(F.col("answered").isNotNull(), "failed_batch")
        .otherwise("not_requested")
    )
    return traced.withColumn("outcome", outcome).select(
        "video_id", "playlists", "first_listed", "outcome",
        F.when(F.col("outcome") == "rejected", F.col("last_record.reason")).alias("reason"))


# DuckDB statement of the trace over ``api_pages``, ``snapshot_videos`` and ``video_stage``.
TRACE_UPLOADS_SQL = f"""
WITH p AS (SELECT *, http_status = 200 AND json_valid(body) AS usable, CASE WHEN json_valid(body) THEN body END AS jb FROM api_pages),
listed AS (
  SELECT item->>'$.contentDetails.videoId' AS video_id, count(DISTINCT request_key)::BIGINT AS playlists, min(fetched_at) AS first_listed
  FROM (SELECT request_key, fetched_at, unnest(CAST(jb->'$.items' AS JSON[])) AS item FROM p WHERE kind = 'playlistItems' AND usable)
  WHERE item->>'$.contentDetails.videoId' IS NOT NULL GROUP BY 1),
items AS (
  SELECT item->>'$.id' AS video_id, bool_or(item->>'$.snippet.title' IS NOT NULL AND item->>'$.snippet.publishedAt' IS NOT NULL
    AND item->>'$.contentDetails.duration' IS NOT NULL AND item->>'$.statistics' IS NOT NULL) AS complete
  FROM (SELECT unnest(CAST(jb->'$.items' AS JSON[])) AS item FROM p WHERE kind = 'videos' AND usable) GROUP BY 1),
asked AS (
  SELECT video_id, bool_or(coalesce(usable, false)) AS answered
  FROM (SELECT usable, unnest(string_split(request_key, ',')) AS video_id FROM p WHERE kind = 'videos') GROUP BY 1),
recorded AS (
  SELECT video_id, bool_or(reason IS NULL) AS accepted, arg_max(reason, (landed_at, snapshot_path, pos)) AS last_reason
  FROM ({CAST_RECORDS_SQL}) GROUP BY 1),
traced AS (
  SELECT l.*, last_reason, CASE WHEN accepted OR EXISTS (SELECT 1 FROM video_stage s WHERE s.video_id = l.video_id) THEN 'loaded'
    WHEN accepted IS NOT NULL THEN 'rejected' WHEN complete THEN 'not_recorded' WHEN complete IS NOT NULL THEN 'incomplete'
    WHEN answered THEN 'no_item' WHEN answered IS NOT NULL THEN 'failed_batch' ELSE 'not_requested' END AS outcome
  FROM listed l LEFT JOIN recorded USING (video_id) LEFT JOIN items USING (video_id) LEFT JOIN asked USING (video_id))
SELECT video_id, playlists, first_listed, outcome, CASE WHEN outcome = 'rejected' THEN last_reason END AS reason FROM traced"""
