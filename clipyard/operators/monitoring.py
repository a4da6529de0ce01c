"""Landing-folder and API monitoring: files, envelopes, delays, coverage, quota, errors."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.config import DEFAULT_AS_OF, as_date, as_timestamp
from clipyard.functions.parsing import parse_local_datetime
from clipyard.operators.records import record_id
from clipyard.operators.trending import ntz

# API quota: units per call by kind, and the daily allowance.
CALL_COSTS = {"search": 100, "channels": 1, "playlistItems": 1, "videos": 1}
DAILY_QUOTA = 10_000
# Snapshot files are the listing entries with this (case-sensitive) suffix.
SNAPSHOT_SUFFIX = ".json"
DEFAULT_RETENTION_DAYS = 7
DEFAULT_PERIOD = (dt.date(2024, 5, 2), dt.date(2024, 5, 31))


def _hours(start, end):
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / 3_600_000_000.0


def snapshot_listing(files: DataFrame) -> DataFrame:
    return files.filter(F.col("path").endswith(SNAPSHOT_SUFFIX))


def snapshot_video_records(records: DataFrame, files: DataFrame) -> DataFrame:
    """Every record of a listed snapshot file, with the file's time and envelope facts."""
    listed = files.select(F.col("path").alias("snapshot_path"), F.col("modified_at").alias("file_modified_at"))
    bare = F.col("channel_handle").isNull() & F.col("extraction_date").isNull() & F.col("total_videos").isNull()
    return records.join(listed, on="snapshot_path", how="inner").select(
        "snapshot_path", "pos", "file_modified_at",
        parse_local_datetime(F.col("extraction_date")).alias("extracted_at"),
        bare.alias("bare"),
        record_id().alias("video_id"), "title", "published_at", "duration",
    )


def file_envelopes(records: DataFrame) -> DataFrame:
    """One row per snapshot file: record count, distinct ids, declared total and times.

    Records are reduced to files before any join, so the file-level joins
    move one row per file.
    """
    return records.groupBy("snapshot_path").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(record_id()).alias("distinct_videos"),
        F.max("total_videos").alias("declared"),
        F.max(parse_local_datetime(F.col("extraction_date"))).alias("extracted_at"),
        F.max("landed_at").alias("landed_at"),
        F.max("channel_handle").alias("channel_handle"),
    )


def snapshot_completeness(records: DataFrame, files: DataFrame) -> DataFrame:
    env = file_envelopes(records)
    listed = snapshot_listing(files).select("path", "modified_at")
    joined = listed.join(env.withColumnRenamed("snapshot_path", "path"), on="path", how="left")
    return joined.select(
        "path",
        F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records"),
        F.coalesce(F.col("distinct_videos"), F.lit(0)).cast("long").alias("distinct_videos"),
        F.col("declared").cast("int").alias("declared"),
        F.coalesce(F.col("declared").isNotNull() & (F.col("declared") != F.col("records")), F.lit(False)).alias("mismatch"),
        _hours(F.col("extracted_at"), F.col("modified_at")).alias("landing_delay_hours"),
    )


def late_snapshots(records: DataFrame, max_delay_hours: float = 24.0) -> DataFrame:
    """Files that landed more than ``max_delay_hours`` after their extraction; bare lists excluded."""
    env = file_envelopes(records.filter(F.col("extraction_date").isNotNull()))
    delay = _hours(F.col("extracted_at"), F.col("landed_at"))
    return env.filter(delay > max_delay_hours).select(
        "snapshot_path", "channel_handle", "extracted_at", "landed_at", delay.alias("delay_hours")
    )


def snapshot_coverage(channels: DataFrame, files: DataFrame, records: DataFrame, first_day=None, last_day=None) -> DataFrame:
    """Per tracked channel: snapshot files and distinct days observed in the period, and missing days."""
    first_day = as_date(first_day) or DEFAULT_PERIOD[0]
    last_day = as_date(last_day) or DEFAULT_PERIOD[1]
    period_days = (last_day - first_day).days + 1
    env = file_envelopes(records).select(
        F.col("snapshot_path").alias("path"),
        F.coalesce(F.col("extracted_at"), F.col("landed_at")).alias("observed_at"),
    )
    snap = snapshot_listing(files).select("path", "channel_handle").join(env, on="path", how="inner")
    day = F.to_date("observed_at")
    in_period = snap.filter(
        (day >= F.lit(first_day.isoformat()).cast("date")) & (day <= F.lit(last_day.isoformat()).cast("date"))
    )
    per_channel = in_period.groupBy("channel_handle").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_distinct(day).alias("days_covered"),
        F.min("observed_at").alias("first_observed"),
        F.max("observed_at").alias("last_observed"),
    )
    return channels.select("channel_handle").join(per_channel, on="channel_handle", how="left").select(
        "channel_handle",
        F.coalesce(F.col("files"), F.lit(0)).cast("long").alias("files"),
        F.coalesce(F.col("days_covered"), F.lit(0)).cast("long").alias("days_covered"),
        (F.lit(period_days) - F.coalesce(F.col("days_covered"), F.lit(0))).cast("long").alias("missing_days"),
        "first_observed", "last_observed",
    )


def expire_snapshots(files: DataFrame, as_of=DEFAULT_AS_OF, days: int = DEFAULT_RETENTION_DAYS) -> DataFrame:
    """Snapshot files with ``expired`` = modified strictly before ``as_of`` minus ``days``."""
    cutoff = as_timestamp(as_of) - dt.timedelta(days=days)
    return snapshot_listing(files).select("path", "modified_at", (F.col("modified_at") < ntz(cutoff)).alias("expired"))


def call_cost(kind) -> F.Column:
    expr = None
    for k, units in CALL_COSTS.items():
        expr = F.when(kind == k, F.lit(units)) if expr is None else expr.when(kind == k, F.lit(units))
    return expr.otherwise(F.lit(0))


def api_quota_usage(pages: DataFrame) -> DataFrame:
    """Calls, quota units and share of the daily quota per fetch date; failed calls count too."""
    return pages.groupBy(F.to_date("fetched_at").alias("fetch_date")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum(call_cost(F.col("kind"))).cast("long").alias("units"),
    ).withColumn("share_of_quota", (F.col("units") / F.lit(DAILY_QUOTA)).cast("double"))


# DuckDB statements over the landed tables.
_EXTRACTED = r"""try_cast(nullif(regexp_extract(extraction_date,
  '^([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)$', 1), '') AS TIMESTAMP)"""

SNAPSHOT_VIDEO_RECORDS_SQL = f"""
SELECT v.snapshot_path, v.pos, f.modified_at AS file_modified_at, {_EXTRACTED} AS extracted_at,
       (v.channel_handle IS NULL AND v.extraction_date IS NULL AND v.total_videos IS NULL) AS bare,
       coalesce(v.id, v.video_id) AS video_id, v.title, v.published_at, v.duration
FROM snapshot_videos v JOIN snapshot_files f ON f.path = v.snapshot_path"""

_ENVELOPES = f"""
SELECT snapshot_path, count(*) AS records, count(DISTINCT coalesce(id, video_id)) AS distinct_videos,
       max(total_videos) AS declared, max({_EXTRACTED}) AS extracted_at, max(landed_at) AS landed_at,
       max(channel_handle) AS channel_handle
FROM snapshot_videos GROUP BY 1"""

SNAPSHOT_COMPLETENESS_SQL = f"""
SELECT f.path, coalesce(e.records, 0)::BIGINT AS records, coalesce(e.distinct_videos, 0)::BIGINT AS distinct_videos,
       e.declared::INTEGER AS declared, coalesce(e.declared IS NOT NULL AND e.declared <> e.records, false) AS mismatch,
       epoch_us(f.modified_at - e.extracted_at) / 3600000000.0 AS landing_delay_hours
FROM snapshot_files f LEFT JOIN ({_ENVELOPES}) e ON e.snapshot_path = f.path
WHERE suffix(f.path, '.json')"""

LATE_SNAPSHOTS_SQL = f"""
WITH e AS ({_ENVELOPES.replace("FROM snapshot_videos", "FROM snapshot_videos WHERE extraction_date IS NOT NULL")})
SELECT snapshot_path, channel_handle, extracted_at, landed_at,
       epoch_us(landed_at - extracted_at) / 3600000000.0 AS delay_hours
FROM e WHERE epoch_us(landed_at - extracted_at) / 3600000000.0 > 24"""

SNAPSHOT_COVERAGE_SQL = f"""
WITH e AS ({_ENVELOPES}),
s AS (SELECT f.channel_handle, coalesce(e.extracted_at, e.landed_at) AS observed_at
      FROM snapshot_files f JOIN e ON e.snapshot_path = f.path WHERE suffix(f.path, '.json')),
p AS (SELECT * FROM s WHERE CAST(observed_at AS DATE) BETWEEN DATE '2024-05-02' AND DATE '2024-05-31'),
c AS (SELECT channel_handle, count(*) AS files, count(DISTINCT CAST(observed_at AS DATE)) AS days,
             min(observed_at) AS fo, max(observed_at) AS lo FROM p GROUP BY 1)
SELECT ch.channel_handle, coalesce(c.files, 0)::BIGINT AS files, coalesce(c.days, 0)::BIGINT AS days_covered,
       (30 - coalesce(c.days, 0))::BIGINT AS missing_days, c.fo AS first_observed, c.lo AS last_observed
FROM channels ch LEFT JOIN c USING (channel_handle)"""

EXPIRE_SNAPSHOTS_SQL = """
SELECT path, modified_at, modified_at < TIMESTAMP '2024-05-25 00:05:00' AS expired
FROM snapshot_files WHERE suffix(path, '.json')"""

API_QUOTA_USAGE_SQL = """
SELECT CAST(fetched_at AS DATE) AS fetch_date, count(*)::BIGINT AS calls,
       sum(CASE kind WHEN 'search' THEN 100 WHEN 'channels' THEN 1 WHEN 'playlistItems' THEN 1 WHEN 'videos' THEN 1 ELSE 0 END)::BIGINT AS units,
       sum(CASE kind WHEN 'search' THEN 100 WHEN 'channels' THEN 1 WHEN 'playlistItems' THEN 1 WHEN 'videos' THEN 1 ELSE 0 END) / 10000.0 AS share_of_quota
FROM api_pages GROUP BY 1"""

API_ERROR_SUMMARY_SQL = """
SELECT kind, http_status, json_valid(body) AS body_parses, count(*)::BIGINT AS pages,
       count_if(coalesce(json_type(jb, '$.items') = 'ARRAY' AND json_array_length(jb, '$.items') = 0, false))::BIGINT AS empty_items
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM api_pages) GROUP BY 1, 2, 3"""
