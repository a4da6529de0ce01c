"""A new upload against its channel's previous ones, by views at the same age."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipyard.operators import ordered
from clipyard.operators.history import ORDER
from clipyard.operators.records import ACCEPTED_SQL

AGE = dt.timedelta(days=3)
LATEST_AGE = dt.timedelta(days=7)
COMPARED = 10


def _microseconds(span: dt.timedelta) -> int:
    return span // dt.timedelta(microseconds=1)


def views_at_age(accepted: DataFrame, observed: DataFrame, age: dt.timedelta = AGE, latest: dt.timedelta = LATEST_AGE) -> DataFrame:
    """Each video's views at an age, on the straight line between the observations around it.

    ``accepted`` are all accepted records: a video's channel and publication time
    are those of its last record with a channel.  ``observed`` are the records
    that state views.  The line starts with 0 views at publication.  Videos not
    observed between ``age`` and ``latest`` have no row.
    """
    last = F.max(F.struct(*ORDER, "channel_handle", "published_at")).alias("last")
    videos = accepted.filter("channel_handle is not null").groupBy("video_id").agg(last).select(
        "video_id", "last.channel_handle", "last.published_at")
    # Of several observations at one time, the last counts.
    points = observed.groupBy("video_id", "observed_at").agg(
        F.max(F.struct("snapshot_path", "pos", "view_count"))["view_count"].alias("views"))
    at = F.timestamp_diff("MICROSECOND", F.col("published_at"), F.col("observed_at"))
    aged = points.join(videos, "video_id").withColumn("at", at).filter("at > 0")
    target = _microseconds(age)
    point = F.struct("at", "views")
    around = aged.groupBy("video_id", "channel_handle", "published_at").agg(
        F.max(F.when(F.col("at") < target, point)).alias("a"), F.min(F.when(F.col("at") >= target, point)).alias("b"),
    ).filter(F.col("b.at") <= _microseconds(latest))
    # Whole numbers of up to 33 digits: exact in decimals.
    t0, v0, t1, v1 = (F.coalesce(F.col(c), F.lit(0)).cast("decimal(19,0)") for c in ("a.at", "a.views", "b.at", "b.views"))
    around = around.select("video_id", "channel_handle", "published_at", (v0 * (t1 - target) + v1 * (target - t0)).alias("weighted"),
                           (t1 - t0).alias("span"))
    return around.select("video_id", "channel_handle", "published_at", F.expr("weighted div span").alias("views_at_age"))


def upload_scorecard(at_age: DataFrame, compared: int = COMPARED) -> DataFrame:
    """Each video's rank among itself and its channel's ``compared`` uploads before it.

    ``at_age`` is the result of :func:`views_at_age`; it is read several times, so
    give a checkpointed table.
    """
    order = ["published_at", "video_id"]
    chunked = at_age.withColumn("day", ordered.day_chunk("published_at"))
    rows = ordered.with_rows_before(chunked, "channel_handle", "day", order, compared, "carried")
    before = Window.partitionBy("channel_handle", "day").orderBy(*order).rowsBetween(-compared, -1)
    ranked = rows.withColumn("earlier", F.collect_list("views_at_age").over(before)).filter("not carried")
    better = F.filter("earlier", lambda views: views > F.col("views_at_age"))
    return ranked.select("video_id", "channel_handle", "published_at", "views_at_age",
                         F.size("earlier").alias("compared"), (F.size(better) + 1).alias("rank"))


# DuckDB statement of the scorecard with the default ages.
UPLOAD_SCORECARD_SQL = f"""
WITH r AS (SELECT * FROM {ACCEPTED_SQL}),
v AS (
  SELECT video_id, channel_handle, published_at FROM r WHERE channel_handle IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY observed_at DESC, snapshot_path DESC, pos DESC) = 1),
stated AS (
  SELECT r.* FROM r JOIN snapshot_videos s USING (snapshot_path, pos) WHERE coalesce(s.views, s.view_count) IS NOT NULL AND r.view_count >= 0),
o AS (
  SELECT s.video_id, epoch_us(s.observed_at) - epoch_us(v.published_at) AS us, s.view_count AS views
  FROM stated s JOIN v USING (video_id) WHERE s.observed_at > v.published_at
  QUALIFY row_number() OVER (PARTITION BY s.video_id, s.observed_at ORDER BY s.snapshot_path DESC, s.pos DESC) = 1
  UNION ALL SELECT video_id, 0, 0 FROM v),
around AS (
  SELECT video_id, max(us) FILTER (us < 259200000000) AS t0, arg_max(views, us) FILTER (us < 259200000000) AS v0,
         min(us) FILTER (us >= 259200000000) AS t1, arg_min(views, us) FILTER (us >= 259200000000) AS v1 FROM o GROUP BY 1),
a AS (
  SELECT video_id, channel_handle, published_at,
         CAST((v0::HUGEINT * (t1 - 259200000000) + v1::HUGEINT * (259200000000 - t0)) // (t1 - t0) AS BIGINT) AS views_at_age
  FROM around JOIN v USING (video_id) WHERE t1 <= 604800000000),
w AS (
  SELECT *, list(views_at_age) OVER (PARTITION BY channel_handle ORDER BY published_at, video_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS earlier
  FROM a)
SELECT video_id, channel_handle, published_at, views_at_age, coalesce(len(earlier), 0)::INT AS compared,
       (1 + coalesce(len(list_filter(earlier, lambda x: x > views_at_age)), 0))::INT AS rank FROM w"""
