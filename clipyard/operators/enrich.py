"""Staging rows to core rows: the analytics columns derived in one projection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.config import DEFAULT_AS_OF
from clipyard.functions import categories, durations, metrics
from clipyard.operators.trending import ntz, trending_flag_column
from clipyard.schemas import CORE_COLUMNS, STAGING_COLUMNS


def derive(stage: DataFrame, keyword_groups=categories.CATEGORY_KEYWORDS, length_bounds=durations.LENGTH_CLASSES,
           keep=()) -> DataFrame:
    """Staging rows with the six derived columns that depend on nothing but the row.

    ``keyword_groups`` (label, keywords) and ``length_bounds`` (label, exclusive
    upper bound in seconds, None for the last) set the two label columns.
    Columns named in ``keep`` stay.
    """
    v, lk, cm = F.col("view_count"), F.col("like_count"), F.col("comment_count")
    secs = durations.duration_seconds(F.col("duration"))
    return stage.select(
        *STAGING_COLUMNS,
        secs.alias("duration_seconds"),
        categories.content_category(F.col("title"), keyword_groups).alias("content_category"),
        metrics.performance_score(v, lk, cm).alias("performance_score"),
        metrics.engagement_rate(v, lk, cm).alias("engagement_rate"),
        durations.length_category(secs, length_bounds).alias("video_length_category"),
        metrics.like_ratio(v, lk).alias("like_ratio"),
        *keep,
    )


def enrich(stage: DataFrame, as_of=DEFAULT_AS_OF, threshold_source: DataFrame | None = None) -> DataFrame:
    """Add the seven derived columns and ``loaded_at = as_of`` to staging rows.

    ``threshold_source`` is the staging the trending threshold is taken over
    (default: ``stage`` itself).  No row is dropped or added: every column is a
    native expression, and the threshold is one scalar subquery.
    """
    source = threshold_source if threshold_source is not None else stage
    flag = trending_flag_column(source, as_of)
    return derive(stage).withColumns({"loaded_at": ntz(as_of), "is_trending": flag}).select(*CORE_COLUMNS)


def video_metrics(stage: DataFrame) -> DataFrame:
    v, lk, cm = F.col("view_count"), F.col("like_count"), F.col("comment_count")
    return stage.select(
        "video_id",
        metrics.performance_score(v, lk, cm).alias("performance_score"),
        metrics.engagement_rate(v, lk, cm).alias("engagement_rate"),
        metrics.like_ratio(v, lk).alias("like_ratio"),
    )


def engagement_fraction(stage: DataFrame) -> DataFrame:
    return stage.select(
        "video_id",
        metrics.engagement_fraction(F.col("view_count"), F.col("like_count"), F.col("comment_count"))
        .alias("engagement_fraction"),
    )


def duration_seconds(stage: DataFrame) -> DataFrame:
    return stage.select("video_id", durations.duration_seconds(F.col("duration")).alias("duration_seconds"))


def duration_readable(stage: DataFrame) -> DataFrame:
    return stage.select("video_id", durations.duration_readable(F.col("duration")).alias("duration_readable"))


def length_category(stage: DataFrame) -> DataFrame:
    secs = durations.duration_seconds(F.col("duration"))
    return stage.select("video_id", durations.length_category(secs).alias("video_length_category"))


def content_category(stage: DataFrame) -> DataFrame:
    return stage.select("video_id", categories.content_category(F.col("title")).alias("content_category"))


def days_since_published(stage: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Calendar days from the publication date to the run date; negative for future dates."""
    run_date = ntz(as_of).cast("date")
    return stage.select(
        "video_id",
        F.datediff(run_date, F.to_date("published_at")).cast("int").alias("days_since_published"),
    )


# DuckDB statement of the core table over a staging relation at the default run
# time 2024-06-01 00:05:00 (recent window after 2024-05-02 00:00:00).  Rounding
# is done on integers: the magnitude (2*|a|*10^d + |b|) // (2*|b|) with the sign
# restored, NULL when it does not fit DECIMAL(5, d).
CORE_SQL_TEMPLATE = r"""
WITH s AS (
  SELECT *,
    coalesce(try_cast(nullif(regexp_extract(duration, '^PT(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?', 1), '') AS BIGINT), 0) AS h_,
    coalesce(try_cast(nullif(regexp_extract(duration, '^PT(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?', 2), '') AS BIGINT), 0) AS m_,
    coalesce(try_cast(nullif(regexp_extract(duration, '^PT(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?', 3), '') AS BIGINT), 0) AS s_,
    upper(title) AS ut_,
    CAST(like_count AS HUGEINT) + comment_count AS eng_
  FROM {stage}
),
win AS (
  SELECT view_count AS v FROM {stage}
  WHERE view_count IS NOT NULL AND published_at > TIMESTAMP '2024-05-02 00:00:00'
),
ranked AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS rk FROM win),
par AS (SELECT count(*) AS n, (9 * (count(*) - 1)) // 10 AS i, (9 * (count(*) - 1)) % 10 AS r FROM win),
thr AS (
  SELECT n, r,
    (SELECT v FROM ranked WHERE rk = i) AS lo,
    (SELECT v FROM ranked WHERE rk = least(i + 1, n - 1)) AS hi
  FROM par
),
m AS (
  SELECT s.*,
    CAST(3600 * h_ + 60 * m_ + s_ AS INTEGER) AS secs_,
    CASE WHEN view_count IS NULL OR like_count IS NULL OR comment_count IS NULL OR view_count = 0 THEN NULL
         ELSE (2 * abs(eng_) * 100 * 100 + abs(view_count)) // (2 * abs(view_count)) END AS er_mag,
    CASE WHEN view_count IS NULL OR like_count IS NULL OR view_count = 0 THEN NULL
         ELSE (2 * abs(CAST(like_count AS HUGEINT)) * 10000 + abs(view_count)) // (2 * abs(view_count)) END AS lr_mag,
    CASE WHEN view_count IS NULL OR like_count IS NULL OR comment_count IS NULL OR view_count = 0 THEN NULL
         ELSE (2 * abs(eng_) * 5000 * 100 + abs(view_count)) // (2 * abs(view_count)) END AS ps_mag,
    sign(eng_) * sign(view_count) AS esign_,
    sign(like_count) * sign(view_count) AS lsign_
  FROM s
)
SELECT
  video_id, channel_handle, title, published_at, duration, view_count, like_count, comment_count,
  secs_ AS duration_seconds,
  TIMESTAMP '2024-06-01 00:05:00' AS loaded_at,
  CASE
    WHEN contains(ut_, 'CHALLENGE') OR contains(ut_, 'VS') THEN 'Challenge'
    WHEN contains(ut_, 'REACT') THEN 'Reaction'
    WHEN contains(ut_, 'GAMING') OR contains(ut_, 'PLAYS') THEN 'Gaming'
    WHEN contains(ut_, 'COOKING') OR contains(ut_, 'RECIPE') THEN 'Cooking'
    WHEN contains(ut_, 'TRAVEL') OR contains(ut_, 'VISIT') THEN 'Travel'
    WHEN contains(ut_, 'MONEY') OR contains(ut_, 'DOLLAR') OR contains(ut_, '$') THEN 'Money/Business'
    WHEN contains(ut_, 'GIVING') OR contains(ut_, 'HELP') OR contains(ut_, 'CHARITY') THEN 'Philanthropy'
    ELSE 'Entertainment' END AS content_category,
  CASE
    WHEN view_count IS NULL OR like_count IS NULL OR comment_count IS NULL OR view_count = 0 THEN CAST(100 AS DECIMAL(5,2))
    WHEN (view_count > 0 AND 50 * eng_ >= view_count) OR (view_count < 0 AND 50 * eng_ <= view_count) THEN CAST(100 AS DECIMAL(5,2))
    WHEN ps_mag < 100000 THEN CAST(esign_ * ps_mag / 100.0 AS DECIMAL(5,2))
  END AS performance_score,
  CASE WHEN er_mag < 100000 THEN CAST(esign_ * er_mag / 100.0 AS DECIMAL(5,2)) END AS engagement_rate,
  coalesce(10 * CAST(view_count AS HUGEINT) >= 10 * CAST(thr.lo AS HUGEINT) + thr.r * (CAST(thr.hi AS HUGEINT) - thr.lo), false) AS is_trending,
  CASE WHEN secs_ < 60 THEN 'Short (<1min)' WHEN secs_ < 300 THEN 'Medium (1-5min)'
       WHEN secs_ < 1200 THEN 'Long (5-20min)' ELSE 'Extended (20min+)' END AS video_length_category,
  CASE WHEN lr_mag < 100000 THEN CAST(lsign_ * lr_mag / 10000.0 AS DECIMAL(5,4)) END AS like_ratio
FROM m, thr
"""

CORE_SQL = CORE_SQL_TEMPLATE.format(stage="video_stage")

_CORE = f"core AS ({CORE_SQL})"

DURATION_SECONDS_SQL = f"WITH {_CORE} SELECT video_id, duration_seconds FROM core"
CONTENT_CATEGORY_SQL = f"WITH {_CORE} SELECT video_id, content_category FROM core"
VIDEO_METRICS_SQL = f"WITH {_CORE} SELECT video_id, performance_score, engagement_rate, like_ratio FROM core"
LENGTH_CATEGORY_SQL = f"WITH {_CORE} SELECT video_id, video_length_category FROM core"
TRENDING_FLAG_SQL = f"WITH {_CORE} SELECT video_id, is_trending FROM core"

DURATION_READABLE_SQL = r"""
WITH p AS (
  SELECT video_id,
    coalesce(try_cast(nullif(regexp_extract(duration, '^PT(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?', 1), '') AS BIGINT), 0) AS h,
    coalesce(try_cast(nullif(regexp_extract(duration, '^PT(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?', 2), '') AS BIGINT), 0) AS m,
    coalesce(try_cast(nullif(regexp_extract(duration, '^PT(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?', 3), '') AS BIGINT), 0) AS s
  FROM video_stage)
SELECT video_id, CASE WHEN h > 0 THEN printf('%d:%02d:%02d', h, m, s) ELSE printf('%d:%02d', m, s) END AS duration_readable FROM p"""

ENGAGEMENT_FRACTION_SQL = """
WITH e AS (SELECT video_id, view_count AS v, CAST(like_count AS HUGEINT) + comment_count AS n FROM video_stage),
q AS (SELECT video_id, sign(n) * sign(v) AS sg,
             CASE WHEN v IS NULL OR n IS NULL OR v = 0 THEN NULL ELSE (2 * abs(n) * 10000 + abs(v)) // (2 * abs(v)) END AS mag FROM e)
SELECT video_id, CASE WHEN mag < 100000 THEN CAST(sg * mag / 10000.0 AS DECIMAL(5,4)) END AS engagement_fraction FROM q"""

DAYS_SINCE_PUBLISHED_SQL = """
SELECT video_id, CAST(date_diff('day', CAST(published_at AS DATE), DATE '2024-06-01') AS INTEGER) AS days_since_published
FROM video_stage"""

TRENDING_THRESHOLD_SQL = """
WITH win AS (SELECT view_count AS v FROM video_stage
             WHERE view_count IS NOT NULL AND published_at > TIMESTAMP '2024-05-02 00:00:00')
SELECT count(*)::BIGINT AS window_rows, quantile_cont(v, 0.9) AS threshold FROM win"""

CHANNEL_TRENDING_THRESHOLD_SQL = """
WITH win AS (SELECT channel_handle, view_count AS v FROM video_stage
             WHERE channel_handle IS NOT NULL AND view_count IS NOT NULL AND published_at > TIMESTAMP '2024-05-02 00:00:00'),
r AS (SELECT *, row_number() OVER (PARTITION BY channel_handle ORDER BY v) - 1 AS rk, count(*) OVER (PARTITION BY channel_handle) AS n FROM win),
t AS (SELECT channel_handle, any_value(n) AS n, any_value((9 * (n - 1)) % 10) AS r,
             max(CASE WHEN rk = (9 * (n - 1)) // 10 THEN v END) AS lo,
             max(CASE WHEN rk = least((9 * (n - 1)) // 10 + 1, n - 1) THEN v END) AS hi
      FROM r GROUP BY 1),
ch AS (SELECT DISTINCT channel_handle FROM video_stage WHERE channel_handle IS NOT NULL)
SELECT ch.channel_handle, coalesce(t.n, 0)::BIGINT AS window_rows, t.lo + (t.hi - t.lo) * t.r / 10.0 AS threshold,
       (SELECT count(*) FROM video_stage s WHERE s.channel_handle = ch.channel_handle
          AND 10 * CAST(s.view_count AS HUGEINT) >= 10 * CAST(t.lo AS HUGEINT) + t.r * (CAST(t.hi AS HUGEINT) - t.lo))::BIGINT AS trending
FROM ch LEFT JOIN t USING (channel_handle)"""
