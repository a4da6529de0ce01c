"""Snapshot records: alias resolution, typing, rejection reasons and first sight.

A snapshot record carries its id and counts under a short and a long name and
all counts as text.  :func:`cast_records` turns every record into one typed
row with a rejection ``reason`` (NULL when accepted); accepted and rejected
rows together are exactly the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipyard.functions.parsing import parse_api_timestamp, parse_count, parse_local_datetime
from clipyard.schemas import STAGING_COLUMNS

# Rejection reasons in the order they are tested; a record gets the first that applies.
REJECT_REASONS = [
    "missing_id",
    "missing_title",
    "bad_published_at",
    "missing_duration",
    "bad_count",
    "id_too_long",
    "duration_too_long",
]
# Column limits of the staging table: the longest id and duration text it accepts.
MAX_ID_LENGTH = 50
MAX_DURATION_LENGTH = 20

RECORD_KEY = ["snapshot_path", "pos"]
# Which of a video's records comes first: by landing time, then file, then position.
LANDING_ORDER = ("landed_at", "snapshot_path", "pos")
FIRST_COLUMNS = [*LANDING_ORDER, "channel_handle", "title", "published_at", "duration", "view_count", "like_count", "comment_count"]
CAST_COLUMNS = [
    "snapshot_path", "pos", "landed_at", "channel_handle", "video_id", "title", "published_at",
    "duration", "view_count", "like_count", "comment_count", "reason",
]


def record_id() -> Column:
    """The short id name wins over the long one; NULL when a record carries neither."""
    return F.coalesce(F.col("id"), F.col("video_id"))


def count_text(short: str, long: str) -> Column:
    """A count's text under its short name, else its long name (NULL when both are absent)."""
    return F.coalesce(F.col(short), F.col(long))


def observed_at() -> Column:
    """When the snapshot saw the record: its extraction time, else (bare lists) its landing time."""
    return F.coalesce(parse_local_datetime(F.col("extraction_date")), F.col("landed_at"))


def cast_records(records: DataFrame) -> DataFrame:
    """One typed row per record with its rejection reason; nothing is dropped.

    A count absent under both names defaults to '0' before parsing, so bad
    text is rejected rather than silently becoming 0.  Publication text keeps
    its written wall-clock value; a trailing Z or offset is dropped, not applied.
    """
    vid = record_id()
    texts = {
        "view_count": F.coalesce(count_text("views", "view_count"), F.lit("0")),
        "like_count": F.coalesce(count_text("likes", "like_count"), F.lit("0")),
        "comment_count": F.coalesce(count_text("comments", "comment_count"), F.lit("0")),
    }
    typed = {k: parse_count(v) for k, v in texts.items()}
    published = parse_api_timestamp(F.col("published_at"))
    bad_count = typed["view_count"].isNull() | typed["like_count"].isNull() | typed["comment_count"].isNull()
    reason = (
        F.when(vid.isNull(), F.lit("missing_id"))
        .when(F.col("title").isNull(), F.lit("missing_title"))
        .when(published.isNull(), F.lit("bad_published_at"))
        .when(F.col("duration").isNull(), F.lit("missing_duration"))
        .when(bad_count, F.lit("bad_count"))
        .when(F.length(vid) > MAX_ID_LENGTH, F.lit("id_too_long"))
        .when(F.length("duration") > MAX_DURATION_LENGTH, F.lit("duration_too_long"))
    )
    return records.select(
        "snapshot_path", "pos", "landed_at", "channel_handle",
        vid.alias("video_id"), "title", published.alias("published_at"), "duration",
        typed["view_count"].alias("view_count"),
        typed["like_count"].alias("like_count"),
        typed["comment_count"].alias("comment_count"),
        reason.alias("reason"),
        observed_at().alias("observed_at"),
    )


def split_records(cast: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): the rows without and with a reason."""
    return cast.filter(F.col("reason").isNull()), cast.filter(F.col("reason").isNotNull())


def require_valid(cast: DataFrame) -> DataFrame:
    """The typed records, failing the job at the first record that must be rejected.

    For strict loads that stop instead of quarantining; the error names the
    file, position and reason.
    """
    failure = F.raise_error(F.concat(
        F.lit("rejected snapshot record "), F.col("snapshot_path"), F.lit(" #"), F.col("pos").cast("string"),
        F.lit(": "), F.col("reason"),
    ))
    return cast.withColumn("reason", F.when(F.col("reason").isNotNull(), failure.cast("string")))


def accepted_records(records: DataFrame) -> DataFrame:
    return split_records(cast_records(records))[0]


def first_seen(accepted: DataFrame, order=LANDING_ORDER) -> DataFrame:
    """The first accepted record of every video by ``order``.

    A minimum over a struct led by the ordering fields: a hash-partitioned
    aggregate with a map-side partial minimum, so a video repeated in every
    snapshot of a hot channel is reduced before the shuffle.
    """
    first = accepted.groupBy("video_id").agg(
        F.min(F.struct(*order, *[c for c in FIRST_COLUMNS if c not in order])).alias("r")
    )
    return first.select(
        "video_id", "r.snapshot_path", "r.pos", "r.channel_handle", "r.title", "r.published_at",
        "r.duration", "r.view_count", "r.like_count", "r.comment_count", "r.landed_at",
    )


def new_to_staging(first: DataFrame, stage: DataFrame) -> DataFrame:
    """First-seen records whose id is not yet staged (exact, case-sensitive comparison)."""
    return first.join(stage.select("video_id"), on="video_id", how="left_anti")


def insert_if_absent(stage: DataFrame, first: DataFrame) -> DataFrame:
    """Staging plus every unseen video's first record; a known id never changes."""
    return stage.select(*STAGING_COLUMNS).unionByName(new_to_staging(first, stage).select(*STAGING_COLUMNS))


def new_videos_per_day(first: DataFrame, stage: DataFrame) -> DataFrame:
    """How many new videos, and from how many channels, each landing day adds to staging."""
    return new_to_staging(first, stage).groupBy(F.to_date("landed_at").alias("landing_date")).agg(
        F.count(F.lit(1)).alias("new_videos"),
        F.count_distinct("channel_handle").alias("channels"),
    )


def reject_reasons_daily(cast: DataFrame) -> DataFrame:
    return cast.filter(F.col("reason").isNotNull()).groupBy(
        F.to_date("landed_at").alias("landing_date"), "reason"
    ).agg(F.count(F.lit(1)).alias("records"), F.count_distinct("snapshot_path").alias("files"))


def alias_usage(records: DataFrame) -> DataFrame:
    """Which id naming generation each landing day carries: both, short, long or none."""
    has_short, has_long = F.col("id").isNotNull(), F.col("video_id").isNotNull()
    naming = (
        F.when(has_short & has_long, F.lit("both"))
        .when(has_short, F.lit("short"))
        .when(has_long, F.lit("long"))
        .otherwise(F.lit("none"))
    )
    return records.groupBy(F.to_date("landed_at").alias("landing_date"), naming.alias("naming")).agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("snapshot_path").alias("files")
    )


def duplicate_records(records: DataFrame) -> DataFrame:
    """Videos listed more than once inside one file, and whether the repeats disagree."""
    counts = F.struct(
        count_text("views", "view_count"), count_text("likes", "like_count"), count_text("comments", "comment_count")
    )
    keyed = records.select("snapshot_path", "pos", "title", record_id().alias("video_id"), counts.alias("c")).filter(
        F.col("video_id").isNotNull()
    )
    return keyed.groupBy("snapshot_path", "video_id").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.min("pos").alias("first_pos"),
        F.count_distinct("title").alias("distinct_titles"),
        (F.min("c") == F.max("c")).alias("same_counts"),
    ).filter(F.col("occurrences") >= 2)


# DuckDB statement of the typed records, with observed_at, over ``snapshot_videos``.
CAST_RECORDS_BASE_SQL = r"""
SELECT snapshot_path, pos, landed_at, channel_handle, extraction_date, total_videos, id AS raw_id,
  vid AS video_id, title, pub AS published_at, duration, v AS view_count, l AS like_count, c AS comment_count,
  CASE WHEN vid IS NULL THEN 'missing_id'
       WHEN title IS NULL THEN 'missing_title'
       WHEN pub IS NULL THEN 'bad_published_at'
       WHEN duration IS NULL THEN 'missing_duration'
       WHEN v IS NULL OR l IS NULL OR c IS NULL THEN 'bad_count'
       WHEN length(vid) > 50 THEN 'id_too_long'
       WHEN length(duration) > 20 THEN 'duration_too_long' END AS reason,
  coalesce(try_cast(nullif(regexp_extract(extraction_date,
      '^([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)$', 1), '') AS TIMESTAMP), landed_at) AS observed_at
FROM (
  SELECT *, coalesce(id, video_id) AS vid,
    try_cast(nullif(regexp_extract(published_at,
      '^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)', 1), '') AS TIMESTAMP) AS pub,
    try_cast(nullif(regexp_extract(coalesce(views, view_count, '0'), '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS v,
    try_cast(nullif(regexp_extract(coalesce(likes, like_count, '0'), '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS l,
    try_cast(nullif(regexp_extract(coalesce(comments, comment_count, '0'), '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS c
  FROM snapshot_videos)
"""

CAST_RECORDS_SQL = f"""
SELECT snapshot_path, pos, landed_at, channel_handle, video_id, title, published_at, duration,
       view_count, like_count, comment_count, reason FROM ({CAST_RECORDS_BASE_SQL})"""

ACCEPTED_SQL = f"(SELECT * FROM ({CAST_RECORDS_BASE_SQL}) WHERE reason IS NULL)"

FIRST_SEEN_FULL_SQL = f"""
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY landed_at, snapshot_path, pos) AS rn_
               FROM {ACCEPTED_SQL}) WHERE rn_ = 1"""

FIRST_SEEN_SQL = f"""
SELECT video_id, snapshot_path, pos, channel_handle, title, published_at, duration, view_count, like_count, comment_count
FROM ({FIRST_SEEN_FULL_SQL})"""

STAGED_AFTER_SNAPSHOTS_SQL = f"""
SELECT video_id, channel_handle, title, published_at, duration, view_count, like_count, comment_count FROM video_stage
UNION ALL
SELECT video_id, channel_handle, title, published_at, duration, view_count, like_count, comment_count
FROM ({FIRST_SEEN_FULL_SQL}) f WHERE NOT EXISTS (SELECT 1 FROM video_stage s WHERE s.video_id = f.video_id)"""

NEW_VIDEOS_PER_DAY_SQL = f"""
SELECT CAST(landed_at AS DATE) AS landing_date, count(*)::BIGINT AS new_videos, count(DISTINCT channel_handle)::BIGINT AS channels
FROM ({FIRST_SEEN_FULL_SQL}) f WHERE NOT EXISTS (SELECT 1 FROM video_stage s WHERE s.video_id = f.video_id) GROUP BY 1"""

REJECT_REASONS_DAILY_SQL = f"""
SELECT CAST(landed_at AS DATE) AS landing_date, reason, count(*)::BIGINT AS records, count(DISTINCT snapshot_path)::BIGINT AS files
FROM ({CAST_RECORDS_BASE_SQL}) WHERE reason IS NOT NULL GROUP BY 1, 2"""

ALIAS_USAGE_SQL = """
SELECT CAST(landed_at AS DATE) AS landing_date,
       CASE WHEN id IS NOT NULL AND video_id IS NOT NULL THEN 'both' WHEN id IS NOT NULL THEN 'short'
            WHEN video_id IS NOT NULL THEN 'long' ELSE 'none' END AS naming,
       count(*)::BIGINT AS records, count(DISTINCT snapshot_path)::BIGINT AS files
FROM snapshot_videos GROUP BY 1, 2"""

DUPLICATE_RECORDS_SQL = """
SELECT snapshot_path, coalesce(id, video_id) AS video_id, count(*)::BIGINT AS occurrences, min(pos) AS first_pos,
       count(DISTINCT title)::BIGINT AS distinct_titles,
       count(DISTINCT {'v': coalesce(views, view_count), 'l': coalesce(likes, like_count), 'c': coalesce(comments, comment_count)}) = 1 AS same_counts
FROM snapshot_videos WHERE coalesce(id, video_id) IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2"""


def snippet_attributes(records: DataFrame) -> DataFrame:
    """Description, channel id and title, tags and category id from the passed-through snippet."""
    return records.select(
        "snapshot_path", "pos", record_id().alias("video_id"),
        F.col("snippet.description").alias("description"),
        F.col("snippet.channelId").alias("channel_id"),
        F.col("snippet.channelTitle").alias("channel_title"),
        F.col("snippet.tags").alias("tags"),
        F.col("snippet.categoryId").alias("category_id"),
    )


SNIPPET_ATTRIBUTES_SQL = """
SELECT snapshot_path, pos, coalesce(id, video_id) AS video_id, snippet.description AS description,
       snippet.channelId AS channel_id, snippet.channelTitle AS channel_title, snippet.tags AS tags,
       snippet.categoryId AS category_id
FROM snapshot_videos"""

STREAMING_DEDUP_SQL = f"""
SELECT video_id, snapshot_path, pos, landed_at FROM ({FIRST_SEEN_FULL_SQL})"""

LANDING_MONITOR_SQL = f"""
SELECT date_trunc('hour', landed_at) AS window_start, count(DISTINCT snapshot_path)::BIGINT AS files,
       count(*)::BIGINT AS records, count_if(reason IS NOT NULL)::BIGINT AS rejects,
       count(DISTINCT channel_handle)::BIGINT AS channels
FROM ({CAST_RECORDS_BASE_SQL}) GROUP BY 1"""
