"""Declared schemas of the landed tables and of the staging and core layers."""

from pyspark.sql import types as T

S, L, I, TS, B = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampNTZType(), T.BooleanType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CHANNELS = _struct(
    ("channel_handle", S), ("channel_id", S), ("channel_name", S),
    ("uploads_playlist_id", S), ("country", S), ("joined_at", TS),
)

API_PAGES = _struct(
    ("page_id", L), ("kind", S), ("request_key", S), ("page_no", I),
    ("fetched_at", TS), ("http_status", I), ("body", S),
)

SNAPSHOT_FILES = _struct(("path", S), ("channel_handle", S), ("modified_at", TS), ("size_bytes", L))

SNIPPET = _struct(
    ("title", S), ("publishedAt", S), ("channelId", S), ("channelTitle", S),
    ("description", S), ("tags", T.ArrayType(S)), ("categoryId", S),
)
STATISTICS = _struct(("viewCount", S), ("likeCount", S), ("favoriteCount", S), ("commentCount", S))

# One extracted record as the extractor writes it: counts are text, and each id
# and count may appear under a short and a long name.
RECORD_FIELDS = [
    ("id", S), ("video_id", S), ("title", S), ("published_at", S), ("duration", S),
    ("duration_readable", S),
    ("views", S), ("view_count", S), ("likes", S), ("like_count", S),
    ("comments", S), ("comment_count", S),
    ("snippet", SNIPPET), ("statistics", STATISTICS),
]
RECORD = _struct(*RECORD_FIELDS)

SNAPSHOT_VIDEOS = _struct(
    ("snapshot_path", S), ("landed_at", TS), ("channel_handle", S), ("extraction_date", S),
    ("total_videos", I), ("pos", I),
    ("id", S), ("video_id", S), ("title", S), ("published_at", S), ("duration", S),
    ("views", S), ("view_count", S), ("likes", S), ("like_count", S),
    ("comments", S), ("comment_count", S), ("snippet", SNIPPET), ("statistics", STATISTICS),
)

SNAPSHOT_DOCUMENTS = _struct(("path", S), ("landed_at", TS), ("body", S))

STAGING = _struct(
    ("video_id", S), ("channel_handle", S), ("title", S), ("published_at", TS), ("duration", S),
    ("view_count", L), ("like_count", L), ("comment_count", L),
)
STAGING_COLUMNS = [f.name for f in STAGING.fields]
# As the load stores it: with the run that staged the video, NULL for videos that a warehouse starts from.
STAGED = _struct(*[(f.name, f.dataType) for f in STAGING.fields], ("staged_at", TS))

CORE_COLUMNS = STAGING_COLUMNS + [
    "duration_seconds", "loaded_at", "content_category", "performance_score",
    "engagement_rate", "is_trending", "video_length_category", "like_ratio",
]

TABLE_SCHEMAS = {
    "channels": CHANNELS,
    "api_pages": API_PAGES,
    "snapshot_files": SNAPSHOT_FILES,
    "snapshot_videos": SNAPSHOT_VIDEOS,
    "video_stage": STAGING,
    "snapshot_documents": SNAPSHOT_DOCUMENTS,
}

# What the load appends to core for each new video: all that follows from its staged row, and when it came.
CORE_PART_SCHEMA = (
    "video_id string, channel_handle string, title string, published_at timestamp_ntz, duration string, "
    "view_count bigint, like_count bigint, comment_count bigint, duration_seconds int, "
    "content_category string, performance_score decimal(5,2), engagement_rate decimal(5,2), "
    "video_length_category string, like_ratio decimal(5,4), created_at timestamp_ntz, published_month date"
)
# What holds for all of core after a load run: the trending threshold, times ten, and the layer that holds core's rows.
THRESHOLDS = "bar decimal(38,0), run_at timestamp_ntz, core_layer string"

# The core table as written: columns in CORE_COLUMNS and the month it is partitioned by.
CORE_SCHEMA = (
    "video_id string, channel_handle string, title string, published_at timestamp_ntz, duration string, "
    "view_count bigint, like_count bigint, comment_count bigint, duration_seconds int, loaded_at timestamp_ntz, "
    "content_category string, performance_score decimal(5,2), engagement_rate decimal(5,2), is_trending boolean, "
    "video_length_category string, like_ratio decimal(5,4), published_month date"
)
