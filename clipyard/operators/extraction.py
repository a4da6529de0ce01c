"""From landed API pages to per-channel snapshots of newest uploads.

The extractor asks the API three questions per channel (which channel is
this name, which playlist holds its uploads, which videos are in it) and one
per batch of video ids (their details).  Here the answers are landed pages,
and every step is a join or an aggregate over them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipyard.functions.durations import duration_readable
from clipyard.sources.api_pages import latest_fetch, with_body

# How many newest uploads a snapshot lists per channel.
DEFAULT_UPLOADS = 100

SNAPSHOT_COLUMNS = [
    "channel_handle", "pos", "video_id", "title", "published_at", "duration", "duration_readable",
    "view_count", "like_count", "comment_count",
]


def _status(page_present, usable, empty) -> F.Column:
    return (
        F.when(~F.coalesce(page_present, F.lit(False)) | ~F.coalesce(usable, F.lit(False)), F.lit("failed"))
        .when(empty, F.lit("not_found"))
    )


def resolve_uploads_playlist(channels: DataFrame, pages: DataFrame) -> DataFrame:
    """Channel name -> first search hit's channel id -> its uploads playlist, with a status.

    ``found`` when both are known; ``not_found`` when a needed page is usable
    but has no items; ``failed`` when a needed page is missing or unusable.
    """
    search = with_body(latest_fetch(pages.filter(F.col("kind") == "search"), ["request_key"]), "search").select(
        F.col("request_key").alias("channel_name"),
        F.lit(True).alias("s_present"),
        F.col("usable").alias("s_usable"),
        (F.coalesce(F.size("parsed.items"), F.lit(0)) <= 0).alias("s_empty"),
        F.try_element_at(F.col("parsed.items"), F.lit(1)).getField("id").getField("channelId").alias("s_id"),
    )
    chan = with_body(latest_fetch(pages.filter(F.col("kind") == "channels"), ["request_key"]), "channels").select(
        F.col("request_key").alias("c_key"),
        F.lit(True).alias("c_present"),
        F.col("usable").alias("c_usable"),
        (F.coalesce(F.size("parsed.items"), F.lit(0)) <= 0).alias("c_empty"),
        F.try_element_at(F.col("parsed.items"), F.lit(1))
        .getField("contentDetails").getField("relatedPlaylists").getField("uploads").alias("c_uploads"),
    )
    step1 = channels.select("channel_handle", "channel_name").join(search, on="channel_name", how="left")
    found_id = F.when(F.col("s_usable") & ~F.col("s_empty"), F.col("s_id"))
    step1 = step1.withColumn("found_channel_id", found_id)
    step2 = step1.join(chan, step1["found_channel_id"] == chan["c_key"], how="left")
    uploads = F.when(F.col("c_usable") & ~F.col("c_empty"), F.col("c_uploads"))
    search_status = _status(F.col("s_present"), F.col("s_usable"), F.col("s_empty"))
    chan_status = _status(F.col("c_present"), F.col("c_usable"), F.col("c_empty"))
    status = (
        F.when(search_status.isNotNull(), search_status)
        .when(F.col("found_channel_id").isNull(), F.lit("failed"))
        .when(chan_status.isNotNull(), chan_status)
        .when(uploads.isNull(), F.lit("failed"))
        .otherwise(F.lit("found"))
    )
    return step2.select(
        "channel_handle", "found_channel_id", uploads.alias("uploads_playlist_id"), status.alias("status")
    )


def playlist_prefix_pages(pages: DataFrame) -> DataFrame:
    """The usable leading pages of every playlist: page 0, 1, 2, ... up to the first missing or unusable one.

    A page is in the prefix when the usable pages numbered up to it are
    exactly as many as its number plus one.  The window runs over the pages of
    one playlist, never over its items.
    """
    latest = with_body(latest_fetch(pages.filter(F.col("kind") == "playlistItems"), ["request_key", "page_no"]), "playlistItems")
    w = Window.partitionBy("request_key").orderBy("page_no").rowsBetween(Window.unboundedPreceding, 0)
    good_so_far = F.sum(F.col("usable").cast("int")).over(w)
    return latest.withColumn("_good", good_so_far).filter(
        F.col("usable") & (F.col("page_no") >= 0) & (F.col("_good") == F.col("page_no") + 1)
    ).select(
        F.col("request_key").alias("playlist_id"), "page_no",
        F.coalesce(F.transform(F.col("parsed.items"), lambda x: x["contentDetails"]["videoId"]), F.array().cast("array<string>")).alias("ids"),
    )


def latest_uploads(pages: DataFrame, n: int = DEFAULT_UPLOADS) -> DataFrame:
    """The first ``n`` video ids of each playlist in page and item order, repeats kept.

    Each page's offset is the running count of items on the pages before it,
    so positions need no window over items.
    """
    prefix = playlist_prefix_pages(pages).withColumn("_len", F.size("ids"))
    w = Window.partitionBy("playlist_id").orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    offsets = prefix.withColumn("_offset", F.coalesce(F.sum("_len").over(w), F.lit(0))).filter(F.col("_offset") < n)
    items = offsets.select("playlist_id", "_offset", F.posexplode("ids").alias("_i", "video_id"))
    return items.select(
        "playlist_id", (F.col("_offset") + F.col("_i")).cast("int").alias("pos"), "video_id"
    ).filter(F.col("pos") < n)


def video_items(pages: DataFrame) -> DataFrame:
    """One flat row per item of every usable videos page; repeated fetches all count."""
    usable = with_body(pages, "videos").filter(F.col("usable"))
    items = usable.select("page_id", "fetched_at", F.posexplode(F.col("parsed.items")).alias("item_pos", "it"))
    stats = F.col("it.statistics")

    def count(field: str):
        return F.when(stats.isNotNull(), F.coalesce(stats.getField(field), F.lit("0")))

    return items.select(
        "page_id", "fetched_at", F.col("item_pos").cast("int").alias("item_pos"),
        F.col("it.id").alias("video_id"),
        F.col("it.snippet.channelId").alias("channel_id"),
        F.col("it.snippet.title").alias("title"),
        F.col("it.snippet.publishedAt").alias("published_at"),
        F.col("it.contentDetails.duration").alias("duration"),
        duration_readable(F.col("it.contentDetails.duration")).alias("duration_readable"),
        count("viewCount").alias("view_count"),
        count("likeCount").alias("like_count"),
        count("commentCount").alias("comment_count"),
        stats.isNotNull().alias("has_statistics"),
    )


def flatten_video_pages(pages: DataFrame) -> DataFrame:
    return video_items(pages).select(
        "page_id", "item_pos", "video_id", "channel_id", "title", "published_at", "duration",
        "duration_readable", "view_count", "like_count", "comment_count",
    )


def requested_ids() -> F.Column:
    return F.array_distinct(F.split(F.col("request_key"), ","))


def lost_video_ids(pages: DataFrame) -> DataFrame:
    """Requested ids absent from the page's items: the whole batch failed, or the item is missing."""
    returned = F.coalesce(F.transform(F.col("parsed.items"), lambda x: x["id"]), F.array().cast("array<string>"))
    missing = F.when(F.col("usable"), F.array_except(requested_ids(), returned)).otherwise(requested_ids())
    return with_body(pages, "videos").select("page_id", "usable", missing.alias("ids")).select(
        "page_id", F.explode("ids").alias("video_id"),
        F.when(F.col("usable"), F.lit("no_item")).otherwise(F.lit("failed_batch")).alias("reason"),
    )


def channel_uploads(resolved: DataFrame, pages: DataFrame, n: int = DEFAULT_UPLOADS) -> DataFrame:
    """(channel_handle, pos, video_id): the first ``n`` uploads of every channel whose playlist was found."""
    found = resolved.filter(F.col("status") == "found").select("channel_handle", F.col("uploads_playlist_id").alias("playlist_id"))
    return found.join(latest_uploads(pages, n), on="playlist_id", how="inner").select("channel_handle", "pos", "video_id")


def extract_channel_snapshots(channels: DataFrame, pages: DataFrame, n: int = DEFAULT_UPLOADS) -> DataFrame:
    """Flattened, text-typed records of each channel's newest uploads."""
    return upload_records(channel_uploads(resolve_uploads_playlist(channels, pages), pages, n), pages)


def upload_records(uploads: DataFrame, pages: DataFrame) -> DataFrame:
    """The details of listed uploads (channel_handle, pos, video_id), as text.

    Only the latest fetch of each videos page counts.  Every kept id takes its
    item from the latest usable one whose request lists it; ids without an item there, or with an incomplete item,
    are dropped.  ``pos`` is the id's position among the kept uploads.
    """
    batches = latest_fetch(pages.filter(F.col("kind") == "videos"), ["request_key", "page_no"])
    req = with_body(batches, "videos").filter(F.col("usable")).select("page_id", "fetched_at", F.explode(requested_ids()).alias("video_id"))
    latest_page = req.groupBy("video_id").agg(F.max(F.struct("fetched_at", "page_id")).alias("_p")).select(
        "video_id", F.col("_p.page_id").alias("page_id")
    )
    items = video_items(batches).filter(
        F.col("title").isNotNull() & F.col("published_at").isNotNull()
        & F.col("duration").isNotNull() & F.col("has_statistics")
    )
    first_item = items.groupBy("page_id", "video_id").agg(
        F.min(F.struct("item_pos", "title", "published_at", "duration", "duration_readable",
                       "view_count", "like_count", "comment_count")).alias("it")
    )
    detail = latest_page.join(first_item, on=["page_id", "video_id"], how="inner")
    return uploads.join(detail, on="video_id", how="inner").select(
        "channel_handle", F.col("pos").cast("int").alias("pos"), "video_id",
        *[F.col(f"it.{c}").alias(c) for c in SNAPSHOT_COLUMNS[3:]],
    )


# DuckDB statements over ``api_pages`` and ``channels``.  JSON functions only
# see bodies that are valid JSON (``jb``), since DuckDB raises on others.
_DURATION_PARTS = r"""
  coalesce(try_cast(nullif(regexp_extract({d}, '^PT(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?', 1), '') AS BIGINT), 0)"""


def _readable_sql(d: str) -> str:
    h = _DURATION_PARTS.format(d=d)
    m = h.replace("', 1)", "', 2)")
    s = h.replace("', 1)", "', 3)")
    return f"CASE WHEN {h} > 0 THEN printf('%d:%02d:%02d', {h}, {m}, {s}) ELSE printf('%d:%02d', {m}, {s}) END"


_PAGES = """(SELECT *, CASE WHEN json_valid(body) THEN body END AS jb, http_status = 200 AND json_valid(body) AS usable,
           row_number() OVER (PARTITION BY kind, request_key, page_no ORDER BY fetched_at DESC, page_id DESC) AS latest_
    FROM api_pages)"""

RESOLVE_UPLOADS_PLAYLIST_SQL = f"""
WITH p AS {_PAGES.replace("PARTITION BY kind, request_key, page_no", "PARTITION BY kind, request_key")},
s AS (SELECT request_key, usable, coalesce(json_array_length(jb, '$.items'), 0) AS n,
             json_extract_string(jb, '$.items[0].id.channelId') AS cid FROM p WHERE kind = 'search' AND latest_ = 1),
c AS (SELECT request_key, usable, coalesce(json_array_length(jb, '$.items'), 0) AS n,
             json_extract_string(jb, '$.items[0].contentDetails.relatedPlaylists.uploads') AS up
      FROM p WHERE kind = 'channels' AND latest_ = 1),
r1 AS (SELECT ch.channel_handle, s.request_key AS s_key, s.usable AS s_usable, s.n AS s_n,
              CASE WHEN s.usable AND s.n > 0 THEN s.cid END AS found
       FROM channels ch LEFT JOIN s ON s.request_key = ch.channel_name)
SELECT r1.channel_handle, r1.found AS found_channel_id,
       CASE WHEN c.usable AND c.n > 0 THEN c.up END AS uploads_playlist_id,
       CASE WHEN r1.s_key IS NULL OR NOT r1.s_usable THEN 'failed'
            WHEN r1.s_n = 0 THEN 'not_found'
            WHEN r1.found IS NULL THEN 'failed'
            WHEN c.request_key IS NULL OR NOT c.usable THEN 'failed'
            WHEN c.n = 0 THEN 'not_found'
            WHEN c.up IS NULL THEN 'failed' ELSE 'found' END AS status
FROM r1 LEFT JOIN c ON c.request_key = r1.found"""

LATEST_UPLOADS_SQL = f"""
WITH p AS {_PAGES},
l AS (SELECT * FROM p WHERE kind = 'playlistItems' AND latest_ = 1),
g AS (SELECT *, sum(usable::INTEGER) OVER (PARTITION BY request_key ORDER BY page_no ROWS UNBOUNDED PRECEDING) AS good_ FROM l),
pp AS (SELECT request_key, page_no, jb FROM g WHERE usable AND page_no >= 0 AND good_ = page_no + 1),
it AS (SELECT request_key, page_no, i, json_extract_string(jb, '$.items[' || i || '].contentDetails.videoId') AS vid
       FROM (SELECT *, unnest(range(coalesce(json_array_length(jb, '$.items'), 0)::BIGINT)) AS i FROM pp)),
r AS (SELECT request_key AS playlist_id, CAST(row_number() OVER (PARTITION BY request_key ORDER BY page_no, i) - 1 AS INTEGER) AS pos,
             vid AS video_id FROM it)
SELECT * FROM r WHERE pos < 100"""

_VIDEO_ITEMS = f"""
SELECT page_id, fetched_at, CAST(i AS INTEGER) AS item_pos,
       json_extract_string(item, '$.id') AS video_id,
       json_extract_string(item, '$.snippet.channelId') AS channel_id,
       json_extract_string(item, '$.snippet.title') AS title,
       json_extract_string(item, '$.snippet.publishedAt') AS published_at,
       json_extract_string(item, '$.contentDetails.duration') AS duration,
       {_readable_sql("json_extract_string(item, '$.contentDetails.duration')")} AS duration_readable,
       CASE WHEN json_type(item, '$.statistics') = 'OBJECT' THEN coalesce(json_extract_string(item, '$.statistics.viewCount'), '0') END AS view_count,
       CASE WHEN json_type(item, '$.statistics') = 'OBJECT' THEN coalesce(json_extract_string(item, '$.statistics.likeCount'), '0') END AS like_count,
       CASE WHEN json_type(item, '$.statistics') = 'OBJECT' THEN coalesce(json_extract_string(item, '$.statistics.commentCount'), '0') END AS comment_count,
       json_type(item, '$.statistics') = 'OBJECT' AS has_stats
FROM (SELECT page_id, fetched_at, i, json_extract(jb, '$.items[' || i || ']') AS item
      FROM (SELECT page_id, fetched_at, jb, unnest(range(coalesce(json_array_length(jb, '$.items'), 0)::BIGINT)) AS i
            FROM {_PAGES} WHERE kind = 'videos' AND usable))"""

FLATTEN_VIDEO_PAGES_SQL = f"""
SELECT page_id, item_pos, video_id, channel_id, title, published_at, duration, duration_readable,
       view_count, like_count, comment_count FROM ({_VIDEO_ITEMS})"""

LOST_VIDEO_IDS_SQL = f"""
WITH r AS (SELECT DISTINCT page_id, usable, jb, unnest(string_split(request_key, ',')) AS vid
           FROM {_PAGES} WHERE kind = 'videos')
SELECT page_id, vid AS video_id, CASE WHEN usable THEN 'no_item' ELSE 'failed_batch' END AS reason
FROM r WHERE NOT usable OR NOT coalesce(list_contains(json_extract_string(jb, '$.items[*].id'), vid), false)"""

EXTRACT_CHANNEL_SNAPSHOTS_SQL = f"""
WITH res AS ({RESOLVE_UPLOADS_PLAYLIST_SQL}),
ups AS ({LATEST_UPLOADS_SQL}),
kept AS (SELECT res.channel_handle, ups.pos, ups.video_id FROM res JOIN ups ON ups.playlist_id = res.uploads_playlist_id
         WHERE res.status = 'found'),
req AS (SELECT DISTINCT page_id, fetched_at, unnest(string_split(request_key, ',')) AS vid
        FROM {_PAGES} WHERE kind = 'videos' AND usable AND latest_ = 1),
lp AS (SELECT vid, page_id FROM (SELECT *, row_number() OVER (PARTITION BY vid ORDER BY fetched_at DESC, page_id DESC) AS r_ FROM req) WHERE r_ = 1),
items AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY page_id, video_id ORDER BY item_pos) AS r_
                         FROM ({_VIDEO_ITEMS}) WHERE title IS NOT NULL AND published_at IS NOT NULL AND duration IS NOT NULL AND has_stats)
          WHERE r_ = 1)
SELECT kept.channel_handle, kept.pos, kept.video_id, items.title, items.published_at, items.duration, items.duration_readable,
       items.view_count, items.like_count, items.comment_count
FROM kept JOIN lp ON lp.vid = kept.video_id JOIN items ON items.page_id = lp.page_id AND items.video_id = kept.video_id"""
