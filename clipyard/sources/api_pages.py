"""Landed API response pages: typed bodies, usability and the latest fetch.

A page row holds the request (kind, request key, page number), the fetch time,
the HTTP status and the body text.  Bodies are parsed with a declared schema
per kind; a body that is not valid JSON is flagged rather than dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipyard.functions.parsing import is_json
from clipyard.schemas import SNIPPET, STATISTICS

S = T.StringType()

SEARCH_ITEM = T.StructType([
    T.StructField("id", T.StructType([T.StructField("kind", S), T.StructField("channelId", S)])),
])
CHANNEL_ITEM = T.StructType([
    T.StructField("id", S),
    T.StructField("contentDetails", T.StructType([
        T.StructField("relatedPlaylists", T.StructType([T.StructField("uploads", S)])),
    ])),
])
PLAYLIST_ITEM = T.StructType([
    T.StructField("contentDetails", T.StructType([T.StructField("videoId", S)])),
])
VIDEO_ITEM = T.StructType([
    T.StructField("id", S),
    T.StructField("snippet", SNIPPET),
    T.StructField("statistics", STATISTICS),
    T.StructField("contentDetails", T.StructType([T.StructField("duration", S)])),
])

ITEM_SCHEMAS = {
    "search": SEARCH_ITEM,
    "channels": CHANNEL_ITEM,
    "playlistItems": PLAYLIST_ITEM,
    "videos": VIDEO_ITEM,
}

BODY = "items ARRAY<STRING>, nextPageToken STRING, error STRUCT<code: STRING, message: STRING>"


def parse_body(body: Column, item: T.DataType = S) -> Column:
    """The body as a struct of items, nextPageToken and error.

    Items are read one by one, so a field of an unexpected type is NULL in its
    own item and costs neither the item's other fields nor the other items.
    """
    outer = F.from_json(body, BODY)
    items = outer["items"]
    if item != S:
        items = F.transform(items, lambda x: F.from_json(x, item))
    return F.struct(items.alias("items"), outer["nextPageToken"].alias("nextPageToken"), F.struct(
        outer["error"]["code"].try_cast("int").alias("code"), outer["error"]["message"].alias("message")).alias("error"))


def with_body(pages: DataFrame, kind: str | None = None) -> DataFrame:
    """Pages (of one kind, when given) with ``parsed``, ``body_parses`` and ``usable`` columns."""
    rows = pages if kind is None else pages.filter(F.col("kind") == kind)
    item = ITEM_SCHEMAS.get(kind, S) if kind else S
    parsed = rows.withColumn("parsed", parse_body(F.col("body"), item))
    return parsed.withColumn("body_parses", is_json(F.col("body"))).withColumn(
        "usable", (F.col("http_status") == 200) & F.col("body_parses")
    )


def latest_fetch(pages: DataFrame, key: list[str]) -> DataFrame:
    """Only the latest fetch of each ``key`` (greatest fetched_at, then page_id).

    The latest pages are picked by id, so no body takes part in the grouping.
    """
    best = pages.groupBy(*key).agg(F.max(F.struct("fetched_at", "page_id")).alias("_l")).select(F.col("_l.page_id").alias("page_id"))
    return pages.join(best, "page_id", "left_semi")


def api_error_summary(pages: DataFrame) -> DataFrame:
    """Pages by kind, HTTP status and whether the body parses, with empty item lists counted."""
    parsed = with_body(pages)
    empty = F.col("body_parses") & F.col("parsed.items").isNotNull() & (F.size("parsed.items") == 0)
    return parsed.groupBy("kind", "http_status", "body_parses").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if(empty).alias("empty_items")
    )
