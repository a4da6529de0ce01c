"""Snapshot files, landed pages, retention, and the shape of the plans."""

import datetime as dt
import json
import os

import pytest

from clipyard import jobs
from clipyard.config import new_work_dir
from clipyard.operators import extraction, monitoring, reports
from clipyard.plans import runs
from clipyard.schemas import API_PAGES, SNAPSHOT_FILES
from clipyard.sources.snapshots import corrupt_snapshot_files, read_snapshot_documents
from tests.conftest import sf_dir

AS_OF = dt.datetime(2024, 6, 1, 0, 5)


def _record(i):
    # A snapshot record made up for the test.
    return {"id": f"VID{i:08d}", "video_id": f"VID{i:08d}", "title": f"title {i}",
            "published_at": "2024-05-01T00:00:00Z", "duration": "PT1M", "views": str(10 * i), "likes": "1",
            "comments": "0"}


def test_snapshot_reader_takes_both_shapes_and_reports_corrupt_files(spark):
    root = new_work_dir(spark, "snapshots-read")
    os.makedirs(f"{root}/day/chan")
    with open(f"{root}/day/chan/env.json", "w") as f:
        json.dump({"channel_handle": "@chan", "extraction_date": "2024-05-10T08:00:00.5",
                   "total_videos": 3, "videos": [_record(i) for i in range(3)]}, f)
    with open(f"{root}/day/chan/bare.json", "w") as f:
        json.dump([_record(7), _record(8)], f)
    with open(f"{root}/day/chan/cut.json", "w") as f:
        f.write('{"channel_handle": "@chan", "videos": [{"id": "VID')   # deliberately cut short for the test
    with open(f"{root}/day/chan/left.json.tmp", "w") as f:
        f.write("[]")
    rows = read_snapshot_documents(spark, root).collect()
    env = sorted((r.pos, r.id, r.channel_handle, r.total_videos) for r in rows if r.snapshot_path.endswith("env.json"))
    assert env == [(0, "VID00000000", "@chan", 3), (1, "VID00000001", "@chan", 3), (2, "VID00000002", "@chan", 3)]
    bare = sorted((r.pos, r.id, r.channel_handle) for r in rows if r.snapshot_path.endswith("bare.json"))
    assert bare == [(0, "VID00000007", None), (1, "VID00000008", None)]
    assert not any(r.snapshot_path.endswith(".tmp") for r in rows)
    corrupt = [r.path for r in corrupt_snapshot_files(spark, root).collect()]
    assert len(corrupt) == 1 and corrupt[0].endswith("cut.json")


def test_snapshots_round_trip(spark):
    data = sf_dir("sf0.001")
    extracted = jobs.extract_channel_snapshots(spark, data)
    folder = new_work_dir(spark, "snapshots-write")
    path = runs.write_snapshots(extracted, folder, AS_OF)
    back = read_snapshot_documents(spark, path)
    want = {}
    for r in extracted.orderBy("channel_handle", "pos").collect():
        want.setdefault(r.channel_handle, []).append((r.video_id, r.title, r.view_count, r.duration_readable))
    got = {}
    for r in back.orderBy("channel_handle", "pos").collect():
        got.setdefault(r.channel_handle, []).append((r.id, r.title, r.views, r.duration_readable))
        assert r.extraction_date == AS_OF.isoformat()
    assert got == want
    totals = {r.channel_handle: r.total_videos for r in back.select("channel_handle", "total_videos").distinct().collect()}
    assert totals == {k: len(v) for k, v in want.items()}


def test_retention_keeps_recent_snapshot_files(spark):
    files = spark.createDataFrame([
        ("a/old.json", "@c", AS_OF - dt.timedelta(days=10), 1),
        ("a/mid.json", "@c", AS_OF - dt.timedelta(days=3), 1),
        ("a/new.json", "@c", AS_OF, 1),
        ("a/x.json.tmp", "@c", AS_OF - dt.timedelta(days=30), 1),
    ], SNAPSHOT_FILES)
    got = {r.path: r.expired for r in monitoring.expire_snapshots(files, AS_OF, 7).collect()}
    assert got == {"a/old.json": True, "a/mid.json": False, "a/new.json": False}


def _page(i, kind, key, page_no, body, status=200, t=0):
    return (i, kind, key, page_no, dt.datetime(2024, 5, 1, 10) + dt.timedelta(minutes=t), status, json.dumps(body) if not isinstance(body, str) else body)


def test_resolution_statuses_and_playlist_prefix(spark):
    # API pages made up for the test.
    pages = spark.createDataFrame([
        _page(1, "search", "Alpha", 0, {"items": [{"id": {"channelId": "UCa"}}]}),
        _page(2, "channels", "UCa", 0, {"items": [{"contentDetails": {"relatedPlaylists": {"uploads": "UUa"}}}]}),
        _page(3, "search", "Beta", 0, {"items": []}),
        _page(4, "search", "Delta", 0, {"items": [{"id": {"channelId": "UCd"}}]}),
        _page(5, "channels", "UCd", 0, {"error": {"code": 403}}, status=403),
        _page(6, "playlistItems", "UUa", 0, {"items": [{"contentDetails": {"videoId": v}} for v in ["v1", "v2", "v2"]], "nextPageToken": "x"}),
        _page(7, "playlistItems", "UUa", 1, {"items": [{"contentDetails": {"videoId": "v3"}}], "nextPageToken": "y"}),
        _page(8, "playlistItems", "UUa", 2, {"error": {"code": 429}}, status=429),
        _page(9, "playlistItems", "UUa", 3, {"items": [{"contentDetails": {"videoId": "v9"}}]}),
        _page(10, "playlistItems", "UUa", 1, '{"items": [', t=5),   # a later fetch cut short: page 1 now unusable
        _page(11, "videos", "v1,v2,v3", 0, {"items": [{"id": "v1"}, {"id": "v3"}]}),
        _page(12, "videos", "v4,v5", 1, {"error": {"code": 429}}, status=429),
    ], API_PAGES)
    channels = spark.createDataFrame([
        ("@alpha", "UCa", "Alpha", None, None, None), ("@beta", "UCb", "Beta", None, None, None),
        ("@gamma", "UCg", "Gamma", None, None, None), ("@delta", "UCd", "Delta", None, None, None),
    ], "channel_handle string, channel_id string, channel_name string, uploads_playlist_id string, country string, joined_at timestamp_ntz")
    status = {r.channel_handle: (r.found_channel_id, r.uploads_playlist_id, r.status)
              for r in extraction.resolve_uploads_playlist(channels, pages).collect()}
    assert status == {"@alpha": ("UCa", "UUa", "found"), "@beta": (None, None, "not_found"),
                      "@gamma": (None, None, "failed"), "@delta": ("UCd", None, "failed")}
    ups = sorted((r.pos, r.video_id) for r in extraction.latest_uploads(pages, 100).collect())
    assert ups == [(0, "v1"), (1, "v2"), (2, "v2")]
    assert sorted((r.pos, r.video_id) for r in extraction.latest_uploads(pages, 2).collect()) == [(0, "v1"), (1, "v2")]
    lost = sorted((r.page_id, r.video_id, r.reason) for r in extraction.lost_video_ids(pages).collect())
    assert lost == [(11, "v2", "no_item"), (12, "v4", "failed_batch"), (12, "v5", "failed_batch")]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["kpi_summary", "category_performance", "daily_timeline", "top_by_views",
                                  "quality_scan", "daily_channel_views", "video_history", "extract_channel_snapshots"])
def test_batch_plans_have_no_python(spark, name):
    plan = _plan(getattr(jobs, name)(spark, sf_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_date_filter_reaches_the_scan_and_month_partitions(spark):
    data = sf_dir("sf0.001")
    df = jobs.kpi_summary(spark, data, start_date="2024-05-01", end_date="2024-05-31")
    df.collect()
    pushed = [part.split("]")[0] for part in _plan(df).split("PushedFilters:")[1:]]
    assert any("GreaterThanOrEqual(published_at,2024-05-01" in p for p in pushed)
    written = jobs.write_core(spark, data)
    filtered = reports.filter_videos(written, "2024-05-01", "2024-05-31")
    plan = filtered._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(published_month" in plan
    every_month = {r.published_month for r in written.select("published_month").distinct().collect()}
    kept = {r.published_month for r in filtered.select("published_month").distinct().collect()}
    assert kept == {dt.date(2024, 5, 1)} and len(every_month) > 1
