"""Odd but accepted inputs: late files, mistyped page fields, endless durations, loads without a good record."""

import datetime as dt
import json
import os
import uuid

from pyspark.sql import functions as F

from clipyard.config import new_work_dir
from clipyard.functions import durations, parsing
from clipyard.operators import extraction
from clipyard.plans import load
from clipyard.plans.warehouse import Warehouse
from clipyard.schemas import SNAPSHOT_VIDEOS, STAGING
from clipyard.sources import api_pages
from clipyard.streaming.jobs import record_stream


def _records(spark, **fields):
    names = [f.name for f in SNAPSHOT_VIDEOS.fields] if hasattr(SNAPSHOT_VIDEOS, "fields") else spark.createDataFrame([], SNAPSHOT_VIDEOS).columns
    return spark.createDataFrame([tuple(fields.get(n) for n in names)], SNAPSHOT_VIDEOS)


def test_stream_reads_files_stamped_long_before_the_newest(spark, tmp_path):
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    landing.mkdir()

    def land(name, days_ago):
        folder = str(tmp_path / uuid.uuid4().hex)
        _records(spark, snapshot_path=name, pos=0, landed_at=dt.datetime(2024, 5, 1)).coalesce(1).write.parquet(folder)
        part = next(f for f in os.listdir(folder) if f.startswith("part-") and f.endswith(".parquet"))
        target = landing / f"{name}.parquet"
        os.rename(f"{folder}/{part}", target)
        stamp = dt.datetime.now().timestamp() - 86400 * days_ago
        os.utime(target, (stamp, stamp))

    def run():
        query = record_stream(spark, str(landing)).select("snapshot_path").writeStream.format("parquet").option(
            "checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start(out)
        query.awaitTermination()
        return {r[0] for r in spark.read.parquet(out).collect()}

    land("new", 0)
    assert run() == {"new"}
    land("late", 15)  # after a restart, and 15 days older than what has been read
    assert run() == {"new", "late"}


def test_pages_keep_good_items_beside_odd_fields(spark):
    # Page bodies made up for this test.
    body = json.dumps({"items": [{"id": "a", "snippet": {"title": "A", "tags": "no list"}}, {"id": "b", "snippet": {"title": "B", "tags": ["x"]}}]})
    bodies = [body, body + " left over", "{}", "", "{\"items\": [", None, "{\"error\": {\"code\": \"forbidden\"}}"]
    pages = spark.createDataFrame(
        [(i, "videos", "a,b,c", 0, dt.datetime(2024, 5, 1), 200, b) for i, b in enumerate(bodies)],
        "page_id long, kind string, request_key string, page_no int, fetched_at timestamp_ntz, http_status int, body string")
    seen = {r.page_id: r for r in api_pages.with_body(pages, "videos").collect()}
    assert [seen[i].usable for i in range(7)] == [True, False, True, False, False, False, True]
    assert [(x.id, x.snippet.title, x.snippet.tags) for x in seen[0].parsed["items"]] == [("a", "A", None), ("b", "B", ["x"])]
    flat = extraction.flatten_video_pages(pages.where("page_id = 0"))
    assert flat.count() == 2


def test_durations_beyond_any_number(spark):
    df = spark.createDataFrame([("PT99999999999999999H",), ("PT1M",)], "d string")
    assert [r[0] for r in df.select(durations.duration_seconds(F.col("d"))).collect()] == [0, 60]


def test_long_whole_numbers_are_whole_numbers(spark):
    df = spark.createDataFrame([("1" * 25,), ("12.5",), (None,)], "t string")
    assert [r[0] for r in df.select(parsing.count_is_valid(F.col("t"))).collect()] == [True, False, None]


def test_first_load_without_an_accepted_record(spark):
    wh = Warehouse(spark, new_work_dir(spark, "rejects"))
    bad = _records(spark, snapshot_path="p", pos=0, landed_at=dt.datetime(2024, 5, 1), id="abcdefghijk", views="n/a", published_at="unknown")
    load.run_load(wh, bad, spark.createDataFrame([], STAGING))
    assert load.read_core(wh).count() == 0
