"""JSON snapshot documents and what they tell about earlier data; every row here is made up for the tests."""

import datetime as dt
import json
import os
import re

import pytest
from pyspark.sql import functions as F

from clipyard import jobs
from clipyard.config import new_work_dir
from clipyard.functions.parsing import is_json
from clipyard.operators import ages, followups, records
from clipyard.operators.trending import flag_trending, trending_threshold
from clipyard.plans import load, trending_history
from clipyard.plans.replay import staged_with_first_run
from clipyard.plans.warehouse import Warehouse
from clipyard.schemas import CORE_COLUMNS, SNAPSHOT_DOCUMENTS, SNAPSHOT_VIDEOS, STAGING
from clipyard.sources.snapshots import snapshot_records, unreadable_documents
from clipyard.sources.tables import read_table
from clipyard.streaming import jobs as stream
from tests.conftest import sf_dir
from tests.oracle import  rows_of_spark

MAY = dt.datetime(2024, 5, 1)


def at(day, hour=0):
    return MAY + dt.timedelta(days=day - 1, hours=hour)


def record(spark, rows):
    """Snapshot records from (path, day landed, pos, id, views, title, published_at text)."""
    return spark.createDataFrame([
        {"snapshot_path": path, "landed_at": at(day), "pos": pos, "id": vid, "views": views, "title": title, "published_at": published,
         "duration": "PT1M", "channel_handle": "@one"} for path, day, pos, vid, views, title, published in rows], SNAPSHOT_VIDEOS)


@pytest.mark.parametrize("text, valid", [
    ('{"a":1}', True), (" \n[1, 2]\t", True), ("null", True), ('{"a":1,"a":2}', True), ("{'a':1}", False), ('{"a":1}] x', False),
    ('{"a":1} x', False), ('{"a":1}}', False), ("[1]]", False), ("1,2", False), ('1,"b":2', False), ('1}, {"a":2', False),
    ("", False), (" ", False), ("[1", False), ('{"a":NaN}', False), (None, False),
])
def test_json_is_judged_whole(spark, text, valid):
    assert spark.createDataFrame([(text,)], "t string").select(is_json(F.col("t"))).first()[0] is valid


def test_odd_fields_cost_nothing_else(spark):
    odd = {"id": "A", "title": {"text": "t"}, "views": 12, "likes": None, "statistics": 5, "snippet": {"tags": "one", "title": "kept"}}
    bodies = {
        "envelope": json.dumps({"channel_handle": "@c", "total_videos": "many", "videos": [odd, 7, {"id": "B"}]}, indent=2),
        "bare": json.dumps([{"id": "C", "views": "3"}]),
        "no array": '{"videos": {"id": "D"}}', "a number": "5", "empty": "", "left over": '[{"id": "E"}] ]', "cut": '[{"id": "F"}',
    }
    docs = spark.createDataFrame([(path, MAY, body) for path, body in bodies.items()], SNAPSHOT_DOCUMENTS)
    assert {r.path for r in unreadable_documents(docs).collect()} == {"no array", "a number", "empty", "left over", "cut"}
    got = [(r.snapshot_path, r.pos, r.channel_handle, r.id, r.title, r.views, r.likes, r.snippet and r.snippet.title)
           for r in snapshot_records(docs).orderBy("snapshot_path", "pos").collect()]
    assert got == [("bare", 0, None, "C", None, "3", None, None), ("envelope", 0, "@c", "A", '{"text":"t"}', "12", None, "kept"),
                   ("envelope", 1, "@c", None, None, None, None, None), ("envelope", 2, "@c", "B", None, None, None, None)]


def test_documents_load_once_and_as_a_stream(spark):
    data = sf_dir("sf0.01")
    docs, stage = read_table(spark, data, "snapshot_documents"), jobs.staging(spark, data)
    wh = Warehouse(spark, new_work_dir(spark, "documents"))
    load.load_snapshot_documents(wh, docs, stage, jobs.DOCUMENTS_AS_OF)
    core = load.read_core(wh).select(*CORE_COLUMNS, "created_at", "updated_at")
    before = rows_of_spark(core)
    known = {r.video_id for r in stage.collect()}
    assert len({row[0] for row in before}) == len(before) > len(known)
    assert all((row[-2] is None) == (row[0] in known) and row[-1] == jobs.DOCUMENTS_AS_OF for row in before)
    load.load_snapshot_documents(wh, docs, stage, jobs.DOCUMENTS_AS_OF)
    assert rows_of_spark(load.read_core(wh).select(*CORE_COLUMNS, "created_at", "updated_at")) == before

    folder = new_work_dir(spark, "documents-landed")
    os.makedirs(folder)
    for i, doc in enumerate(docs.orderBy("landed_at", "path").collect()):
        with open(f"{folder}/{i:05d}.json", "w") as f:
            f.write(doc.body)
        os.utime(f"{folder}/{i:05d}.json", (1_717_200_000 + i, 1_717_200_000 + i))
    streamed = stream.incremental_load(spark, folder, stage, new_work_dir(spark, "documents-stream"), jobs.DOCUMENTS_AS_OF,
                                       files_per_trigger=6, source=stream.snapshot_stream)
    assert rows_of_spark(streamed) == rows_of_spark(core.select(*CORE_COLUMNS))


def test_repairs_come_from_the_next_later_file(spark):
    ok = "2024-04-01T00:00:00Z"
    raw = record(spark, [
        ("b", 2, 0, "V", "n/a", "t", ok), ("b", 2, 1, "V", "5", "t", ok),      # accepted in the same file: no repair
        ("c", 2, 3, "V", "6", "t", ok), ("c", 2, 2, "V", "7", "t", ok),        # same time, greater path: the smaller position repairs
        ("a", 2, 0, "V", "8", "t", ok), ("d", 4, 0, "V", "9", "t", ok),        # same time, smaller path: earlier
        ("a", 1, 0, "W", "1", "t", "unknown"), ("b", 2, 2, "W", "x", "t", ok), ("d", 4, 1, "W", "1", "t", ok),
        ("d", 4, 2, "X", "x", "t", ok), ("a", 1, 1, "X", "1", "t", ok),        # nothing later
        ("a", 1, 2, "Y", "1", None, ok), ("d", 4, 3, "Y", "1", "t", ok),       # a missing title is not repaired
        ("a", 1, 3, "v", "x", "t", ok), ("a", 1, 4, None, "x", "t", ok),       # other ids, and none
    ])
    cast = records.cast_records(raw)
    repaired = followups.repaired_records(cast)
    assert sorted(tuple(r) for r in repaired.collect()) == [
        ("a", 0, "W", "bad_published_at", "d", 1, 72.0), ("b", 0, "V", "bad_count", "c", 2, 0.0), ("b", 2, "W", "bad_count", "d", 1, 48.0)]
    assert sorted(tuple(r) for r in followups.repair_totals(cast, repaired).collect()) == [("bad_count", 4, 2, 2), ("bad_published_at", 1, 1, 1)]


def test_withdrawn_videos_by_channel(spark):
    listed = record(spark, [("f", 1, 0, "A", "1", "t", "2024-03-10T00:00:00Z"), ("f", 1, 1, "B", "1", "t", "2024-03-20T00:00:00Z"),
                            ("f", 1, 2, "C", "n/a", "t", "2024-03-01T00:00:00Z")])   # rejected: listed, but sets no horizon
    stage = spark.createDataFrame([(vid, handle, "t", when, "PT1M", 5, 0, 0) for vid, handle, when in [
        ("A", "@one", at(-40)), ("gone", "@one", dt.datetime(2024, 3, 15)), ("edge", "@one", dt.datetime(2024, 3, 10)),
        ("C", "@one", dt.datetime(2024, 4, 1)), ("older", "@one", dt.datetime(2024, 3, 9)), ("b", "@one", dt.datetime(2024, 3, 21)),
        ("other", "@two", dt.datetime(2024, 4, 1)), ("B", "@One", dt.datetime(2024, 4, 1)), ("none", None, dt.datetime(2024, 4, 1)),
        ("undated", "@one", None)]], STAGING)
    bare = record(spark, [("g", 1, 0, "none", "1", "t", "2020-01-01T00:00:00Z")]).withColumn("channel_handle", F.lit(None).cast("string"))
    both = listed.unionByName(bare)
    got = followups.withdrawn_videos(stage, both, records.cast_records(both))
    assert sorted(r.video_id for r in got.collect()) == ["b", "gone"]


def test_views_by_age_take_each_video_once(spark):
    born = "2024-05-02T00:00:00Z"
    rows = [("a", 1, 0, "A", "1", "t", born),                                            # before publication
            ("b", 2, 0, "A", "10", "t", born), ("b2", 2, 1, "A", "20", "t", born),       # same age: the later file counts
            ("b", 2, 1, "B", "40", "t", born), ("b", 2, 2, "C", "31", "React", born), ("c", 3, 0, "A", "50", "t", born),
            ("c", 3, 1, "B", "60", "t", born), ("c", 3, 2, "D", "-7", "t", born)]
    by_age = ages.last_record_by_age(records.cast_records(record(spark, rows)).filter("reason is null")).checkpoint()
    assert sorted(tuple(r) for r in ages.views_by_age(by_age).collect()) == [
        ("Entertainment", 0, 2, 30.0, 30.0), ("Entertainment", 1, 3, pytest.approx(103 / 3), 50.0), ("Reaction", 0, 1, 31.0, 31.0)]


def test_trending_history_equals_runs_one_after_another(spark):
    stage = spark.createDataFrame([(f"S{i}", "@one", "t", at(-20 + i), "PT1M", 100 * i, 0, 0) for i in range(12)]
                                  + [("undated", "@one", "t", None, "PT1M", 5000, 0, 0), ("blank", "@one", "t", at(1), "PT1M", None, 0, 0)], STAGING)
    rows = [(f"f{day}", day, i, f"N{day}-{i}", str(views), "t", f"2024-05-{day:02d}T00:00:00Z")
            for day, many in {2: [1100, 1100], 3: [900], 5: [4000, 3000, 2000, 1000], 12: [7], 13: []}.items() for i, views in enumerate(many)]
    raw = record(spark, rows + [("again", 13, 0, "S1", "9999", "t", "2024-05-01T00:00:00Z")])
    got = sorted((tuple(r) for r in trending_history.trending_history(raw, stage).collect()), key=str)

    staged = staged_with_first_run(raw, stage).cache()
    want, trending = [], set()
    for run, day in enumerate([2, 3, 5, 12, 13], 1):
        run_at = at(day + 1) + dt.timedelta(minutes=5)
        now = staged.filter(f"first_run <= {run}")
        threshold = trending_threshold(now, run_at).first().threshold
        flagged = {r.video_id for r in flag_trending(now, run_at).filter("is_trending").collect()}
        changes = [(v, "entered") for v in flagged - trending] + [(v, "left") for v in trending - flagged]
        want += [(run_at, threshold, v, change) for v, change in changes or [(None, None)]]
        trending = flagged
    assert got == sorted(want, key=str)
    assert {"left", "entered", None} == {row[3] for row in got}


def test_accounts_add_up_to_the_rows_staged(spark):
    data = sf_dir("sf0.01")
    accounts = jobs.extract_and_load(spark, data).collect()
    known = {r.video_id for r in jobs.staging(spark, data).collect()}
    extracted = jobs.extract_channel_snapshots(spark, data)
    listed = {(r.channel_handle, r.pos): r for r in extracted.collect()}
    first = {}
    for (handle, _), r in sorted(listed.items()):
        if re.match(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", r.published_at) and r.view_count.strip().lstrip("+-").isdigit():
            first.setdefault(r.video_id, handle)
    for row in accounts:
        assert row.rejected + row.new_videos <= row.extracted <= row.listed
        assert row.extracted == sum(1 for handle, _ in listed if handle == row.channel_handle)
        assert row.new_videos == sum(1 for vid, handle in first.items() if handle == row.channel_handle and vid not in known)
    assert sum(row.new_videos for row in accounts) > 0
