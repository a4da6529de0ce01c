"""JSON snapshots loaded into staging and core, in one run and as a stream; runs that fail their quality gate."""

import datetime as dt
import json
import os

import pytest

from clipyard import jobs
from clipyard.config import new_work_dir
from clipyard.operators.quality import QualityGateFailed
from clipyard.plans import load, runs
from clipyard.plans.warehouse import Warehouse
from clipyard.schemas import SNAPSHOT_FILES, SNAPSHOT_VIDEOS, STAGING
from clipyard.sources.tables import read_table
from clipyard.streaming import jobs as stream
from tests.conftest import sf_dir

AS_OF = dt.datetime(2024, 6, 1, 0, 5)


def _record(i, **other):
    # A snapshot record made up for the test.
    return {"id": f"VID{i:08d}", "title": f"Guitar lesson {i}", "published_at": f"2024-05-{i + 1:02d}T08:00:00Z", "duration": "PT2M5S",
            "views": str(100 * i), "likes": "10", "comments": "0"} | other


def _land(folder):
    os.makedirs(f"{folder}/day")
    documents = {
        "one.json": {"channel_handle": "@one", "extraction_date": "2024-05-20T08:00:00", "total_videos": 4,
                     "videos": [_record(1), _record(2), _record(3, views="many"), _record(9)]},
        "two.json": [_record(4), _record(1, views="7")],
    }
    for age, (name, document) in enumerate(documents.items()):
        with open(f"{folder}/day/{name}", "w") as f:
            json.dump(document, f)
        os.utime(f"{folder}/day/{name}", (1716200000 + age, 1716200000 + age))
    with open(f"{folder}/day/cut.json", "w") as f:
        f.write('{"videos": [{"id"')  # deliberately cut short for the test
    return folder


WANT = [("VID00000001", "@one", 100, 125, False), ("VID00000002", "@one", 200, 125, False),
        ("VID00000004", None, 400, 125, False), ("VID00000009", "@one", 900, 125, True)]


def _core(df):
    return sorted((r.video_id, r.channel_handle, r.view_count, r.duration_seconds, r.is_trending) for r in df.collect())


def test_json_snapshots_reach_core(spark):
    folder = _land(new_work_dir(spark, "snapshots"))
    wh = Warehouse(spark, new_work_dir(spark, "snapshot-load"))
    result = load.load_snapshot_files(wh, folder, as_of=AS_OF)
    core = load.read_core(wh)
    assert _core(core) == WANT
    assert {(r.created_at, r.updated_at, r.loaded_at) for r in core.collect()} == {(AS_OF, AS_OF, AS_OF)}
    assert [os.path.basename(r.path) for r in wh.read("corrupt_files").collect()] == ["cut.json"]
    assert [(r.video_id, r.reason) for r in spark.read.parquet(result.quarantine_path).collect()] == [("VID00000003", "bad_count")]


def test_json_snapshots_as_a_stream(spark):
    folder = _land(new_work_dir(spark, "snapshots"))
    got = stream.incremental_load(spark, folder, spark.createDataFrame([], STAGING), new_work_dir(spark, "snapshot-stream"),
                                  AS_OF, files_per_trigger=1, source=stream.snapshot_stream)
    assert _core(got) == WANT


def test_a_failing_gate_stops_a_strict_run_and_is_stored(spark):
    nothing = spark.createDataFrame([], SNAPSHOT_VIDEOS)
    wh = Warehouse(spark, new_work_dir(spark, "strict"))
    assert load.run_load(wh, nothing, as_of=AS_OF).failed  # no rows at all fail the row counts
    with pytest.raises(QualityGateFailed):
        load.run_load(wh, nothing, as_of=AS_OF, strict=True)
    assert [wh.read_all("runs", "verdict string, run_at timestamp_ntz").distinct().first().verdict] == ["fail"]

    data = sf_dir("sf0.001")
    folder = new_work_dir(spark, "extract-run")
    with pytest.raises(QualityGateFailed):
        runs.run_extract_scan_cleanup(spark, read_table(spark, data, "channels"), jobs.pages(spark, data), spark.createDataFrame([], STAGING),
                                      spark.createDataFrame([], SNAPSHOT_FILES), folder, AS_OF, strict=True)
    stored = spark.read.parquet(f"{folder}/verdict").first()
    assert (stored.verdict, stored.run_at) == ("fail", AS_OF)
