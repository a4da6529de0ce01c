"""The counts that load runs keep give the same report and threshold as a scan of whole tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clipyard.config import new_work_dir
from clipyard.operators import quality, trending
from clipyard.plans import load, tallies
from clipyard.plans.warehouse import Warehouse
from clipyard.schemas import CORE_COLUMNS, SNAPSHOT_VIDEOS, STAGING

START = dt.datetime(2024, 5, 2)


def _staged(spark, videos):
    return spark.createDataFrame([(f"video{i:06d}", "@c", "A title", at, "PT5M", views, 1, 1) for i, (at, views) in enumerate(videos)], STAGING)


def _landed(spark, videos, landed_at):
    names = SNAPSHOT_VIDEOS.fieldNames()
    rows = []
    for pos, (video_id, published_at, views, likes) in enumerate(videos):
        row = {"snapshot_path": f"{landed_at}.json", "landed_at": landed_at, "channel_handle": "@c", "pos": pos, "id": video_id, "title": "A title",
               "published_at": published_at, "duration": "PT5M", "views": views, "likes": likes, "comments": "0"}
        rows.append(tuple(row.get(name) for name in names))
    return spark.createDataFrame(rows, SNAPSHOT_VIDEOS)


@pytest.mark.parametrize("views", [
    [5], [5, 9], [7] * 30, list(range(25)), [-4, 0, None, 3, 2**62, 2**62 + 1], [10**9 + i for i in range(40)], [],
])
def test_threshold_from_a_histogram_is_exact(spark, views):
    minute = dt.timedelta(minutes=1)
    # Videos from the window's first midnight and before it do not count; their views would move the threshold.
    stage = _staged(spark, [(START, 10**6), (START - minute, 10**7), (None, 10**8), *[(START + minute * (1 + 700 * i), v) for i, v in enumerate(views)]])
    expected = trending.trending_bars(stage).first()["bar"]
    assert trending.bar_from_histogram(trending.view_histogram(stage), stage) == expected


def test_runs_report_what_a_scan_of_all_rows_would(spark):
    wh = Warehouse(spark, new_work_dir(spark, "tallies"))
    # Made-up rows: a repeated id, missing and negative counts, and videos that are published after the first run only.
    odd = _staged(spark, [(START, 10), (START + dt.timedelta(days=9), None), (None, -3), (START + dt.timedelta(days=40), 50)])
    odd = odd.union(odd.limit(1)).union(odd.limit(1).withColumn("video_id", F.lit(None).cast("string")))
    batches = [
        [("aaaaaaaaaaa", "2024-05-20T10:00:00Z", "100", "500"), ("short", "2024-05-21T10:00:00Z", "70", "1")],
        [],
        [("bbbbbbbbbbb", "2024-06-10T10:00:00Z", "900", "5"), ("aaaaaaaaaaa", "2024-05-20T10:00:00Z", "100", "500")],
    ]
    early = []
    for day, batch in enumerate(batches):
        as_of = dt.datetime(2024, 6, 1 + 6 * day, 0, 5)
        result = load.run_load(wh, _landed(spark, batch, as_of), odd, as_of)
        stage = load.read_staging(wh)
        core = load.read_core(wh).select(*CORE_COLUMNS)
        expected = {tuple(r) for r in quality.quality_report(core, stage, as_of).collect()}
        stored = spark.read.parquet(result.quality_path).drop("as_of")
        assert {tuple(r) for r in stored.collect()} == expected
        early.append({r.rule: r.violations for r in stored.collect()}["R17"])
        assert wh.read("thresholds").first()["bar"] == trending.trending_bars(stage, as_of).first()["bar"]
    assert early == [1, 1, 0]


def test_a_run_that_died_before_counting_is_made_up_for(spark):
    wh = Warehouse(spark, new_work_dir(spark, "tallies"))
    as_of = dt.datetime(2024, 6, 1, 0, 5)
    first = _landed(spark, [("aaaaaaaaaaa", "2024-05-20T10:00:00Z", "100", "5")], as_of)
    load.append_staging(wh, first, _staged(spark, [(START, 10)]), as_of)
    load.append_core(wh)  # and no more: the run ends here
    load.run_load(wh, _landed(spark, [("bbbbbbbbbbb", "2024-05-20T10:00:00Z", "300", "5")], as_of), as_of=as_of)
    tallies.count_new(wh, "core")  # nothing is counted twice
    counts = {r.rule: r.violations for r in tallies.quality_report(wh, "core", as_of).collect()}
    assert counts["R1"] == counts["R22"] == 3
