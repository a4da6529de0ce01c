"""Publishing, exporting, comparing, forecasting and alerting; the small rows here are made up for the tests."""

import csv
import datetime as dt
import glob
import math
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clipyard import jobs
from clipyard.config import new_work_dir
from clipyard.operators import drivers, quality, records, scorecard
from clipyard.operators.enrich import enrich
from clipyard.plans import export, publish
from clipyard.plans.warehouse import Warehouse
from clipyard.schemas import CORE_COLUMNS, CORE_SCHEMA, SNAPSHOT_VIDEOS, STAGING
from clipyard.streaming import alerts
from tests.conftest import sf_dir
from tests.oracle import rows_of_spark

MAY = dt.datetime(2024, 5, 1)


def at(day, hour=0):
    return MAY + dt.timedelta(days=day - 1, hours=hour)


def snapshot(spark, rows):
    """Records from (path, day landed, day observed, id, views, channel)."""
    return spark.createDataFrame([
        {"snapshot_path": path, "landed_at": at(landed), "extraction_date": at(seen).isoformat(), "pos": 0, "id": vid, "views": views,
         "title": f"title {path}", "published_at": "2024-05-01T00:00:00Z", "duration": "PT1M", "channel_handle": channel}
        for path, landed, seen, vid, views, channel in rows], SNAPSHOT_VIDEOS)


def stage_row(vid, views=5, channel="@old", title="staged"):
    return (vid, channel, title, MAY, "PT2M", views, 1, 1)


def test_current_core_has_the_newest_values(spark):
    a, b, c, d = ("AAAAAAAAAAA", "BBBBBBBBBBB", "CCCCCCCCCCC", "DDDDDDDDDDD")
    rows = snapshot(spark, [("a1", 2, 2, a, "10", "@new"), ("a3", 3, 3, a, "30", None), ("late", 9, 1, a, "1", "@late"),
                            ("b", 2, 2, b, "20", None), ("d", 2, 2, d, "-4", "@new")])
    stage = spark.createDataFrame([stage_row(a), stage_row(b), stage_row(c), stage_row("short")], STAGING)
    wh = Warehouse(spark, new_work_dir(spark, "publish"))
    accepted = records.accepted_records(rows)
    assert publish.publish_core(wh, accepted, stage)
    got = {r.video_id: (r.view_count, r.channel_handle, r.title) for r in publish.read_published(wh).collect()}
    assert got == {a: (30, "@new", "title a3"), b: (20, "@old", "title b"), c: (5, "@old", "staged")}
    held = {r.video_id: r.rules for r in wh.read("held_back").collect()}
    assert held == {d: ["R10"], "short": ["R13", "R14"]}

    # The same input publishes nothing new, and an input without a good row leaves the published core.
    assert publish.publish_core(wh, accepted, stage) and wh.versions("published") == [1]
    assert not publish.publish_core(wh, accepted.limit(0), stage.filter("video_id = 'short'"))
    assert {r.video_id for r in publish.read_published(wh).collect()} == {a, b, c}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_published_and_held_back_rows_are_all_videos(spark, scale):
    data = sf_dir(scale)
    current = publish.current_staging(jobs.accepted_records(spark, data), jobs.staging(spark, data)).checkpoint()
    known = jobs.staging(spark, data).select("video_id").union(jobs.accepted_records(spark, data).select("video_id")).distinct()
    assert current.count() == known.count()
    broken = quality.failed_rows(enrich(current)).filter("level = 'fail'").select("video_id").distinct()
    kept = current.filter("video_id is not null").join(broken, "video_id", "left_anti")
    assert rows_of_spark(jobs.publish_current_core(spark, data)) == rows_of_spark(enrich(kept).select(*CORE_COLUMNS))


def core_row(vid, title, views, rate, trending=True, published=MAY):
    row = dict.fromkeys(CORE_COLUMNS)
    row.update(video_id=vid, title=title, view_count=views, like_count=-5, engagement_rate=rate, is_trending=trending,
               published_at=published, content_category="Entertainment")
    return row


def test_exported_titles_come_back_whole(spark, monkeypatch):
    from decimal import Decimal

    titles = ["plain", 'say "hi", then', '"', "back\\slash\\", '\\"', " edges ", "two\nlines", "win\r\nlines", "old\rmac", "\U0001F600 é", "", None,
              "#start", ",", "\t", "'", "\n", '""', "null", " "]
    core = spark.createDataFrame([core_row(f"{i:03d}", t, 1234567 - i, Decimal("0.50")) for i, t in enumerate(titles)], CORE_SCHEMA)
    monkeypatch.setattr(export, "FILE_ROWS", 3)
    folder = new_work_dir(spark, "export")
    rows = export.export_report(core, folder, k=15).orderBy("section", "position").collect()
    assert [r.title for r in rows if r.section == "top"] == titles[:15]
    assert [r.title for r in rows if r.section == "trending"] == titles
    assert [r.position for r in rows] == [*range(1, 16), *range(1, len(titles) + 1)]
    assert rows[0][3:] == ("1,234,567", "-5", None, "0.50%", "Entertainment")
    assert rows[15][3:] == ("1,234,567", None, None, "0.50%", "Entertainment")
    for section, header in (("top", ["Title", "Views", "Likes", "Comments", "Engagement %", "Category"]),
                            ("trending", ["Title", "Views", "Engagement %", "Category"])):
        for path in glob.glob(os.path.join(folder, section, "*.csv")):
            with open(path, newline="") as f:
                assert next(csv.reader(f)) == header
    assert export.export_report(core.limit(0), new_work_dir(spark, "export")).count() == 0


def test_scorecard_compares_with_the_ten_before(spark):
    rows = [(f"v{i:02d}", "@c", at(1 + i // 5, i % 5), (i * 7) % 13) for i in range(30)] + [("x", "@d", MAY, 1)]
    df = spark.createDataFrame(rows, "video_id string, channel_handle string, published_at timestamp_ntz, views_at_age long")
    got = {r.video_id: (r.compared, r["rank"]) for r in scorecard.upload_scorecard(df).collect()}
    for i, row in enumerate(rows[:30]):
        before = rows[max(0, i - 10):i]
        assert got[row[0]] == (len(before), 1 + sum(b[3] > row[3] for b in before))
    assert got["x"] == (0, 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_drivers_solve_the_whole_regression(spark, scale):
    core = jobs.report_core(spark, sf_dir(scale))
    got = {(r.factor, r.level): (r.videos, r.multiplier) for r in drivers.view_drivers(core).collect()}
    rows = core.filter("view_count >= 0 and published_at is not null and channel_handle is not null").collect()
    names, data = {}, []
    for r in rows:
        data.append([names.setdefault(x, len(names)) for x in (
            ("category", r.content_category), ("length", r.video_length_category), ("weekday", r.published_at.strftime("%A")), ("channel", r.channel_handle))])
    x = np.zeros((len(rows), len(names) + 1))
    x[:, -1] = 1
    for i, places in enumerate(data):
        x[i, places] = 1
    y = np.log1p([r.view_count for r in rows])
    want = np.linalg.solve(x.T @ x + np.diag([1.0] * len(names) + [0.0]), x.T @ y)
    assert got.keys() == names.keys()
    for name, i in names.items():
        assert got[name][0] == x[:, i].sum() and math.isclose(got[name][1], math.exp(want[i]), rel_tol=1e-9)
    sums = defaultdict(float)
    for (factor, _), (_, multiplier) in got.items():
        sums[factor] += math.log(multiplier)
    assert all(abs(s) < 1e-6 for s in sums.values())
    assert drivers.view_drivers(core.limit(0)).count() == 0


def test_forecasts_halve_the_error_and_ignore_later_records(spark):
    from clipyard.operators import forecast

    observed = jobs.stated_views(spark, sf_dir("sf0.1")).checkpoint()
    made = forecast.view_forecast(observed).checkpoint()
    assert made.filter("forecast_views < last_views").count() == 0
    assert rows_of_spark(forecast.view_forecast(observed.filter(F.col("landed_at") < F.lit("2024-05-24").cast("timestamp_ntz")))) == rows_of_spark(made)
    target = F.lit("2024-05-31").cast("timestamp_ntz")
    away = F.abs(F.timestamp_diff("SECOND", target, F.col("observed_at")))
    actual = observed.filter(away <= 86400).groupBy("video_id").agg(F.min(F.struct(away, "view_count"))["view_count"].alias("actual"))
    rows = made.join(actual, "video_id").collect()
    errors = [np.median([abs(math.log((r[c] + 1) / (r.actual + 1))) for r in rows]) for c in ("forecast_views", "last_views")]
    assert len(rows) >= 100 and errors[0] <= errors[1] / 2, errors


def test_late_files_correct_alerts_and_restarts_repeat_none(spark):
    a, b = "AAAAAAAAAAA", "BBBBBBBBBBB"
    files = [[("a1", 2, 2, a, "500", "@c"), ("b1", 2, 2, b, "2000", "@c")],
             [("a4", 4, 4, a, "20000", "@c"), ("b4", 4, 4, b, "9000", "@c")],
             [("a3", 5, 3, a, "1500", "@c"), ("b0", 5, 1, b, "7", "@c")],     # late: 1,000 was passed earlier, and b was watched from 7 on
             [("a0", 6, 1, a, "3000", "@c")],                                 # later still: 1,000 was passed before watching began
             [("a4", 4, 4, a, "20000", "@c"), ("a7", 7, 7, a, "900", "@c"), ("a8", 8, 8, a, "30000", "@c")]]
    landing, work = new_work_dir(spark, "alerts-landing"), new_work_dir(spark, "alerts")
    want = [
        set(),
        {(a, 1000, at(4), 20000, at(2), 500), (a, 10000, at(4), 20000, at(2), 500)},
        {(a, 1000, at(3), 1500, at(2), 500), (a, 10000, at(4), 20000, at(3), 1500), (b, 1000, at(2), 2000, at(1), 7)},
        {(a, 10000, at(4), 20000, at(3), 1500), (b, 1000, at(2), 2000, at(1), 7)},
    ]
    for rows, alerted in zip(files, [*want, want[-1]]):
        snapshot(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        # Every run is a restart on the same work folder.
        got = alerts.milestone_alerts(spark, landing, work)
        assert {tuple(r) for r in got.collect()} == alerted
