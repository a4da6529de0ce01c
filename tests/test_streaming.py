"""Streaming jobs end with the same result as their batch forms, also after a restart."""

import calendar
import os

import pytest
from pyspark.sql import functions as F

from clipyard import jobs
from clipyard.config import new_work_dir
from clipyard.operators import records
from clipyard.plans import load
from clipyard.sources.tables import read_table
from clipyard.streaming import jobs as stream
from tests.conftest import sf_dir
from tests.oracle import assert_same, duck, rows_of_spark

SCALE = "sf0.001"


def _land(spark, data, root):
    """Write each landing day's records as its own file, stamped with its landing day."""
    raw = read_table(spark, data, "snapshot_videos")
    days = sorted(r[0] for r in raw.select(F.to_date("landed_at")).distinct().collect())
    os.makedirs(root, exist_ok=True)
    for i, day in enumerate(days):
        part = f"{root}/_tmp_{i}"
        raw.filter(F.to_date("landed_at") == F.lit(day)).coalesce(1).write.parquet(part)
        src = [p for p in os.listdir(part) if p.endswith(".parquet")][0]
        target = f"{root}/{day.isoformat()}.parquet"
        os.rename(f"{part}/{src}", target)
        stamp = calendar.timegm(day.timetuple())
        os.utime(target, (stamp, stamp))
    return root


@pytest.fixture(scope="module")
def landing(spark):
    root = new_work_dir(spark, "landing-test")
    files = _land(spark, sf_dir(SCALE), f"{root}/files")
    return files


def test_dedup_equals_first_seen(spark, landing):
    got = stream.dedup_records(spark, landing, new_work_dir(spark, "dedup-test"), files_per_trigger=3)
    want = records.first_seen(jobs.accepted_records(spark, sf_dir(SCALE))).select(
        "video_id", "snapshot_path", "pos", "landed_at")
    assert rows_of_spark(got) == rows_of_spark(want)


def test_dedup_restart_passes_nothing_new(spark, landing):
    work = new_work_dir(spark, "dedup-restart")
    first = stream.dedup_records(spark, landing, work, files_per_trigger=5).count()
    again = stream.dedup_records(spark, landing, work, files_per_trigger=5).count()
    assert first == again


def test_landing_monitor_equals_batch(spark, landing):
    got = stream.landing_monitor(spark, landing, new_work_dir(spark, "monitor-test"), files_per_trigger=7)
    assert_same(got, duck(sf_dir(SCALE)), records.LANDING_MONITOR_SQL)


def test_incremental_load_equals_daily_load(spark, landing):
    stage = read_table(spark, sf_dir(SCALE), "video_stage")
    work = new_work_dir(spark, "incremental-test")
    got = stream.incremental_load(spark, landing, stage, work, files_per_trigger=10)
    assert_same(got, duck(sf_dir(SCALE)), load.DAILY_LOAD_SQL)
    # A restart over the same folders processes nothing new and changes nothing.
    again = stream.incremental_load(spark, landing, stage, work, files_per_trigger=10)
    assert rows_of_spark(again) == rows_of_spark(got)
