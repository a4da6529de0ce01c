"""The closed-form replay equals running the daily loads one landing day at a time."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clipyard.config import new_work_dir
from clipyard.plans import load, replay
from clipyard.plans.warehouse import Warehouse
from clipyard.sources.tables import read_table
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def sequential(spark):
    """Run one load per landing date into one warehouse; keep each run's report and new ids."""
    data = sf_dir("sf0.001")
    raw = read_table(spark, data, "snapshot_videos")
    stage = read_table(spark, data, "video_stage")
    days = sorted(r[0] for r in raw.select(F.to_date("landed_at")).distinct().collect())
    wh = Warehouse(spark, new_work_dir(spark, "replay-test"))
    reports, created, seen = [], {}, set()
    for day in days:
        run_at = dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1, minutes=5)
        result = load.run_load(wh, raw.filter(F.to_date("landed_at") == F.lit(day)), stage, run_at)
        for r in spark.read.parquet(result.quality_path).collect():
            reports.append((run_at, r.rule, r.violations, r.outcome))
        ids = {r.video_id for r in load.read_core(wh).select("video_id").collect()}
        for i in ids - seen:
            created[i] = run_at
        seen |= ids
    first_ids = {r.video_id for r in stage.select("video_id").collect()}
    stamps = {(r.video_id, r.created_at, r.updated_at) for r in load.read_core(wh).collect()}
    return reports, created, first_ids, run_at, stamps


def test_quality_history_matches_sequential_runs(spark, sequential):
    reports, *_ = sequential
    got = replay.quality_history(read_table(spark, sf_dir("sf0.001"), "snapshot_videos"),
                                 read_table(spark, sf_dir("sf0.001"), "video_stage"))
    got_rows = {(r.run_at, r.rule): (r.violations, r.outcome) for r in got.collect()}
    want = {(t, rule): (v, o) for t, rule, v, o in reports}
    assert got_rows == want
    # change is the difference to the previous run of the same rule
    by_rule = {}
    for r in sorted(got.collect(), key=lambda r: (r.rule, r.run_at)):
        prev = by_rule.get(r.rule)
        assert r.change == (None if prev is None else r.violations - prev)
        by_rule[r.rule] = r.violations


def test_audit_stamps_match_sequential_runs(spark, sequential):
    _, created, first_ids, last_run, stamps = sequential
    got = replay.audit_stamps(read_table(spark, sf_dir("sf0.001"), "snapshot_videos"),
                              read_table(spark, sf_dir("sf0.001"), "video_stage")).collect()
    assert len(got) == len(created)
    assert {(r.video_id, r.created_at, r.updated_at) for r in got} == stamps
    for r in got:
        assert r.updated_at == last_run and r.loaded_at == last_run
        if r.video_id in first_ids:
            assert r.created_at is None
        else:
            assert r.created_at == created[r.video_id]
