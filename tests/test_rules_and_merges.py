"""Planted defects fire their rules; merges insert, keep and overwrite as they should."""

import datetime as dt

from pyspark.sql import functions as F

from clipyard.config import new_work_dir
from clipyard.operators import enrich, quality, records
from clipyard.plans import load
from clipyard.plans.warehouse import Warehouse
from clipyard.schemas import STAGING, SNAPSHOT_VIDEOS

AS_OF = dt.datetime(2024, 6, 1, 0, 5)
GOOD = ("aB3dE5gH7jK", "@chan", "A fine title", dt.datetime(2024, 5, 20, 10), "PT4M13S", 1000, 50, 5)


def _stage(spark, rows):
    return spark.createDataFrame(rows, STAGING)


def _row(**change):
    names = ["video_id", "channel_handle", "title", "published_at", "duration", "view_count", "like_count", "comment_count"]
    base = dict(zip(names, GOOD))
    base.update(change)
    return tuple(base[n] for n in names)


def test_planted_defects_fire_their_rules(spark):
    # Each row is made up for the test and breaks one rule (or, where noted, two).
    rows = [
        _row(video_id="aaaaaaaaaa1"),
        _row(video_id=None),                                   # R2, R23
        _row(video_id="bbbbbbbbbb2", title=None),             # R3
        _row(video_id="ccccccccccc", published_at=None),      # R4
        _row(video_id="ddddddddddd", view_count=None),        # R5, R25
        _row(video_id="eeeeeeeeeee"), _row(video_id="eeeeeeeeeee"),  # R6, R24
        _row(video_id="fffffffffff", view_count=-5),          # R10, R20
        _row(video_id="ggggggggggg", like_count=-1),          # R11
        _row(video_id="hhhhhhhhhhh", comment_count=-1),       # R12
        _row(video_id="iiiiiiiiiiix"),                        # R13, R14
        _row(video_id="!jjjjjjjjjj"),                         # R14
        _row(video_id="kkkkkkkkkkk", title=""),               # R15
        _row(video_id="lllllllllll", title="x" * 201),        # R16 (warn)
        _row(video_id="mmmmmmmmmmm", published_at=AS_OF + dt.timedelta(days=1)),   # R17
        _row(video_id="nnnnnnnnnnn", published_at=dt.datetime(2004, 12, 31)),      # R18
        _row(video_id="ooooooooooo", like_count=2000),        # R20 (warn)
        _row(video_id="ppppppppppp", duration="P1DT2H"),      # R21
    ]
    stage = _stage(spark, rows)
    core = enrich.enrich(stage, AS_OF)
    stale = core.withColumn(
        "loaded_at",
        F.when(F.col("video_id") == "aaaaaaaaaa1", F.lit("2024-05-29 00:00:00").cast("timestamp_ntz"))
        .when(F.col("video_id") == "bbbbbbbbbb2", F.lit("2024-05-30 12:00:00").cast("timestamp_ntz"))
        .otherwise(F.col("loaded_at")),
    )
    report = {r.rule: (r.violations, r.outcome) for r in quality.quality_report(stale, stage, AS_OF).collect()}
    expected = {
        "R1": (18, "pass"), "R2": (1, "fail"), "R3": (1, "fail"), "R4": (1, "fail"), "R5": (1, "fail"),
        "R6": (1, "fail"), "R7": (0, "pass"), "R8": (0, "pass"), "R9": (0, "pass"),
        "R10": (1, "fail"), "R11": (1, "fail"), "R12": (1, "fail"), "R13": (1, "fail"), "R14": (2, "fail"),
        "R15": (1, "fail"), "R16": (1, "warn"), "R17": (1, "fail"), "R18": (1, "fail"),
        "R19": (2, "fail"), "R20": (2, "warn"), "R21": (1, "fail"),
        "R22": (18, "pass"), "R23": (1, "fail"), "R24": (1, "fail"), "R25": (1, "fail"),
    }
    assert report == expected
    gate = quality.quality_gate(quality.quality_report(stale, stage, AS_OF)).first()
    assert gate.verdict == "fail" and gate.warned_rules == 2
    fails = {(r.video_id, r.rule, r.level) for r in quality.failed_rows(stale, AS_OF).collect()}
    assert ("aaaaaaaaaa1", "R19", "fail") in fails and ("bbbbbbbbbb2", "R19", "warn") in fails
    assert ("lllllllllll", "R16", "warn") in fails and ("iiiiiiiiiiix", "R13", "fail") in fails
    assert not any(v == "eeeeeeeeeee" for v, _, _ in fails)


def test_row_count_levels(spark):
    empty = _stage(spark, [])
    report = {r.rule: r.outcome for r in quality.quality_report(enrich.enrich(empty, AS_OF), empty, AS_OF).collect()}
    assert report["R1"] == "fail" and report["R22"] == "fail"
    few = _stage(spark, [_row(video_id=f"v{i:010d}") for i in range(9)])
    report = {r.rule: r.outcome for r in quality.quality_report(enrich.enrich(few, AS_OF), few, AS_OF).collect()}
    assert report["R1"] == "warn" and report["R22"] == "pass"


def _records(spark, rows):
    cols = [f.name for f in SNAPSHOT_VIDEOS.fields]
    full = []
    for r in rows:
        d = {c: None for c in cols}
        d.update(r)
        full.append(tuple(d[c] for c in cols))
    return spark.createDataFrame(full, SNAPSHOT_VIDEOS)


def _rec(path, pos, vid, views, title="T", landed="2024-05-10 10:00:00", short=True):
    # A snapshot record made up for the test.
    r = {"snapshot_path": path, "pos": pos, "landed_at": dt.datetime.fromisoformat(landed), "title": title,
         "published_at": "2024-05-01T10:00:00Z", "duration": "PT1M"}
    if short:
        r.update(id=vid, views=str(views), likes="1", comments="0")
    else:
        r.update(video_id=vid, view_count=str(views), like_count="1", comment_count="0")
    return r


def test_first_seen_and_insert_if_absent(spark):
    raw = _records(spark, [
        _rec("b.json", 0, "AAAAAAAAAAA", 10, landed="2024-05-10 10:00:00"),
        _rec("a.json", 3, "AAAAAAAAAAA", 99, landed="2024-05-10 10:00:00", short=False),
        _rec("a.json", 1, "BBBBBBBBBBB", 5, title="old", landed="2024-05-11 10:00:00"),
        _rec("c.json", 0, "BBBBBBBBBBB", 7, title="new", landed="2024-05-12 10:00:00"),
        _rec("c.json", 1, "CCCCCCCCCCC", "n/a"),               # rejected: bad_count
        _rec("c.json", 2, "KNOWNKNOWN1", 1),
    ])
    cast = records.cast_records(raw)
    accepted, rejected = records.split_records(cast)
    assert accepted.count() + rejected.count() == raw.count()
    assert [r.reason for r in rejected.collect()] == ["bad_count"]
    first = {r.video_id: (r.snapshot_path, r.pos, r.view_count) for r in records.first_seen(accepted).collect()}
    assert first["AAAAAAAAAAA"] == ("a.json", 3, 99)     # same landing time: smaller path wins
    assert first["BBBBBBBBBBB"] == ("a.json", 1, 5)      # earlier landing wins
    stage = _stage(spark, [_row(video_id="KNOWNKNOWN1", view_count=123)])
    staged = {r.video_id: r.view_count for r in records.insert_if_absent(stage, records.first_seen(accepted)).collect()}
    assert staged == {"KNOWNKNOWN1": 123, "AAAAAAAAAAA": 99, "BBBBBBBBBBB": 5}


def test_load_twice_and_upsert(spark):
    raw = _records(spark, [_rec("a.json", i, f"V{i:010d}", 100 + i) for i in range(12)])
    stage = _stage(spark, [_row(video_id="V0000000000", view_count=1)])
    wh = Warehouse(spark, new_work_dir(spark, "load-twice"))
    cols = ["video_id", "view_count", "loaded_at", "is_trending"]
    load.run_load(wh, raw, stage, AS_OF)
    first = sorted(tuple(r) for r in load.read_core(wh).select(*cols).collect())
    core1 = {r[0]: r[1] for r in first}
    assert core1["V0000000000"] == 1 and len(core1) == 12
    load.run_load(wh, raw, stage, AS_OF)
    assert sorted(tuple(r) for r in load.read_core(wh).select(*cols).collect()) == first
    assert load.read_staging(wh).count() == 12
    # The second run had nothing to add.
    assert spark.read.schema(STAGING).parquet(wh.latest_path("staging")).count() == 0
    old = spark.createDataFrame([("X", 1), ("Y", 2)], "video_id string, v long")
    new = spark.createDataFrame([("Y", 20), ("Z", 30)], "video_id string, v long")
    assert sorted(tuple(r) for r in load.upsert(old, new).collect()) == [("X", 1), ("Y", 20), ("Z", 30)]


def test_audit_stamps_keep_creation_and_move_updates(spark):
    first = spark.createDataFrame([("A", 1), ("B", 2)], "video_id string, v long")
    t1, t2 = dt.datetime(2024, 5, 2, 0, 5), dt.datetime(2024, 5, 3, 0, 5)
    core1 = load.stamp_audit_columns(None, first, t1)
    second = spark.createDataFrame([("B", 2), ("C", 3)], "video_id string, v long")
    core2 = {r.video_id: (r.v, r.created_at, r.updated_at, r.loaded_at)
             for r in load.stamp_audit_columns(core1, second, t2).collect()}
    assert core2 == {"A": (1, t1, t1, t1), "B": (2, t1, t2, t2), "C": (3, t2, t2, t2)}


def test_concat_batches_keeps_duplicates_and_fills_missing(spark):
    from clipyard.sources.tables import concat_batches

    a = spark.createDataFrame([("x", 1), ("x", 1)], "id string, n long")
    b = spark.createDataFrame([("y",)], "id string")
    rows = sorted((r.id, r.n) for r in concat_batches([a, b]).collect())
    assert rows == [("x", 1), ("x", 1), ("y", None)]


def test_format_report_display(spark):
    from clipyard.operators import reports

    df = spark.createDataFrame([("T", 1234567, None)], "title string, view_count long, engagement_rate decimal(5,2)")
    row = reports.format_report(df).first().asDict()
    assert row == {"Title": "T", "Views": "1,234,567", "Engagement %": None}


def test_strict_records_fail_on_a_reject(spark):
    import pytest
    from pyspark.errors import PySparkException

    raw = _records(spark, [_rec("a.json", 0, "AAAAAAAAAAA", 1), _rec("a.json", 1, "BBBBBBBBBBB", "many")])
    with pytest.raises(PySparkException, match="rejected snapshot record a.json #1: bad_count"):
        records.require_valid(records.cast_records(raw)).collect()
    ok = _records(spark, [_rec("a.json", 0, "AAAAAAAAAAA", 1)])
    assert records.require_valid(records.cast_records(ok)).first().reason is None
