"""Approximate queries stay within their stated error of the exact answers."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from clipyard import jobs
from clipyard.operators import approx, trending
from clipyard.sources.tables import read_table
from tests.conftest import sf_dir

SCALE = "sf0.01"


def _ranks_ok(sorted_vals, value, target, tol):
    """Some position of ``value`` in the sorted list lies within tol of target.

    Positions are whole numbers, so a bound under half a position is met by
    the nearest position.
    """
    tol = max(tol, 0.5)
    positions = [i for i, v in enumerate(sorted_vals) if v == value]
    return any(abs(p - target) <= tol for p in positions)


def test_approx_threshold(spark):
    stage = read_table(spark, sf_dir(SCALE), "video_stage")
    got = jobs.approx_trending_threshold(spark, sf_dir(SCALE)).first()
    window = sorted(r[0] for r in trending.recent_window(stage).select("view_count").collect())
    n = len(window)
    assert got.window_rows == n
    assert _ranks_ok(window, got.threshold_approx, 0.9 * (n - 1), 0.001 * n)


def test_approx_deciles(spark):
    core = jobs.report_core(spark, sf_dir(SCALE))
    exact = {}
    for r in core.select("content_category", "view_count").collect():
        exact.setdefault(r.content_category, [])
        if r.view_count is not None:
            exact[r.content_category].append(r.view_count)
    got = jobs.approx_view_quantiles_by_category(spark, sf_dir(SCALE)).collect()
    assert {r.content_category for r in got} == set(exact)
    for r in got:
        vals = sorted(exact[r.content_category])
        assert r.n == len(vals)
        assert r.deciles == sorted(r.deciles)
        for i, d in enumerate(r.deciles):
            assert _ranks_ok(vals, d, (i + 1) / 10 * (len(vals) - 1), 0.01 * len(vals))


def test_approx_distinct(spark):
    raw = read_table(spark, sf_dir(SCALE), "snapshot_videos")
    exact = {r[0]: (r[1], r[2]) for r in raw.filter(F.col("channel_handle").isNotNull()).groupBy("channel_handle").agg(
        F.count(F.lit(1)), F.count_distinct(F.coalesce("id", "video_id"))).collect()}
    for r in jobs.approx_distinct_videos_per_channel(spark, sf_dir(SCALE)).collect():
        records, distinct = exact[r.channel_handle]
        assert r.records == records
        assert abs(r.distinct_videos_approx - distinct) <= math.ceil(0.05 * distinct)


def test_approx_hot_channels(spark):
    raw = read_table(spark, sf_dir(SCALE), "snapshot_videos")
    n = raw.count()
    exact = {r[0]: r[1] for r in raw.filter(F.col("channel_handle").isNotNull()).groupBy("channel_handle").count().collect()}
    got = {r.channel_handle: r for r in jobs.approx_hot_channels(spark, sf_dir(SCALE)).collect()}
    for ch, c in exact.items():
        if c >= 0.05 * n:
            assert ch in got
        if c < 0.04 * n:
            assert ch not in got
    for ch, r in got.items():
        assert abs(r.approx_records - exact[ch]) <= 0.005 * n
        assert math.isclose(r.share, r.approx_records / n)


@pytest.mark.parametrize("n", [1, 2, 27, 308, 507, 609])
def test_approx_threshold_is_the_nearest_rank(spark, n):
    values = [(i * 37) % 50 for i in range(n)]  # many ties
    when = dt.datetime(2024, 5, 25)
    stage = spark.createDataFrame([(str(i), when, v) for i, v in enumerate(values)], "video_id string, published_at timestamp_ntz, view_count long")
    got = approx.approx_trending_threshold(stage).first()
    assert (got.window_rows, got.threshold_approx) == (n, sorted(values)[round(0.9 * (n - 1))])


def test_exact_threshold_with_many_ties(spark):
    rows = spark.range(200_000).select((F.when(F.col("id") % 5 < 2, 7).otherwise(F.col("id"))).cast("long").alias("v"))
    got = trending.order_statistics(rows, "v").first()
    want = sorted(7 if i % 5 < 2 else i for i in range(200_000))
    at = 9 * 199_999 // 10
    assert (got.lo, got.hi) == (want[at], want[at + 1])
