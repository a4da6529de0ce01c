import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clipyard.functions import categories, durations, metrics
from clipyard.operators import enrich, trending
from clipyard.sources.tables import read_table
from tests.conftest import sf_dir
from tests.oracle import assert_same, duck


@pytest.mark.parametrize(
    "text,secs,readable,klass",
    [
        ("PT1H30M45S", 5445, "1:30:45", "Extended (20min+)"),
        ("PT15M", 900, "15:00", "Long (5-20min)"),
        ("PT45S", 45, "0:45", "Short (<1min)"),
        ("PT5M30S", 330, "5:30", "Long (5-20min)"),
        ("PT2H15M", 8100, "2:15:00", "Extended (20min+)"),
        ("PT1H2M10S", 3730, "1:02:10", "Extended (20min+)"),
        ("PT30M15S", 1815, "30:15", "Extended (20min+)"),
        ("PT5M", 300, "5:00", "Long (5-20min)"),
        ("PT2H", 7200, "2:00:00", "Extended (20min+)"),
        ("", 0, "0:00", "Short (<1min)"),
        ("INVALID", 0, "0:00", "Short (<1min)"),
        ("PT1M", 60, "1:00", "Medium (1-5min)"),
        ("PT20M", 1200, "20:00", "Extended (20min+)"),
        ("PT90M", 5400, "90:00", "Extended (20min+)"),
        (None, 0, "0:00", "Short (<1min)"),
        ("PT", 0, "0:00", "Short (<1min)"),
        ("P1DT2H", 0, "0:00", "Short (<1min)"),
        ("PT1H5M3.5S", 3900, "1:05:00", "Extended (20min+)"),
        ("PT0S", 0, "0:00", "Short (<1min)"),
    ],
)
def test_durations(spark, text, secs, readable, klass):
    df = spark.createDataFrame([(text,)], "d string")
    s = durations.duration_seconds(F.col("d"))
    row = df.select(s.alias("s"), durations.duration_readable(F.col("d")).alias("r"),
                    durations.length_category(s).alias("k")).first()
    assert (row.s, row.r, row.k) == (secs, readable, klass)


@pytest.mark.parametrize(
    "title,label",
    [
        ("A winter CHALLENGE on the lake", "Challenge"),
        ("Where the MONEY of a small town goes", "Money/Business"),
        ("One ticket for $250000", "Money/Business"),
        ("A DOLLAR a day challenge", "Challenge"),
        ("Baking for a CHARITY sale", "Philanthropy"),
        ("Stacks of old TVs", "Challenge"),
        ("Shop displays", "Gaming"),
        ("kids react", "Reaction"),
        ("", "Entertainment"),
        (None, "Entertainment"),
    ],
)
def test_categories(spark, title, label):
    df = spark.createDataFrame([(title,)], "t string")
    assert df.select(categories.content_category(F.col("t"))).first()[0] == label


@pytest.mark.parametrize(
    "v,l,c,score,rate,ratio",
    [
        (1000, 100, 50, "100.00", "15.00", "0.1000"),
        (10000, 500, 100, "100.00", "6.00", "0.0500"),
        (100000, 5000, 0, "100.00", "5.00", "0.0500"),
        (1000, 1500, 0, "100.00", "150.00", "1.5000"),
        (10000, 100, 10, "55.00", "1.10", "0.0100"),
        (800, 1, 0, "6.25", "0.13", "0.0013"),
        (0, 0, 0, "100.00", None, None),
        (1, 10, 0, "100.00", None, None),
        (None, 5, 5, "100.00", None, None),
        (-5, 3, 0, None, "-60.00", "-0.6000"),
        (800, -1, 0, "-6.25", "-0.13", "-0.0013"),
    ],
)
def test_metrics(spark, v, l, c, score, rate, ratio):
    df = spark.createDataFrame([(v, l, c)], "v long, l long, c long")
    row = df.select(
        metrics.performance_score(F.col("v"), F.col("l"), F.col("c")).alias("p"),
        metrics.engagement_rate(F.col("v"), F.col("l"), F.col("c")).alias("e"),
        metrics.like_ratio(F.col("v"), F.col("l")).alias("r"),
    ).first()
    dec = lambda x: None if x is None else Decimal(x)
    assert (row.p, row.e, row.r) == (dec(score), dec(rate), dec(ratio))


def test_threshold_example(spark):
    views = [1000, 5000, 10000, 50000, 100000, 500000, 1000000]
    rows = [(f"v{i}", dt.datetime(2024, 5, 20), v) for i, v in enumerate(views)]
    rows += [("old", dt.datetime(2020, 1, 1), 700000), ("none", dt.datetime(2024, 5, 20), None)]
    stage = spark.createDataFrame(rows, "video_id string, published_at timestamp_ntz, view_count long")
    got = trending.trending_threshold(stage).first()
    assert got.window_rows == 7 and got.threshold == 700000.0
    flags = {r.video_id: r.is_trending for r in trending.flag_trending(stage).collect()}
    assert flags["old"] is True and flags["v5"] is False and flags["v6"] is True and flags["none"] is False


def test_threshold_matches_sort(spark):
    """The banded exact quantile equals a plain sort for many window sizes, repeats included."""
    import random

    rnd = random.Random(7)
    for n in [1, 2, 3, 7, 10, 11, 57, 500, 2345]:
        vals = [rnd.choice([rnd.randint(0, 50), rnd.randint(0, 10**9)]) for _ in range(n)]
        df = spark.createDataFrame([(v,) for v in vals], "x long")
        got = trending.order_statistics(df, "x").first()
        s = sorted(vals)
        i, r = divmod(9 * (n - 1), 10)
        assert (got.window_rows, got.lo, got.hi, got.r) == (n, s[i], s[min(i + 1, n - 1)], r)


def test_empty_window(spark):
    stage = spark.createDataFrame([("a", dt.datetime(2020, 1, 1), 5)], "video_id string, published_at timestamp_ntz, view_count long")
    got = trending.trending_threshold(stage).first()
    assert got.window_rows == 0 and got.threshold is None
    assert trending.flag_trending(stage).first().is_trending is False


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.001"])
def test_build_core_matches_sql(spark, scale):
    stage = read_table(spark, sf_dir(scale), "video_stage")
    core = enrich.enrich(stage)
    assert_same(core, duck(sf_dir(scale)), enrich.CORE_SQL)
