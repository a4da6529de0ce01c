"""Which videos entered or left the trending set with each daily load run.

Run ``k`` stages the videos that landed on its day, takes the trending threshold
over the recent videos staged by then, and flags every staged video that reaches
it.  No run is executed here:

* the recent videos are sorted by views once.  Counts per part of that order and
  run say which part holds a run's threshold, and only those parts are ranked;
* a video is in a run's trending set when it is staged by then and its views
  reach that run's bar, so its entries and exits follow from the row of bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipyard.operators.trending import P_DEN, P_NUM, WINDOW_DAYS, threshold_value
from clipyard.plans.replay import run_times, runs_before_calendar, staged_with_first_run

_D = "decimal(38,0)"


def _with_last_recent_run(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """``rows`` with ``last_run``: the last run that counts the video as recent, 0 for none.

    A video is recent while it was published after midnight, ``WINDOW_DAYS``
    before the run's day, which is the day after the landing date.
    """
    calendar = runs_before_calendar(runs).select(F.col("day").alias("_day"), "runs_through")
    span = runs.agg(F.min("landing_date").alias("_lo"), F.max("landing_date").alias("_hi"))
    last_day = F.to_date(F.col("published_at") + F.make_dt_interval(F.lit(WINDOW_DAYS - 1)) - F.make_dt_interval(secs=F.lit(0.000001)))
    # One row, and one row per day between the first and the last landing: both are broadcast.
    dated = rows.filter(F.col("published_at").isNotNull())
    placed = dated.join(F.broadcast(span)).withColumn("_day", F.least(last_day, "_hi")).join(F.broadcast(calendar), "_day", "left")
    return placed.withColumn("last_run", F.coalesce("runs_through", F.lit(0))).drop("_day", "_lo", "_hi", "runs_through")


def run_thresholds(recent: DataFrame) -> DataFrame:
    """Per run with recent videos: the values ``lo`` and ``hi`` and the remainder ``r`` of its 90th percentile.

    ``recent`` has one row per (view_count, first_run, last_run) with their
    number ``videos`` and ``part``, the place of its part in the order by views.
    """
    spans = recent.groupBy("part", "first_run", "last_run").agg(F.sum("videos").alias("videos"))
    counts = spans.select("part", "videos", F.explode(F.sequence("first_run", "last_run")).alias("run")).groupBy("run", "part").agg(
        F.sum("videos").alias("videos"))
    by_run = Window.partitionBy("run")
    before = F.sum("videos").over(by_run.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("videos")
    placed = counts.select("run", "part", "videos", before.alias("before"), F.sum("videos").over(by_run).alias("n"))
    low = F.call_function("div", (F.col("n") - 1) * P_NUM, F.lit(P_DEN).cast("long"))
    high = F.least(low + 1, F.col("n") - 1)
    # One or two parts per run: as many rows as two per landing day.
    wanted = placed.withColumns({"low": low, "high": high, "r": ((F.col("n") - 1) * P_NUM) % P_DEN}).filter(
        (F.col("before") <= F.col("high")) & (F.col("before") + F.col("videos") > F.col("low")))
    inside = recent.join(F.broadcast(wanted.drop("videos")), "part").filter(F.col("run").between(F.col("first_run"), F.col("last_run")))
    values = inside.groupBy("run", "part", "before", "low", "high", "r", "view_count").agg(F.sum("videos").alias("videos"))
    order = Window.partitionBy("run", "part").orderBy("view_count").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = values.withColumn("end", F.col("before") + F.sum("videos").over(order))

    def at(rank):
        return F.max(F.when((F.col(rank) < F.col("end")) & (F.col(rank) >= F.col("end") - F.col("videos")), F.col("view_count")))

    return ranked.groupBy("run").agg(at("low").alias("lo"), at("high").alias("hi"), F.max("r").alias("r"))


def _changes(bars: DataFrame, staged: DataFrame) -> DataFrame:
    """(run, video_id, change) for every entry into and exit from the trending set; ``bars`` has one row per run."""
    row = bars.agg(F.sort_array(F.collect_list(F.struct("run", "bar"))).alias("bars"), F.min("bar").alias("least"))
    score = F.col("view_count").cast(_D) * P_DEN
    hits = F.transform("bars", lambda b: (b["run"] >= F.col("first_run")) & F.coalesce(score >= b["bar"], F.lit(False)))
    # One row, broadcast: the bars of all runs, as many as landing days.
    flags = staged.join(F.broadcast(row), score >= F.col("least")).select("video_id", "bars", hits.alias("now"))
    both = flags.withColumn("before", F.concat(F.array(F.lit(False)), F.slice("now", 1, F.size("now") - 1)))
    steps = F.filter(F.arrays_zip("bars", "now", "before"), lambda s: s["now"] != s["before"])
    return both.select("video_id", F.explode(steps).alias("s")).select(
        F.col("s.bars.run").alias("run"), "video_id", F.when(F.col("s.now"), "entered").otherwise("left").alias("change"))


def trending_history(raw_records: DataFrame, stage: DataFrame) -> DataFrame:
    """One row per run and video that entered or left the trending set; runs without any give one row with NULLs."""
    runs = run_times(raw_records)
    staged = staged_with_first_run(raw_records, stage).filter(F.col("view_count").isNotNull()).select(
        "video_id", "view_count", "published_at", "first_run").checkpoint()
    recent = _with_last_recent_run(staged, runs).filter(F.col("last_run") >= F.col("first_run")).groupBy(
        "view_count", "first_run", "last_run").agg(F.count(F.lit(1)).alias("videos"))
    # Written once: the parts of the order must be the same for counting and for ranking.
    parts = recent.repartitionByRange("view_count").withColumn("part", F.spark_partition_id()).checkpoint()
    bar = F.col("lo").cast(_D) * P_DEN + F.col("r").cast(_D) * (F.col("hi") - F.col("lo")).cast(_D)
    bars = runs.join(run_thresholds(parts), "run", "left").select(
        "run", "run_at", bar.cast(_D).alias("bar"), threshold_value(F.col("lo"), F.col("hi"), F.col("r")).alias("threshold")).checkpoint()
    changes = _changes(bars, staged)
    quiet = bars.join(changes.select("run").distinct(), "run", "left_anti").select(
        "run_at", "threshold", F.lit(None).cast("string").alias("video_id"), F.lit(None).cast("string").alias("change"))
    return changes.join(F.broadcast(bars), "run").select("run_at", "threshold", "video_id", "change").unionByName(quiet)


def _trending_history_sql() -> str:
    from clipyard.operators.records import FIRST_SEEN_FULL_SQL

    return f"""
WITH runs AS (SELECT DISTINCT CAST(landed_at AS DATE) AS d FROM snapshot_videos),
st AS (
  SELECT video_id, published_at, view_count, DATE '0001-01-01' AS first_day FROM video_stage
  UNION ALL
  SELECT video_id, published_at, view_count, CAST(landed_at AS DATE) FROM ({FIRST_SEEN_FULL_SQL}) f
  WHERE NOT EXISTS (SELECT 1 FROM video_stage s WHERE s.video_id = f.video_id)),
ranked AS (
  SELECT d, view_count AS v, row_number() OVER (PARTITION BY d ORDER BY view_count) - 1 AS rk, count(*) OVER (PARTITION BY d) AS n
  FROM runs JOIN st ON first_day <= d AND published_at > CAST(d - 29 AS TIMESTAMP) AND view_count IS NOT NULL),
bars AS (
  SELECT d, any_value(9 * (n - 1) % 10) AS r, max(CASE WHEN rk = 9 * (n - 1) // 10 THEN v END) AS lo,
         max(CASE WHEN rk = least(9 * (n - 1) // 10 + 1, n - 1) THEN v END) AS hi
  FROM ranked GROUP BY d),
member AS (
  SELECT runs.d, st.video_id FROM runs JOIN st ON first_day <= runs.d JOIN bars ON bars.d = runs.d
  WHERE 10 * CAST(view_count AS HUGEINT) >= 10 * CAST(lo AS HUGEINT) + r * (CAST(hi AS HUGEINT) - lo)),
runs_next AS (SELECT d, lead(d) OVER (ORDER BY d) AS next_d FROM runs),
change AS (
  SELECT m.d, m.video_id, 'entered' AS change FROM member m LEFT JOIN runs_next p ON p.next_d = m.d
  WHERE NOT EXISTS (SELECT 1 FROM member o WHERE o.d = p.d AND o.video_id = m.video_id)
  UNION ALL
  SELECT p.next_d, m.video_id, 'left' FROM member m JOIN runs_next p ON p.d = m.d
  WHERE p.next_d IS NOT NULL AND NOT EXISTS (SELECT 1 FROM member o WHERE o.d = p.next_d AND o.video_id = m.video_id))
SELECT CAST(runs.d + 1 AS TIMESTAMP) + INTERVAL 5 MINUTE AS run_at, lo + (hi - lo) * r / 10.0 AS threshold, video_id, change
FROM runs LEFT JOIN bars USING (d) LEFT JOIN change USING (d)"""


# DuckDB statement of the trending history, written directly: every run's trending set compared with the one before.
TRENDING_HISTORY_SQL = _trending_history_sql()
