"""The month's daily load runs, replayed over the landed records in closed form.

One run happens per landing date ``d`` at ``d + 1 day 00:05``; run ``d``
loads the files landed on ``d`` into the staging and core left by the run
before (the first run starts from the given staging).  Every run upserts all
staged rows into core.

Rather than executing the runs one after another, each staged video gets the
index of the run that first staged it: the run of the landing date of its
first accepted record, or run 1 for videos that were staged before.  A
video's state at run ``k`` is then known without replaying:

* it is in staging and core at every run ``k`` at or after its first run;
* its ``loaded_at`` and ``updated_at`` are the time of run ``k``;
* a rule on its values holds from its first run on, and the future-date rule
  holds only while the run time is before its publication time.

So per-run results are running sums over the run index, computed over a
table of one row per (rule, run): small, whatever the size of the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipyard.operators import quality, records
from clipyard.schemas import STAGING_COLUMNS

# Runs start this long after midnight of the day following the landing date.
RUN_OFFSET = dt.timedelta(days=1, minutes=5)


def run_times(raw_records: DataFrame) -> DataFrame:
    """One row per landing date: run index (1-based, in date order), landing date and run time.

    One row per day of landing, so the unpartitioned window is over a few
    hundred rows at most.
    """
    dates = raw_records.select(F.to_date("landed_at").alias("landing_date")).distinct()
    return dates.select(
        F.row_number().over(Window.orderBy("landing_date")).alias("run"),
        "landing_date",
        _run_at(F.col("landing_date")).alias("run_at"),
    )


def _run_at(day: Column) -> Column:
    return F.date_add(day, 1).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(5), F.lit(0))


def staged_with_first_run(raw_records: DataFrame, stage: DataFrame) -> DataFrame:
    """Final staging rows with ``first_run``: 1 for pre-staged videos, else the run that inserted them.

    The run of a new video is looked up by the landing date of its first
    accepted record in the run table, which has one row per landing day and
    is broadcast (its size is bounded by the number of days).
    """
    accepted = records.split_records(records.cast_records(raw_records))[0]
    first = records.first_seen(accepted)
    new = records.new_to_staging(first, stage).withColumn("landing_date", F.to_date("landed_at"))
    runs = run_times(raw_records).select("landing_date", F.col("run").alias("first_run"))
    new_rows = new.join(F.broadcast(runs), on="landing_date", how="inner").select(
        *STAGING_COLUMNS, "first_run", F.lit(False).alias("pre_staged")
    )
    old_rows = stage.select(*STAGING_COLUMNS, F.lit(1).alias("first_run"), F.lit(True).alias("pre_staged"))
    return old_rows.unionByName(new_rows)


def runs_before_calendar(runs: DataFrame) -> DataFrame:
    """(day, runs_through): for every day in the landing span, the number of landing dates up to it."""
    span = runs.agg(F.min("landing_date").alias("lo"), F.max("landing_date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    marked = days.join(runs.select(F.col("landing_date").alias("day"), F.lit(1).alias("_r")), on="day", how="left")
    return marked.select(
        "day",
        F.sum(F.coalesce(F.col("_r"), F.lit(0))).over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
        .alias("runs_through"),
    )


def audit_stamps(raw_records: DataFrame, stage: DataFrame) -> DataFrame:
    """created_at (run that first inserted the video; NULL when staged before) and the last run's stamps."""
    runs = run_times(raw_records)
    last = runs.agg(F.max("run_at").alias("t")).scalar()
    rows = staged_with_first_run(raw_records, stage)
    run_at = runs.select(F.col("run").alias("first_run"), F.col("run_at").alias("_first_run_at"))
    joined = rows.join(F.broadcast(run_at), on="first_run", how="left")
    created = F.when(~F.col("pre_staged"), F.col("_first_run_at"))
    return joined.select(
        "video_id", created.alias("created_at"), last.alias("updated_at"), last.alias("loaded_at")
    )


def _value_rules() -> list[tuple[str, str, Column, str]]:
    """(rule, table, violated, level) for the rules that depend only on a row's values."""
    out = []
    for r in quality.DEFAULT_RULES:
        if r.measure == "row" and r.rule != "R17":
            out.append((r.rule, r.table, r.violated(dt.datetime(2000, 1, 1)), r.level))
    return out


def quality_history(raw_records: DataFrame, stage: DataFrame) -> DataFrame:
    """Per run and rule: violations, outcome and the change from the previous run."""
    runs = run_times(raw_records)
    # One row: the first and last landing date, joined by broadcast.
    span = runs.agg(F.min("landing_date").alias("_lo"), F.max("landing_date").alias("_hi")).withColumn("_g", F.lit(0))
    rows = staged_with_first_run(raw_records, stage).withColumn("_g", F.lit(0)).join(
        F.broadcast(span), on="_g", how="inner"
    )
    # Runs strictly before publication: run_at(d) = d + 1 day 00:05 < published_at holds
    # exactly for landing dates d up to the date of (published_at - 1 day 00:05 - 1 microsecond).
    latest_day = F.to_date(
        F.col("published_at") - F.make_dt_interval(F.lit(1), F.lit(0), F.lit(5), F.lit(0.000001))
    )
    lookup = (
        F.when(latest_day < F.col("_lo"), F.lit(None).cast("date"))
        .when(latest_day > F.col("_hi"), F.col("_hi"))
        .otherwise(latest_day)
    )
    calendar = runs_before_calendar(runs).select(F.col("day").alias("_day"), "runs_through")
    rows = rows.withColumn("_day", lookup).join(F.broadcast(calendar), on="_day", how="left").withColumn(
        "_runs_before", F.coalesce(F.col("runs_through"), F.lit(0))
    )

    # Events (rule, run, delta): +1 when a violation starts, -1 after its last run.
    starts = []
    for rule, _, violated, _ in _value_rules():
        starts.append(F.when(F.coalesce(violated, F.lit(False)), F.struct(F.lit(rule).alias("rule"),
                                                                         F.col("first_run").alias("run"),
                                                                         F.lit(1).alias("delta"))))
    starts.append(F.struct(F.lit("R1").alias("rule"), F.col("first_run").alias("run"), F.lit(1).alias("delta")))
    starts.append(F.struct(F.lit("R22").alias("rule"), F.col("first_run").alias("run"), F.lit(1).alias("delta")))
    # Future publication: violated while run_at < published_at, i.e. up to the last such run.
    last_future = F.col("_runs_before")
    future = F.coalesce(last_future >= F.col("first_run"), F.lit(False))
    starts.append(F.when(future, F.struct(F.lit("R17").alias("rule"), F.col("first_run").alias("run"), F.lit(1).alias("delta"))))
    starts.append(F.when(future, F.struct(F.lit("R17").alias("rule"), (last_future + 1).alias("run"), F.lit(-1).alias("delta"))))
    events = rows.select(F.explode(F.array_compact(F.array(*starts))).alias("e")).select("e.*")

    # Duplicate keys: a key counts from the run its second row arrives.
    dup = rows.filter(F.col("video_id").isNotNull()).withColumn(
        "_rn", F.row_number().over(Window.partitionBy("video_id").orderBy("first_run"))
    ).filter(F.col("_rn") == 2)
    dup_events = dup.select(F.explode(F.array(
        F.struct(F.lit("R6").alias("rule"), F.col("first_run").alias("run"), F.lit(1).alias("delta")),
        F.struct(F.lit("R24").alias("rule"), F.col("first_run").alias("run"), F.lit(1).alias("delta")),
    )).alias("e")).select("e.*")

    deltas = events.unionByName(dup_events).groupBy("rule", "run").agg(F.sum("delta").alias("delta"))

    rules = [(r.rule, r.table, r.measure, r.level) for r in quality.DEFAULT_RULES]
    grid = runs.select("run", "run_at", F.explode(F.array(*[
        F.struct(F.lit(a).alias("rule"), F.lit(b).alias("table_name"), F.lit(c).alias("measure"), F.lit(d).alias("level"))
        for a, b, c, d in rules
    ])).alias("g")).select("run", "run_at", "g.*")
    by_rule = Window.partitionBy("rule").orderBy("run")
    counted = grid.join(deltas, on=["rule", "run"], how="left").withColumn(
        "violations", F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(by_rule.rowsBetween(Window.unboundedPreceding, 0)).cast("long")
    )
    v = F.col("violations")
    outcome = (
        F.when((F.col("measure") == "rows") & (F.col("table_name") == "core"),
               F.when(v == 0, "fail").when(v < quality.MIN_CORE_ROWS, "warn").otherwise("pass"))
        .when(F.col("measure") == "rows", F.when(v == 0, "fail").otherwise("pass"))
        .when(v > 0, F.col("level"))
        .otherwise("pass")
    )
    return counted.select(
        "run_at", "rule", "violations", outcome.alias("outcome"),
        (v - F.lag("violations").over(by_rule)).alias("change"),
    )


def _quality_history_sql() -> str:
    from clipyard.operators.quality import _ROW_RULES_SQL
    from clipyard.operators.records import FIRST_SEEN_FULL_SQL

    staged = f"""
      SELECT video_id, channel_handle, title, published_at, duration, view_count, like_count, comment_count,
             DATE '0001-01-01' AS first_day
      FROM video_stage
      UNION ALL
      SELECT video_id, channel_handle, title, published_at, duration, view_count, like_count, comment_count,
             CAST(landed_at AS DATE) AS first_day
      FROM ({FIRST_SEEN_FULL_SQL}) f WHERE NOT EXISTS (SELECT 1 FROM video_stage s WHERE s.video_id = f.video_id)"""
    parts = [
        "SELECT run_at, 'R1' AS rule, count(s.video_id) AS v FROM runs LEFT JOIN st s ON s.first_day <= runs.d GROUP BY 1",
        "SELECT run_at, 'R22', count(s.video_id) FROM runs LEFT JOIN st s ON s.first_day <= runs.d GROUP BY 1",
        "SELECT run_at, 'R6', 0 FROM runs", "SELECT run_at, 'R24', 0 FROM runs", "SELECT run_at, 'R19', 0 FROM runs",
    ]
    for rule, _, pred, _ in _ROW_RULES_SQL:
        if rule == "R19":
            continue
        pred = pred.replace("TIMESTAMP '2024-06-01 00:05:00'", "runs.run_at")
        parts.append(f"SELECT run_at, '{rule}', count_if(coalesce({pred}, false)) FROM runs LEFT JOIN st s "
                     f"ON s.first_day <= runs.d GROUP BY 1")
    levels = {rule: level for rule, _, _, level in _ROW_RULES_SQL}
    warn_rules = ", ".join(f"'{r}'" for r, lv in levels.items() if lv == "warn")
    body = "\nUNION ALL ".join(parts)
    return f"""
WITH runs AS (SELECT DISTINCT CAST(landed_at AS DATE) AS d,
                     CAST(CAST(landed_at AS DATE) + 1 AS TIMESTAMP) + INTERVAL 5 MINUTE AS run_at
              FROM snapshot_videos),
st AS ({staged}),
c AS ({body})
SELECT run_at, rule, v::BIGINT AS violations,
       CASE WHEN rule = 'R1' THEN CASE WHEN v = 0 THEN 'fail' WHEN v < 10 THEN 'warn' ELSE 'pass' END
            WHEN rule = 'R22' THEN CASE WHEN v = 0 THEN 'fail' ELSE 'pass' END
            WHEN v > 0 AND rule IN ({warn_rules}) THEN 'warn'
            WHEN v > 0 THEN 'fail' ELSE 'pass' END AS outcome,
       (v - lag(v) OVER (PARTITION BY rule ORDER BY run_at))::BIGINT AS change
FROM c"""


# DuckDB statement of the month of runs, written directly: every run joined
# with the rows staged by then, each rule counted per run.
QUALITY_HISTORY_SQL = _quality_history_sql()
