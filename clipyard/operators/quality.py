"""Data-quality rules on the core and staging tables.

Each rule is data: a name, the table it checks, how it is measured and its
level.  All row rules of a table are counted in one aggregate (one scan), the
duplicate-key rules in one more grouped aggregate, and the result is unpivoted
to one row per rule with a pass, warn or fail outcome.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipyard.config import DEFAULT_AS_OF, as_timestamp
from clipyard.functions.durations import is_iso_duration
from clipyard.functions.parsing import count_is_valid, valid_leading_date
from clipyard.operators.records import count_text
from clipyard.operators.trending import ntz

# A video id is exactly 11 of these characters.
VIDEO_ID_PATTERN = r"\A[A-Za-z0-9_-]{11}\z"
VIDEO_ID_LENGTH = 11
MAX_TITLE_LENGTH = 200
EARLIEST_PUBLICATION = "2005-01-01 00:00:00"
# Freshness levels of loaded_at: warn past the first age, fail past the second.
FRESHNESS_WARN = dt.timedelta(days=1)
FRESHNESS_FAIL = dt.timedelta(days=2)
# The core table warns below this many rows and fails when empty.
MIN_CORE_ROWS = 10

SEVERITY = {"pass": 0, "warn": 1, "fail": 2}


@dataclass(frozen=True)
class Rule:
    """One declared rule.

    ``measure`` is ``row`` (rows where ``violated`` is true), ``rows`` (the
    table's row count, graded by ``grade``), ``duplicates`` (key values
    occurring twice or more) or ``freshness`` (rows older than the warn age,
    failing when any is older than the fail age).  The verdict of a ``timed``
    rule on a row depends on the run time; that of any other rule is final.
    """

    rule: str
    table: str
    measure: str
    level: str = "fail"
    violated: Callable[[dt.datetime], Column] | None = None
    column: str | None = None
    timed: bool = False


def _c(name: str) -> Column:
    return F.col(name)


def _not_integer(name: str) -> Callable[[dt.datetime], Column]:
    # On typed BIGINT columns this never fires; it is kept for string-typed inputs.
    return lambda as_of: _c(name).isNotNull() & _c(name).cast("string").try_cast("long").isNull()


CORE_RULES = [
    Rule("R1", "core", "rows"),
    Rule("R2", "core", "row", violated=lambda a: _c("video_id").isNull()),
    Rule("R3", "core", "row", violated=lambda a: _c("title").isNull()),
    Rule("R4", "core", "row", violated=lambda a: _c("published_at").isNull()),
    Rule("R5", "core", "row", violated=lambda a: _c("view_count").isNull()),
    Rule("R6", "core", "duplicates", column="video_id"),
    Rule("R7", "core", "row", violated=_not_integer("view_count")),
    Rule("R8", "core", "row", violated=_not_integer("like_count")),
    Rule("R9", "core", "row", violated=_not_integer("comment_count")),
    Rule("R10", "core", "row", violated=lambda a: _c("view_count") < 0),
    Rule("R11", "core", "row", violated=lambda a: _c("like_count") < 0),
    Rule("R12", "core", "row", violated=lambda a: _c("comment_count") < 0),
    Rule("R13", "core", "row", violated=lambda a: F.length("video_id") != VIDEO_ID_LENGTH),
    Rule("R14", "core", "row", violated=lambda a: ~_c("video_id").rlike(VIDEO_ID_PATTERN)),
    Rule("R15", "core", "row", violated=lambda a: F.length("title") < 1),
    Rule("R16", "core", "row", "warn", violated=lambda a: F.length("title") > MAX_TITLE_LENGTH),
    Rule("R17", "core", "row", violated=lambda a: _c("published_at") > ntz(a), timed=True),
    Rule("R18", "core", "row", violated=lambda a: _c("published_at") < ntz(EARLIEST_PUBLICATION)),
    Rule("R19", "core", "freshness", violated=lambda a: _c("loaded_at") < ntz(a - FRESHNESS_WARN), timed=True),
    Rule("R20", "core", "row", "warn", violated=lambda a: _c("like_count") > _c("view_count")),
    Rule("R21", "core", "row", violated=lambda a: ~is_iso_duration(_c("duration"))),
]

STAGING_RULES = [
    Rule("R22", "staging", "rows"),
    Rule("R23", "staging", "row", violated=lambda a: _c("video_id").isNull()),
    Rule("R24", "staging", "duplicates", column="video_id"),
    Rule("R25", "staging", "row", violated=lambda a: _c("view_count").isNull()),
]

DEFAULT_RULES = CORE_RULES + STAGING_RULES

# Row-level core rules that name offending rows.
ROW_LEVEL_CORE = [r for r in CORE_RULES if r.measure in ("row", "freshness") and r.rule not in ("R7", "R8", "R9")]


def table_measures(df: DataFrame, rules: list[Rule], as_of: dt.datetime) -> DataFrame:
    """One row holding every measure of ``rules`` over ``df``: one scan plus one grouped count."""
    exprs = [F.count(F.lit(1)).alias("_rows")]
    for r in rules:
        if r.measure in ("row", "freshness"):
            exprs.append(F.count_if(r.violated(as_of)).alias(r.rule))
        if r.measure == "freshness":
            exprs.append(F.count_if(_c("loaded_at") < ntz(as_of - FRESHNESS_FAIL)).alias(f"{r.rule}_fail"))
    measures = df.agg(*exprs)
    dup_keys = {r.column for r in rules if r.measure == "duplicates"}
    for key in dup_keys:
        dups = df.filter(_c(key).isNotNull()).groupBy(key).count().filter(F.col("count") > 1).agg(
            F.count(F.lit(1)).alias("n")
        ).scalar()
        measures = measures.withColumn(f"_dup_{key}", dups)
    return measures


def _outcome(r: Rule) -> tuple[Column, Column]:
    """(violations, outcome) of a rule from the measures row."""
    if r.measure == "rows":
        n = _c("_rows")
        if r.table == "core":
            outcome = F.when(n == 0, "fail").when(n < MIN_CORE_ROWS, "warn").otherwise("pass")
        else:
            outcome = F.when(n == 0, "fail").otherwise("pass")
        return n, outcome
    if r.measure == "duplicates":
        v = _c(f"_dup_{r.column}")
    else:
        v = _c(r.rule)
    if r.measure == "freshness":
        outcome = F.when(_c(f"{r.rule}_fail") > 0, "fail").when(v > 0, "warn").otherwise("pass")
    else:
        outcome = F.when(v > 0, F.lit(r.level)).otherwise("pass")
    return v, outcome


def quality_report(core: DataFrame, stage: DataFrame, as_of=DEFAULT_AS_OF, rules: list[Rule] = DEFAULT_RULES) -> DataFrame:
    """One row per rule: rule, table_name, violations, outcome."""
    as_of = as_timestamp(as_of)
    measures = {}
    for table, df in (("core", core), ("staging", stage)):
        rs = [r for r in rules if r.table == table]
        if rs:
            measures[table] = table_measures(df, rs, as_of)
    return graded(measures, rules)


def graded(measures: dict[str, DataFrame], rules: list[Rule] = DEFAULT_RULES) -> DataFrame:
    """The report of ``quality_report`` from the measures of each table."""
    parts = []
    for table, measured in measures.items():
        rs = [r for r in rules if r.table == table]
        rows = []
        for r in rs:
            v, outcome = _outcome(r)
            rows.append(F.struct(F.lit(r.rule).alias("rule"), F.lit(table).alias("table_name"),
                                 v.cast("long").alias("violations"), outcome.alias("outcome")))
        parts.append(measured.select(F.explode(F.array(*rows)).alias("r")).select("r.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_gate(report: DataFrame) -> DataFrame:
    """One verdict: fail if any rule fails, else warn if any warns, else pass."""
    return report.agg(
        F.count_if(_c("outcome") == "fail").alias("failed_rules"),
        F.count_if(_c("outcome") == "warn").alias("warned_rules"),
    ).select(
        F.when(_c("failed_rules") > 0, "fail").when(_c("warned_rules") > 0, "warn").otherwise("pass").alias("verdict"),
        "failed_rules", "warned_rules",
    )


class QualityGateFailed(RuntimeError):
    """Raised when a run's quality verdict is fail."""


def enforce_gate(gate: DataFrame) -> dict:
    """Evaluate the one-row verdict and raise :class:`QualityGateFailed` when it fails."""
    row = gate.first()
    verdict = row.asDict()
    if verdict["verdict"] == "fail":
        raise QualityGateFailed(f"quality gate failed: {verdict['failed_rules']} rule(s) failed")
    return verdict


def broken_rules(as_of=DEFAULT_AS_OF) -> Column:
    """The row rules that a core row violates, as an array of (rule, level)."""
    as_of = as_timestamp(as_of)
    hits = []
    for r in ROW_LEVEL_CORE:
        level = F.lit(r.level)
        if r.measure == "freshness":
            level = F.when(_c("loaded_at") < ntz(as_of - FRESHNESS_FAIL), "fail").otherwise("warn")
        hits.append(F.when(F.coalesce(r.violated(as_of), F.lit(False)),
                           F.struct(F.lit(r.rule).alias("rule"), level.alias("level"))))
    return F.array_compact(F.array(*hits))


def failed_rows(core: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every (core row, row rule) pair the row violates, with the breach level."""
    return core.select("video_id", F.explode(broken_rules(as_of)).alias("h")).select("video_id", "h.rule", "h.level")


def raw_quality_report(records: DataFrame) -> DataFrame:
    """Format rules on the raw record text: whole-number counts and a valid leading date."""
    checks = {
        "view_count_integer": ~count_is_valid(count_text("views", "view_count")),
        "like_count_integer": ~count_is_valid(count_text("likes", "like_count")),
        "comment_count_integer": ~count_is_valid(count_text("comments", "comment_count")),
        "published_at_date_format": ~valid_leading_date(_c("published_at")),
    }
    measures = records.agg(*[F.count_if(c).alias(k) for k, c in checks.items()])
    rows = [F.struct(F.lit(k).alias("rule"), _c(k).cast("long").alias("violations")) for k in checks]
    return measures.select(F.explode(F.array(*rows)).alias("r")).select(
        "r.rule", "r.violations", F.when(_c("r.violations") > 0, "fail").otherwise("pass").alias("outcome")
    )


# DuckDB statements of the rules at the default run time, over the core derived
# from ``video_stage`` and over ``video_stage`` itself.
_AS_OF_SQL = "TIMESTAMP '2024-06-01 00:05:00'"
_ROW_RULES_SQL = [
    ("R2", "core", "video_id IS NULL", "fail"),
    ("R3", "core", "title IS NULL", "fail"),
    ("R4", "core", "published_at IS NULL", "fail"),
    ("R5", "core", "view_count IS NULL", "fail"),
    ("R7", "core", "view_count IS NOT NULL AND try_cast(view_count::VARCHAR AS BIGINT) IS NULL", "fail"),
    ("R8", "core", "like_count IS NOT NULL AND try_cast(like_count::VARCHAR AS BIGINT) IS NULL", "fail"),
    ("R9", "core", "comment_count IS NOT NULL AND try_cast(comment_count::VARCHAR AS BIGINT) IS NULL", "fail"),
    ("R10", "core", "view_count < 0", "fail"),
    ("R11", "core", "like_count < 0", "fail"),
    ("R12", "core", "comment_count < 0", "fail"),
    ("R13", "core", "length(video_id) <> 11", "fail"),
    ("R14", "core", "NOT regexp_full_match(video_id, '[A-Za-z0-9_-]{11}')", "fail"),
    ("R15", "core", "length(title) < 1", "fail"),
    ("R16", "core", "length(title) > 200", "warn"),
    ("R17", "core", f"published_at > {_AS_OF_SQL}", "fail"),
    ("R18", "core", "published_at < TIMESTAMP '2005-01-01 00:00:00'", "fail"),
    ("R19", "core", f"loaded_at < {_AS_OF_SQL} - INTERVAL 1 DAY", "fail"),
    ("R20", "core", "like_count > view_count", "warn"),
    ("R21", "core", "NOT regexp_full_match(duration, 'PT([0-9]+H)?([0-9]+M)?([0-9]+S)?')", "fail"),
    ("R23", "staging", "video_id IS NULL", "fail"),
    ("R25", "staging", "view_count IS NULL", "fail"),
]


def _scan_sql() -> str:
    from clipyard.operators.enrich import CORE_SQL

    parts = [
        "SELECT 'R1' AS rule, 'core' AS table_name, (SELECT count(*) FROM core)::BIGINT AS violations, "
        "CASE WHEN (SELECT count(*) FROM core) = 0 THEN 'fail' WHEN (SELECT count(*) FROM core) < 10 THEN 'warn' ELSE 'pass' END AS outcome",
        "SELECT 'R22', 'staging', (SELECT count(*) FROM st)::BIGINT, CASE WHEN (SELECT count(*) FROM st) = 0 THEN 'fail' ELSE 'pass' END",
    ]
    for rule, table in (("R6", "core"), ("R24", "st")):
        n = f"(SELECT count(*) FROM (SELECT video_id FROM {table} WHERE video_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))"
        parts.append(f"SELECT '{rule}', '{'core' if table == 'core' else 'staging'}', {n}::BIGINT, CASE WHEN {n} > 0 THEN 'fail' ELSE 'pass' END")
    for rule, table, pred, level in _ROW_RULES_SQL:
        rel = "core" if table == "core" else "st"
        n = f"(SELECT count_if({pred}) FROM {rel})"
        if rule == "R19":
            worst = f"(SELECT count_if(loaded_at < {_AS_OF_SQL} - INTERVAL 2 DAY) FROM core)"
            outcome = f"CASE WHEN {worst} > 0 THEN 'fail' WHEN {n} > 0 THEN 'warn' ELSE 'pass' END"
        else:
            outcome = f"CASE WHEN {n} > 0 THEN '{level}' ELSE 'pass' END"
        parts.append(f"SELECT '{rule}', '{table}', {n}::BIGINT, {outcome}")
    body = "\nUNION ALL ".join(parts)
    return f"WITH core AS ({CORE_SQL}), st AS (SELECT * FROM video_stage)\n{body}"


def _failed_rows_sql() -> str:
    from clipyard.operators.enrich import CORE_SQL

    parts = []
    for rule, table, pred, level in _ROW_RULES_SQL:
        if table != "core" or rule in ("R7", "R8", "R9"):
            continue
        lvl = f"'{level}'"
        if rule == "R19":
            lvl = f"CASE WHEN loaded_at < {_AS_OF_SQL} - INTERVAL 2 DAY THEN 'fail' ELSE 'warn' END"
        parts.append(f"SELECT video_id, '{rule}' AS rule, {lvl} AS level FROM core WHERE coalesce({pred}, false)")
    return f"WITH core AS ({CORE_SQL})\n" + "\nUNION ALL ".join(parts)


QUALITY_SCAN_SQL = _scan_sql()

QUALITY_GATE_SQL = f"""
WITH r AS ({QUALITY_SCAN_SQL})
SELECT CASE WHEN count_if(outcome = 'fail') > 0 THEN 'fail' WHEN count_if(outcome = 'warn') > 0 THEN 'warn' ELSE 'pass' END AS verdict,
       count_if(outcome = 'fail')::BIGINT AS failed_rules, count_if(outcome = 'warn')::BIGINT AS warned_rules FROM r"""

FAILED_ROWS_SQL = _failed_rows_sql()

RAW_QUALITY_REPORT_SQL = r"""
WITH t AS (
  SELECT
    count_if(coalesce(views, view_count) IS NOT NULL AND NOT regexp_matches(coalesce(views, view_count), '^\s*[+-]?[0-9]+\s*$')) AS a,
    count_if(coalesce(likes, like_count) IS NOT NULL AND NOT regexp_matches(coalesce(likes, like_count), '^\s*[+-]?[0-9]+\s*$')) AS b,
    count_if(coalesce(comments, comment_count) IS NOT NULL AND NOT regexp_matches(coalesce(comments, comment_count), '^\s*[+-]?[0-9]+\s*$')) AS c,
    count_if(published_at IS NOT NULL AND NOT (regexp_full_match(substr(published_at, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND try_cast(substr(published_at, 1, 10) AS DATE) IS NOT NULL)) AS d
  FROM snapshot_videos)
SELECT 'view_count_integer' AS rule, a::BIGINT AS violations, CASE WHEN a > 0 THEN 'fail' ELSE 'pass' END AS outcome FROM t
UNION ALL SELECT 'like_count_integer', b::BIGINT, CASE WHEN b > 0 THEN 'fail' ELSE 'pass' END FROM t
UNION ALL SELECT 'comment_count_integer', c::BIGINT, CASE WHEN c > 0 THEN 'fail' ELSE 'pass' END FROM t
UNION ALL SELECT 'published_at_date_format', d::BIGINT, CASE WHEN d > 0 THEN 'fail' ELSE 'pass' END FROM t"""
