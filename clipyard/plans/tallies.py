"""Counts of staging and core that each load run extends by its new rows.

Staging and core only grow, and a video is never staged twice.  So what a run
has to know of all rows is the sum over the parts that runs appended:

* per quality rule, the rows that break it, for the rules whose verdict on a row
  is final;
* the videos per publication day and range of views, which lead to the trending
  threshold.

What depends on the run time is read from core, whose layout by month and views
leaves little to read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.config import DEFAULT_AS_OF, as_timestamp
from clipyard.operators import quality, trending
from clipyard.plans.warehouse import Warehouse
from clipyard.schemas import CORE_PART_SCHEMA, STAGING

HISTOGRAM = "day date, views_range bigint, n bigint, least bigint, most bigint"


def _final_rules(table: str) -> list[quality.Rule]:
    return [r for r in quality.DEFAULT_RULES if r.table == table and not r.timed]


def _measures(table: str) -> list[str]:
    """Names of the counts behind a table's final rules."""
    rules = _final_rules(table)
    return ["_rows", *[r.rule for r in rules if r.measure == "row"], *[f"_dup_{r.column}" for r in rules if r.measure == "duplicates"]]


def count_new(wh: Warehouse, core_layer: str) -> None:
    """Count the versions of staging and the core layer that are not counted yet, also those of runs that died before counting.

    Core was brought up to staging before, so both have the same last version.
    """
    last = max(wh.versions(core_layer), default=-1)
    rules, views = f"{core_layer}-rules", "staging-views"
    done = max(wh.versions(rules), default=-1)
    if last > done:
        parts = [quality.table_measures(wh.read_all(layer, schema, after=done), _final_rules(table), as_timestamp(DEFAULT_AS_OF))
                 .withColumn("table_name", F.lit(table)) for table, layer, schema in (("core", core_layer, CORE_PART_SCHEMA), ("staging", "staging", STAGING))]
        wh.commit(rules, parts[0].unionByName(parts[1], allowMissingColumns=True).coalesce(1), version=last)
    done = max(wh.versions(views), default=-1)
    if last > done:
        wh.commit(views, trending.view_histogram(wh.read_all("staging", STAGING, after=done)), version=last)


def _summed(wh: Warehouse, core_layer: str, table: str) -> DataFrame:
    """One row: the measures of a table's final rules over all of its rows."""
    names = _measures(table)
    parts = wh.read_all(f"{core_layer}-rules", ", ".join(["table_name string", *[f"{name} bigint" for name in names]]))
    return parts.where(F.col("table_name") == table).agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names])


def _published_since(wh: Warehouse, core_layer: str, start) -> DataFrame:
    """The core rows of the months from that of ``start`` on."""
    return wh.read_all(core_layer, CORE_PART_SCHEMA).where(F.col("published_month") >= F.lit(start.date().replace(day=1)))


def trending_bar(wh: Warehouse, core_layer: str, as_of=DEFAULT_AS_OF) -> int | None:
    """Ten times the trending threshold over all staged videos, exact; None when none is recent."""
    recent = _published_since(wh, core_layer, trending.window_start(as_of))
    return trending.bar_from_histogram(wh.read_all("staging-views", HISTOGRAM), recent, as_of)


def quality_report(wh: Warehouse, core_layer: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The report of ``quality.quality_report`` over all of staging and core, right after a load at ``as_of``."""
    as_of = as_timestamp(as_of)
    early = _published_since(wh, core_layer, as_of).where(F.col("published_at") > trending.ntz(as_of))
    core = _summed(wh, core_layer, "core").withColumns({
        "R17": early.agg(F.count(F.lit(1))).scalar(),
        # A load stamps all of core with its own time, so no row is stale.
        "R19": F.lit(0), "R19_fail": F.lit(0),
    })
    return quality.graded({"core": core, "staging": _summed(wh, core_layer, "staging")})
