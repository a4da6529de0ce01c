"""A core with every video's newest values, checked before readers see it.

The run writes a new core beside the published one and checks it there.  Readers
open the core that the last ``published`` entry names; the entry is written last
and as a whole, so they see either the old core or the new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.config import DEFAULT_AS_OF, as_timestamp
from clipyard.operators import enrich, quality
from clipyard.operators.history import ORDER
from clipyard.operators.trending import ntz
from clipyard.plans.warehouse import Warehouse
from clipyard.schemas import CORE_COLUMNS, CORE_SCHEMA, STAGING_COLUMNS

PUBLISHED = "core_path string, run_at timestamp_ntz, fingerprint string"


def current_staging(accepted: DataFrame, stage: DataFrame) -> DataFrame:
    """One row per video with the values of its latest record, or its staged row when it has none.

    The latest record is the last observed, whenever its file landed.  Only a
    missing channel is filled in, from the last record that names one.
    """
    values = [c for c in STAGING_COLUMNS if c not in ("video_id", "channel_handle")]
    staged = stage.select(*STAGING_COLUMNS, F.lit(0).alias("recorded"))
    rows = accepted.select(*STAGING_COLUMNS, *ORDER, F.lit(1).alias("recorded")).unionByName(staged, allowMissingColumns=True)
    place = ["recorded", *ORDER]
    named = F.when(F.col("channel_handle").isNotNull(), F.struct(*place, "channel_handle"))
    latest = rows.groupBy("video_id").agg(F.max(F.struct(*place, *values)).alias("v"), F.max(named).alias("c"))
    return latest.select("video_id", "c.channel_handle", *[f"v.{c}" for c in values]).select(*STAGING_COLUMNS)


def read_published(wh: Warehouse) -> DataFrame:
    """The published core; no rows before the first publication."""
    entry = wh.read("published", PUBLISHED)
    if entry is None:
        return wh.spark.createDataFrame([], CORE_SCHEMA).select(*CORE_COLUMNS)
    return wh.spark.read.schema(CORE_SCHEMA).parquet(entry.first().core_path).select(*CORE_COLUMNS)


def publish_core(wh: Warehouse, accepted: DataFrame, stage: DataFrame, as_of=DEFAULT_AS_OF) -> bool:
    """Publish core from the newest values; returns whether this input's core is the published one.

    Rows that break a failing rule are held back, with the rules, in layer
    ``held_back``.  The whole rule set then runs on the rest; when it fails, the
    published core stays.  A rerun on the same input publishes nothing new.
    """
    as_of, spark = as_timestamp(as_of), wh.spark
    judged = enrich.derive(current_staging(accepted, stage)).withColumn("loaded_at", ntz(as_of)).withColumn(
        "rules", F.transform(F.filter(quality.broken_rules(as_of), lambda r: r["level"] == "fail"), lambda r: r["rule"]))
    rows = spark.read.parquet(wh.commit("current_staging", judged.select(*STAGING_COLUMNS, "rules")))
    digest = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).alias("sum")).first()
    fingerprint = f"{as_of.isoformat()} {digest['n']} {digest['sum']}"
    published = wh.read("published", PUBLISHED)
    if published is not None and published.first().fingerprint == fingerprint:
        return True

    wh.commit("held_back", rows.filter(F.size("rules") > 0).withColumn("run_at", ntz(as_of)))
    kept = rows.filter(F.size("rules") == 0).drop("rules")
    core_path = wh.commit("checked_core", enrich.enrich(kept, as_of))
    report = quality.quality_report(spark.read.schema(CORE_SCHEMA).parquet(core_path), kept, as_of)
    report_path = wh.commit("quality", report.withColumn("as_of", ntz(as_of)))
    if quality.quality_gate(spark.read.parquet(report_path)).first().verdict == "fail":
        return False
    wh.commit("published", spark.createDataFrame([(core_path, as_of, fingerprint)], PUBLISHED).coalesce(1))
    return True
