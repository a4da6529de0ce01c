"""Runs that begin with the landed API pages.

The extract-and-load run takes them through JSON snapshots into staging and core,
and accounts for every tracked channel.

The extract-scan-cleanup run: landed API pages to snapshots, a quality scan, and retention.

It writes, under its landing folder:

* ``resolution``: every tracked channel's resolution status;
* ``lost_ids``: video ids lost to failed batches or missing items;
* ``snapshots``: one JSON snapshot per channel with records (handle,
  extraction time, record count and the records in position order); a
  channel without records gets no snapshot;
* ``quality``: the rule report on the current core and staging;
* ``verdict``: the run's verdict, with the numbers of failed and warned rules;
* ``expired``: the manifest of snapshot files past retention.

Deleting the listed files is left to the storage owner's cleaner: the run
never removes a path that it did not create itself.  Staging and core are
only read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.config import DEFAULT_AS_OF, as_timestamp
from clipyard.operators import enrich, extraction, monitoring, quality
from clipyard.operators.records import CAST_COLUMNS
from clipyard.operators.trending import ntz
from clipyard.plans import load
from clipyard.plans.warehouse import Warehouse
from clipyard.schemas import STAGED
from clipyard.sources.snapshots import read_documents, snapshot_records


@dataclass
class ExtractRunResult:
    records: DataFrame
    snapshots_path: str
    verdict: str
    failed_rules: int
    expired_path: str

    @property
    def failed(self) -> bool:
        return self.verdict == "fail"


def snapshot_documents(records: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per channel with records: the snapshot envelope and its records in position order.

    Each channel's array holds at most the extractor's upload limit, so the
    per-channel collection is bounded.
    """
    as_of = as_timestamp(as_of)
    record = F.struct(
        F.col("video_id").alias("id"), F.col("video_id").alias("video_id"), "title", "published_at", "duration",
        "duration_readable",
        F.col("view_count").alias("views"), F.col("view_count").alias("view_count"),
        F.col("like_count").alias("likes"), F.col("like_count").alias("like_count"),
        F.col("comment_count").alias("comments"), F.col("comment_count").alias("comment_count"),
    )
    docs = records.groupBy("channel_handle").agg(
        F.sort_array(F.collect_list(F.struct("pos", record.alias("r")))).alias("_items"),
        F.count(F.lit(1)).cast("int").alias("total_videos"),
    )
    return docs.select(
        "channel_handle",
        F.lit(as_of.isoformat()).alias("extraction_date"),
        "total_videos",
        F.transform("_items", lambda x: x["r"]).alias("videos"),
    )


def write_snapshots(records: DataFrame, folder: str, as_of=DEFAULT_AS_OF) -> str:
    """Write one JSON snapshot per channel under ``folder/extraction_day=<day>/channel=<handle>``."""
    as_of = as_timestamp(as_of)
    docs = snapshot_documents(records, as_of).withColumn("channel", F.col("channel_handle"))
    path = f"{folder}/snapshots/extraction_day={as_of.date().isoformat()}"
    docs.repartition("channel").write.mode("errorifexists").option("ignoreNullFields", "false").partitionBy("channel").json(path)
    return path


def run_extract_scan_cleanup(spark: SparkSession, channels: DataFrame, pages: DataFrame, stage: DataFrame,
                             files: DataFrame, folder: str, as_of=DEFAULT_AS_OF,
                             days: int = monitoring.DEFAULT_RETENTION_DAYS, strict: bool = False) -> ExtractRunResult:
    as_of = as_timestamp(as_of)
    extraction.resolve_uploads_playlist(channels, pages).write.mode("errorifexists").parquet(f"{folder}/resolution")
    extraction.lost_video_ids(pages).write.mode("errorifexists").parquet(f"{folder}/lost_ids")
    records = extraction.extract_channel_snapshots(channels, pages)
    snapshots_path = write_snapshots(records, folder, as_of)

    core = enrich.enrich(stage, as_of)
    report = quality.quality_report(core, stage, as_of).withColumn("as_of", ntz(as_of))
    report.write.mode("errorifexists").parquet(f"{folder}/quality")
    gate = quality.quality_gate(spark.read.parquet(f"{folder}/quality")).withColumn("run_at", ntz(as_of))
    gate.write.mode("errorifexists").parquet(f"{folder}/verdict")
    stored = spark.read.parquet(f"{folder}/verdict")
    verdict = stored.first()

    expired_path = f"{folder}/expired"
    monitoring.expire_snapshots(files, as_of, days).filter(F.col("expired")).write.mode("errorifexists").parquet(expired_path)
    if strict:
        quality.enforce_gate(stored)
    return ExtractRunResult(records, snapshots_path, verdict["verdict"], verdict["failed_rules"], expired_path)


def run_extract_and_load(wh: Warehouse, channels: DataFrame, pages: DataFrame, stage: DataFrame,
                         as_of=DEFAULT_AS_OF, n: int = extraction.DEFAULT_UPLOADS) -> tuple[DataFrame, load.LoadResult]:
    """From landed pages to a checked core; returns the accounts per channel and the load's result.

    The snapshots are written first, and the load reads the written files.  When
    channels share a playlist, each counts its own records, but a new video is
    credited to the first of them by handle: the one whose record staged it.
    Every account is a count per channel, summed before it is joined.
    """
    as_of = as_timestamp(as_of)
    spark = wh.spark
    resolved = spark.read.parquet(wh.commit("resolution", extraction.resolve_uploads_playlist(channels, pages)))
    uploads = spark.read.parquet(wh.commit("uploads", extraction.channel_uploads(resolved, pages, n)))
    folder = write_snapshots(extraction.upload_records(uploads, pages), f"{wh.root}/landing-{len(wh.versions('uploads'))}", as_of)

    documents = read_documents(spark, folder)
    staged = max(wh.versions("staging"), default=0)
    result = load.load_snapshot_documents(wh, documents, stage, as_of, order=("channel_handle", "pos"))

    counts = {
        "listed": uploads.filter(F.col("video_id").isNotNull()),
        "extracted": snapshot_records(documents),
        "rejected": spark.read.parquet(result.quarantine_path).select(*CAST_COLUMNS),
        "new_videos": wh.read_all("staging", STAGED, after=staged),
    }
    accounts = resolved.select("channel_handle", "status")
    for name, rows in counts.items():
        accounts = accounts.join(rows.groupBy("channel_handle").agg(F.count(F.lit(1)).alias(name)), "channel_handle", "left")
    path = wh.commit("accounts", accounts.fillna(0, subset=list(counts)))
    return spark.read.parquet(path), result
