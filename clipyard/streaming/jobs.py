"""Streaming jobs over a landing folder of snapshot-record Parquet files.

Every job reads the folder as a stream (``maxFilesPerTrigger`` files per
micro-batch, oldest first), runs until everything present has been processed
(``availableNow``), and returns its committed result read back.  Work folders
hold the checkpoints and the result tables; rerunning a job on the same
folders resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.config import DEFAULT_AS_OF
from clipyard.operators import enrich, history, records
from clipyard.plans import load
from clipyard.plans.warehouse import Warehouse
from clipyard.schemas import CORE_COLUMNS, SNAPSHOT_VIDEOS
from clipyard.sources.snapshots import read_snapshot_documents
from clipyard.streaming.sinks import AppendTable, KeyedTable

DEFAULT_FILES_PER_TRIGGER = 10


def _reader(spark: SparkSession, files_per_trigger: int):
    # By default the source skips files stamped a week before the newest one it has seen.
    return spark.readStream.option("maxFilesPerTrigger", files_per_trigger).option("maxFileAge", "36500d")


def record_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """The landed record files as a stream, with the declared record schema."""
    return _reader(spark, files_per_trigger).schema(SNAPSHOT_VIDEOS).parquet(landing_dir)


def snapshot_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """The records of landed JSON snapshots as a stream."""
    return read_snapshot_documents(spark, landing_dir, reader=_reader(spark, files_per_trigger))


def hour_start(ts) -> F.Column:
    """The zoneless timestamp cut to its hour, independent of the session time zone."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def run_to_end(query_writer, name: str) -> None:
    query = query_writer.trigger(availableNow=True).queryName(name).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming job {name} failed: {query.exception()}")


# Incremental load --------------------------------------------------------------------

def incremental_load(spark: SparkSession, landing_dir: str, initial_stage: DataFrame, work_dir: str,
                     as_of=DEFAULT_AS_OF, files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER, source=record_stream) -> DataFrame:
    """Fold each micro-batch of landed files into staging and core, validating each batch.

    Every batch is one load run (quarantine, new rows of staging and core,
    threshold, quality report) whose tables are committed as version
    ``batch_id + 1``; a batch already committed is skipped, so replays add
    nothing.  ``source`` opens the landing folder: ``record_stream`` for
    Parquet files of records, ``snapshot_stream`` for JSON snapshots.
    """
    wh = Warehouse(spark, f"{work_dir}/warehouse")

    def fold(batch: DataFrame, batch_id: int) -> None:
        load.run_load(wh, batch, initial_stage, as_of, version=batch_id + 1)

    writer = source(spark, landing_dir, files_per_trigger).writeStream.foreachBatch(fold).option(
        "checkpointLocation", f"{work_dir}/checkpoints/incremental_load"
    )
    run_to_end(writer, "incremental_load")
    core = load.read_core(wh)
    if core is None:
        return enrich.enrich(initial_stage, as_of)
    return core.select(*CORE_COLUMNS)


# First record per video ------------------------------------------------------------------

FIRST_RECORD_SCHEMA = "video_id string, snapshot_path string, pos int, landed_at timestamp_ntz"


def dedup_records(spark: SparkSession, landing_dir: str, work_dir: str,
                  files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Pass each video's first accepted record once; later records of a seen id pass nothing.

    Per micro-batch: the first record of each video within the batch (a
    partial minimum, so a hot channel is reduced before the shuffle), minus
    the ids already passed; the passed records are the state.  Each batch
    commits one part, so a replayed batch passes nothing new.
    """
    out = AppendTable(Warehouse(spark, f"{work_dir}/tables"), "dedup_records", FIRST_RECORD_SCHEMA)

    def pass_new(batch: DataFrame, batch_id: int) -> None:
        if out.committed(batch_id):
            return
        accepted = records.split_records(records.cast_records(batch))[0]
        first = records.first_seen(accepted).select("video_id", "snapshot_path", "pos", "landed_at")
        seen = out.read(before=batch_id + 1).select("video_id")
        out.write_batch(first.join(seen, on="video_id", how="left_anti"), batch_id)

    writer = record_stream(spark, landing_dir, files_per_trigger).writeStream.foreachBatch(pass_new).option(
        "checkpointLocation", f"{work_dir}/checkpoints/dedup_records"
    )
    run_to_end(writer, "dedup_records")
    return out.read()


# Latest snapshot per channel ---------------------------------------------------------------

LATEST_VIEWS_COLUMNS = ["channel_handle", "latest_path", "observed_at", "videos", "total_views"]


def channel_latest_views(spark: SparkSession, landing_dir: str, work_dir: str,
                         files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Per channel, the totals of its most recent snapshot; a late file never replaces a newer one.

    Per micro-batch: per-file totals (each video once via its smallest
    position), the best file per channel, merged with the previous table by
    keeping the greater (observation time, path).  The table has one row per
    channel and is committed per batch.
    """
    wh = Warehouse(spark, f"{work_dir}/tables")
    layer = "channel_latest_views"

    def merge(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if version in wh.versions(layer):
            return
        accepted = records.split_records(records.cast_records(batch))[0]
        best = history.channel_latest_views(accepted)
        old = wh.read(layer, before=version)
        if old is not None:
            best = best.unionByName(old.select(*LATEST_VIEWS_COLUMNS))
        merged = best.groupBy("channel_handle").agg(
            F.max(F.struct("observed_at", "latest_path", "videos", "total_views")).alias("l")
        ).select("channel_handle", "l.latest_path", "l.observed_at", "l.videos", "l.total_views")
        wh.commit(layer, merged, version=version)

    writer = record_stream(spark, landing_dir, files_per_trigger).writeStream.foreachBatch(merge).option(
        "checkpointLocation", f"{work_dir}/checkpoints/channel_latest_views"
    )
    run_to_end(writer, "channel_latest_views")
    return wh.read(layer).select(*LATEST_VIEWS_COLUMNS)


# Extraction sessions --------------------------------------------------------------------------

FILES_SCHEMA = "channel_handle string, snapshot_path string, observed_at timestamp_ntz, records long"
SESSION_COLUMNS = ["channel_handle", "session_start", "session_end", "files", "records"]


def extraction_sessions(spark: SparkSession, landing_dir: str, work_dir: str,
                        files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Each channel's files grouped into sessions; a late file is placed by its observation time.

    Per micro-batch: the batch's files (one row each) are appended to the
    file table, and the sessions of the channels they touch are recomputed
    from those channels' files and replace that channel's sessions.
    """
    wh = Warehouse(spark, f"{work_dir}/tables")
    files = AppendTable(wh, "files", FILES_SCHEMA)
    sessions = KeyedTable(wh, "extraction_sessions", ["channel_handle"], SESSION_COLUMNS)

    def fold(batch: DataFrame, batch_id: int) -> None:
        new_files = history.snapshot_files_seen(records.cast_records(batch))
        files.write_batch(new_files, batch_id)
        current = files.read(before=batch_id + 2)
        mine = spark.read.schema(FILES_SCHEMA).parquet(wh.version_path("files", batch_id + 1)).select("channel_handle").distinct()
        of_touched = current.join(mine, on="channel_handle", how="left_semi")
        sessions.write_batch(history.sessions_from_files(of_touched), batch_id)

    writer = record_stream(spark, landing_dir, files_per_trigger).writeStream.foreachBatch(fold).option(
        "checkpointLocation", f"{work_dir}/checkpoints/extraction_sessions"
    )
    run_to_end(writer, "extraction_sessions")
    return sessions.read()


# Landing monitor --------------------------------------------------------------------------------

PAIRS_SCHEMA = "window_start timestamp_ntz, channel_handle string"
MONITOR_COLUMNS = ["window_start", "files", "records", "rejects", "channels"]


def landing_monitor(spark: SparkSession, landing_dir: str, work_dir: str,
                    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Files, records, rejects and channels per one-hour landing window; nothing is dropped as late.

    Per micro-batch: hourly record, reject and file counts (a file lands in
    one batch, so they add up across batches) plus the (hour, channel) pairs
    not seen before, which raise that hour's channel count.  Both tables are
    committed per batch.
    """
    wh = Warehouse(spark, f"{work_dir}/tables")
    pairs = AppendTable(wh, "pairs", PAIRS_SCHEMA)
    layer = "landing_monitor"

    def fold(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if version in wh.versions(layer):
            return
        rows = records.cast_records(batch).withColumn("window_start", hour_start(F.col("landed_at")))
        counts = rows.groupBy("window_start").agg(
            F.count_distinct("snapshot_path").alias("files"),
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("reason").isNotNull()).alias("rejects"),
        )
        batch_pairs = rows.filter(F.col("channel_handle").isNotNull()).select("window_start", "channel_handle").distinct()
        new_pairs = batch_pairs.join(pairs.read(before=version), on=["window_start", "channel_handle"], how="left_anti")
        pairs.write_batch(new_pairs, batch_id)
        added = spark.read.schema(PAIRS_SCHEMA).parquet(wh.version_path("pairs", version)).groupBy("window_start").agg(
            F.count(F.lit(1)).alias("channels")
        )
        delta = counts.join(added, on="window_start", how="full").select(
            "window_start", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in MONITOR_COLUMNS[1:]]
        )
        old = wh.read(layer, before=version)
        if old is not None:
            delta = delta.unionByName(old.select(*MONITOR_COLUMNS))
        merged = delta.groupBy("window_start").agg(*[F.sum(c).cast("long").alias(c) for c in MONITOR_COLUMNS[1:]])
        wh.commit(layer, merged, version=version)

    writer = record_stream(spark, landing_dir, files_per_trigger).writeStream.foreachBatch(fold).option(
        "checkpointLocation", f"{work_dir}/checkpoints/landing_monitor"
    )
    run_to_end(writer, "landing_monitor")
    return wh.read(layer).select(*MONITOR_COLUMNS)
