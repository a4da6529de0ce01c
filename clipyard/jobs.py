"""Named jobs over a folder of landed tables.

Each function takes a ``SparkSession`` and the folder holding the Parquet
tables (``video_stage``, ``snapshot_videos``, ``snapshot_files``,
``api_pages``, ``channels``) plus optional parameters, and returns a lazy
DataFrame.  Jobs that must write (loads, layouts, streams) write under the
session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clipyard.config import DEFAULT_AS_OF, checkpoint_root, new_work_dir
from clipyard.operators import (
    ages, approx, drivers, enrich, extraction, followups, forecast, history, labels, monitoring, quality, records, reports, scorecard,
    tracing, trending,
)
from clipyard.plans import export, load, page, publish, replay, runs, trending_history as trending_runs
from clipyard.plans.warehouse import Warehouse
from clipyard.schemas import CORE_COLUMNS, CORE_SCHEMA
from clipyard.sources import api_pages, snapshots
from clipyard.sources.tables import read_table

# The run that loads the snapshot documents, a day after the last landed records.
DOCUMENTS_AS_OF = dt.datetime(2024, 6, 2, 0, 5)


def staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "video_stage")


def report_core(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, start_date=None, end_date=None,
                categories=()) -> DataFrame:
    """Core rows derived from the staging table at ``as_of``, with the report page's filters."""
    core = enrich.enrich(staging(spark, data_dir), as_of)
    return reports.filter_videos(core, start_date, end_date, categories)


# Per-video derived columns ------------------------------------------------

def duration_seconds(spark, data_dir):
    return enrich.duration_seconds(staging(spark, data_dir))


def duration_readable(spark, data_dir):
    return enrich.duration_readable(staging(spark, data_dir))


def content_category(spark, data_dir):
    return enrich.content_category(staging(spark, data_dir))


def video_metrics(spark, data_dir):
    return enrich.video_metrics(staging(spark, data_dir))


def length_category(spark, data_dir):
    return enrich.length_category(staging(spark, data_dir))


def engagement_fraction(spark, data_dir):
    return enrich.engagement_fraction(staging(spark, data_dir))


def days_since_published(spark, data_dir, as_of=DEFAULT_AS_OF):
    return enrich.days_since_published(staging(spark, data_dir), as_of)


def trending_threshold(spark, data_dir, as_of=DEFAULT_AS_OF):
    return trending.trending_threshold(staging(spark, data_dir), as_of)


def trending_flag(spark, data_dir, as_of=DEFAULT_AS_OF):
    return trending.flag_trending(staging(spark, data_dir), as_of)


def channel_trending_threshold(spark, data_dir, as_of=DEFAULT_AS_OF):
    return trending.channel_trending_threshold(staging(spark, data_dir), as_of)


def build_core(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Core rows from the staging table: the projection alone, nothing written."""
    return enrich.enrich(staging(spark, data_dir), as_of)


# Report page --------------------------------------------------------------

def filter_videos(spark, data_dir, as_of=DEFAULT_AS_OF, start_date=None, end_date=None, categories=()):
    return report_core(spark, data_dir, as_of, start_date, end_date, categories)


def kpi_summary(spark, data_dir, as_of=DEFAULT_AS_OF, start_date=None, end_date=None, categories=()):
    return reports.kpi_summary(report_core(spark, data_dir, as_of, start_date, end_date, categories))


def daily_timeline(spark, data_dir, as_of=DEFAULT_AS_OF, start_date=None, end_date=None, categories=()):
    return reports.daily_timeline(report_core(spark, data_dir, as_of, start_date, end_date, categories))


def category_distribution(spark, data_dir, as_of=DEFAULT_AS_OF, start_date=None, end_date=None, categories=()):
    return reports.category_distribution(report_core(spark, data_dir, as_of, start_date, end_date, categories))


def category_performance(spark, data_dir, as_of=DEFAULT_AS_OF, start_date=None, end_date=None, categories=()):
    return reports.category_performance(report_core(spark, data_dir, as_of, start_date, end_date, categories))


def length_distribution(spark, data_dir, as_of=DEFAULT_AS_OF, start_date=None, end_date=None, categories=()):
    return reports.length_distribution(report_core(spark, data_dir, as_of, start_date, end_date, categories))


def length_performance(spark, data_dir, as_of=DEFAULT_AS_OF, start_date=None, end_date=None, categories=()):
    return reports.length_performance(report_core(spark, data_dir, as_of, start_date, end_date, categories))


def trending_videos(spark, data_dir, as_of=DEFAULT_AS_OF, start_date=None, end_date=None, categories=()):
    return reports.trending_videos(report_core(spark, data_dir, as_of, start_date, end_date, categories))


def trending_summary(spark, data_dir, as_of=DEFAULT_AS_OF, start_date=None, end_date=None, categories=()):
    return reports.trending_summary(report_core(spark, data_dir, as_of, start_date, end_date, categories))


def performance_points(spark, data_dir, as_of=DEFAULT_AS_OF, start_date=None, end_date=None, categories=()):
    return reports.performance_points(report_core(spark, data_dir, as_of, start_date, end_date, categories))


def newest_first(spark, data_dir, as_of=DEFAULT_AS_OF):
    return reports.newest_first(report_core(spark, data_dir, as_of))


def top_by_views(spark, data_dir, k=10, as_of=DEFAULT_AS_OF, start_date=None, end_date=None, categories=()):
    return reports.top_by_views(report_core(spark, data_dir, as_of, start_date, end_date, categories), k)


def top_by_engagement(spark, data_dir, k=10, as_of=DEFAULT_AS_OF):
    return reports.top_by_engagement(report_core(spark, data_dir, as_of), k)


def filter_domain(spark, data_dir, as_of=DEFAULT_AS_OF, start_date=None, end_date=None):
    return reports.filter_domain(report_core(spark, data_dir, as_of), start_date, end_date)


def monthly_trend(spark, data_dir, as_of=DEFAULT_AS_OF):
    return reports.monthly_trend(report_core(spark, data_dir, as_of))


def duration_class_summary(spark, data_dir, as_of=DEFAULT_AS_OF):
    return reports.duration_class_summary(report_core(spark, data_dir, as_of))


def category_monthly(spark, data_dir, as_of=DEFAULT_AS_OF):
    return reports.category_monthly(report_core(spark, data_dir, as_of))


def channel_top_videos(spark, data_dir, k=3, as_of=DEFAULT_AS_OF):
    return reports.channel_top_videos(report_core(spark, data_dir, as_of), k)


def check_average(spark, data_dir, as_of=DEFAULT_AS_OF):
    return reports.check_average(report_core(spark, data_dir, as_of))


def quality_summary(spark, data_dir, as_of=DEFAULT_AS_OF):
    return reports.quality_summary(report_core(spark, data_dir, as_of), as_of)


# Snapshot records ------------------------------------------------------------

def snapshot_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "snapshot_videos")


def cast_snapshot_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """All records typed, with ``observed_at`` and the rejection reason."""
    return records.cast_records(snapshot_records(spark, data_dir))


def accepted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.split_records(cast_snapshot_records(spark, data_dir))[0]


def cast_records(spark, data_dir):
    return cast_snapshot_records(spark, data_dir).select(*records.CAST_COLUMNS)


def first_seen(spark, data_dir):
    return records.first_seen(accepted_records(spark, data_dir)).drop("landed_at")


def staged_after_snapshots(spark, data_dir):
    """video_stage plus every unseen video's first accepted record (not written)."""
    first = records.first_seen(accepted_records(spark, data_dir))
    return records.insert_if_absent(staging(spark, data_dir), first)


def stage_snapshots(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Write the new staging (and the quarantine) to a fresh warehouse and read it back."""
    wh = Warehouse(spark, new_work_dir(spark, "stage-snapshots"))
    return load.run_staging(wh, snapshot_records(spark, data_dir), staging(spark, data_dir), as_of)


def new_videos_per_day(spark, data_dir):
    first = records.first_seen(accepted_records(spark, data_dir))
    return records.new_videos_per_day(first, staging(spark, data_dir))


def reject_reasons_daily(spark, data_dir):
    return records.reject_reasons_daily(cast_snapshot_records(spark, data_dir))


def alias_usage(spark, data_dir):
    return records.alias_usage(snapshot_records(spark, data_dir))


def duplicate_records(spark, data_dir):
    return records.duplicate_records(snapshot_records(spark, data_dir))


def raw_quality_report(spark, data_dir):
    return quality.raw_quality_report(snapshot_records(spark, data_dir))


def video_history(spark, data_dir):
    return history.video_history(accepted_records(spark, data_dir))


def view_growth(spark, data_dir):
    return history.view_growth(accepted_records(spark, data_dir))


def stale_staging(spark, data_dir):
    return history.stale_staging(accepted_records(spark, data_dir), staging(spark, data_dir))


def daily_channel_views(spark, data_dir):
    return history.daily_channel_views(accepted_records(spark, data_dir))


def snapshot_video_records(spark, data_dir):
    return monitoring.snapshot_video_records(snapshot_records(spark, data_dir), read_table(spark, data_dir, "snapshot_files"))


def snapshot_completeness(spark, data_dir):
    return monitoring.snapshot_completeness(snapshot_records(spark, data_dir), read_table(spark, data_dir, "snapshot_files"))


def late_snapshots(spark, data_dir):
    return monitoring.late_snapshots(snapshot_records(spark, data_dir))


def snapshot_coverage(spark, data_dir, first_day=None, last_day=None):
    return monitoring.snapshot_coverage(
        read_table(spark, data_dir, "channels"), read_table(spark, data_dir, "snapshot_files"),
        snapshot_records(spark, data_dir), first_day, last_day,
    )


def expire_snapshots(spark, data_dir, as_of=DEFAULT_AS_OF, days=monitoring.DEFAULT_RETENTION_DAYS):
    return monitoring.expire_snapshots(read_table(spark, data_dir, "snapshot_files"), as_of, days)


# API pages -------------------------------------------------------------------

def pages(spark, data_dir):
    return read_table(spark, data_dir, "api_pages")


def api_quota_usage(spark, data_dir):
    return monitoring.api_quota_usage(pages(spark, data_dir))


def api_error_summary(spark, data_dir):
    return api_pages.api_error_summary(pages(spark, data_dir))


def resolve_uploads_playlist(spark, data_dir):
    return extraction.resolve_uploads_playlist(read_table(spark, data_dir, "channels"), pages(spark, data_dir))


def latest_uploads(spark, data_dir, n=extraction.DEFAULT_UPLOADS):
    return extraction.latest_uploads(pages(spark, data_dir), n)


def flatten_video_pages(spark, data_dir):
    return extraction.flatten_video_pages(pages(spark, data_dir))


def lost_video_ids(spark, data_dir):
    return extraction.lost_video_ids(pages(spark, data_dir))


def extract_channel_snapshots(spark, data_dir, n=extraction.DEFAULT_UPLOADS):
    return extraction.extract_channel_snapshots(read_table(spark, data_dir, "channels"), pages(spark, data_dir), n)


# Quality ---------------------------------------------------------------------

def quality_scan(spark, data_dir, as_of=DEFAULT_AS_OF):
    stage = staging(spark, data_dir)
    return quality.quality_report(enrich.enrich(stage, as_of), stage, as_of)


def quality_gate(spark, data_dir, as_of=DEFAULT_AS_OF):
    return quality.quality_gate(quality_scan(spark, data_dir, as_of))


def failed_rows(spark, data_dir, as_of=DEFAULT_AS_OF):
    return quality.failed_rows(report_core(spark, data_dir, as_of), as_of)


# Loads -----------------------------------------------------------------------

def daily_load(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Run the whole load into a fresh warehouse and return the written core."""
    wh = Warehouse(spark, new_work_dir(spark, "daily-load"))
    load.run_load(wh, snapshot_records(spark, data_dir), staging(spark, data_dir), as_of)
    return load.read_core(wh).select(*CORE_COLUMNS)


def build_core_table(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Create the core layer, upsert the derived rows into it and read it back."""
    wh = Warehouse(spark, new_work_dir(spark, "build-core"))
    path = load.run_build_core(wh, staging(spark, data_dir), as_of)
    return spark.read.schema(CORE_SCHEMA).parquet(path).select(*CORE_COLUMNS)


def write_core(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Core written partitioned by publication month, read back with the month column."""
    wh = Warehouse(spark, new_work_dir(spark, "write-core"))
    path = load.run_build_core(wh, staging(spark, data_dir), as_of)
    df = spark.read.schema(CORE_SCHEMA).parquet(path)
    return df.select("video_id", "published_month", *[c for c in CORE_COLUMNS if c != "video_id"])


def load_json_snapshots(spark, data_dir, as_of=DOCUMENTS_AS_OF):
    """Load the JSON snapshot documents into a fresh warehouse and return the written core with its audit stamps."""
    wh = Warehouse(spark, new_work_dir(spark, "load-json-snapshots"))
    load.load_snapshot_documents(wh, read_table(spark, data_dir, "snapshot_documents"), staging(spark, data_dir), as_of)
    return load.read_core(wh).select(*CORE_COLUMNS, "created_at", "updated_at")


def extract_and_load(spark, data_dir, as_of=DEFAULT_AS_OF):
    """The whole daily run into a fresh warehouse; returns what became of every channel's uploads."""
    wh = Warehouse(spark, new_work_dir(spark, "extract-and-load"))
    channels = read_table(spark, data_dir, "channels")
    return runs.run_extract_and_load(wh, channels, pages(spark, data_dir), staging(spark, data_dir), as_of)[0]


def label_rule_preview(spark, data_dir, keyword_groups=labels.EXAMPLE_KEYWORDS, length_bounds=labels.EXAMPLE_BOUNDS):
    return labels.label_rule_preview(staging(spark, data_dir), keyword_groups, length_bounds)


def upload_cadence(spark, data_dir):
    checkpoint_root(spark)
    return history.upload_cadence(staged_after_snapshots(spark, data_dir).select("video_id", "channel_handle", "published_at").checkpoint())


def channel_summary(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Totals per channel over staging and all snapshots, without writing a load."""
    checkpoint_root(spark)
    staged = staged_after_snapshots(spark, data_dir).checkpoint()
    return reports.channel_summary(enrich.enrich(staged, as_of))


def snippet_attributes(spark, data_dir):
    return records.snippet_attributes(snapshot_records(spark, data_dir))


# Approximate aggregates --------------------------------------------------------

def approx_trending_threshold(spark, data_dir, as_of=DEFAULT_AS_OF):
    return approx.approx_trending_threshold(staging(spark, data_dir), as_of)


def approx_view_quantiles_by_category(spark, data_dir, as_of=DEFAULT_AS_OF):
    return approx.approx_view_quantiles_by_category(report_core(spark, data_dir, as_of))


def approx_distinct_videos_per_channel(spark, data_dir):
    return approx.approx_distinct_videos_per_channel(snapshot_records(spark, data_dir))


def approx_hot_channels(spark, data_dir):
    return approx.approx_hot_channels(snapshot_records(spark, data_dir))


# Replayed daily runs -----------------------------------------------------------

def audit_stamps(spark, data_dir):
    return replay.audit_stamps(snapshot_records(spark, data_dir), staging(spark, data_dir))


def quality_history(spark, data_dir):
    return replay.quality_history(snapshot_records(spark, data_dir), staging(spark, data_dir))


# Scheduled runs and the report page ---------------------------------------------

def extract_scan_cleanup(spark, data_dir, as_of=DEFAULT_AS_OF, days=monitoring.DEFAULT_RETENTION_DAYS):
    """The extract-scan-cleanup run into a fresh landing folder; returns the extracted records."""
    landing = new_work_dir(spark, "extract-scan-cleanup")
    result = runs.run_extract_scan_cleanup(
        spark, read_table(spark, data_dir, "channels"), pages(spark, data_dir), staging(spark, data_dir),
        read_table(spark, data_dir, "snapshot_files"), landing, as_of, days,
    )
    return result.records


def report_page(spark, data_dir, as_of=DEFAULT_AS_OF, start_date=None, end_date=None, categories=()):
    """All panels of one page load from one filtered core, as a long table of (panel, row as JSON)."""
    return page.report_page(spark, report_core(spark, data_dir, as_of), as_of, start_date, end_date, categories)


def channel_growth(spark, data_dir):
    """Per channel and snapshot day, views gained since the channel's previous snapshot day."""
    return history.channel_growth(accepted_records(spark, data_dir))


# What later snapshots tell -------------------------------------------------------

def quarantine_replay(spark, data_dir):
    """Rejected records that a later snapshot repairs; the totals per reason are stored beside them."""
    wh = Warehouse(spark, new_work_dir(spark, "quarantine-replay"))
    later = snapshots.snapshot_records(read_table(spark, data_dir, "snapshot_documents"))
    # The documents are parsed once: their records are read for the rejects, for the repairs and for the totals.
    typed = spark.read.parquet(wh.commit("documents", records.cast_records(later).select(*records.CAST_COLUMNS)))
    cast = cast_records(spark, data_dir).unionByName(typed)
    repaired = spark.read.parquet(wh.commit("repairs", followups.repaired_records(cast)))
    wh.commit("repair_totals", followups.repair_totals(cast, repaired))
    return repaired


def withdrawn_videos(spark, data_dir):
    listed = snapshots.snapshot_records(read_table(spark, data_dir, "snapshot_documents"))
    return followups.withdrawn_videos(staging(spark, data_dir), listed, records.cast_records(listed))


def views_by_age(spark, data_dir):
    checkpoint_root(spark)
    return ages.views_by_age(ages.last_record_by_age(accepted_records(spark, data_dir)).checkpoint())


def trending_history(spark, data_dir):
    checkpoint_root(spark)
    return trending_runs.trending_history(snapshot_records(spark, data_dir), staging(spark, data_dir))


# From listing to report -------------------------------------------------------------

def trace_uploads(spark, data_dir):
    """Every listed upload with the step that it reached, or that lost it."""
    return tracing.trace_uploads(pages(spark, data_dir), cast_snapshot_records(spark, data_dir), staging(spark, data_dir))


def publish_current_core(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Publish the newest values of all videos in a fresh warehouse; returns the core that readers see."""
    wh = Warehouse(spark, new_work_dir(spark, "publish-core"))
    publish.publish_core(wh, accepted_records(spark, data_dir), staging(spark, data_dir), as_of)
    return publish.read_published(wh)


def report_export(spark, data_dir, as_of=DEFAULT_AS_OF, start_date=None, end_date=None, categories=(), k=10):
    """The top and trending tables written as CSV files, and read back."""
    core = report_core(spark, data_dir, as_of, start_date, end_date, categories)
    return export.export_report(core, new_work_dir(spark, "report-export"), k)


# How videos do ------------------------------------------------------------------------

def stated_views(spark, data_dir):
    return history.stated_views(snapshot_records(spark, data_dir))


def upload_scorecard(spark, data_dir, age=scorecard.AGE, latest=scorecard.LATEST_AGE):
    """Each upload's rank among its channel's previous ones by views at the same age."""
    checkpoint_root(spark)
    at_age = scorecard.views_at_age(accepted_records(spark, data_dir), stated_views(spark, data_dir), age, latest)
    return scorecard.upload_scorecard(at_age.checkpoint())


def view_forecast(spark, data_dir, cutoff=forecast.CUTOFF, horizon=forecast.HORIZON):
    return forecast.view_forecast(stated_views(spark, data_dir), cutoff, horizon)


def view_drivers(spark, data_dir, as_of=DEFAULT_AS_OF):
    """What goes with more views: categories, lengths, weekdays and channels, each with the others held equal."""
    return drivers.view_drivers(report_core(spark, data_dir, as_of))
