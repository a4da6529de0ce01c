"""The load run: snapshot records into staging, staging into core, then the quality gate.

Steps, each a Spark job over whole tables:

1. type the records and put the rejected ones into quarantine;
2. append every unseen video's first accepted record to staging; known videos
   never change;
3. append to core, by publication month, the columns that follow from a staged
   row alone.  Each set of label rules has a core layer of its own, so a load
   with new rules derives all of staging once and then appends again;
4. store the run's trending threshold, taken over all of staging.  The trending
   flag and the load time change for every video with every run, so they are
   applied when core is read;
5. grade the quality rules on staging and core, store the report with the run
   time, and mark the run failed when a rule fails.

What a run writes grows with its new videos, not with the tables.  So does what
it reads, but for the ids of staging: threshold and report come from the
counts of all runs (``plans/tallies.py``).  Rerunning on the same input appends
nothing.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.config import DEFAULT_AS_OF, as_timestamp
from clipyard.functions.categories import CATEGORY_KEYWORDS
from clipyard.functions.durations import LENGTH_CLASSES
from clipyard.operators import enrich, quality, records
from clipyard.operators.trending import ntz, reaches_bar
from clipyard.plans import tallies
from clipyard.plans.warehouse import Warehouse
from clipyard.schemas import CORE_COLUMNS, CORE_PART_SCHEMA, CORE_SCHEMA, STAGED, STAGING, STAGING_COLUMNS, THRESHOLDS
from clipyard.sources.snapshots import empty_files, read_documents, snapshot_records, unreadable_documents

# Rows per output file of the month-partitioned core.
CORE_FILE_ROWS = 1_000_000


@dataclass
class LoadResult:
    quarantine_path: str
    quality_path: str
    verdict: str
    failed_rules: int
    warned_rules: int

    @property
    def failed(self) -> bool:
        return self.verdict == "fail"


def published_month() -> F.Column:
    return F.trunc(F.to_date("published_at"), "month")


def upsert(old: DataFrame | None, new: DataFrame, key: str = "video_id") -> DataFrame:
    """Rows of ``new`` replace rows of ``old`` with the same key; other old rows stay."""
    if old is None:
        return new
    return old.select(*new.columns).join(new.select(key), on=key, how="left_anti").unionByName(new)


def _interleaved(*values) -> F.Column:
    """One number from the bits of several numbers below 256: the highest bits of all come first."""
    n = len(values)
    bits = [F.shiftleft(F.shiftright(value, bit).bitwiseAND(1), n * bit + n - 1 - i) for bit in range(8) for i, value in enumerate(values)]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def place_in_month() -> F.Column:
    """A core row's place among its month's rows, so that rows near in date, views and category lie together.

    Each of the three is put on a scale from 0 to 255 that keeps its order: the
    quarter of a day, the logarithm of the views, and the category's first letters.
    """
    day = (F.dayofmonth("published_at") * 4 + F.floor(F.hour("published_at") / 6)).cast("int")
    views = F.least(F.lit(255), F.floor(F.log2(F.greatest("view_count", F.lit(0)) + 1) * 8)).cast("int")
    letters = [F.ascii(F.upper(F.substring("content_category", i, 1))) for i in (1, 2)]
    category = F.shiftleft(letters[0].bitwiseAND(31), 3).bitwiseOR(F.shiftright(letters[1].bitwiseAND(31), 2))
    return _interleaved(*(F.coalesce(value, F.lit(0)) for value in (category, views, day)))


def layout_core(core: DataFrame) -> DataFrame:
    """Core with its month column, ranged by month and, inside a month, by date, views and category at once.

    Ranges are even in size, so a busy month takes several tasks and files.  The
    statistics of the files' row groups then let filters on any of the three
    columns skip most of a month, and filters on dates skip other months whole.
    """
    placed = core.withColumns({"published_month": published_month(), "_place": place_in_month()})
    return placed.repartitionByRange("published_month", "_place").sortWithinPartitions("published_month", "_place").drop("_place")


def read_staging(wh: Warehouse, before: int | None = None) -> DataFrame:
    """All staged videos, or those staged before a version."""
    return wh.read_all("staging", STAGING, before)


def core_layer(keyword_groups=CATEGORY_KEYWORDS, length_bounds=LENGTH_CLASSES) -> str:
    """The layer of the core rows labelled by these rules."""
    rules = [[(label, list(words)) for label, words in keyword_groups], [tuple(bound) for bound in length_bounds]]
    if rules == [CATEGORY_KEYWORDS, LENGTH_CLASSES]:
        return "core"
    return f"core-{hashlib.sha256(repr(rules).encode()).hexdigest()[:12]}"


def append_staging(wh: Warehouse, raw_records: DataFrame, initial_stage: DataFrame | None,
                   as_of, strict: bool = False, version: int | None = None, order=records.LANDING_ORDER) -> str:
    """Quarantine a batch's rejects and append its unseen videos to staging; returns the quarantine's path.

    A video is staged from its first accepted record by ``order``.

    The staging that a warehouse starts from is kept as version 0.  With
    ``strict``, a record that must be rejected fails the run instead of going
    to the quarantine.
    """
    if initial_stage is not None and not wh.versions("staging"):
        wh.commit("staging", initial_stage.select(*STAGING_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("staged_at")), version=0)
    cast = records.cast_records(raw_records)
    if strict:
        cast = records.require_valid(cast)
    accepted, rejected = records.split_records(cast)
    quarantine = rejected.select(*records.CAST_COLUMNS).withColumn("run_at", ntz(as_of))
    path = wh.commit("quarantine", quarantine, version=version)
    unseen = records.new_to_staging(records.first_seen(accepted, order), read_staging(wh, before=version))
    if version is None:
        version = max(wh.versions("staging"), default=0) + 1
    wh.commit("staging", unseen.select(*STAGING_COLUMNS, ntz(as_of).alias("staged_at")), version=version)
    return path


def append_core(wh: Warehouse, keyword_groups=CATEGORY_KEYWORDS, length_bounds=LENGTH_CLASSES) -> str:
    """Bring core up to staging, also after runs that died; returns the layer that holds it."""
    layer = core_layer(keyword_groups, length_bounds)
    done, staged = max(wh.versions(layer), default=-1), max(wh.versions("staging"), default=-1)
    if staged > done:
        new = wh.read_all("staging", STAGED, after=done)
        derived = enrich.derive(new.withColumnRenamed("staged_at", "created_at"), keyword_groups, length_bounds, keep=["created_at"])
        wh.commit(layer, layout_core(derived), partition_by=["published_month"], version=staged, file_rows=CORE_FILE_ROWS)
    return layer


def read_core(wh: Warehouse) -> DataFrame | None:
    """Core as of the last run, with its publication month and audit stamps; None before the first run.

    ``created_at`` is the run that brought the video, NULL for videos that were
    staged before the first run; ``updated_at`` is the last run.
    """
    thresholds = wh.read("thresholds", THRESHOLDS)
    if thresholds is None:
        return None
    last = thresholds.first()
    return wh.read_all(last["core_layer"], CORE_PART_SCHEMA).withColumns({
        "is_trending": reaches_bar(F.col("view_count"), F.lit(last["bar"])),
        "loaded_at": ntz(last["run_at"]),
        "updated_at": ntz(last["run_at"]),
    }).select(*CORE_COLUMNS, "published_month", "created_at", "updated_at")


def run_load(wh: Warehouse, raw_records: DataFrame, initial_stage: DataFrame | None = None,
             as_of=DEFAULT_AS_OF, strict: bool = False, version: int | None = None, order=records.LANDING_ORDER,
             keyword_groups=CATEGORY_KEYWORDS, length_bounds=LENGTH_CLASSES) -> LoadResult | None:
    """One load run into the warehouse.

    ``keyword_groups`` and ``length_bounds`` label core's rows, those of earlier
    runs included.  ``order`` says which record of an unseen video comes first.

    With ``strict``, a rejected record or a failed quality rule fails the run
    (``QualityGateFailed`` for the rules); otherwise rejects are quarantined
    and a failed rule marks the run failed in the run log.

    With ``version``, every layer is written as that version and the run reads
    the versions before it; a run whose version is already committed is
    skipped (returns None), so replaying a micro-batch changes nothing.
    """
    as_of = as_timestamp(as_of)
    spark = wh.spark
    wh.create_layers()
    if version is not None and version in wh.versions("runs"):
        return None
    quarantine_path = append_staging(wh, raw_records, initial_stage, as_of, strict, version, order)
    layer = append_core(wh, keyword_groups, length_bounds)
    tallies.count_new(wh, layer)
    bar = tallies.trending_bar(wh, layer, as_of)
    wh.commit("thresholds", spark.range(1).select(
        F.lit(None if bar is None else str(bar)).cast("decimal(38,0)").alias("bar"),
        ntz(as_of).alias("run_at"), F.lit(layer).alias("core_layer")), version=version)

    report = tallies.quality_report(wh, layer, as_of)
    quality_path = wh.commit("quality", report.withColumn("as_of", ntz(as_of)), version=version)
    gate = quality.quality_gate(spark.read.parquet(quality_path))
    runs_path = wh.commit("runs", gate.withColumn("run_at", ntz(as_of)), version=version)
    stored = spark.read.parquet(runs_path)
    verdict = quality.enforce_gate(stored) if strict else stored.first().asDict()
    return LoadResult(quarantine_path, quality_path, verdict["verdict"], verdict["failed_rules"], verdict["warned_rules"])


def load_snapshot_documents(wh: Warehouse, documents: DataFrame, initial_stage: DataFrame | None = None,
                            as_of=DEFAULT_AS_OF, **options) -> LoadResult:
    """One load run over JSON snapshots (path, landed_at, body); the ones that cannot be read are listed in ``corrupt_files``."""
    wh.commit("corrupt_files", unreadable_documents(documents).withColumn("run_at", ntz(as_timestamp(as_of))))
    return run_load(wh, snapshot_records(documents), initial_stage, as_of, **options)


def load_snapshot_files(wh: Warehouse, folder: str, initial_stage: DataFrame | None = None,
                        as_of=DEFAULT_AS_OF, **options) -> LoadResult:
    """One load run over a folder's JSON snapshots."""
    documents = read_documents(wh.spark, folder).unionByName(empty_files(wh.spark, folder))
    return load_snapshot_documents(wh, documents, initial_stage, as_of, **options)


def run_staging(wh: Warehouse, raw_records: DataFrame, initial_stage: DataFrame | None = None,
                as_of=DEFAULT_AS_OF) -> DataFrame:
    """Only the staging half of a load; returns all of staging."""
    wh.create_layers(("staging", "quarantine"))
    append_staging(wh, raw_records, initial_stage, as_timestamp(as_of))
    return read_staging(wh)


def run_build_core(wh: Warehouse, stage: DataFrame, as_of=DEFAULT_AS_OF) -> str:
    """Derive core from any staging table and upsert it into ``core_table``, a copy of core with all columns stored."""
    derived = enrich.enrich(stage.select(*STAGING_COLUMNS), as_of)
    old = wh.read("core_table", CORE_SCHEMA)
    core = upsert(old.select(*CORE_COLUMNS) if old is not None else None, derived)
    return wh.commit("core_table", layout_core(core), partition_by=["published_month"], file_rows=CORE_FILE_ROWS)


def _load_sql() -> dict[str, str]:
    from clipyard.operators.enrich import CORE_SQL_TEMPLATE
    from clipyard.operators.records import STAGED_AFTER_SNAPSHOTS_SQL

    staged = f"({STAGED_AFTER_SNAPSHOTS_SQL})"
    core = CORE_SQL_TEMPLATE.format(stage=staged)
    return {"staged": STAGED_AFTER_SNAPSHOTS_SQL, "core": core}


# DuckDB statements of the load results at the default run time: the staging
# after inserting unseen videos, and the core derived from it.
STAGE_SNAPSHOTS_SQL = _load_sql()["staged"]
DAILY_LOAD_SQL = _load_sql()["core"]
CHANNEL_SUMMARY_SQL = f"""
WITH core AS ({DAILY_LOAD_SQL}),
cc AS (SELECT channel_handle, content_category, count(*) AS n FROM core GROUP BY 1, 2),
top AS (SELECT channel_handle, content_category FROM (
          SELECT *, row_number() OVER (PARTITION BY channel_handle ORDER BY n DESC, content_category) AS r_ FROM cc) WHERE r_ = 1)
SELECT c.channel_handle, count(*)::BIGINT AS video_count, coalesce(sum(view_count), 0)::BIGINT AS total_views,
       avg(engagement_rate::DOUBLE) AS avg_engagement, count_if(is_trending)::BIGINT AS trending_count,
       any_value(top.content_category) AS top_category
FROM core c LEFT JOIN top ON c.channel_handle IS NOT DISTINCT FROM top.channel_handle GROUP BY c.channel_handle"""

def _write_core_sql() -> str:
    from clipyard.operators.enrich import CORE_SQL

    return f"""
SELECT video_id, CAST(date_trunc('month', published_at) AS DATE) AS published_month, * EXCLUDE (video_id)
FROM ({CORE_SQL})"""


WRITE_CORE_SQL = _write_core_sql()


def _audit_sql() -> str:
    from clipyard.operators.records import FIRST_SEEN_FULL_SQL

    return f"""
WITH runs AS (SELECT DISTINCT CAST(landed_at AS DATE) AS d FROM snapshot_videos),
last AS (SELECT CAST(max(d) + 1 AS TIMESTAMP) + INTERVAL 5 MINUTE AS t FROM runs),
f AS ({FIRST_SEEN_FULL_SQL})
SELECT video_id, CAST(NULL AS TIMESTAMP) AS created_at, (SELECT t FROM last) AS updated_at, (SELECT t FROM last) AS loaded_at
FROM video_stage
UNION ALL
SELECT video_id, CAST(CAST(landed_at AS DATE) + 1 AS TIMESTAMP) + INTERVAL 5 MINUTE, (SELECT t FROM last), (SELECT t FROM last)
FROM f WHERE NOT EXISTS (SELECT 1 FROM video_stage s WHERE s.video_id = f.video_id)"""


AUDIT_STAMPS_SQL = _audit_sql()


def stamp_audit_columns(previous: DataFrame | None, new: DataFrame, as_of=DEFAULT_AS_OF,
                        key: str = "video_id") -> DataFrame:
    """Upsert ``new`` core rows with audit stamps.

    ``created_at`` is set when a key is first inserted and kept afterwards;
    ``updated_at`` and ``loaded_at`` move to ``as_of`` on every update, even one
    that changes nothing.  Rows of ``previous`` not in ``new`` are kept as they are.
    """
    at = ntz(as_timestamp(as_of))
    if previous is None:
        return new.withColumn("created_at", at).withColumn("updated_at", at).withColumn("loaded_at", at)
    old_stamps = previous.select(key, F.col("created_at").alias("_created"))
    stamped = new.join(old_stamps, on=key, how="left").select(
        *[c for c in new.columns if c not in ("created_at", "updated_at", "loaded_at")],
        F.coalesce(F.col("_created"), at).alias("created_at"),
        at.alias("updated_at"), at.alias("loaded_at"),
    )
    kept = previous.join(new.select(key), on=key, how="left_anti").select(*stamped.columns)
    return kept.unionByName(stamped)
