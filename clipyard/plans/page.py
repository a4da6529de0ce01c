"""One report page load: the filters applied once, then every panel from the same rows.

The filtered core is checkpointed once (to the shared checkpoint folder) so
the panels share one evaluation of the scan, the derivation and the filters
without holding executor memory after the page is read; the quality panel
reads the unfiltered core, as the page shows it.  The page is returned as a
long table of (panel, row as JSON), one small result per panel
except the scatter points and listings, which have a row per video.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.config import DEFAULT_AS_OF, checkpoint_root
from clipyard.operators import reports

PANELS = [
    ("figures", reports.kpi_summary),
    ("timeline", reports.daily_timeline),
    ("category_distribution", reports.category_distribution),
    ("category_performance", reports.category_performance),
    ("length_distribution", reports.length_distribution),
    ("length_performance", reports.length_performance),
    ("trending_summary", reports.trending_summary),
    ("trending_videos", reports.trending_videos),
    ("performance_points", reports.performance_points),
    ("top_videos", reports.top_by_views),
]


def report_page(spark: SparkSession, core: DataFrame, as_of=DEFAULT_AS_OF, start_date=None, end_date=None,
                categories=()) -> DataFrame:
    checkpoint_root(spark)
    filtered = reports.filter_videos(core, start_date, end_date, categories).checkpoint(eager=True)
    parts = []
    for name, panel in PANELS:
        parts.append(_as_rows(name, panel(filtered)))
    parts.append(_as_rows("quality", reports.quality_summary(core, as_of)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _as_rows(name: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(name).alias("panel"), F.to_json(F.struct(*df.columns)).alias("payload"))
