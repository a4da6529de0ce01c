"""Filters on dates, views and categories each skip most of a stored core."""

import datetime as dt
import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from clipyard.config import new_work_dir
from clipyard.operators import enrich
from clipyard.plans import load
from clipyard.schemas import STAGING_COLUMNS


def test_row_groups_are_narrow_in_every_filtered_column(spark):
    # One month of videos with made-up values: views spread evenly over seven orders of magnitude.
    words = F.array(*[F.lit(w) for w in ["challenge", "react", "gaming", "recipe", "travel", "money", "charity", "talk"]])
    n = F.col("id")
    stage = spark.range(64_000).select(
        F.concat(F.lit("V"), n).alias("video_id"), F.lit("@one").alias("channel_handle"), words[F.pmod(F.hash("id"), F.lit(8))].alias("title"),
        (F.lit("2024-05-01").cast("timestamp_ntz") + F.make_dt_interval(mins=F.pmod(F.hash("id", F.lit(1)), F.lit(44_000)))).alias("published_at"),
        F.lit("PT1M").alias("duration"), F.pow(10.0, F.pmod(F.hash("id", F.lit(2)), F.lit(7000)) / 1000).cast("bigint").alias("view_count"),
        F.lit(0).cast("bigint").alias("like_count"), F.lit(0).cast("bigint").alias("comment_count")).select(*STAGING_COLUMNS)
    folder = new_work_dir(spark, "layout")
    load.layout_core(enrich.derive(stage)).write.option("maxRecordsPerFile", 500).partitionBy("published_month").parquet(folder)
    groups = []
    for path in glob.glob(f"{folder}/*/*.parquet"):
        meta = pq.ParquetFile(path).metadata
        for g in range(meta.num_row_groups):
            columns = [meta.row_group(g).column(c) for c in range(meta.num_columns)]
            groups.append({c.path_in_schema: (c.statistics.min, c.statistics.max) for c in columns if c.statistics and c.statistics.has_min_max})
    assert len(groups) > 100

    def read(column, low, high):
        return sum(g[column][0] <= high and g[column][1] >= low for g in groups) / len(groups)

    assert read("view_count", 1_000_000, 10**12) < 0.35
    assert read("content_category", "Travel", "Travel") < 0.35
    first = min(g["published_at"][0] for g in groups)
    assert read("published_at", first, first + (dt.timedelta(days=3) if hasattr(first, "year") else 3 * 86_400_000_000)) < 0.45
