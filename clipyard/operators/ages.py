"""Views by the age of a video: what is usual so many days after publication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.functions.categories import content_category
from clipyard.operators.trending import quantile_ranks

DAY_MICROSECONDS = 86_400_000_000


def last_record_by_age(accepted: DataFrame) -> DataFrame:
    """Per video and age in full days, the category and views of its last record of that age.

    Ages count 24-hour periods from publication.  Records observed before their
    publication are left out.
    """
    age = F.timestamp_diff("MICROSECOND", F.col("published_at"), F.col("observed_at"))
    aged = accepted.filter(age >= 0).withColumn("age_days", F.floor(age / DAY_MICROSECONDS).cast("int"))
    last = aged.groupBy("video_id", "age_days").agg(
        F.max(F.struct("observed_at", "snapshot_path", "pos", "title", "view_count")).alias("r"))
    return last.select("age_days", content_category(F.col("r.title")).alias("content_category"), F.col("r.view_count").alias("view_count"))


def views_by_age(by_age: DataFrame) -> DataFrame:
    """Videos, mean and exact median views per category and age, over ``last_record_by_age``.

    The rows are read several times: give a checkpointed table.
    """
    key = ["content_category", "age_days"]
    means = by_age.groupBy(*key).agg(F.count(F.lit(1)).alias("videos"), F.avg("view_count").alias("avg_views"))
    middle = quantile_ranks(by_age, "view_count", key, [(1, 2)])
    low, high = F.col("lo")[0].cast("double"), F.col("hi")[0].cast("double")
    return means.join(middle, key).select(
        *key, "videos", "avg_views", F.when(F.col("r")[0] == 0, low).otherwise((low + high) / 2).alias("median_views"))


def _views_by_age_sql() -> str:
    from clipyard.operators.records import ACCEPTED_SQL

    return f"""
WITH r AS (SELECT *, epoch_us(observed_at) - epoch_us(published_at) AS us FROM {ACCEPTED_SQL}),
l AS (SELECT *, CAST(us // 86400000000 AS INTEGER) AS age_days, upper(title) AS t,
             row_number() OVER (PARTITION BY video_id, us // 86400000000 ORDER BY observed_at DESC, snapshot_path DESC, pos DESC) AS n
      FROM r WHERE us >= 0)
SELECT CASE
         WHEN contains(t, 'CHALLENGE') OR contains(t, 'VS') THEN 'Challenge'
         WHEN contains(t, 'REACT') THEN 'Reaction'
         WHEN contains(t, 'GAMING') OR contains(t, 'PLAYS') THEN 'Gaming'
         WHEN contains(t, 'COOKING') OR contains(t, 'RECIPE') THEN 'Cooking'
         WHEN contains(t, 'TRAVEL') OR contains(t, 'VISIT') THEN 'Travel'
         WHEN contains(t, 'MONEY') OR contains(t, 'DOLLAR') OR contains(t, '$') THEN 'Money/Business'
         WHEN contains(t, 'GIVING') OR contains(t, 'HELP') OR contains(t, 'CHARITY') THEN 'Philanthropy'
         ELSE 'Entertainment' END AS content_category,
       age_days, count(*)::BIGINT AS videos, avg(view_count) AS avg_views, median(view_count)::DOUBLE AS median_views
FROM l WHERE n = 1 GROUP BY 1, 2"""


# DuckDB statement of the views by age.
VIEWS_BY_AGE_SQL = _views_by_age_sql()
