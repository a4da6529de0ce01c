"""Report-page figures over the core table.

Every function takes a core DataFrame (optionally filtered by
:func:`filter_videos`) and returns a small result; only results leave the
executors.  Means are plain means of the non-NULL values, computed in double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipyard.config import DEFAULT_AS_OF, as_date, checkpoint_root
from clipyard.operators.enrich import CORE_SQL
from clipyard.operators.trending import ntz

# Display headers of the exported tables, in column order.
REPORT_HEADERS = {
    "title": "Title",
    "view_count": "Views",
    "like_count": "Likes",
    "comment_count": "Comments",
    "engagement_rate": "Engagement %",
    "content_category": "Category",
}


def _mean(c: str) -> Column:
    return F.avg(F.col(c).cast("double"))


def filter_videos(core: DataFrame, start_date=None, end_date=None, categories=()) -> DataFrame:
    """The report page's filters: an inclusive publication-date range, then a category set.

    The date range applies only when both ends are given, and is written as a
    half-open range on the bare timestamp so it reaches the Parquet scan (and
    the month partitions of a written core).  An empty category list keeps all.
    """
    out = core
    start, end = as_date(start_date), as_date(end_date)
    if start is not None and end is not None:
        upper = end.fromordinal(end.toordinal() + 1)
        out = out.filter((F.col("published_at") >= ntz(start)) & (F.col("published_at") < ntz(upper)))
        if "published_month" in core.columns:
            first_month = start.replace(day=1)
            out = out.filter(
                (F.col("published_month") >= F.lit(first_month.isoformat()).cast("date"))
                & (F.col("published_month") <= F.lit(end.replace(day=1).isoformat()).cast("date"))
            )
    cats = list(categories or [])
    if cats:
        out = out.filter(F.col("content_category").isin(cats))
    return out


def kpi_summary(core: DataFrame) -> DataFrame:
    """One row, also for empty input: count, total views, mean engagement rate, trending count."""
    return core.agg(
        F.count(F.lit(1)).alias("video_count"),
        F.coalesce(F.sum("view_count"), F.lit(0)).cast("long").alias("total_views"),
        _mean("engagement_rate").alias("avg_engagement"),
        F.count_if(F.col("is_trending")).alias("trending_count"),
    )


def daily_timeline(core: DataFrame) -> DataFrame:
    """Views, likes and comments per publication date; empty days are not filled in."""
    return core.filter(F.col("published_at").isNotNull()).groupBy(
        F.to_date("published_at").alias("publish_date")
    ).agg(
        F.coalesce(F.sum("view_count"), F.lit(0)).cast("long").alias("views"),
        F.coalesce(F.sum("like_count"), F.lit(0)).cast("long").alias("likes"),
        F.coalesce(F.sum("comment_count"), F.lit(0)).cast("long").alias("comments"),
    )


def _distribution(core: DataFrame, key: str) -> DataFrame:
    # The grouped result has one row per label (a small fixed set), so the
    # share and rank windows run over a handful of rows.
    counts = core.groupBy(key).agg(F.count(F.lit(1)).alias("video_count"))
    everything = Window.partitionBy()
    return counts.select(
        key,
        "video_count",
        (F.col("video_count") / F.sum("video_count").over(everything)).cast("double").alias("share"),
        F.row_number().over(Window.orderBy(F.desc("video_count"), F.asc(key))).cast("int").alias("rank"),
    )


def category_distribution(core: DataFrame) -> DataFrame:
    """Videos and share per content category; rank 1 is the largest, ties by name."""
    return _distribution(core, "content_category")


def length_distribution(core: DataFrame) -> DataFrame:
    """Videos and share per length class; rank 1 is the largest, ties by name."""
    return _distribution(core, "video_length_category")


def category_performance(core: DataFrame) -> DataFrame:
    """Mean views, engagement rate and performance score per content category."""
    return core.groupBy("content_category").agg(
        _mean("view_count").alias("avg_views"),
        _mean("engagement_rate").alias("avg_engagement"),
        _mean("performance_score").alias("avg_score"),
    )


def length_performance(core: DataFrame) -> DataFrame:
    """Mean views and engagement rate per length class."""
    return core.groupBy("video_length_category").agg(
        _mean("view_count").alias("avg_views"),
        _mean("engagement_rate").alias("avg_engagement"),
    )


def trending_videos(core: DataFrame) -> DataFrame:
    return core.filter(F.col("is_trending")).select(
        "video_id", "title", "view_count", "engagement_rate", "content_category"
    )


def trending_summary(core: DataFrame) -> DataFrame:
    """One row profiling the trending videos, or no row when none trend.

    The commonest category comes from ``mode`` with deterministic ties, which
    picks the smallest tied label.
    """
    return core.filter(F.col("is_trending")).agg(
        F.count(F.lit(1)).alias("trending_count"),
        _mean("view_count").alias("avg_views"),
        _mean("engagement_rate").alias("avg_engagement"),
        F.mode("content_category", deterministic=True).alias("top_category"),
    ).filter(F.col("trending_count") > 0)


def performance_points(core: DataFrame) -> DataFrame:
    """The per-video points of the views-versus-engagement scatter."""
    return core.select(
        "video_id", "view_count", "engagement_rate", "like_count",
        "content_category", "title", "performance_score",
    )


def global_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position in a total order without moving all rows into one task.

    Rows are range-partitioned and sorted by ``order``; each partition numbers
    its own rows, and a prefix sum over the per-partition counts (one row per
    partition, so a bounded broadcast) turns local numbers into global ones.
    The range-partitioned rows are checkpointed once (to the shared checkpoint
    folder): range bounds come from sampling, and both branches must see the
    same partition of every row.
    """
    pid = "_pid"
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(*order).withColumn(pid, F.spark_partition_id()).checkpoint(eager=True)
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy(pid).orderBy(*order)))
    counts = ranged.groupBy(pid).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        pid,
        (F.sum("_n").over(Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    return local.join(F.broadcast(offsets), on=pid, how="inner").select(
        "*", (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("long").alias(name)
    ).drop(pid, "_local", "_offset")


def newest_first(core: DataFrame) -> DataFrame:
    """Every video with its position, newest publication first, NULL dates first, ties by id."""
    order = [F.col("published_at").desc_nulls_first(), F.col("video_id").asc_nulls_first()]
    ranked = global_positions(core.select("video_id", "published_at", "title"), order)
    return ranked.select("position", "video_id", "published_at", "title")


def _top(df: DataFrame, order: list[Column], k: int, cols: list[str]) -> DataFrame:
    # orderBy + limit plans a TakeOrderedAndProject: every partition keeps its
    # own k best and one task merges them, so the final window sees k rows.
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols)


def top_by_views(core: DataFrame, k: int = 10) -> DataFrame:
    """The k most viewed; ties by NULL date first, then newer, then id."""
    order = [F.col("view_count").desc(), F.col("published_at").desc_nulls_first(), F.col("video_id").asc_nulls_first()]
    cols = ["video_id", "title", "view_count", "like_count", "comment_count", "engagement_rate", "content_category"]
    return _top(core.filter(F.col("view_count").isNotNull()), order, k, cols)


def top_by_engagement(core: DataFrame, k: int = 10, nulls_last: bool = False) -> DataFrame:
    """The k highest engagement rates, then views; NULL rates lead unless ``nulls_last``."""
    rate = F.col("engagement_rate").desc_nulls_last() if nulls_last else F.col("engagement_rate").desc_nulls_first()
    views = F.col("view_count").desc_nulls_last() if nulls_last else F.col("view_count").desc_nulls_first()
    order = [rate, views, F.col("video_id").asc_nulls_first()]
    cols = ["video_id", "title", "view_count", "like_count", "engagement_rate", "content_category"]
    return _top(core, order, k, cols)


def filter_domain(core: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Date bounds of all rows and the sorted categories left after the date filter."""
    bounds = core.agg(
        F.min(F.to_date("published_at")).alias("min_date"),
        F.max(F.to_date("published_at")).alias("max_date"),
    )
    # At most one row per label survives the distinct, so the array is bounded.
    cats = filter_videos(core, start_date, end_date).select("content_category").distinct().agg(
        F.array_sort(F.collect_list("content_category")).alias("categories")
    )
    one = cats.select(F.struct("categories").alias("s")).scalar()
    return bounds.select("min_date", "max_date", F.coalesce(one.getField("categories"), F.array().cast("array<string>")).alias("categories"))


def monthly_trend(core: DataFrame) -> DataFrame:
    """Per publication month (NULL dates form one group): videos and mean views, likes, engagement."""
    return core.groupBy(F.trunc(F.to_date("published_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("video_count"),
        _mean("view_count").alias("avg_views"),
        _mean("like_count").alias("avg_likes"),
        _mean("engagement_rate").alias("avg_engagement"),
    )


# The documented coarse duration classes, read from the text as written: a
# minutes figure straight after PT means Short, else an hours figure means Long.
DURATION_CLASSES = [
    ("Short (Under 10min)", "PT[0-9]+M"),
    ("Long (Over 1hr)", "PT[0-9]+H"),
]
DURATION_CLASS_DEFAULT = "Medium (10min-1hr)"


def duration_class(duration: Column) -> Column:
    expr = None
    for label, pattern in DURATION_CLASSES:
        cond = F.coalesce(duration.rlike(pattern), F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(DURATION_CLASS_DEFAULT))


def duration_class_summary(core: DataFrame) -> DataFrame:
    return core.groupBy(duration_class(F.col("duration")).alias("duration_class")).agg(
        F.count(F.lit(1)).alias("video_count"),
        _mean("view_count").alias("avg_views"),
        _mean("engagement_rate").alias("avg_engagement"),
    )


def category_monthly(core: DataFrame) -> DataFrame:
    """Per category and publication month: videos, mean engagement and trending videos."""
    return core.filter(F.col("published_at").isNotNull()).groupBy(
        "content_category", F.trunc(F.to_date("published_at"), "month").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("video_count"),
        _mean("engagement_rate").alias("avg_engagement"),
        F.count_if(F.col("is_trending")).alias("trending_count"),
    )


def channel_top_videos(core: DataFrame, k: int = 3) -> DataFrame:
    """The k most viewed videos per channel.

    ``row_number() <= k`` over a per-channel window is planned with a
    WindowGroupLimit before the shuffle, so a hot channel ships only its local
    top k from every partition.
    """
    order = [F.col("view_count").desc(), F.col("published_at").desc_nulls_first(), F.col("video_id").asc_nulls_first()]
    ranked = core.filter(F.col("channel_handle").isNotNull() & F.col("view_count").isNotNull()).withColumn(
        "rank", F.row_number().over(Window.partitionBy("channel_handle").orderBy(*order)).cast("int")
    )
    return ranked.filter(F.col("rank") <= k).select(
        "channel_handle", "rank", "video_id", "title", "view_count", "engagement_rate"
    )


def check_average(core: DataFrame, pass_above: int = 1000, fail_at_most: int = 100) -> DataFrame:
    """Mean views against two levels: pass above the first, fail at or below the second."""
    avg = _mean("view_count")
    return core.agg(avg.alias("avg_views")).select(
        "avg_views",
        F.when(F.col("avg_views").isNull() | (F.col("avg_views") <= fail_at_most), F.lit("fail"))
        .when(F.col("avg_views") > pass_above, F.lit("pass"))
        .otherwise(F.lit("warn")).alias("outcome"),
    )


def quality_summary(core: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The quality panel over the whole (unfiltered) core table."""
    agg = core.agg(
        F.max("loaded_at").alias("last_load"),
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("view_count") < 0).alias("negative_views"),
        F.count_if(F.col("like_count") < 0).alias("negative_likes"),
        F.count_if(F.length("video_id") != 11).alias("bad_id_length"),
    )
    issues = F.col("negative_views") + F.col("negative_likes") + F.col("bad_id_length")
    return agg.select(
        "last_load", "total_rows", "negative_views", "negative_likes", "bad_id_length",
        issues.alias("issues"),
        (F.timestamp_diff("MICROSECOND", F.col("last_load"), ntz(as_of)) / 3.6e9).cast("double").alias("hours_since_load"),
        F.when(F.col("total_rows") == 0, F.lit(0.0))
        .otherwise(100.0 - 100.0 * issues / F.col("total_rows")).cast("double").alias("completeness"),
    )


def format_report(df: DataFrame) -> DataFrame:
    """Display form of an exported table: thousands separators, percentages and headers.

    Counts become ``1,234,567``, the engagement rate ``12.34%``; NULL stays NULL.
    """
    out = df
    for c in ("view_count", "like_count", "comment_count"):
        if c in df.columns:
            out = out.withColumn(c, F.format_number(F.col(c), 0))
    if "engagement_rate" in df.columns:
        out = out.withColumn("engagement_rate", F.concat(F.col("engagement_rate").cast("string"), F.lit("%")))
    return out.withColumnsRenamed({k: v for k, v in REPORT_HEADERS.items() if k in df.columns})


_CORE = f"core AS ({CORE_SQL})"

KPI_SUMMARY_SQL = f"""WITH {_CORE}
SELECT count(*)::BIGINT AS video_count, coalesce(sum(view_count), 0)::BIGINT AS total_views,
       avg(engagement_rate::DOUBLE) AS avg_engagement, count_if(is_trending)::BIGINT AS trending_count FROM core"""

DAILY_TIMELINE_SQL = f"""WITH {_CORE}
SELECT CAST(published_at AS DATE) AS publish_date, coalesce(sum(view_count), 0)::BIGINT AS views,
       coalesce(sum(like_count), 0)::BIGINT AS likes, coalesce(sum(comment_count), 0)::BIGINT AS comments
FROM core WHERE published_at IS NOT NULL GROUP BY 1"""

CATEGORY_DISTRIBUTION_SQL = f"""WITH {_CORE}, c AS (SELECT content_category, count(*) AS n FROM core GROUP BY 1)
SELECT content_category, n::BIGINT AS video_count, n / sum(n) OVER () AS share,
       CAST(row_number() OVER (ORDER BY n DESC, content_category) AS INTEGER) AS rank FROM c"""

LENGTH_DISTRIBUTION_SQL = f"""WITH {_CORE}, c AS (SELECT video_length_category, count(*) AS n FROM core GROUP BY 1)
SELECT video_length_category, n::BIGINT AS video_count, n / sum(n) OVER () AS share,
       CAST(row_number() OVER (ORDER BY n DESC, video_length_category) AS INTEGER) AS rank FROM c"""

CATEGORY_PERFORMANCE_SQL = f"""WITH {_CORE}
SELECT content_category, avg(view_count::DOUBLE) AS avg_views, avg(engagement_rate::DOUBLE) AS avg_engagement,
       avg(performance_score::DOUBLE) AS avg_score FROM core GROUP BY 1"""

LENGTH_PERFORMANCE_SQL = f"""WITH {_CORE}
SELECT video_length_category, avg(view_count::DOUBLE) AS avg_views, avg(engagement_rate::DOUBLE) AS avg_engagement
FROM core GROUP BY 1"""

TRENDING_VIDEOS_SQL = f"""WITH {_CORE}
SELECT video_id, title, view_count, engagement_rate, content_category FROM core WHERE is_trending"""

TRENDING_SUMMARY_SQL = f"""WITH {_CORE}, t AS (SELECT * FROM core WHERE is_trending),
cc AS (SELECT content_category, count(*) AS n FROM t GROUP BY 1)
SELECT count(*)::BIGINT AS trending_count, avg(view_count::DOUBLE) AS avg_views,
       avg(engagement_rate::DOUBLE) AS avg_engagement,
       (SELECT content_category FROM cc ORDER BY n DESC, content_category LIMIT 1) AS top_category
FROM t HAVING count(*) > 0"""

PERFORMANCE_POINTS_SQL = f"""WITH {_CORE}
SELECT video_id, view_count, engagement_rate, like_count, content_category, title, performance_score FROM core"""

NEWEST_FIRST_SQL = f"""WITH {_CORE}
SELECT row_number() OVER (ORDER BY published_at DESC NULLS FIRST, video_id)::BIGINT AS position,
       video_id, published_at, title FROM core"""

TOP_BY_VIEWS_SQL = f"""WITH {_CORE}
SELECT CAST(row_number() OVER (ORDER BY view_count DESC, published_at DESC NULLS FIRST, video_id) AS INTEGER) AS rank,
       video_id, title, view_count, like_count, comment_count, engagement_rate, content_category
FROM core WHERE view_count IS NOT NULL
ORDER BY view_count DESC, published_at DESC NULLS FIRST, video_id LIMIT 10"""

TOP_BY_ENGAGEMENT_SQL = f"""WITH {_CORE}
SELECT CAST(row_number() OVER (ORDER BY engagement_rate DESC NULLS FIRST, view_count DESC NULLS FIRST, video_id) AS INTEGER) AS rank,
       video_id, title, view_count, like_count, engagement_rate, content_category
FROM core ORDER BY engagement_rate DESC NULLS FIRST, view_count DESC NULLS FIRST, video_id LIMIT 10"""

FILTER_DOMAIN_SQL = f"""WITH {_CORE}
SELECT min(CAST(published_at AS DATE)) AS min_date, max(CAST(published_at AS DATE)) AS max_date,
       coalesce((SELECT list(DISTINCT content_category ORDER BY content_category) FROM core), []) AS categories FROM core"""

MONTHLY_TREND_SQL = f"""WITH {_CORE}
SELECT CAST(date_trunc('month', published_at) AS DATE) AS month, count(*)::BIGINT AS video_count,
       avg(view_count::DOUBLE) AS avg_views, avg(like_count::DOUBLE) AS avg_likes,
       avg(engagement_rate::DOUBLE) AS avg_engagement FROM core GROUP BY 1"""

DURATION_CLASS_SUMMARY_SQL = f"""WITH {_CORE}
SELECT CASE WHEN regexp_matches(duration, 'PT[0-9]+M') THEN 'Short (Under 10min)'
            WHEN regexp_matches(duration, 'PT[0-9]+H') THEN 'Long (Over 1hr)'
            ELSE 'Medium (10min-1hr)' END AS duration_class,
       count(*)::BIGINT AS video_count, avg(view_count::DOUBLE) AS avg_views,
       avg(engagement_rate::DOUBLE) AS avg_engagement FROM core GROUP BY 1"""

CATEGORY_MONTHLY_SQL = f"""WITH {_CORE}
SELECT content_category, CAST(date_trunc('month', published_at) AS DATE) AS month, count(*)::BIGINT AS video_count,
       avg(engagement_rate::DOUBLE) AS avg_engagement, count_if(is_trending)::BIGINT AS trending_count
FROM core WHERE published_at IS NOT NULL GROUP BY 1, 2"""

CHANNEL_TOP_VIDEOS_SQL = f"""WITH {_CORE}, r AS (
  SELECT channel_handle, CAST(row_number() OVER (PARTITION BY channel_handle
           ORDER BY view_count DESC, published_at DESC NULLS FIRST, video_id) AS INTEGER) AS rank,
         video_id, title, view_count, engagement_rate
  FROM core WHERE channel_handle IS NOT NULL AND view_count IS NOT NULL)
SELECT * FROM r WHERE rank <= 3"""

CHECK_AVERAGE_SQL = f"""WITH {_CORE}, a AS (SELECT avg(view_count::DOUBLE) AS avg_views FROM core)
SELECT avg_views, CASE WHEN avg_views IS NULL OR avg_views <= 100 THEN 'fail'
                       WHEN avg_views > 1000 THEN 'pass' ELSE 'warn' END AS outcome FROM a"""

QUALITY_SUMMARY_SQL = f"""WITH {_CORE}, a AS (
  SELECT max(loaded_at) AS last_load, count(*)::BIGINT AS total_rows,
         count_if(view_count < 0)::BIGINT AS negative_views, count_if(like_count < 0)::BIGINT AS negative_likes,
         count_if(length(video_id) <> 11)::BIGINT AS bad_id_length FROM core)
SELECT last_load, total_rows, negative_views, negative_likes, bad_id_length,
       negative_views + negative_likes + bad_id_length AS issues,
       epoch_us(TIMESTAMP '2024-06-01 00:05:00' - last_load) / 3.6e9 AS hours_since_load,
       CASE WHEN total_rows = 0 THEN 0.0
            ELSE 100.0 - 100.0 * (negative_views + negative_likes + bad_id_length) / total_rows END AS completeness
FROM a"""

FILTER_VIDEOS_SQL = f"""WITH {_CORE} SELECT * FROM core"""


def channel_summary(core: DataFrame) -> DataFrame:
    """Per channel (NULL handles form one group): videos, views, engagement, trending, commonest category.

    A grouped aggregate with map-side partial results, so a channel holding a
    large share of the rows is reduced before the shuffle.
    """
    return core.groupBy("channel_handle").agg(
        F.count(F.lit(1)).alias("video_count"),
        F.coalesce(F.sum("view_count"), F.lit(0)).cast("long").alias("total_views"),
        _mean("engagement_rate").alias("avg_engagement"),
        F.count_if(F.col("is_trending")).alias("trending_count"),
        F.mode("content_category", deterministic=True).alias("top_category"),
    )
