"""The report's tables as CSV files with formatted numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clipyard.operators.reports import REPORT_HEADERS, format_report, top_by_views

TOP_COLUMNS = ["title", "view_count", "like_count", "comment_count", "engagement_rate", "content_category"]
TRENDING_COLUMNS = ["title", "view_count", "engagement_rate", "content_category"]
# Names of the columns when the files are read back.
READ_NAMES = {"title": "title", "view_count": "views", "like_count": "likes", "comment_count": "comments",
              "engagement_rate": "engagement", "content_category": "category"}
# NULL is an empty field and an empty text a pair of quotes; quotes inside a text are doubled, and nothing is trimmed.
CSV = {"header": True, "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# What an empty field reads as before it becomes NULL: a code point that no text may hold, so that empty texts stay apart.
MISSING = "\uffff"
FILE_ROWS = 1_000_000


def write_table(rows: DataFrame, columns: list[str], folder: str) -> None:
    """Write rows that are already in order; the files' names keep that order."""
    format_report(rows.select(*columns)).write.options(**CSV, maxRecordsPerFile=FILE_ROWS).csv(folder)


def read_table(spark: SparkSession, columns: list[str], folder: str) -> DataFrame:
    """The rows of an exported table with their position, counted over its files in the order of their names.

    A text may hold line breaks, so every file is read by one task, which also
    numbers its rows; files are bounded by ``FILE_ROWS``.
    """
    schema = ", ".join(f"`{REPORT_HEADERS[c]}` string" for c in columns)
    rows = spark.read.options(**CSV, multiLine=True, enforceSchema=False, nullValue=MISSING).schema(schema).csv(folder)
    rows = rows.select("*", F.col("_metadata.file_name").alias("file"), F.monotonically_increasing_id().alias("line"))
    numbered = rows.withColumn("row", F.row_number().over(Window.partitionBy("file").orderBy("line")))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("file").count().select("file", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    values = [F.col(f"`{REPORT_HEADERS[c]}`") if c in columns else F.lit(None).cast("string") for c in READ_NAMES]
    return numbered.join(offsets, "file").select(
        (F.col("offset") + F.col("row")).alias("position"), *[v.alias(n) for v, n in zip(values, READ_NAMES.values())])


def export_report(core: DataFrame, folder: str, k: int = 10) -> DataFrame:
    """Write ``top`` (the k most viewed) and ``trending`` (newest first) below ``folder``; returns the rows read back."""
    spark = core.sparkSession
    write_table(top_by_views(core, k).orderBy("rank").coalesce(1), TOP_COLUMNS, f"{folder}/top")
    newest = [F.col("published_at").desc_nulls_first(), F.col("video_id").asc_nulls_first()]
    write_table(core.filter("is_trending").orderBy(*newest), TRENDING_COLUMNS, f"{folder}/trending")
    top = read_table(spark, TOP_COLUMNS, f"{folder}/top").select(F.lit("top").alias("section"), "*")
    return top.unionByName(read_table(spark, TRENDING_COLUMNS, f"{folder}/trending").select(F.lit("trending").alias("section"), "*"))
