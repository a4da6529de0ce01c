"""Read JSON snapshot documents: an envelope with a ``videos`` array, or a bare array.

A document is readable when its whole text is one valid JSON value of either
form.  That is judged apart from its fields, which are read one record at a
time: a field of an unexpected type costs neither the record's other fields nor
the other records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.functions.parsing import is_json
from clipyard.schemas import RECORD

ENVELOPE = "channel_handle STRING, extraction_date STRING, total_videos INT, videos ARRAY<STRING>"


def read_documents(spark: SparkSession, folder: str, glob: str = "*.json", reader=None) -> DataFrame:
    """One row per snapshot file below ``folder``: path, landed_at (modification time) and body.

    With a stream reader, the files are read as a stream.
    """
    return (
        (reader or spark.read).format("text").option("wholetext", True).option("recursiveFileLookup", True)
        .option("pathGlobFilter", glob).load(folder)
        .select(F.col("_metadata.file_path").alias("path"),
                F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
                F.col("value").alias("body"))
    )


def empty_files(spark: SparkSession, folder: str, glob: str = "*.json") -> DataFrame:
    """The files of no bytes below ``folder``, as documents with an empty body; Spark's readers pass over them."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    path = hadoop.Path(folder)
    matches = hadoop.GlobFilter(glob)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
    found = []
    while files.hasNext():
        file = files.next()
        if file.getLen() == 0 and matches.accept(file.getPath()):
            found.append((file.getPath().toString(), file.getModificationTime() / 1000))
    rows = spark.createDataFrame(found, "path string, seconds double")
    return rows.select("path", F.timestamp_seconds("seconds").cast("timestamp_ntz").alias("landed_at"), F.lit("").alias("body"))


def _snapshot() -> Column:
    """A document's envelope with its records as texts; ``videos`` is NULL when the document cannot be read."""
    body = F.col("body")
    none = F.lit(None)
    bare = F.struct(none.cast("string").alias("channel_handle"), none.cast("string").alias("extraction_date"),
                    none.cast("int").alias("total_videos"), F.from_json(body, "array<string>").alias("videos"))
    return F.when(is_json(body), F.when(body.rlike(r"\A[ \t\r\n]*\["), bare).otherwise(F.from_json(body, ENVELOPE)))


def unreadable_documents(documents: DataFrame) -> DataFrame:
    """path and landed_at of every document that holds no snapshot: cut short, followed by other text, empty or of another form."""
    return documents.filter(_snapshot()["videos"].isNull()).select("path", "landed_at")


def snapshot_records(documents: DataFrame) -> DataFrame:
    """One row per record of every readable document, in file order.

    Columns: snapshot_path, landed_at, the envelope's fields (NULL for bare
    arrays), pos and the record's fields.
    """
    texts = documents.select(F.col("path").alias("snapshot_path"), "landed_at", _snapshot().alias("s")).select(
        "snapshot_path", "landed_at", "s.channel_handle", "s.extraction_date", "s.total_videos", F.posexplode("s.videos").alias("pos", "text"))
    return texts.withColumn("r", F.from_json("text", RECORD)).select(
        "snapshot_path", "landed_at", "channel_handle", "extraction_date", "total_videos", F.col("pos").cast("int").alias("pos"), "r.*")


def read_snapshot_documents(spark: SparkSession, folder: str, glob: str = "*.json", reader=None) -> DataFrame:
    """The records of every readable snapshot file below ``folder``; with a stream reader, as a stream."""
    return snapshot_records(read_documents(spark, folder, glob, reader))


def corrupt_snapshot_files(spark: SparkSession, folder: str, glob: str = "*.json") -> DataFrame:
    """path and landed_at of the files below ``folder`` that hold no snapshot, empty ones included."""
    return unreadable_documents(read_documents(spark, folder, glob).unionByName(empty_files(spark, folder, glob)))
