"""A corpus made ready for training, in five stages from raw documents to sampled segmentations.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps, with
the same columns; the last returns the segmentations.  ``run`` writes each
stage's result to the shared checkpoint folder and reads it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.llm import jobs, language, mixing, near_duplicates, secrets, segmentations
from clipyard.llm.common import read_table, written


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose text is clearly in one of the corpus's languages.

    Each row carries its own verdict, so rows without an id and repeated rows are
    judged like all others.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    found = language.identify_languages(rows, language.learn_languages(docs), id_col="row")
    return found.where((F.col("lang_pred") != language.UNKNOWN) & ~F.col("ambiguous")).select("doc_id.*")


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates; rows without an id are compared with none and stay."""
    kept = near_duplicates.near_duplicates(docs).where("kept and doc_id is not null").select("doc_id")
    named = docs.join(kept, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
    return named.unionByName(docs.where("doc_id is null"))


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Blank out credentials inside the texts."""
    return secrets.redact_secrets(docs, jobs.secret_forest(docs))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out documents so that sources fill their target shares."""
    return mixing.mix_sources(docs)


def segmented(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample segmentations into vocabulary pieces: two for each copy of a document, all distinct."""
    copies = docs.groupBy("doc_id", "text").agg(F.count(F.lit(1)).alias("copies"))
    return segmentations.sample_segmentations(copies, jobs.model_file(), copies="copies")


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("secrets", without_secrets),
    ("mixing", mixed),
    ("segmentation", segmented),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, one after another, over the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
