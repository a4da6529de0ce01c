"""The corpus operators applied to the tables of a data folder, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.llm import near_duplicates as near_duplicate
from clipyard.llm import near_vectors as near_vector
from clipyard.llm import (
    collocations, language, mixing, outliers, packing, quality_trees, repeats, secrets, segmentations, token_counts, whitening,
)
from clipyard.llm.common import read_table


def model_file(folder: str | None = None, name: str = "piece_bpe_32k.model") -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _part(parts: int):
    """A row's fixed fold, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def document_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are ordinary for their language and source, from counts over their whole texts."""
    return outliers.quality_rules(read_table(spark, data_dir, "documents"))


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4,096."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), model_file())


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus with large sources held back and small ones repeated, in a global random order."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"), copy_no="copy_no")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _part(3) == 1
    found = language.identify_languages(docs, language.learn_languages(docs.where(~held_out)))
    return found.withColumn("held_out", held_out).select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out from learning."""
    held_out = _part(5) == 0
    scores = quality_trees.score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels").where(~held_out))
    return scores.withColumn("held_out", held_out).select("doc_id", "held_out", "score", "predicted")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs, and the one to keep of each."""
    return near_duplicate.near_duplicates(read_table(spark, data_dir, "documents"), words=2)


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label that point nearly the same way, and the one to keep of each."""
    return near_vector.near_vectors(read_table(spark, data_dir, "embeddings"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte passages that occur twice in the corpus."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).drop("kept_bytes")


def secret_forest(docs: DataFrame) -> secrets.Forest:
    """A forest for the documents' own secrets, from findings labelled by their surroundings."""
    return secrets.fit_forest(secrets.label_findings(docs), secrets.common_words(docs))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every string in the documents that may be a credential, judged by the forest."""
    docs = read_table(spark, data_dir, "documents")
    return secrets.scan_secrets(docs, secret_forest(docs))


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two distinct sampled segmentations of every document into vocabulary pieces, and whether their pieces spell its text."""
    docs = read_table(spark, data_dir, "documents")
    # The text's checksum travels with the id, so that no text is joined back.
    whole = F.crc32(F.coalesce("text", F.lit("")))
    keyed = docs.select(F.struct("doc_id", whole.alias("crc")).alias("doc_id"), "text")
    decoded = segmentations.decode_pieces(segmentations.sample_segmentations(keyed, model_file()), model_file())
    return decoded.select("doc_id.doc_id", "sample_no", "pieces", "n_pieces", "log_prob", "log_inclusion",
                          (F.crc32("text") == F.col("doc_id.crc")).alias("spells_text"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings along their 32 strongest components, each scaled to unit variance."""
    vectors = read_table(spark, data_dir, "embeddings")
    return whitening.whiten_vectors(vectors, whitening.fit_whitening(vectors))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2,048 tokens."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), model_file(name="byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two to five words in each language."""
    return collocations.mine_collocations(read_table(spark, data_dir, "documents"))
