"""Cleans a table of documents for training: quality rules, near copies, repeats, benchmarks, pieces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microdata.llm import leaks, near_copies, quality, repeats, segmentations
from microdata.llm.batches import free_name
from microdata.llm.vocabularies import piece_file
from microdata.session import materialize, read_table


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is in ``kept``, with their own columns alone."""
    key = free_name(docs, "kept_doc_id")
    return docs.join(kept.select(F.col("doc_id").alias(key)), F.col("doc_id").eqNullSafe(F.col(key)), "left_semi")


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules. Null, empty and very short texts don't; equal rows fare alike."""
    own = docs.select("doc_id", "text", *[c for c in docs.columns if c == "lang"])
    return _only(docs, quality.judge(own, piece_file(), drop_text=True).where(F.col("quality.kept")))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies. Texts without words are no copies of each other."""
    return _only(docs, near_copies.near_copies(docs, percent=80).where("doc_id = component_id"))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; those with no word left go, null texts too."""
    left = repeats.without_repeats(docs)
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast("long"))
    return left.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item long enough to tell. Null texts hold none."""
    return leaks.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def segment(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled segmentations of every document left, ready for training; an empty text has empty ones."""
    return segmentations.sampled_segmentations(docs, piece_file())


STAGES = [
    ("quality rules", keep_quality),
    ("near copies", keep_one_copy),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("segmentations", segment),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents under ``sf_dir`` after every stage, each stage's result stored and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
