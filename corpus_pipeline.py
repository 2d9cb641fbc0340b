"""Prepare a corpus for training: filter, deduplicate, mix and pack documents.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame that is
written as Parquet and read again as the next stage's ``docs``, so a stage that
fails can start from its written input. All but the last keep the columns of
``documents``; ``sf_dir`` also holds ``labels``, from which toxicity is learned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.llm.exact_dedup import drop_exact_duplicates
from starload.llm.jaccard_join import drop_near_duplicates
from starload.llm.mixing import mixed_documents
from starload.llm.packing import pack_documents
from starload.llm.tables import source_table, written
from starload.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic."""
    return drop_toxic(docs, source_table(spark, sf_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text: the one with the largest id."""
    return drop_exact_duplicates(docs, keep="largest")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source gets its share."""
    return mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's place in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_copies),
    ("near duplicates", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = source_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
