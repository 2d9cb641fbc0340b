"""The corpus operators applied to the tables ``<name>.parquet`` of a folder,
with the parameters meant for production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.exact_dedup import exact_duplicates
from starload.llm.lattice_lm import score_likelihood
from starload.llm.license_scan import scan_licences
from starload.llm.mixing import mix_sources
from starload.llm.packing import pack_documents
from starload.llm.page_text import extract_main_text
from starload.llm.quality import score_quality
from starload.llm.tables import source_table
from starload.llm.token_alignment import align_tokenizers
from starload.llm.toxicity import score_toxicity
from starload.llm.vector_search import top_k_by_inner_product


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents with the same text; the largest id of a group stays."""
    return exact_duplicates(source_table(spark, source_dir, "documents"), keep="largest")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones."""
    return score_quality(source_table(spark, source_dir, "documents"), source_table(spark, source_dir, "labels"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 most similar vectors of every twentieth vector."""
    return top_k_by_inner_product(source_table(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document. The vocabulary file comes from the
    folder that the environment variable TOKENIZER_DIR names."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return score_likelihood(source_table(spark, source_dir, "documents"), vocabulary)


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return scan_licences(source_table(spark, source_dir, "documents"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in training sequences of several lengths."""
    return pack_documents(source_table(spark, source_dir, "documents"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    return score_toxicity(source_table(spark, source_dir, "documents"), source_table(spark, source_dir, "labels"))


def page_articles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article text of every web page."""
    return extract_main_text(source_table(spark, source_dir, "pages"))


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words the mix takes from every document."""
    mixed = mix_sources(source_table(spark, source_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"))


def aligned_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document. Their files
    come from the folder that the environment variable TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(source_table(spark, source_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
