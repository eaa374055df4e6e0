"""Prepare a document corpus for language-model training, stage by stage.

Each stage takes the documents that the one before it kept, and its result is
written as Parquet in the shared checkpoint folder and read again, so that lost
executors cost a part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from crewbrief.llm.language import UNKNOWN, identify_language, learn_languages
from crewbrief.llm.mixing import in_training_order, mix_sources, with_position
from crewbrief.llm.near_copies import keep_one_of_each
from crewbrief.llm.site_lines import remove_shared_lines
from crewbrief.llm.token_codec import encode_documents
from crewbrief.llm.word_bpe import word_bpe_path
from crewbrief.session import workspace


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a language: those without text or letters. The lang column becomes the predicted one."""
    found = identify_language(docs, learn_languages(docs)).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def own_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take out lines that many sites share, and documents that had no other line."""
    left = remove_shared_lines(docs).where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return keep_one_of_each(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put the documents in a training order that gives each source its target weight throughout."""
    return in_training_order(mix_sources(docs))


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, with the text that they decode to and its position in the training order.

    Files are not read back in the order of their rows, so the order is kept as a column.
    """
    return encode_documents(with_position(docs), word_bpe_path(), also=("position",))


STAGES = [
    ("language identification", known_language),
    ("line deduplication", own_lines),
    ("near-copy removal", without_near_copies),
    ("source mixing", mixed_sources),
    ("token encoding", encoded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    folder = workspace(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
