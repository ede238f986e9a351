"""Prepare a document corpus for training: filter, de-duplicate, replace private data, pack.

Every stage takes (spark, docs, data_dir) and works on what the stage before it
kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlens.llm.bpe import default_tokenizer
from scanlens.llm.exact_duplicates import drop_exact_duplicates
from scanlens.llm.near_duplicates import drop_near_duplicates
from scanlens.llm.packing import pack_documents
from scanlens.llm.quality import drop_low_quality
from scanlens.llm.surrogates import replace_private
from scanlens.session import share_package, work_path

SURROGATE_KEY = "change this key"


def good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    return drop_low_quality(docs, data_dir)


def distinct_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_duplicates(docs)


def dissimilar_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def private_text_replaced(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put surrogates in place of personal data and credentials."""
    return replace_private(docs, SURROGATE_KEY).drop("surrogates").withColumn("n_chars", F.char_length("text").cast("long"))


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality", good_text),
    ("exact_dedup", distinct_text),
    ("near_dedup", dissimilar_text),
    ("surrogates", private_text_replaced),
    ("packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; each result is written and read again."""
    share_package(spark)
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, "corpus", name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
