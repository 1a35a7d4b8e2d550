"""Turn a table of documents into packed training sequences.

Five stages, each a function of (spark, docs, data_dir): drop texts of poor
quality, keep one document of each group of near-duplicates, drop documents that
contain benchmark questions, replace secrets by placeholders, and pack what is left
into sequences. run() writes each stage's rows to a Parquet table below the
shared checkpoint folder and reads them again, so a lost executor never repeats an
earlier stage. All stages but the last return the columns of docs.

Rows without text or id pass through the stages as each operator states; an
empty table gives an empty result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from coldrank.llm.common import read_table
from coldrank.llm.near_duplicates import without_near_duplicates
from coldrank.llm.packing import pack, vocabulary
from coldrank.llm.quality_model import good_documents
from coldrank.llm.secrets import redact
from coldrank.llm.template_match import without_benchmark
from coldrank.session import shared_path


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that a classifier, fitted on the labels, does not reject."""
    return good_documents(docs, read_table(spark, data_dir, "labels"))


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def keep_clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without questions of the benchmark."""
    return without_benchmark(docs, read_table(spark, data_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with placeholders for secrets."""
    return redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack(docs, vocabulary())


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_distinct),
    ("benchmark", keep_clean),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    folder = shared_path(spark, "pipeline", uuid.uuid4().hex)
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
