"""From a raw text corpus to packed training sequences.

Each stage works on what the one before it kept. Stages are written as Parquet
tables in the shared run folder and read again, so that a stage never repeats
the work of earlier ones and a lost executor costs part of one stage. A stage first
frees the disk that the shuffles of the one before it still hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedkeep.llm.line_templates import drop_recurring_lines
from feedkeep.llm.mixing import repeat_documents
from feedkeep.llm.near_duplicates import keep_one_of_each
from feedkeep.llm.packing import TOKENIZER, pack
from feedkeep.llm.quality_classifier import keep_good
from feedkeep.llm.storage import free_storage
from feedkeep.llm.tokens import tokenizer_path
from feedkeep.sources.tables import read_table
from feedkeep.workspace import new_run_dir


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    return keep_good(docs, read_table(spark, data_dir, "labels"))


def lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without lines that recur across the corpus."""
    free_storage(spark)
    return drop_recurring_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    free_storage(spark)
    return keep_one_of_each(docs)


def mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    free_storage(spark)
    return repeat_documents(docs)


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the documents, placed in training sequences of equal length."""
    free_storage(spark)
    return pack(docs, tokenizer_path(TOKENIZER))


STAGES = [
    ("quality classifier", quality),
    ("line dedup", lines),
    ("near-duplicates", near_duplicates),
    ("source mixture", mixture),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; returns the packed pieces."""
    folder = new_run_dir(spark, "corpus-pipeline")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
