"""Cleans and packs a document table for language-model training, stage by stage.

``run(spark, data_dir)`` reads ``<data_dir>/documents.parquet`` and applies the stages in
order.  Each stage takes all that the one before kept, and its result is stored as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tabprep.llm import line_dedup, packing, quality_rules, simhash, substring_dedup
from tabprep.llm.tables import WorkTables


def drop_repetitive(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that pass the repetition rules."""
    return quality_rules.keep_clean(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that an earlier line repeats, exactly or within an edit."""
    return line_dedup.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group with close fingerprints."""
    return simhash.keep_one_of_each(docs)


def drop_shared_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out passages of 50 words or more that an earlier document has."""
    return substring_dedup.drop_shared_passages(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of 4,096."""
    return packing.pack_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_repetitive),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("shared passages", drop_shared_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed token sequences of all documents that the stages keep."""
    work = WorkTables(spark, "pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = work.keep(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
