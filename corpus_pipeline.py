"""Turn a table of raw documents into packed training sequences.

Every stage takes ``(spark, docs, tables_dir)`` and returns what is left of
``docs``, with the same columns; the last returns where each piece of text lies
in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.llm.decontamination import drop_leaks
from starforge.llm.language_id import keep_identified, learn_references
from starforge.llm.near_duplicates import keep_one_per_group
from starforge.llm.packing import default_tokenizer, pack
from starforge.llm.repeated_passages import without_repeats
from starforge.llm.storage import store


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without any language."""
    return keep_identified(docs, learn_references(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_per_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has."""
    return without_repeats(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1,024 tokens."""
    return pack(docs, default_tokenizer())


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents, storing what each one leaves."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), name)
    return docs
