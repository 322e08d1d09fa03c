"""From raw documents to packed training sequences.

Five stages, each a function of (spark, docs, tables_dir): reject low quality,
remove shared lines, keep one document of each near-duplicate group, mix the
sources, and pack.  ``run`` writes every stage to the shared checkpoint folder
and reads it back, so a lost executor costs a re-read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm import line_dedup, mixing, packing, quality_rules, simhash
from storepulse.llm.queries import tokenizer_file
from storepulse.session import fresh_work_path
from storepulse.sources.tables import table_path


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.drop_low_quality(docs)


def lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without lines that others share; n_chars follows the text."""
    cleaned = line_dedup.drop_shared_lines(docs).withColumn("n_chars", F.char_length("text").cast("bigint"))
    return cleaned.select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, words_per_shingle=3, max_bits=2)


def mixture(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the source weights ask for."""
    return mixing.mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of at most 2,048 tokens."""
    return packing.pack(docs, tokenizer_file())


STAGES = [("quality rules", quality), ("line dedup", lines), ("near duplicates", near_duplicates),
          ("source mixture", mixture), ("packing", packed)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result of the last stage, over all documents of ``tables_dir``."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        path = fresh_work_path(spark, "corpus", name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
