"""The corpus operators applied to whole tables of a folder.

Every function takes a session and the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm import (
    chat, exact_dedup, language_id, line_dedup, mixing, packing, personal_data, quality_model, quality_rules, simhash,
    token_alignment, url_filter,
)
from storepulse.sources.tables import table_path

URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file, by default the word-level BPE one, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal documents and which one stays."""
    return exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"))


def model_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document under a model of the documents labelled good, and whether it stays."""
    good = _table(spark, tables_dir, "labels").filter("quality = 1").select("doc_id")
    return quality_model.classify(_table(spark, tables_dir, "documents"), good)


def quality_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document and the verdict of the quality rules."""
    found = quality_rules.quality_verdicts(_table(spark, tables_dir, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return found.select(*first, *[c for c in found.columns if c not in first])


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"), words_per_shingle=3, max_bits=2)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of the URL rules on every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.filter_urls(_table(spark, tables_dir, "pages").select("page_id", "url"), rules).drop("url")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mixture takes from every document, with its source's size and target."""
    documents, pieces = mixing.mix(_table(spark, tables_dir, "documents"), weights=(3, 1, 2), share=1.5, most=2)
    taken = pieces.groupBy("row").agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot"))
    return documents.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"),
        "source", "first_slot")


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that every document loses because others share them, and a digest of what is left."""
    cleaned = line_dedup.drop_shared_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"), min_docs=3, shortest=20)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def chat_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rendered text of every conversation that no other one continues."""
    return chat.render_conversations(_table(spark, tables_dir, "conversations"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out of the training."""
    documents = _table(spark, tables_dir, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2).alias("held_out"))
    found = language_id.identify_languages(documents.select("doc_id", "held_out", "text"), documents.filter("not held_out"))
    return found.select("doc_id", "held_out", "lang_pred", "score")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of every document and their places in training sequences of 2,048 tokens."""
    pieces = packing.pack(_table(spark, tables_dir, "documents"), tokenizer_file(), capacity=2048, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def aligned_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document."""
    return token_alignment.alignment_report(
        _table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    return personal_data.personal_data_report(_table(spark, tables_dir, "documents"))
