"""Removal of lines that many documents share (menus, licences, boilerplate).

Lines are normalised and hashed, distinct documents are counted per hash, and
lines over the threshold are dropped from every document but the one with the
largest doc_id; what is left is put together again by position.  Only hashes
are counted and joined.  The texts move once, to meet their own list of dropped
hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.batches import slices
from storepulse.session import ship_library
from storepulse.sources.sinks import checkpointed

WHITE_SPACE = b" \t\n\x0b\x0c\r"


def line_key(line: bytes, shortest: int) -> bytes | None:
    """128-bit hash of the stripped, lower-cased line; None if it has fewer than ``shortest`` code points."""
    import xxhash

    key = line.strip(WHITE_SPACE).lower()
    if len(key) < shortest or len(key) < 4 * shortest and len(key.decode("utf-8", "replace")) < shortest:
        return None
    return xxhash.xxh3_128_digest(key)


def line_hashes(docs: DataFrame, shortest: int = 20) -> DataFrame:
    """(doc_id, line) for each distinct hashed line of each document."""
    ship_library()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, keys = [], []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
                if doc is not None and text:
                    found = {line_key(line, shortest) for line in text.split(b"\n")} - {None}
                    ids.extend([doc] * len(found))
                    keys.extend(found)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.binary())], ["doc_id", "line"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, line binary")


def drop_shared_lines(docs: DataFrame, min_docs: int = 3, shortest: int = 20) -> DataFrame:
    """``docs`` with shared lines removed from ``text``, plus n_lines (before) and n_dropped.

    A line is shared when at least ``min_docs`` distinct documents hold its key:
    the line without white space at its ends, A-Z lower-cased, of ``shortest``
    code points or more.  The largest doc_id that holds it keeps all its lines.
    A null or empty text is one empty line and comes back as it is.  Rows
    without doc_id are neither counted nor changed; rows that share a doc_id are
    counted once and changed alike.  Column names of ``docs`` are kept; the two
    counts replace columns of the same name.
    """
    lines = checkpointed(line_hashes(docs, shortest))
    # Written first, so that the join has plain shuffles on both sides and Spark can split a very common line's rows.
    shared = checkpointed(lines.groupBy("line").agg(F.count_distinct("doc_id").alias("n"), F.max("doc_id").alias("keeper"))
                          .filter(F.col("n") >= min_docs).select("line", "keeper"))
    dropped = (lines.join(shared, "line").filter(F.col("doc_id") < F.col("keeper"))
               .groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("line").alias("_lines")))
    rest = [c for c in docs.columns if c.lower() not in ("text", "n_lines", "n_dropped")]

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, totals, drops = [], [], []
            for text, gone in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("_lines").to_pylist()):
                lines = (text or b"").split(b"\n")
                if gone:
                    gone = set(gone)
                    kept = [line for line in lines if line_key(line, shortest) not in gone]
                    text = b"\n".join(kept)
                    drops.append(len(lines) - len(kept))
                else:
                    drops.append(0)
                texts.append(text)
                totals.append(len(lines))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in range(len(rest))), pa.array(texts, pa.binary()).cast(pa.string()),
                 pa.array(totals, pa.int64()), pa.array(drops, pa.int64())],
                [*(f"_{i}" for i in range(len(rest))), "text", "n_lines", "n_dropped"])

    joined = docs.select(*[F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(rest)], F.col("text").cast("string"),
                         F.col("doc_id").cast("bigint").alias("_key")).join(dropped, F.col("_key") == F.col("_doc"), "left")
    kinds = dict(docs.dtypes)
    schema = ", ".join([*(f"_{i} {kinds[c]}" for i, c in enumerate(rest)), "text string, n_lines bigint, n_dropped bigint"])
    cleaned = joined.select(*[f"_{i}" for i in range(len(rest))], "text", "_lines").mapInArrow(clean, schema)
    renamed = cleaned.toDF(*rest, "text", "n_lines", "n_dropped")
    return renamed.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")], "n_lines", "n_dropped")
