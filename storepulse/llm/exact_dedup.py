"""Exact deduplication by content-defined chunk recipes.

A rolling hash over the text cuts it into chunks wherever 32 bytes of content
say so; equal passages therefore give equal chunks wherever they stand.  Each
text is read once and from then on represented by its recipe, the ordered list
of its chunks.  Chunks are deduplicated into a dictionary that gives every
distinct SHA-256 digest an identifier of its own, so equal identifiers mean
equal content, and texts are equal when their identifier lists are.  Only
digests and identifiers are ever shuffled, never the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.batches import slices, utf8
from storepulse.llm.keeping import keep_documents
from storepulse.session import ship_library
from storepulse.sources.sinks import checkpointed

WINDOW = 32


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def cut_points(data: np.ndarray, chunk_bits: int) -> np.ndarray:
    """Positions after which the content of the last 32 bytes asks for a cut, one in 2**chunk_bits on average."""
    import xxhash

    gear = np.array([xxhash.xxh32_intdigest(bytes([b])) for b in range(256)], np.uint32)
    rolling = gear[data]
    span = 1
    while span < WINDOW:  # the sum over 2 * span bytes from two sums over span bytes
        wider = rolling.copy()
        wider[span:] += rolling[:-span] << np.uint32(span)
        rolling, span = wider, 2 * span
    return np.flatnonzero(rolling >> np.uint32(32 - chunk_bits) == 0) + 1


def chunk_bounds(start: int, end: int, cuts: list[int], smallest: int, largest: int) -> list[int]:
    """Chunk ends of one text, given the cuts inside it.

    Cuts closer than ``smallest`` to the last one are passed over, and stretches
    longer than ``largest`` are cut evenly; both depend on the text alone.
    """
    bounds, last = [], start
    for at in [*cuts, end]:
        if at - last < smallest and at != end:
            continue
        bounds.extend(range(last + largest, at, largest))
        bounds.append(at)
        last = at
    return bounds


def recipes(docs: DataFrame, chunk_bits: int = 10, smallest: int = 64, largest: int = 1 << 16) -> DataFrame:
    """doc_id, text_sha256 and the ordered chunk digests of every text, A-Z lower-cased."""
    ship_library()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = utf8(batch.column("text"))
            data = lower_ascii(data)
            cuts = cut_points(data, chunk_bits)
            # A window must not reach back into the text before.
            starts = offsets[:-1]
            from_cut = np.searchsorted(cuts, np.minimum(starts + WINDOW, offsets[1:]))
            to_cut = np.searchsorted(cuts, offsets[1:])
            raw, cuts = data.tobytes(), cuts.tolist()
            whole, chunks = [], []
            for a, b, i, j in zip(starts.tolist(), offsets[1:].tolist(), from_cut.tolist(), to_cut.tolist()):
                whole.append(hashlib.sha256(raw[a:b]).hexdigest())
                ends = chunk_bounds(a, b, cuts[i:j], smallest, largest)
                chunks.append([hashlib.sha256(raw[x:y]).digest() for x, y in zip([a, *ends], ends)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(whole, pa.string()), pa.array(chunks, pa.list_(pa.binary()))],
                ["doc_id", "text_sha256", "chunks"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, text_sha256 string, chunks array<binary>")


def exact_duplicates(docs: DataFrame, chunk_bits: int = 10) -> DataFrame:
    """For every row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256, n_chunks.

    Texts are equal when identical after lower-casing A-Z; a null text equals an
    empty one.  The row with the largest doc_id of a group stays.  Of rows that
    repeat this doc_id exactly one stays; a row without doc_id stays only if no
    row of its group has one.  Other columns of ``docs`` are ignored.
    """
    rows = checkpointed(recipes(docs, chunk_bits).withColumn("row", F.monotonically_increasing_id()))
    parts = rows.select("row", F.posexplode("chunks").alias("at", "digest"))
    dictionary = checkpointed(parts.select("digest").distinct().withColumn("chunk_id", F.monotonically_increasing_id()))
    lists = checkpointed(
        parts.join(dictionary, "digest").groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("at", "chunk_id")))["chunk_id"].alias("recipe"))
        .join(rows.select("row", "doc_id", "text_sha256"), "row"))
    # Written first, so that the join has plain shuffles on both sides and Spark can split a large group of copies.
    groups = checkpointed(lists.groupBy("recipe").agg(F.count("*").alias("group_size"),
                                                      F.max(F.struct("doc_id", "row")).alias("keep")))
    return lists.join(groups, "recipe").select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256", F.size("recipe").alias("n_chunks"))


def drop_exact_duplicates(docs: DataFrame, chunk_bits: int = 10) -> DataFrame:
    """``docs`` with one row for each group of equal texts."""
    named = lambda digest: F.concat_ws(" ", digest, F.col("doc_id").cast("bigint"))
    lower = F.translate(F.coalesce(F.col("text"), F.lit("")), ascii_uppercase, ascii_lowercase)
    kept = exact_duplicates(docs, chunk_bits).filter("kept").select(named(F.col("text_sha256")).alias("key"))
    return keep_documents(docs, named(F.sha2(lower, 256)), kept)
