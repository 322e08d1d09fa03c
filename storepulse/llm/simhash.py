"""Near-duplicate groups from 64-bit SimHash fingerprints, by meet-in-the-middle ball hashing.

Two fingerprints that differ in at most r bits (r even) share a point at most
r / 2 bits away from both.  So every distinct fingerprint emits all its variants
within r / 2 bits, the shuffle brings equal variants together, and pairs that
meet are checked by their own distance.  All fingerprints that meet at one
variant lie within r bits of each other, and there can be no more of them than
the ball has points (65 for r = 2); linking each to the smallest of them keeps
the groups whole without listing pairs.

Copies collapse into one fingerprint before anything is emitted, and groups are
found by passing the smallest member along the links, with every step written
to the shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.llm.batches import slices
from storepulse.llm.keeping import keep_documents
from storepulse.session import ship_library
from storepulse.sources.sinks import checkpointed

SEED = 42


def fingerprint(text: bytes, words_per_shingle: int = 3) -> int:
    """SimHash of a text: bit i is set if more than half of its shingles' XXH64 values have it.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A
    text with fewer words than a shingle is one shingle; one without words has
    fingerprint 0.
    """
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[words_per_shingle - 1:] or [len(joined)]
    shingles, ones = len(ends), np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, shingles, 1 << 14):
        values = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[i:i + (1 << 14)],
                                                                     ends[i:i + (1 << 14)])], "<u8")
        bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > shingles, bitorder="little").view("<u8")[0])


def row_key() -> Column:
    """A number for each doc_id and text."""
    return F.xxhash64("doc_id", "text")


def fingerprints(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """doc_id, its fingerprint as a signed 64-bit integer, and the row's key; a null text has no words."""
    ship_library()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            values = np.array([fingerprint(t or b"", words_per_shingle) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values.view(np.int64)), batch.column("key")],
                                             ["doc_id", "fingerprint", "key"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), row_key().alias("key")).mapInArrow(
        run, "doc_id bigint, fingerprint bigint, key bigint")


def _masks(bits: int) -> list[int]:
    masks = [sum(1 << b for b in chosen) for n in range(bits + 1) for chosen in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints that connect all those within ``max_bits``."""
    if max_bits % 2 or not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be 0, 2 or 4")
    masks = F.array(*[F.lit(m).cast("bigint") for m in _masks(max_bits // 2)])
    variants = prints.select("fingerprint").distinct().select(
        F.col("fingerprint").alias("b"), F.explode(masks).alias("mask")).select(
        "b", F.col("b").bitwiseXOR(F.col("mask")).alias("variant"))
    met = variants.withColumn("a", F.min("b").over(Window.partitionBy("variant")))
    return (met.filter(F.col("a") < F.col("b")).select("a", "b").distinct()
            .filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))


def smallest_reachable(pairs: DataFrame) -> DataFrame:
    """(node, root) for every node of the pairs (a, b): root is the smallest node it is connected to.

    Alternates two star contractions until nothing changes: each node hands its
    larger neighbours, then its smaller ones, to the smallest neighbour it knows.
    Chains shorten by a constant factor a step.  Minima are pre-aggregated and
    joined back, so a node with very many neighbours is never one task's work.
    """
    edges = checkpointed(pairs.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                         .filter("u > v").distinct())
    state = None
    while True:
        both = edges.union(edges.select("v", "u")).toDF("u", "v")
        nearest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.filter("v > u").join(nearest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        nearest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(nearest, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = checkpointed(small.select("e.*").filter("u > v").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        edges.select("v", "v").distinct())


def _grouped(docs: DataFrame, words_per_shingle: int, max_bits: int) -> DataFrame:
    """doc_id, fingerprint, key, root (of the group) and component_id of every row."""
    prints = checkpointed(fingerprints(docs, words_per_shingle))
    groups = smallest_reachable(links(prints, max_bits)).withColumnRenamed("node", "fingerprint")
    owners = (prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
              .join(groups, "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    named = checkpointed(owners)
    roots = named.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = named.select("fingerprint", "root").join(roots, "root")
    return prints.join(labels, "fingerprint")


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every row of ``docs``.

    component_id is the smallest doc_id that links of at most ``max_bits``
    differing bits lead to, the row's own included.  Null and empty texts have
    fingerprint zero and are linked like any other; a row without doc_id gets
    the component_id of its group, null if no member has one.  Repeated rows are
    returned as often as they occur.  Other columns of ``docs`` are ignored.
    """
    return _grouped(docs, words_per_shingle, max_bits).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with exactly one row of each group: that with the smallest doc_id, one without only if none has any."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key"))
    chosen = _grouped(docs, words_per_shingle, max_bits).groupBy("root").agg(first.alias("first")).select("first.key")
    return keep_documents(docs, row_key(), chosen)
