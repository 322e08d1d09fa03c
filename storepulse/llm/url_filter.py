"""Exact URL filtering with Bloom filter cascades.

A list of rules (host and path prefix, for example ``example.org/en/``) is
matched without joining it to the URLs.  Every key that any URL could match,
the corpus's complete key universe, is known beforehand.  The first Bloom filter
encodes the listed keys; the second encodes the universe's keys that the first
lets through by mistake, the third the listed keys that the second lets through,
and so on until nothing is left to correct.  Reading the levels in turn gives
exact membership for every key of the universe.

Each level's bits are set by one aggregation.  The first filter is sized by the
list and later ones by the few keys left to correct, so what is broadcast grows
with the list, not with the URLs; ``MOST_BITS`` bounds it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.session import ship_library
from storepulse.sources.sinks import checkpointed

MOST_BITS = 1 << 31
BITS_PER_KEY = 10
HASHES = 4


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    rest = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(rest, capitals, capitals.lower()), path


def candidate_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Every rule that could fit: each domain above the host with each start of the path a rule may have.

    Longest key first.  Of equally long ones the longer host comes first.
    """
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.concat_ws(".", F.slice(labels, i, F.size(labels))))
    starts = F.filter(F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in path_lengths]),
                      lambda start: start.isNotNull())
    keys = F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda s: F.struct(
        (-F.length(d) - F.length(s)).alias("order"), (-F.length(d)).alias("host"), F.concat(d, s).alias("key")))))
    return F.when(host == "", F.array().cast("array<string>")).otherwise(F.sort_array(keys)["key"])


def hashes(key: Column) -> list[Column]:
    """Two independent 64-bit hashes, from which every level derives its bits."""
    return [F.xxhash64(key), F.xxhash64(key, F.lit(1))]


def bits_of(one: np.ndarray, two: np.ndarray, level: int, size: int) -> np.ndarray:
    """The bits of each key in the filter of ``size`` bits at ``level`` (keys x HASHES)."""
    step = np.arange(HASHES * level, HASHES * (level + 1), dtype=np.uint64)
    mixed = one.view(np.uint64)[:, None] + step * (two.view(np.uint64)[:, None] | np.uint64(1))
    # Mixed again, so that keys which share bits at one level don't share them at the next.
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)


def passes(words: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which keys have all their bits set in a filter's 64-bit words."""
    return (words.view(np.uint64)[bits >> np.uint64(6)] >> (bits & np.uint64(63)) & np.uint64(1)).all(1)


def member(levels: list[np.ndarray], one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Exact membership of keys from the universe.

    A key that passes levels 0 to k - 1 but not level k was not encoded there:
    it is no listed key if k is even, and a listed one if k is odd.
    """
    found, undecided = np.zeros(len(one), bool), np.ones(len(one), bool)
    for k, words in enumerate(levels):
        hit = passes(words, bits_of(one, two, k, 64 * len(words)))
        found[undecided & ~hit] = k % 2 == 1
        undecided &= hit
    found[undecided] = len(levels) % 2 == 1
    return found


def build_cascade(universe: DataFrame, listed: DataFrame) -> list[np.ndarray]:
    """Levels that tell the keys of ``listed`` from all others in ``universe``.

    Both hold distinct, non-null keys in the column ``key``; listed keys outside
    the universe need no bits.
    """
    ship_library()
    keys = universe.select("key", *[h.alias(n) for h, n in zip(hashes(F.col("key")), ("one", "two"))])
    encode = checkpointed(keys.join(listed.select("key"), "key", "left_semi"))
    other = checkpointed(keys.join(encode, "key", "left_anti"))
    levels: list[np.ndarray] = []
    while n := encode.count():
        level, size = len(levels), 64 * math.ceil(BITS_PER_KEY * n / 64)
        if size > MOST_BITS:
            raise ValueError(f"{n} keys need {size} bits; the bound is {MOST_BITS}")

        def set_bits(batches: Iterator[pa.RecordBatch], level: int = level, size: int = size) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bits = np.unique(bits_of(batch.column("one").to_numpy(), batch.column("two").to_numpy(), level, size))
                yield pa.RecordBatch.from_arrays([pa.array((bits >> np.uint64(6)).astype(np.int64)), pa.array(
                    (np.uint64(1) << (bits & np.uint64(63))).view(np.int64))], ["word", "bits"])

        found = (encode.select("one", "two").mapInArrow(set_bits, "word bigint, bits bigint")
                 .groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas())
        words = np.zeros(size // 64, np.int64)
        words[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
        levels.append(words)
        shared = keys.sparkSession.sparkContext.broadcast(words)

        def let_through(batches: Iterator[pa.RecordBatch], level: int = level, size: int = size,
                        shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bits = bits_of(batch.column("one").to_numpy(), batch.column("two").to_numpy(), level, size)
                yield batch.filter(pa.array(passes(shared.value, bits)))

        wrong = checkpointed(other.mapInArrow(let_through, "key string, one bigint, two bigint"))
        encode, other = wrong, encode
    return levels


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url") -> DataFrame:
    """``pages`` with host, path, rule and verdict; the longest fitting rule decides.

    ``rules`` has host, path (a prefix) and verdict, ``allow`` or ``block``.  A
    rule fits its host and all subdomains.  A URL that no listed rule fits has
    rule null and the verdict ``default``: being on no list is the filter's own
    answer.  URLs without ``://`` and null URLs have an empty host and fit no
    rule.  Repeated rules count once; one listed with both verdicts blocks.
    Columns of ``pages`` with the names of the results are replaced.
    """
    ship_library()
    rules = checkpointed(rules.withColumn("key", F.concat("host", "path")).filter("key is not null and host != ''"))
    lengths = sorted(r[0] for r in rules.select(F.length("path")).distinct().collect())
    host, path = host_and_path(url)
    rest = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    named = pages.select(*[F.col(f"`{c}`") for c in rest], host.alias("host"), path.alias("path")).withColumn(
        "_keys", candidate_keys(F.col("host"), F.col("path"), lengths))
    universe = checkpointed(named.select(F.explode("_keys").alias("key")).distinct())
    listed = rules.select("key").distinct()
    context = pages.sparkSession.sparkContext
    on_list = context.broadcast(build_cascade(universe, listed))
    on_block = context.broadcast(build_cascade(listed, rules.filter("verdict = 'block'").select("key").distinct()))

    def first_match(one: pa.Array, two: pa.Array) -> pa.Array:
        """Twice the position of the first listed key, plus 1 if it blocks; -1 without one."""
        starts = np.concatenate([[0], np.cumsum(pc.list_value_length(one).to_numpy(zero_copy_only=False))]).astype(np.int64)
        one, two = (x.flatten().to_numpy(zero_copy_only=False) for x in (one, two))
        hits = np.flatnonzero(member(on_list.value, one, two))
        first = np.searchsorted(hits, starts[:-1])
        at = np.append(hits, len(one))[first]
        has = at < starts[1:]
        code = np.full(len(has), -1)
        code[has] = 2 * (at - starts[:-1])[has] + member(on_block.value, one[at[has]], two[at[has]])
        return pa.array(code, pa.int32())

    match = F.arrow_udf(first_match, "int")
    one = F.transform("_keys", lambda key: hashes(key)[0])
    two = F.transform("_keys", lambda key: hashes(key)[1])
    found = named.withColumn("_match", match(one, two))
    rule = F.when(F.col("_match") >= 0, F.get("_keys", F.floor(F.col("_match") / 2).cast("int")))
    verdict = F.when(F.col("_match") < 0, default).when(F.col("_match") % 2 == 1, "block").otherwise("allow")
    return found.withColumns({"rule": rule, "verdict": verdict}).drop("_keys", "_match")
