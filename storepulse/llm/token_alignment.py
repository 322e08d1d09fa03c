"""Alignment of two tokenizers over the same bytes.

Two tokenizers cut a text into tokens at different places.  Where a token of both ends at
the same byte, the tokens since the last such place form a group that stands for the same
bytes, and every token of one side of a group is linked with every one of the other.

A stretch of a text gives a fragment: an open prefix up to its first common end, closed
groups, and an open suffix behind its last common end.  Fragments compose associatively:
the suffix of one and the prefix of the next close a group.  Very long documents are cut
into byte ranges that different tasks align, and a tree puts the fragments together.  Only
prefixes, suffixes and the groups they close move up the tree; the others stay where they
were found.

Both tokenizers end a token before a single space between two visible characters, so a
text is encoded in such units, and each distinct unit once per task.  How many documents
hold a link is counted over the corpus; each slice of documents then asks for the counts
of its distinct links, so no document's links are shuffled one by one.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.llm.batches import slices
from storepulse.llm.digests import digest_in_order
from storepulse.session import ship_library
from storepulse.sources.sinks import checkpointed

RANGE_CHARS = 1 << 18
FAN_IN = 32
KNOWN_UNITS = 250_000
BLOCK_UNITS = 5_000
UNIT_START = re.compile(r"(?<=[^\s\x85]) (?=[^\s\x85])")
SLICE_BYTES = 1 << 20


def text_units(text: str | None) -> list[str]:
    """The text cut at every single space between two visible characters."""
    if not text:
        return []
    even = text[0] != " " != text[-1] and not any(c + " " in text or " " + c in text for c in set(text) if c.isspace())
    return text.split(" ") if even else UNIT_START.split(text)


Group = tuple[tuple[int, ...], tuple[int, ...]]  # ids of the first and of the second tokenizer


class Fragment(NamedTuple):
    """``groups`` is None while no token of both sides has ended together; all ids are in ``prefix`` then."""

    prefix: Group
    groups: tuple | None
    suffix: Group


EMPTY = Fragment(((), ()), None, ((), ()))


def _joined(one: Group, two: Group) -> Group:
    return (*one[0], *two[0]), (*one[1], *two[1])


def fragment(first: list[tuple[int, int]], second: list[tuple[int, int]]) -> Fragment:
    """The fragment of a byte range from the (id, end) of both tokenizers' tokens that end in it."""
    closed, a, b = [], 0, 0
    for end in sorted({e for _, e in first} & {e for _, e in second}):
        i, j = a, b
        while i < len(first) and first[i][1] <= end:
            i += 1
        while j < len(second) and second[j][1] <= end:
            j += 1
        closed.append((tuple(t for t, _ in first[a:i]), tuple(t for t, _ in second[b:j])))
        a, b = i, j
    rest = tuple(t for t, _ in first[a:]), tuple(t for t, _ in second[b:])
    return Fragment(closed[0], tuple(closed[1:]), rest) if closed else Fragment(rest, None, EMPTY.suffix)


def compose(one: Fragment, two: Fragment) -> Fragment:
    """The fragment of two neighbouring ranges."""
    if one.groups is None:
        return Fragment(_joined(one.prefix, two.prefix), two.groups, two.suffix)
    if two.groups is None:
        return Fragment(one.prefix, one.groups, _joined(one.suffix, two.prefix))
    return Fragment(one.prefix, (*one.groups, _joined(one.suffix, two.prefix), *two.groups), two.suffix)


def written(group: Group) -> str:
    return "|".join(",".join(map(str, side)) for side in group)


class Links(NamedTuple):
    """What a number of groups adds to a document."""

    text: str
    counts: tuple[int, int, int, int]  # tokens of both sides, groups, links
    pairs: dict[int, int]  # first id * size of the second vocabulary + second id, with its number


def links(groups: tuple[Group, ...], second_size: int) -> Links:
    pairs: Counter = Counter()
    for a, b in groups:
        right = Counter(b)
        for i, n in Counter(a).items():
            for j, m in right.items():
                pairs[i * second_size + j] += n * m
    counts = sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(pairs.values())
    return Links(";".join(map(written, groups)), counts, pairs)


class UnitAligner:
    """Groups of text units, each distinct unit aligned once.

    At most ``KNOWN_UNITS`` are kept; beyond that the aligner starts over, which costs time only.
    """

    def __init__(self, byte_level: str, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_str(byte_level)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.second_size = self.second.vocab_size()
        self.bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
                      for i, p in enumerate(map(self.second.id_to_piece, range(self.second_size)))]
        # A byte-level token has one character for each of its bytes.
        vocabulary = self.first.get_vocab()
        self.first_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.first_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.second_bytes = np.array(list(map(len, self.bytes)))
        self._forget()

    def _forget(self) -> None:
        self.known: dict = {}
        self.texts: list[str] = []
        self.learned: list[tuple] = []  # counts, sizes, pairs and times that are not stored yet
        self.counts, self.sizes = np.zeros((0, 4), np.int64), np.zeros(0, np.int64)
        self.pairs, self.times = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def fragments(self, units: list[str]) -> Iterator[Fragment | None]:
        """The whole fragment of every unit with a space before it; None where a tokenizer changes its bytes."""
        first = self.first.encode_batch_fast([" " + u for u in units], add_special_tokens=False)
        second = self.second.encode(units, num_threads=1)
        for unit, a, b in zip(units, first, second):
            raw = b" " + unit.encode()
            a_ends, b_ends = np.cumsum(self.first_bytes[a.ids]), np.cumsum(self.second_bytes[b])
            same = len(b) and a_ends[-1] == len(raw) and b"".join(map(self.bytes.__getitem__, b)) == raw
            yield fragment(list(zip(a.ids, a_ends.tolist())), list(zip(b, b_ends.tolist()))) if same else None

    def _add(self, texts: list[str], *arrays: np.ndarray) -> None:
        self.texts += texts
        self.learned.append(arrays)

    def _store(self) -> None:
        stored = (self.counts, self.sizes, self.pairs, self.times)
        self.counts, self.sizes, self.pairs, self.times = map(np.concatenate, zip(stored, *self.learned))
        self.learned = []

    def _one_by_one(self, keys: list) -> None:
        """Units at the borders of a text, long ones, and those with bytes that a tokenizer changes."""
        found = []
        for key, got in zip(keys, self.fragments([k if isinstance(k, str) else k[0] for k in keys])):
            if got is None:
                found.append(Links("", (-1, 0, 0, 0), {}))
            else:
                found.append(links(got.groups if isinstance(key, tuple) else (got.prefix, *got.groups), self.second_size))
        if found:
            self._add([f.text for f in found], np.array([f.counts for f in found]), np.array([len(f.pairs) for f in found]),
                      np.array([p for f in found for p in f.pairs], np.int64), np.array([t for f in found for t in f.pairs.values()], np.int64))

    def _together(self, units: list[str]) -> bool:
        """Units with visible characters at both ends, encoded as one text; False if its bytes change."""
        text = " ".join(units)
        first = np.array(self.first.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids, np.int64)
        second = np.array(self.second.encode(text, num_threads=1), np.int64)
        if b"".join(map(self.bytes.__getitem__, second.tolist())) != b" " + text.encode():
            return False
        a_ends, b_ends = np.cumsum(self.first_bytes[first]), np.cumsum(self.second_bytes[second])
        closed = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(closed, a_ends), np.searchsorted(closed, b_ends)
        a_size, b_size = np.bincount(a_group, minlength=len(closed)), np.bincount(b_group, minlength=len(closed))
        unit_ends = np.cumsum([len(u.encode()) + 1 for u in units])
        unit = np.searchsorted(unit_ends, closed)
        # Each token's text carries the sign behind it: a comma, or what ends its side of the group.
        sign = np.zeros(len(first) + len(second), np.int8)
        sign[np.cumsum(a_size) - 1], sign[len(first) + np.cumsum(b_size) - 1] = 1, 2
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        signed = pc.binary_join_element_wise(pa.array(np.concatenate([first, second])[order]).cast(pa.string()),
                                             pa.array([",", "|", ";"]).take(pa.array(sign[order])), "")
        tokens = np.bincount(unit, a_size + b_size, len(units)).astype(np.int64)
        bounds = pa.array(np.concatenate([[0], np.cumsum(tokens)]).astype(np.int32))
        texts = pc.utf8_rtrim(pc.binary_join(pa.ListArray.from_arrays(bounds, signed), ""), ";").to_pylist()
        # All pairs of each group.
        each = b_size[a_group]
        left = np.repeat(np.arange(len(first)), each)
        right = np.arange(len(left)) + np.repeat((np.cumsum(b_size) - b_size)[a_group] - (np.cumsum(each) - each), each)
        counts = np.stack([np.bincount(unit, w, len(units)) for w in (a_size, b_size, np.ones(len(closed)), a_size * b_size)], 1)
        counts = counts.astype(np.int64)
        self._add(texts, counts, counts[:, 3], first[left] * self.second_size + second[right], np.ones(len(left), np.int64))
        return True

    def entries(self, keys: list) -> np.ndarray:
        """Where the links of every unit stand; the key ``(unit,)`` leaves out the unit's first group."""
        new = [k for k in dict.fromkeys(keys) if k not in self.known]
        if len(self.known) + len(new) > KNOWN_UNITS and self.known:
            self._forget()
            new = list(dict.fromkeys(keys))
        # A long unit may have long groups, whose pairs are better counted than listed.
        simple = lambda k: isinstance(k, str) and 0 < len(k) < 1000 and k == k.strip()
        plain, others = list(filter(simple, new)), [k for k in new if not simple(k)]
        self.known.update(zip(plain + others, range(len(self.texts), len(self.texts) + len(new))))
        for i in range(0, len(plain), BLOCK_UNITS):
            block = plain[i:i + BLOCK_UNITS]
            if not self._together(block):
                self._one_by_one(block)
        self._one_by_one(others)
        self._store()
        return np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))


COUNTS = ("n_a", "n_b", "n_groups", "n_links")
PART = ("row bigint, doc_id bigint, number bigint, at bigint, slice bigint, valid boolean, "
        + ", ".join(f"{c} bigint" for c in COUNTS)
        + ", groups string, picks array<int>, times array<int>, prefix string, slice_pairs array<bigint>, slice_docs array<bigint>")
PART_NAMES = [f.split()[0] for f in PART.split(", ")]


def _lists(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values, kind))


def _part_rows(ids: dict[str, pa.Array], slice_no: int, valid: np.ndarray, counts: np.ndarray, texts: list[str],
               prefixes: list[str | None], part: np.ndarray, pairs: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
    """Parts of one slice; ``part``, ``pairs`` and ``times`` list their links, repeats included.

    The slice's distinct pairs, with the number of parts that hold them, stand in its first row.
    """
    distinct, pick = np.unique(pairs, return_inverse=True)
    key = part * (len(distinct) + 1) + pick
    order = np.argsort(key)
    first = np.flatnonzero(np.diff(key[order], prepend=-1))
    times = np.add.reduceat(times[order], first) if len(first) else times
    part, pick = np.divmod(key[order[first]], len(distinct) + 1)
    n = len(valid)
    once = np.zeros(n, np.int64)
    once[0] = len(distinct)
    columns = {**ids, "slice": pa.array(np.full(n, slice_no)), "valid": pa.array(valid),
               **{c: pa.array(counts[:, i]) for i, c in enumerate(COUNTS)}, "groups": pa.array(texts, pa.string()),
               "picks": _lists(pick, np.bincount(part, minlength=n), pa.int32()),
               "times": _lists(times, np.bincount(part, minlength=n), pa.int32()), "prefix": pa.array(prefixes, pa.string()),
               "slice_pairs": _lists(distinct, once, pa.int64()),
               "slice_docs": _lists(np.bincount(pick, minlength=len(distinct)), once, pa.int64())}
    return pa.RecordBatch.from_pydict({c: columns[c] for c in PART_NAMES})


def _aligned(texts: DataFrame, tokenizers: tuple[str, bytes], whole: bool) -> DataFrame:
    """Parts from (row, doc_id, number, text); unless ``whole``, the first group of each part is its open prefix."""
    ship_library()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slice_no, aligner = TaskContext.get().partitionId() << 32 | (not whole) << 62, None
        for batch in slices(batches, most=SLICE_BYTES):
            aligner = aligner or UnitAligner(*tokenizers)
            split = list(map(text_units, batch.column("text").to_pylist()))
            sizes = np.fromiter(map(len, split), np.int64, len(split))
            keys, prefixes = [u for units in split for u in units], [None] * len(split)
            if not whole:
                starts = np.cumsum(sizes) - sizes
                heads = aligner.fragments([keys[i] for i in starts])
                prefixes = [json.dumps(h.prefix) if h else None for h in heads]
                for i in starts:
                    keys[i] = (keys[i],)
            units = aligner.entries(keys)
            part = np.repeat(np.arange(len(split)), sizes)
            valid = np.bincount(part, aligner.counts[units, 0] < 0, len(split)) == 0
            keep = valid[part]
            units, part = units[keep], part[keep]
            counts = np.stack([np.bincount(part, aligner.counts[units, i], len(split)) for i in range(4)], 1).astype(np.int64)
            written, texts, at = list(map(aligner.texts.__getitem__, units.tolist())), [], 0
            for n in np.bincount(part, minlength=len(split)).tolist():
                texts.append(";".join(filter(None, written[at:at + n])))
                at += n
            size = aligner.sizes[units]
            starts = (np.cumsum(aligner.sizes) - aligner.sizes)[units]
            where = np.arange(int(size.sum())) + np.repeat(starts - (np.cumsum(size) - size), size)
            ids = {c: batch.column(c) for c in ("row", "doc_id", "number")} | {"at": pa.array(np.ones(len(split), np.int64))}
            yield _part_rows(ids, slice_no, valid, counts, texts, prefixes, np.repeat(part, size), aligner.pairs[where], aligner.times[where])
            slice_no += 1

    return texts.select("row", "doc_id", "number", "text").mapInArrow(run, PART)


def byte_ranges(docs: DataFrame, range_chars: int) -> DataFrame:
    """(row, doc_id, number, text): every text in consecutive parts of about ``range_chars`` characters.

    Parts end before a space between two visible characters, so a text without one stays whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for row, doc, text in zip(*[batch.column(c).to_pylist() for c in ("row", "doc_id", "text")]):
                start, number = 0, 0
                while start <= len(text):
                    cut = UNIT_START.search(text, start + range_chars)
                    end = cut.start() if cut else len(text)
                    yield pa.RecordBatch.from_pylist([{"row": row, "doc_id": doc, "number": number, "text": text[start:end]}])
                    start, number = end + 1, number + 1

    ship_library()
    return docs.mapInArrow(run, "row bigint, doc_id bigint, number bigint, text string")


def border_groups(parts: DataFrame, second_size: int) -> DataFrame:
    """The groups that close where byte ranges of a document meet, as further parts.

    A range takes part with its prefix and, in place of its closed groups, its number.
    """
    ship_library()

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for ranges in batch.column("fragments").to_pylist():
                found.append(json.dumps(reduce(compose, [Fragment(*json.loads(r["fragment"])) for r in ranges])))
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in ("row", "doc_id", "number")} | {"fragment": found})

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc, text in zip(*[batch.column(c).to_pylist() for c in ("row", "doc_id", "fragment")]):
                got = Fragment(*json.loads(text))
                numbers, waiting = [], []
                for group in (got.prefix, *got.groups):
                    if isinstance(group, int):
                        numbers += [group] * (len(waiting) - len(numbers))
                    else:
                        waiting.append(links((group,), second_size))
                n = len(waiting)
                ids = {"row": pa.array([row] * n), "doc_id": pa.array([doc] * n, pa.int64()), "number": pa.array(numbers), "at": pa.array([0] * n)}
                size = [len(w.pairs) for w in waiting]
                yield _part_rows(ids, row, np.ones(n, bool), np.array([w.counts for w in waiting]), [w.text for w in waiting], [None] * n,
                                 np.repeat(np.arange(n), size), np.array([p for w in waiting for p in w.pairs]),
                                 np.array([t for w in waiting for t in w.pairs.values()]))

    fragments = parts.select("row", "doc_id", "number", F.format_string("[%s, [%d], [[], []]]", "prefix", "number").alias("fragment"))
    last = parts.agg(F.max("number")).first()[0] or 0
    while last:
        fragments = checkpointed(
            fragments.groupBy("row", "doc_id", F.floor(F.col("number") / FAN_IN).alias("number"))
            .agg(F.sort_array(F.collect_list(F.struct("number", "fragment"))).alias("fragments"))
            .mapInArrow(meet, "row bigint, doc_id bigint, number bigint, fragment string"))
        last //= FAN_IN
    return fragments.mapInArrow(close, PART)


def corpus_counts(parts: DataFrame, second_size: int) -> DataFrame:
    """(pair, docs, best): how many documents hold a link, and whether none of its first id is held by more."""
    pairs = F.explode(F.arrays_zip("slice_pairs", "slice_docs"))
    short = parts.filter("row >= 0").select(pairs.alias("p")).select(F.col("p.slice_pairs").alias("pair"), F.col("p.slice_docs").alias("docs"))
    # A document in several parts counts once.
    slice_pairs = parts.filter("row < 0 and size(slice_pairs) > 0").select("slice", "slice_pairs")
    long = (parts.filter("row < 0").select("row", "slice", F.explode("picks").alias("pick")).join(slice_pairs, "slice")
            .select("row", F.expr("slice_pairs[pick]").alias("pair")).distinct().select("pair", F.lit(1).cast("bigint").alias("docs")))
    counts = short.unionByName(long).groupBy("pair").agg(F.sum("docs").alias("docs"))
    # At most one row for each id of the second vocabulary.
    same_first = Window.partitionBy(F.floor(F.col("pair") / second_size))
    return counts.withColumn("best", F.col("docs") == F.max("docs").over(same_first))


def link_sums(parts: DataFrame, counts: DataFrame) -> DataFrame:
    """n_best and count_sum of every part, slice by slice, beside what the part has already."""
    ship_library()
    kept = ["row", "doc_id", *COUNTS, "sha256"]

    def run(docs: pa.Table, asked: pa.Table) -> pa.Table:
        asked = asked.sort_by("pair")
        held, best = (asked[c].to_numpy() for c in ("docs", "best"))
        sizes = pc.list_value_length(docs["picks"]).to_numpy()
        pick, times = (pc.list_flatten(docs[c]).to_numpy() for c in ("picks", "times"))
        part = np.repeat(np.arange(len(docs)), sizes)
        total = lambda weight: pa.array(np.bincount(part, weight, len(docs)).astype(np.int64))
        return docs.select(kept).append_column("n_best", total(times * best[pick])).append_column("count_sum", total(times * held[pick]))

    asked = parts.filter("size(slice_pairs) > 0").select(
        F.col("slice").alias("asked_by"), F.explode("slice_pairs").alias("pair")).join(
        counts, "pair", "left").fillna(0, "docs").fillna(False, "best")
    schema = f"row bigint, doc_id bigint, {', '.join(f'{c} bigint' for c in COUNTS)}, sha256 string, n_best bigint, count_sum bigint"
    return (parts.select("slice", *kept, "picks", "times").groupBy("slice")
            .cogroup(asked.groupBy("asked_by")).applyInArrow(run, schema))


def align_tokenizers(docs: DataFrame, byte_level_file: str, piece_file: str, range_chars: int = RANGE_CHARS) -> DataFrame:
    """Parts of every document with the groups of ids that stand for the same bytes.

    ``docs`` has doc_id and text; other columns are ignored.  The byte-level tokenizer reads
    the text with a space before it, as the other one adds one.  Each row of ``docs`` is a
    document of its own, told apart by ``row``, which is negative for documents in several
    parts.  A document's groups are the ``groups`` of its parts by number and at, joined by
    ``;``.  Each is written as ``1,2|3``: ids of the first tokenizer, then of the second.  A
    text that is null or empty, or that a tokenizer doesn't give back byte for byte, has no
    groups.  An empty table gives no rows.
    """
    with open(byte_level_file, encoding="utf-8") as file:
        byte_level = file.read()
    with open(piece_file, "rb") as file:
        tokenizers = byte_level, file.read()
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    number = F.monotonically_increasing_id()
    is_long = F.coalesce(F.length("text") > range_chars, F.lit(False))
    short = rows.filter(~is_long).select(number.alias("row"), "doc_id", F.lit(0).cast("bigint").alias("number"), "text")
    long = checkpointed(byte_ranges(rows.filter(is_long).select((-1 - number).alias("row"), "doc_id", "text"), range_chars))
    ranges = checkpointed(_aligned(long.repartition("row", "number"), tokenizers, whole=False))
    # Parts of a text that a tokenizer changes lose what they hold, but keep the pairs of their slice.
    changed = ranges.filter("not valid").select("row").distinct().withColumn("changed", F.lit(True))
    emptied = {**{c: F.lit(0).cast("bigint") for c in COUNTS}, "groups": F.lit(""), "prefix": F.lit(None).cast("string"),
               **{c: F.expr(f"filter({c}, x -> false)") for c in ("picks", "times")}}
    ranges = checkpointed(ranges.join(changed, "row", "left").select(
        *[F.when(F.col("changed"), emptied[c]).otherwise(F.col(c)).alias(c) if c in emptied else c for c in PART_NAMES]))
    return (_aligned(short, tokenizers, whole=True).unionByName(ranges)
            .unionByName(border_groups(ranges.filter("prefix is not null"), _vocabulary_size(tokenizers))))


def _vocabulary_size(tokenizers: tuple[str, bytes]) -> int:
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=tokenizers[1]).vocab_size()


def alignment_report(docs: DataFrame, byte_level_file: str, piece_file: str, range_chars: int = RANGE_CHARS) -> DataFrame:
    """One row for each row of ``docs``: doc_id, numbers of tokens, groups and links, and how common its links are.

    n_best counts the links that as many documents hold as the most common one of their first
    id; count_sum adds up, over all links, how many documents hold each.  groups_sha256 is the
    digest of the document's groups, empty if it has none.  Other cases: :func:`align_tokenizers`.
    """
    with open(piece_file, "rb") as file:
        second_size = _vocabulary_size(("", file.read()))
    found = align_tokenizers(docs, byte_level_file, piece_file, range_chars)
    is_short, some = F.col("row") >= 0, F.col("groups") != ""
    parts = checkpointed(found.withColumn("sha256", F.when(is_short & some, F.sha2("groups", 256)).otherwise(""))
                         .withColumn("groups", F.when(~is_short, F.col("groups"))).drop("prefix", "valid"))
    sums = link_sums(parts, checkpointed(corpus_counts(parts, second_size)))
    counts = [*COUNTS, "n_best", "count_sum"]
    digests = digest_in_order(parts.filter("groups != ''"), "row", ["number", "at"], "groups", ";")
    long = (sums.filter("row < 0").groupBy("row", "doc_id").agg(*[F.sum(c).alias(c) for c in counts]).join(digests, "row", "left")
            .select("doc_id", *counts, F.coalesce("sha256", F.lit("")).alias("groups_sha256")))
    return sums.filter("row >= 0").select("doc_id", *counts, F.col("sha256").alias("groups_sha256")).unionByName(long)
