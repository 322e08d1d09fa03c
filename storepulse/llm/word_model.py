"""Interpolated modified Kneser-Ney model of word trigrams, as tables that grow with the text.

Counts are joined with the totals of their contexts and with the estimates of
the next lower order, order by order.  Each estimate is then written as a sum:
what the unigram, the bigram and the trigram add to the logarithm of a word's
probability.  A text's log-likelihood is the sum of these values over its own
n-grams, so joining the texts' pre-aggregated n-grams with the values scores
them.

A text that trained the model would look better than an equal one that did not.
Training texts therefore belong to one of two halves, and every value is kept
three times: from all texts, without half 1 and without half 2.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.batches import slices
from storepulse.session import ship_library
from storepulse.sources.sinks import Scratch, checkpointed

# Marks are words of their own, and so are the letters of scripts that put no spaces between words.
ALONE = r"[^\p{L}\p{M}\p{N}\s]|[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
BEGIN, END = 0x1F3D5B79A2C4E687, 0x2E4C6A8093B5D7F1
ORDER, TURN = 3, 21
PARTS = 4
VIEWS = (0, 1, 2)  # all texts, without half 1, without half 2


def turned(x: np.ndarray, bits: int) -> np.ndarray:
    return x << np.uint64(bits) | x >> np.uint64(64 - bits)


def gram_id(words: list[str]) -> Column:
    """The number that ``Words.grams`` gives to the n-gram in these columns."""
    found = F.lit(0).cast("bigint")
    for k, word in enumerate(reversed(words)):
        turn = F.shiftleft(word, TURN * k).bitwiseOR(F.shiftrightunsigned(word, 64 - TURN * k)) if k else F.col(word)
        found = found.bitwiseXOR(turn)
    return found


class Words:
    """The words of some texts, each text after two BEGIN and before one END."""

    def __init__(self, texts: pa.Array):
        import xxhash

        spaced = pc.replace_substring_regex(pc.fill_null(texts.cast(pa.large_string()), ""), pattern=ALONE, replacement=r" \0 ")
        split = pc.ascii_split_whitespace(spaced)
        coded = split.flatten().dictionary_encode()
        self.distinct = coded.dictionary.to_pylist()
        hashes = np.array([xxhash.xxh64_intdigest(w.encode()) for w in self.distinct], np.uint64)
        used = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        text = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy(zero_copy_only=False))
        full = np.array([bool(w) for w in self.distinct], bool)[used]
        used, text = used[full], text[full]
        n = np.bincount(text, minlength=len(texts))
        starts = np.cumsum(n + 3) - (n + 3)
        self.text = np.repeat(np.arange(len(texts)), n + 3)
        self.place = np.arange(len(self.text)) - starts[self.text]
        self.word = np.full(len(self.text), BEGIN, np.uint64)
        self.word[starts + n + 2] = END
        at = np.arange(len(used)) + 3 * text + 2
        self.word[at] = hashes[used]
        self.entry = np.full(len(self.text), -1)  # which distinct word, if any
        self.entry[at] = used
        self.tokens = n + 1

    def back(self, k: int) -> np.ndarray:
        """The word ``k`` places before each."""
        return np.concatenate([np.zeros(min(k, len(self.word)), np.uint64), self.word[:-k or None]])[:len(self.word)]

    def grams(self) -> list[np.ndarray]:
        """The unigram, bigram and trigram that end at each word."""
        two = self.word ^ turned(self.back(1), TURN)
        return [self.word, two, two ^ turned(self.back(2), 2 * TURN)]


def count_words(texts: DataFrame) -> DataFrame:
    """Trigrams (a, b, c) of all ``texts`` (text, half) and their counts n0, n1, n2 in the three views."""
    ship_library()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch.column("text"))
            half = batch.column("half").to_numpy(zero_copy_only=False).astype(np.uint64)[words.text]
            ends = np.flatnonzero(words.place >= 2)
            _, first, n = np.unique((words.grams()[2] + half)[ends], return_index=True, return_counts=True)
            at = ends[first]
            columns = [words.back(2)[at], words.back(1)[at], words.word[at], half[at]]
            yield pa.RecordBatch.from_arrays([*[pa.array(c.view(np.int64)) for c in columns], pa.array(n, pa.int64())],
                                             ["a", "b", "c", "half", "n"])

    found = texts.select(F.col("text").cast("string"), F.col("half").cast("bigint")).mapInArrow(
        run, "a bigint, b bigint, c bigint, half bigint, n bigint")
    return found.groupBy("a", "b", "c").agg(*[
        F.sum(F.when(F.col("half") != i, F.col("n")).otherwise(0)).alias(f"n{i}") for i in VIEWS])


def word_values(texts: DataFrame, discounts, scratch: Scratch) -> DataFrame:
    """(gram, v0, v1, v2): what an n-gram adds to the log-likelihood of a text that holds it, in each view.

    It holds what the n-gram adds as the end of a word's history and what it
    leaves to lower orders as the history of the next word.  n-gram 0 is what
    every word starts from: the share of words never seen.  A null value means
    not seen in that view.
    """
    names = ["a", "b", "c"]
    tables = [scratch.keep(count_words(texts), "trigrams")]
    for k in (1, 2):  # lower orders count the distinct words that an n-gram follows
        tables.insert(0, scratch.keep(tables[0].groupBy(*names[k:]).agg(
            *[F.count_if(F.col(f"n{i}") > 0).alias(f"n{i}") for i in VIEWS]), f"order-{ORDER - k}"))
    lower, parts = None, []
    for k, table in enumerate(tables, 1):
        words, d = names[ORDER - k:], discounts(table.select(F.col("n0").alias("n")))
        cut = lambda i: F.when(F.col(f"n{i}") == 0, 0.0).when(F.col(f"n{i}") == 1, d[0]).when(F.col(f"n{i}") == 2, d[1]).otherwise(d[2])
        totals = table.groupBy(*words[:-1]).agg(*[x for i in VIEWS for x in (
            F.sum(f"n{i}").alias(f"total{i}"), F.sum(cut(i)).alias(f"left{i}"))])
        weight = lambda i: F.try_divide(F.col(f"left{i}"), F.col(f"total{i}"))
        log_weight = lambda i: F.when(weight(i) > 0, F.ln(weight(i)))
        seen = table.join(totals, words[:-1]) if k > 1 else table.crossJoin(F.broadcast(totals))
        if lower is not None:
            seen = seen.join(lower, words[1:])
        own = lambda i: F.when(F.col(f"n{i}") > 0, (F.col(f"n{i}") - cut(i)) / F.col(f"total{i}"))
        below = lambda i: weight(i) * F.col(f"p{i}") if k > 1 else F.lit(0.0)
        left = lambda i: F.ln(below(i)) if k > 1 else log_weight(i)
        parts.append(scratch.keep(seen.select(
            gram_id(words).alias("gram"), *[(F.ln(own(i) + below(i)) - left(i)).alias(f"v{i}") for i in VIEWS]), f"ends-{k}"))
        parts.append(scratch.keep(totals.select(gram_id(words[:-1]).alias("gram"), *[
            (log_weight(i) if k > 1 else F.coalesce(log_weight(i), F.lit(0.0))).alias(f"v{i}") for i in VIEWS]), f"histories-{k}"))
        if k < ORDER:
            lower = scratch.keep(seen.select(*words, *[(own(i) + below(i)).alias(f"q{i}") for i in VIEWS]), f"estimates-{k}")
            lower = lower.select(*words, *[F.col(f"q{i}").alias(f"p{i}") for i in VIEWS])
    values = parts[0]
    for part in parts[1:]:
        values = values.unionByName(part)
    return values.groupBy("gram").agg(*[F.sum(f"v{i}").alias(f"v{i}") for i in VIEWS])


def text_grams(texts: DataFrame, spelling, part: int = 0, parts: int = 1) -> DataFrame:
    """(key, gram, n, spelled) for the n-grams of every row of ``texts`` (key, text).

    Only n-grams whose number ends in the bits of ``part`` are given; ``parts`` is a power of two.

    ``spelling`` gives the log-probability of each of a list of words by its
    letters.  Words never seen keep it; n-gram 0 carries the sum of all words,
    and ``spelled`` is what a word that was seen takes back.
    """
    ship_library()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch.column("text"))
            by_letters = np.append(spelling(words.distinct), 0.0)[words.entry]
            one, two, three = words.grams()
            later, inside = np.flatnonzero(words.place >= 1), np.flatnonzero(words.place >= 2)
            text = np.concatenate([words.text[later], words.text[later], words.text[inside]])
            gram = np.concatenate([one[later], two[later], three[inside]])
            spelled = np.concatenate([by_letters[later], np.zeros(len(later) + len(inside))])
            mine = gram & np.uint64(parts - 1) == part
            text, gram, spelled = text[mine], gram[mine], spelled[mine]
            # A text's number, spread over all bits, makes its n-grams differ from those of other texts.
            _, first, n = np.unique(gram + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), return_index=True, return_counts=True)
            rows = np.arange(len(batch) if part == 0 else 0)
            total = np.bincount(words.text, by_letters, len(batch))[rows]
            yield pa.RecordBatch.from_arrays([
                batch.column("key").take(pa.array(np.concatenate([rows, text[first]]))),
                pa.array(np.concatenate([np.zeros(len(rows), np.int64), gram[first].view(np.int64)])),
                pa.array(np.concatenate([words.tokens[rows], n]).astype(np.int32)),
                pa.array(np.concatenate([-total, spelled[first] * n]).astype(np.float32))], ["key", "gram", "n", "spelled"])

    return texts.select("key", F.col("text").cast("string")).mapInArrow(run, "key bigint, gram bigint, n int, spelled float")


def log_likelihoods(texts: DataFrame, spelling, values: DataFrame, parts: int = PARTS) -> DataFrame:
    """(key, l0, l1, l2): the log-likelihood of each text in each view; texts with one key are equal and give one row.

    All n-grams of the texts take many times the room of the texts.  They are joined with their
    values in ``parts`` parts, one after the other, and only the sums of each part are kept.
    """
    sums = []
    for part in range(parts):
        grams = text_grams(texts, spelling, part, parts)
        own = values.filter(F.col("gram").bitwiseAND(parts - 1) == part)
        sums.append(checkpointed(grams.join(own, "gram").groupBy("key").agg(
            *[F.sum(F.col("n") * F.col(f"v{i}") - F.col("spelled")).alias(f"l{i}") for i in VIEWS],
            F.count_if(F.col("gram") == 0).alias("copies"))))
    return reduce(DataFrame.unionByName, sums).groupBy("key").agg(*[
        (F.sum(f"l{i}") / F.sum("copies")).alias(f"l{i}") for i in VIEWS])
