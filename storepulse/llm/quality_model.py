"""Quality classifier: an interpolated modified Kneser-Ney model of trusted text.

Word trigrams of all trusted texts are counted and joined with the n-grams of
every document (see ``word_model``), so word order counts and the model grows
with the corpus.  Words that no trusted text has are judged by their letters:
UTF-8 bytes folded into 64 symbols, under a model of short symbol n-grams.  There
are at most 64**order of these, so their probabilities fit a table of fixed size
that goes to the documents.

A document is rejected when its perplexity exceeds a high quantile of its
language's trusted documents, each judged without its own half of the trusted
text.  Short texts are judged with a prior of ``prior_symbols`` symbols of
average trusted text, so a name or a heading is not rejected for a few rare letters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.batches import slices, utf8
from storepulse.llm.sizes import broadcast_if_small
from storepulse.llm.word_model import log_likelihoods, word_values
from storepulse.session import ship_library
from storepulse.sources.sinks import Scratch, checkpointed, shuffles_removed_early

SYMBOLS = 64


def fold() -> np.ndarray:
    """Symbol of each byte: lower-case letters, one for capitals, one for digits, common marks, UTF-8 bytes by value."""
    table = np.zeros(256, np.int64)
    table[ord("a"):ord("z") + 1] = np.arange(26) + 1
    table[ord("A"):ord("Z") + 1] = 27
    table[ord("0"):ord("9") + 1] = 28
    for k, marks in enumerate((" ", ".", ",", "'\"`", "-", "!", "?", ";:", "()", "|", "/", "@", "_")):
        table[[ord(m) for m in marks]] = 29 + k
    table[[ord(m) for m in "#$%&*+<=>[\\]^{}~"]] = 42
    table[128:192] = 44 + np.arange(64) % 16
    table[192:] = 60 + np.arange(64) // 16
    return table


def grams(data: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """The n-gram that ends at each byte, as one number; texts begin after ``order - 1`` line breaks."""
    symbols = fold()[data]
    code = symbols.copy()
    for back in range(1, order):
        earlier = np.zeros_like(symbols)
        earlier[back:] = symbols[:-back] if back < len(symbols) else 0
        for k in range(back):  # the first bytes of a text don't see the text before it
            at = offsets[:-1] + k
            earlier[at[at < offsets[1:]]] = 0
        code += earlier << (6 * back)
    return code


def count_grams(texts: DataFrame, order: int) -> DataFrame:
    """(gram, n) over all texts; each task sends every n-gram of a slice of texts once."""
    ship_library()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, n = np.unique(grams(*utf8(batch.column("text")), order), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(n, pa.int64())], ["gram", "n"])

    counted = texts.select(F.col("text").cast("string")).mapInArrow(run, "gram bigint, n bigint")
    return counted.groupBy("gram").agg(F.sum("n").alias("n"))


def discounts(counts: DataFrame) -> list[float]:
    """The three discounts of modified Kneser-Ney, for counts 1, 2 and 3 or more."""
    seen = {r.n: r.times for r in counts.filter("n <= 4").groupBy("n").agg(F.count("*").alias("times")).collect()}
    n1, n2, n3, n4 = (seen.get(i, 0) for i in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2) if n1 and n2 else 0.5
    rough = [1 - 2 * y * n2 / n1 if n1 else 0.5, 2 - 3 * y * n3 / n2 if n2 else 1.0, 3 - 4 * y * n4 / n3 if n3 else 1.5]
    return [min(max(d, 0.1), i + 0.9) for i, d in enumerate(rough)]


def log_probabilities(texts: DataFrame, order: int = 4) -> np.ndarray:
    """Natural log of P(last symbol | symbols before) for every n-gram, seen or not.

    The highest order uses counts, lower ones the number of distinct symbols an
    n-gram follows.  Without any text every symbol is equally likely.
    """
    counts, levels = checkpointed(count_grams(texts, order)), []
    for k in range(order, 0, -1):
        d = discounts(counts)
        cut = F.when(F.col("n") == 1, d[0]).when(F.col("n") == 2, d[1]).otherwise(d[2])
        named = counts.withColumn("context", F.shiftright("gram", 6)).withColumn("cut", cut)
        contexts = named.groupBy("context").agg(F.sum("n").alias("total"), F.sum("cut").alias("left"))
        joined = named.join(contexts, "context").select("gram", ((F.col("n") - F.col("cut")) / F.col("total")).alias("p"))
        levels.append((joined.toPandas(), contexts.select("context", (F.col("left") / F.col("total")).alias("weight")).toPandas()))
        if k > 1:
            lower = F.col("gram").bitwiseAND((1 << 6 * (k - 1)) - 1)
            counts = checkpointed(counts.groupBy(lower.alias("gram")).agg(F.count("*").alias("n")))
    table = np.full(1, 1 / SYMBOLS, np.float32)
    table = np.repeat(table, SYMBOLS)
    for k, (seen, contexts) in enumerate(reversed(levels), 1):
        weight = np.ones(SYMBOLS ** (k - 1), np.float32)
        weight[contexts["context"].to_numpy()] = contexts["weight"]
        # A k-gram's lower order is itself without its first symbol.
        below = table if k == 1 else np.broadcast_to(table, (SYMBOLS, len(table))).reshape(-1)
        table = (weight[:, None] * below.reshape(-1, SYMBOLS)).ravel()
        table[seen["gram"].to_numpy()] += seen["p"].to_numpy(np.float32)
    return np.log(table)


def speller(docs: DataFrame, table: np.ndarray, order: int) -> Callable[[list[str]], np.ndarray]:
    """The log-probability of each of a list of words by its letters and the space after it."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def spelling(words: list[str]) -> np.ndarray:
        data, offsets = utf8(pa.array([f" {w} " for w in words], pa.large_string()))
        each = shared.value[grams(data, offsets, order)].astype(np.float64)
        each[offsets[:-1]] = 0  # the space before a word belongs to the word before
        return np.diff(np.concatenate([[0], np.cumsum(each)])[offsets])

    return spelling


def classify(docs: DataFrame, trusted: DataFrame, order: int = 4, quantile: float = 0.99, margin: float = 1.25,
             prior_symbols: int = 200) -> DataFrame:
    """For every row of ``docs``: doc_id, lang, n_symbols, perplexity, threshold and kept.

    ``trusted`` holds the doc_ids of documents known to be good; all their whole
    texts train the model.  perplexity is that of a symbol.  The threshold is ``margin`` times the ``quantile`` of
    trusted perplexities in the document's language, or of all languages where
    that has no trusted document; a null language is one of its own.  Null and
    empty texts have nothing to read and are not kept.  Without trusted documents
    no threshold exists and every other text is kept.  Repeated rows are judged alike.
    """
    good = broadcast_if_small(checkpointed(trusted.select(F.col("doc_id").alias("good_id")).dropna().distinct()), 2_000_000)
    half = F.pmod(F.xxhash64("good_id"), F.lit(2)) + 1
    texts = docs.select("doc_id", "text").join(good, F.col("doc_id") == F.col("good_id")).select("text", half.alias("half"))
    spelling = speller(docs, log_probabilities(texts, order), order)
    key = F.xxhash64("text").alias("key")
    with Scratch(docs.sparkSession, "word-model") as scratch, shuffles_removed_early(docs.sparkSession):
        values = word_values(texts, discounts, scratch)
        found = checkpointed(log_likelihoods(docs.select(key, "text"), spelling, values))
    rows = docs.select("doc_id", "lang", key, F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_symbols"))
    seen = F.when(F.col("good_id").isNull(), F.col("l0")).when(half == 1, F.col("l1")).otherwise(F.col("l2"))
    scored = checkpointed(rows.join(found, "key").join(good, F.col("doc_id") == F.col("good_id"), "left").select(
        "doc_id", "lang", "n_symbols", F.when(F.col("n_symbols") > 0, seen).otherwise(0.0).alias("log_likelihood")))
    ordinary = scored.join(good, F.col("doc_id") == F.col("good_id"), "left_semi")
    usual = ordinary.agg(F.coalesce(F.try_divide(F.sum("log_likelihood"), F.sum("n_symbols")), F.lit(0.0))).first()[0]
    scored = scored.withColumn("perplexity", F.exp(
        -(F.col("log_likelihood") + usual * prior_symbols) / (F.col("n_symbols") + prior_symbols)))
    known = scored.filter("n_symbols > 0").join(good, F.col("doc_id") == F.col("good_id"), "left_semi")
    at = F.percentile_approx("perplexity", F.lit(quantile), F.lit(10_000))
    overall = known.agg(at).first()[0]
    by_lang = checkpointed(known.groupBy(F.col("lang").alias("of")).agg((margin * at).alias("threshold")))
    return (scored.join(broadcast_if_small(by_lang), F.col("lang").eqNullSafe(F.col("of")), "left")
            .withColumn("threshold", F.coalesce("threshold", F.lit(None if overall is None else margin * overall).cast("double")))
            .withColumn("kept", (F.col("n_symbols") > 0) & F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True)))
            .select("doc_id", "lang", "n_symbols", "perplexity", "threshold", "kept"))
