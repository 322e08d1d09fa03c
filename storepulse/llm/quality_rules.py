"""Quality rules whose thresholds follow the corpus instead of being fixed.

Every text is measured with built-in functions.  For each language and source a
KLL quantile sketch of each measure is built next to the data; sketches are
mergeable, so small groups borrow the merged sketch of their language, or of
the whole corpus.  A document is rejected when a measure lies far above what is
usual in its group, or when it fails one of two basic rules (too few words, too
much repetition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.sizes import broadcast_if_small
from storepulse.sources.sinks import checkpointed

SYMBOLS = r"[#*$%&|<>]"
MARKS = r"[^\p{L}\p{N}\s]"
SIGNALS = ("symbol_share", "mark_share", "dup_line_share")
# What a signal may exceed its group's usual range by, whatever the group.
SLACK = {"symbol_share": 0.03, "mark_share": 0.05, "dup_line_share": 0.5}
WINDOW = 8


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


def measured(rows: DataFrame) -> DataFrame:
    """``rows`` (with a column ``text``) plus the counts of each text and the signals made from them.

    Words are runs of anything but ASCII white space.  n_repeat_words counts the
    words inside 8-word windows that occur twice or more in the text.  A null
    text has no words and no lines with one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    spaced = text
    for white in "\t\n\x0b\x0c\r":
        spaced = F.replace(spaced, F.lit(white), F.lit(" "))
    with_word = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    after = lambda name, step: F.transform(  # hashes of windows twice as long, from two neighbours
        name, lambda h, i: F.xxhash64(h, F.get(F.col(name), i + step)))
    position = lambda pair: pair["i"]
    out = (
        rows.withColumn("_spaced", spaced)
        .withColumn("_words", F.array_remove(F.split("_spaced", " "), ""))
        .withColumns({"n_words": F.size("_words").cast("bigint"),
                      "word_chars": F.char_length(F.replace("_spaced", F.lit(" "), F.lit(""))).cast("bigint"),
                      "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint"),
                      "n_marks": F.regexp_count(text, F.lit(MARKS)).cast("bigint"),
                      "_lines": with_word, "_h": F.transform("_words", lambda w: F.xxhash64(w))})
        .withColumn("n_lines", F.size("_lines").cast("bigint"))
        .withColumn("n_dup_lines", F.col("n_lines") - F.size(F.array_distinct("_lines")))
        .withColumn("_h2", after("_h", 1)).withColumn("_h4", after("_h2", 2))
        .withColumn("_h8", F.slice(after("_h4", 4), F.lit(1), F.greatest(F.lit(0), F.size("_h4") - (WINDOW - 1))))
        # Sorted with their positions only where some window repeats.
        .withColumn("_pairs", F.when(F.size(F.array_distinct("_h8")) < F.size("_h8"), F.sort_array(
            F.transform("_h8", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
        .withColumn("_at", F.sort_array(F.transform(F.filter("_pairs", lambda p, j: (
            p["h"].eqNullSafe(F.get(F.col("_pairs"), j - 1)["h"]) | p["h"].eqNullSafe(F.get(F.col("_pairs"), j + 1)["h"]))),
            position)))
        .withColumn("n_repeat_words", F.coalesce(F.aggregate(
            F.transform("_at", lambda p, j: F.least(F.lit(WINDOW), F.coalesce(F.get(F.col("_at"), j + 1) - p, F.lit(WINDOW)))),
            F.lit(0).cast("bigint"), lambda total, n: total + n), F.lit(0).cast("bigint")))
    )
    return (out.drop("_spaced", "_words", "_lines", "_h", "_h2", "_h4", "_h8", "_pairs", "_at")
            .withColumns({"symbol_share": _share("n_symbols", "word_chars"), "mark_share": _share("n_marks", "word_chars"),
                          "dup_line_share": _share("n_dup_lines", "n_lines")}))


def limits(measures: DataFrame, spread: float = 8.0, min_docs: int = 100) -> DataFrame:
    """Upper limit of each signal for each language and source.

    The limit is the median plus ``spread`` times its distance from the lower
    quartile, plus the signal's slack.  Junk lies above the median and can't
    widen the limit while it is less than half of the group.  Groups under ``min_docs`` documents use
    their language's merged sketch, and languages under it the corpus's.
    """
    sketches = checkpointed(measures.groupBy("lang", "source").agg(
        *[F.kll_sketch_agg_double(s).alias(s) for s in SIGNALS]))
    merged = [F.kll_merge_agg_double(s).alias(s) for s in SIGNALS]
    by_lang = sketches.groupBy("lang").agg(*merged)
    everything = sketches.agg(*merged)
    wide = (sketches.alias("g").join(by_lang.alias("l"), F.col("g.lang").eqNullSafe(F.col("l.lang")))
            .join(F.broadcast(everything.alias("a"))))  # one row
    columns = []
    for s in SIGNALS:
        enough = lambda side: F.kll_sketch_get_n_double(F.col(f"{side}.{s}")) >= min_docs
        sketch = F.when(enough("g"), F.col(f"g.{s}")).when(enough("l"), F.col(f"l.{s}")).otherwise(F.col(f"a.{s}"))
        at = lambda rank: F.kll_sketch_get_quantile_double(sketch, F.lit(rank))
        columns.append((at(0.5) + spread * (at(0.5) - at(0.25)) + SLACK[s]).alias(f"max_{s}"))
    return wide.select(F.col("g.lang").alias("_lang"), F.col("g.source").alias("_source"), *columns)


def judged(measures: DataFrame, bounds: DataFrame, min_words: int = 20, max_repeated: int = 30) -> DataFrame:
    """``measures`` joined with their group's limits, plus base_failed and kept.

    base_failed: fewer than ``min_words`` words, or over ``max_repeated`` percent
    of them in repeated windows.
    """
    fails = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    usual = F.lit(True)
    for s in SIGNALS:
        usual &= F.col(s) <= F.col(f"max_{s}")
    found = measures.join(broadcast_if_small(bounds), F.col("lang").eqNullSafe(F.col("_lang"))
                          & F.col("source").eqNullSafe(F.col("_source")))
    return (found.withColumn("base_failed", fails).withColumn("kept", ~F.col("base_failed") & usual)
            .drop("_lang", "_source"))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """doc_id, all counts and signals, the limits of the group, base_failed and kept, for every row of ``docs``.

    ``docs`` needs doc_id, text, lang and source.  Null languages and sources
    are groups of their own; a null text fails for want of words.  Repeated rows
    are judged alike, and other columns are ignored.
    """
    measures = checkpointed(measured(docs.select("doc_id", "text", "lang", "source")).drop("text"))
    return judged(measures, checkpointed(limits(measures)))


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, unchanged; texts are measured twice rather than shuffled.

    The row number keeps the optimizer from rewriting the filter in terms of the
    text, which would repeat every measure many times over.
    """
    narrow = measured(docs.select("text", "lang", "source")).select("lang", "source", *SIGNALS)
    bounds = checkpointed(limits(narrow))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), "text", "lang", "source")
    numbered = measured(rows).withColumn("_nr", F.monotonically_increasing_id())
    return judged(numbered, bounds).filter("kept and _nr >= 0").select("_row.*")
