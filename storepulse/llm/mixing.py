"""Mixing sources to target weights along a low-discrepancy schedule.

Slot i of the schedule goes to the source into whose part of the unit interval
the i-th golden-ratio point falls; parts are as long as the sources' targets.
Any stretch of the schedule therefore holds the sources in nearly their target
proportions.  Each source's documents are shuffled by a hash, laid end to end
(again from the start once used up) and cut into blocks of equal token count,
and the source's r-th slot takes its r-th block.

Running totals are built from totals of hash ranges, so a source that holds
most of the corpus is spread over as many tasks as its size asks for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.llm.sizes import broadcast_if_small
from storepulse.sources.sinks import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = 0.6180339887498949
CELLS = 1024


def size_of(text: str = "text") -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")


def shuffle_key(seed: int) -> Column:
    return F.xxhash64("doc_id", F.lit(seed))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """One row for each source: source, source_no, source_size, target.

    Sources in code-point order, null last, take ``weights`` in turn and divide
    ``share`` times the corpus.  No target exceeds ``most`` times its source's
    size; the excess goes to the others by weight until none is above.  Works on
    totals, one row a source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    listed = totals.withColumn("source_no", F.row_number().over(by_name) - 1).withColumn(
        "weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("source_no") % len(weights)))
    # Fill from the source that is full first: the level is where what is left meets the weights left.
    fill = Window.orderBy(F.col("source_size") / F.col("weight"), "source_no")
    before, after = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    limit = most * F.col("source_size")
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) \
        / F.sum("weight").over(after)
    return (listed.withColumn("level", level)
            .withColumn("level", F.max(F.when(limit / F.col("weight") > F.col("level"), F.col("level"))).over(everything))
            .withColumn("target", F.coalesce(F.least(limit, F.col("level") * F.col("weight")), limit))
            .select("source", "source_no", "source_size", "target"))


def running_start(rows: DataFrame, group: str, part: str, order: list[str], value: str, name: str) -> DataFrame:
    """``rows`` plus the sum of ``value`` over all earlier rows of the group.

    ``part`` numbers consecutive ranges of the order; only rows of one range
    meet in a task, and ranges are connected by their totals.
    """
    totals = rows.groupBy(group, part).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    base = totals.select(group, part, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_base"))
    within = Window.partitionBy(group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_before", F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(base, [group, part]).withColumn(name, F.col("_base") + F.col("_before")).drop("_base", "_before"))


def schedule(targets: DataFrame, slots: int) -> DataFrame:
    """(source_no, rank, slot): which source each slot goes to, and the how-manieth of the source it is.

    A source too small for any of the points gets one slot at the end.
    """
    spark = targets.sparkSession
    until = Window.orderBy("source_no")
    upto = F.sum("target").over(until)
    whole = F.sum("target").over(Window.partitionBy())
    parts = targets.filter("target > 0").select("source_no", ((upto - F.col("target")) / whole).alias("low"), (upto / whole).alias("high"))
    cells = parts.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))))
    point = (F.col("slot") + 0.5) * GOLDEN
    points = spark.range(slots).withColumnRenamed("id", "slot").withColumn("point", point - F.floor(point)).withColumn(
        "cell", F.floor(F.col("point") * CELLS))
    found = points.join(broadcast_if_small(cells), "cell").filter("low <= point and point < high").select("slot", "source_no")
    missed = targets.filter("target > 0").join(found.select("source_no").distinct(), "source_no", "left_anti").select(
        (F.lit(slots) + F.col("source_no")).alias("slot"), "source_no")
    every = found.unionByName(missed).withColumn("range", F.floor(F.col("slot") / 50_000)).withColumn("one", F.lit(1).cast("bigint"))
    return running_start(every, "source_no", "range", ["slot"], "one", "rank").select("source_no", "rank", "slot")


def ordered_sizes(docs: DataFrame, seed: int, *more: Column) -> DataFrame:
    """Size, source and shuffle position of every document, and ``more``, without its text; written once."""
    return checkpointed(docs.select("doc_id", "source", size_of().alias("size"), shuffle_key(seed).alias("pick"), *more)
                        .withColumn("row", F.monotonically_increasing_id()))


def _laid_out(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Documents with their source's numbers and their start in its shuffled order."""
    bits = max(0, min(40, (sizes.count() // 10_000).bit_length()))  # about 10,000 rows a range, for any corpus
    part = F.shiftright(F.col("pick"), 63 - bits) if bits else F.lit(0)
    named = (sizes.withColumn("part", part.cast("bigint")).alias("d")
             .join(broadcast_if_small(targets).alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
             .select("d.*", "source_no", "source_size", "target"))
    return running_start(named, "source_no", "part", ["pick", "size", "row"], "size", "start")


def _planned(sizes: DataFrame, weights: tuple[float, ...], share: float, most: int,
             block_words: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The documents laid out, their passes with where each begins (``from``) and its block length, and the schedule."""
    targets = checkpointed(source_targets(sizes, weights, share, most))
    laid = checkpointed(_laid_out(sizes, targets))
    words = targets.agg(F.sum("target")).first()[0] or 0
    plan = checkpointed(schedule(targets, max(4096, int(words // block_words))))
    # Blocks of a source are equal; their length is its target over its number of slots.
    counts = plan.groupBy("source_no").agg(F.count("*").alias("slots")).join(targets.select("source_no", "target"), "source_no")
    blocks = checkpointed(counts.select("source_no", F.greatest(F.lit(1), F.ceil(F.round("target") / F.col("slots"))).alias("block")))
    passes = laid.join(broadcast_if_small(blocks), "source_no").withColumn(
        "turn", F.explode(F.sequence(F.lit(0), F.lit(most - 1)))).withColumn("from", F.col("start") + F.col("turn") * F.col("source_size"))
    return laid, passes, plan


def mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: int = 2,
        block_words: int = 16_384, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """The mixture as (documents, pieces).

    documents: row, doc_id, source, size, source_size and target, for every row
    of ``docs``.  pieces: slot, source_no, row, first_word and words, the stretch of a
    document that a slot reads; reading slots in order gives the mixture.  Null
    texts have size 0 and no piece, a null source is a source, repeated rows are
    documents of their own, and an empty table gives an empty mixture.
    """
    laid, passes, plan = _planned(ordered_sizes(docs, seed), weights, share, most, block_words)
    read = passes.filter("size > 0").withColumn(
        "to", F.least(F.col("from") + F.col("size"), F.round("target").cast("bigint"))).filter("from < to")
    cut = (read.withColumn("rank", F.explode(F.sequence(F.floor(F.col("from") / F.col("block")), F.floor((F.col("to") - 1) / F.col("block")))))
           .withColumn("a", F.greatest("from", F.col("rank") * F.col("block")))
           .withColumn("b", F.least("to", (F.col("rank") + 1) * F.col("block"))))
    pieces = cut.join(plan, ["source_no", "rank"]).select(
        "slot", "source_no", "row", (F.col("a") - F.col("from")).alias("first_word"), (F.col("b") - F.col("a")).alias("words"))
    return laid.select("row", "doc_id", "source", "size", "source_size", "target"), pieces


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: int = 2,
                    block_words: int = 16_384, seed: int = 7) -> DataFrame:
    """Whole documents of ``docs`` in the order of the mixture, each as often as it is read: up to ``most`` times.

    A document stands, in every pass, at the slot of the block in which it
    begins, so sources alternate as the schedule says and a document's repeats
    are a whole pass apart.  It is read in a pass if it begins before its
    source's target is reached, so each source ends within one document of it.

    Texts find their places by a hash of their content.  Rows with the same hash
    take the places of that hash in turn, one row each.  A null or empty text has
    no words: it stands where the next document begins.  Repeated rows are
    documents of their own, and an empty table gives an empty one.
    """
    content = F.xxhash64("doc_id", "source", "text")
    _, passes, plan = _planned(ordered_sizes(docs, seed, content.alias("content")), weights, share, most, block_words)
    begins = passes.filter(F.col("from") < F.round("target")).withColumn("rank", F.floor(F.col("from") / F.col("block")))
    places = (begins.join(plan, ["source_no", "rank"])
              .groupBy("content", "row").agg(F.collect_list(F.struct("slot", "from")).alias("places"))
              .groupBy("content").agg(F.sort_array(F.collect_list(F.struct("row", "places")))["places"].alias("places")))
    # The window runs on the join's own partitions and order.
    same = Window.partitionBy("content").orderBy("content")
    placed = (docs.select(content.alias("content"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
              .join(checkpointed(places), "content").withColumn("nr", F.row_number().over(same))
              .withColumn("at", F.explode(F.get("places", F.col("nr") - 1))))
    order = ["at.slot", "at.from"]
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).select("document.*")
