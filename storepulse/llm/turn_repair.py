"""Repair of damaged chat logs by weighted interval parsing.

A conversation must read ``(system? (user assistant)+)?``.  Keeping, relabelling,
deleting or inserting a turn has a price, and the cheapest sequence of edits that
leads to a valid conversation is found with a weighted CYK parser.  The grammar is in
Chomsky normal form: a nonterminal ``(p, r)`` stands for turns that lead from role
state p to role state r, with the rules ``(p, r) -> (p, q) (q, r)``.  A cell holds, for
every nonterminal, the least (cost, audit) over its span; cells of single turns are
closed under insertion, and longer spans come from two neighbouring ones.

Every derivation passes each gap between two turns in exactly one role state, so all
split points of a span give the same minimum and one is enough.  Spans therefore double
in length from step to step, and a conversation of any length is parsed in parts that
different tasks work on: turns are sorted over the cluster, each task parses segments,
and the segments' cells are combined by the same rules.  Texts take no part in this;
they are joined to the edits at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.llm.digests import digest_in_order
from storepulse.session import ship_library
from storepulse.sources.sinks import checkpointed

SEGMENT_TURNS = 512
FAN_IN = 32

KEEP, RELABEL, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
# Role states: 0 nothing yet, 1 after system, 2 after user, 3 after assistant.
STATES = range(4)
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
VALID_END = (0, 3)
ROLES = {2: "user", 3: "assistant"}

# cell[4 * p + r] = (cost, audit) of the cheapest edits from state p to state r, or None
Cell = list


def _best(options):
    return min((o for o in options if o is not None), default=None)


def combine(left: Cell, right: Cell, mark: bool = False) -> Cell:
    """The cell of two neighbouring spans.

    With ``mark`` the state between them is written into the audit as a digit.
    Equal edits lead to equal states, so digits never decide a comparison.
    """
    out = []
    for p in STATES:
        for r in STATES:
            out.append(_best((left[4 * p + q][0] + right[4 * q + r][0],
                              left[4 * p + q][1] + (str(q) if mark else "") + right[4 * q + r][1])
                             for q in STATES if left[4 * p + q] and right[4 * q + r]))
    return out


def _cell(edges) -> Cell:
    out = [None] * 16
    for p, r, cost, audit in edges:
        out[4 * p + r] = _best((out[4 * p + r], (cost, audit)))
    return out


def _insertions() -> Cell:
    """Closure of inserting user and assistant turns, none included."""
    step = _cell([(p, p, 0, "") for p in STATES] + [(p, r, INSERT, "I") for (p, role), r in NEXT.items() if role != "s"])
    return combine(combine(step, step), combine(step, step))


INSERTIONS = _insertions()


@lru_cache(1024)
def turn_cell(role: str, truncated: bool) -> Cell:
    """The cell of one turn that may stay, with insertions before it."""
    extra = TRUNCATED if truncated else 0
    edges = [(p, p, DELETE, "D") for p in STATES]
    for (p, name), r in NEXT.items():
        if name == role:
            edges.append((p, r, KEEP + extra, "K"))
        if name != "s":
            edges.append((p, r, RELABEL + extra, "R"))
    return combine(INSERTIONS, _cell(edges))


def deleted_cell(times: int) -> Cell:
    """The cell of turns that must go.  Insertions stand behind them, since D sorts before I."""
    return _cell((p, p, DELETE * times, "D" * times) for p in STATES)


@lru_cache(100_000)
def parse(turns: tuple) -> Cell:
    """The cell of a segment: ``turns`` holds (role initial, truncated) or the number of turns to delete."""
    spans = [deleted_cell(t) if isinstance(t, int) else turn_cell(*t) for t in turns]
    while len(spans) > 1:
        spans = [combine(*spans[i:i + 2]) if i + 1 < len(spans) else spans[i] for i in range(0, len(spans), 2)]
    return spans[0]


def cheapest(cell: Cell) -> tuple[int, str]:
    """(cost, audit) of the whole conversation, insertions at its end included."""
    closed = combine(cell, INSERTIONS)
    return _best(closed[r] for r in VALID_END)


CELL = "costs array<bigint>, audits array<string>"
FAULTS = ("blank", "duplicate", "truncated", "illegal")
SEGMENT = (f"conv_id bigint, part bigint, at bigint, {', '.join(f'{c} bigint' for c in FAULTS)}, n_turns bigint, "
           "first_turn bigint, last_turn bigint, first_role string, last_role string, "
           f"{CELL}, turns array<struct<turn:bigint,role:string,digest:string,copies:bigint,stays:boolean>>")


def _packed(cell: Cell) -> dict:
    return {"costs": [c[0] if c else None for c in cell], "audits": [c[1] if c else None for c in cell]}


def _unpacked(costs: list, audits: list) -> Cell:
    return [None if c is None else (c, a) for c, a in zip(costs, audits)]


def _legal(before: str, after: str) -> bool:
    return before + after in ("su", "ua", "au")


def _segment(rows: list[dict], part: int, at: int) -> dict:
    """Faults, borders and cell of consecutive turns of one conversation."""
    n = dict.fromkeys(FAULTS, 0)
    signature, before = [], None
    for r in rows:
        initial, copies = r["role"][:1], r["copies"]
        stays = r["first"] and not r["blank"]
        n["blank"] += copies if r["blank"] else 0
        n["duplicate"] += 0 if r["blank"] else copies - bool(r["first"])
        n["truncated"] += bool(stays and r["truncated"])
        n["illegal"] += (before is not None and not _legal(before, initial)) + copies - 1
        if stays:
            signature.append((initial if initial in ("s", "u", "a") else "", r["truncated"]))
        if copies > stays:
            signature.append(copies - stays)
        r["stays"], before = stays, initial
    turns = [r["turn"] for r in rows if r["turn"] is not None]
    return {"conv_id": rows[0]["conv_id"], "part": part, "at": at, **n, "n_turns": len(set(turns)),
            "first_turn": rows[0]["turn"], "last_turn": rows[-1]["turn"], "first_role": rows[0]["role"][:1], "last_role": before,
            **_packed(parse(tuple(signature))), "turns": rows}


def narrow_turns(turns: DataFrame) -> DataFrame:
    """Turns without their texts: equal ones once with their number, and whether an earlier one says the same."""
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    ends = F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    rows = checkpointed(turns.groupBy("conv_id", "turn", "role", F.sha2("text", 256).alias("digest"), blank.alias("blank"),
                                      (~ends).alias("truncated")).agg(F.count("*").alias("copies")))
    # Written first: Spark can then split the join where one text fills a conversation.
    said = checkpointed(rows.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("turn")).alias("earliest")))
    return rows.join(said, ["conv_id", "role", "digest"]).select(
        "conv_id", "turn", "role", "digest", "copies", "blank", "truncated", F.col("turn").eqNullSafe(F.col("earliest.turn")).alias("first"))


def segments(turns: DataFrame) -> DataFrame:
    """Parsed stretches of conversations, numbered from 0 in each."""
    ship_library()
    schema = pa.schema([
        *[(c, pa.int64()) for c in ("conv_id", "part", "at", *FAULTS, "n_turns", "first_turn", "last_turn")],
        ("first_role", pa.string()), ("last_role", pa.string()), ("costs", pa.list_(pa.int64())), ("audits", pa.list_(pa.string())),
        ("turns", pa.list_(pa.struct([("turn", pa.int64()), ("role", pa.string()), ("digest", pa.string()),
                                      ("copies", pa.int64()), ("stays", pa.bool_())])))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, done, at = [], [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if rows and (row["conv_id"] != rows[0]["conv_id"] or len(rows) == SEGMENT_TURNS):
                    done.append(_segment(rows, row["part"], at))
                    rows, at = [], at + 1
                rows.append(row)
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        if rows:
            yield pa.RecordBatch.from_pylist([_segment(rows, rows[0]["part"], at)], schema)

    order = ["conv_id", "turn", "role", "digest"]
    narrow = checkpointed(narrow_turns(turns))  # the range partitioning samples it
    parsed = checkpointed(narrow.repartitionByRange(*order).sortWithinPartitions(*order)
                          .withColumn("part", F.spark_partition_id().cast("bigint")).mapInArrow(run, SEGMENT))
    return parsed.withColumn("number", F.row_number().over(Window.partitionBy("conv_id").orderBy("part", "at")) - 1)


def combined(parsed: DataFrame) -> DataFrame:
    """conv_id, cost and marked audit of every conversation; neighbouring segments meet in groups of ``FAN_IN``."""
    ship_library()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for spans in batch.column("spans").to_pylist():
                cell = _unpacked(spans[0]["costs"], spans[0]["audits"])
                for s in spans[1:]:
                    cell = combine(cell, _unpacked(s["costs"], s["audits"]), mark=True)
                found.append({**_packed(cell), **dict(zip(("cost", "audit"), cheapest(cell)))})
            columns = {"conv_id": batch.column("conv_id"), "number": batch.column("number")}
            kinds = {"costs": pa.list_(pa.int64()), "audits": pa.list_(pa.string()), "cost": pa.int64(), "audit": pa.string()}
            columns |= {c: pa.array([f[c] for f in found], kind) for c, kind in kinds.items()}
            yield pa.RecordBatch.from_pydict(columns)

    spans = parsed.select("conv_id", "number", "costs", "audits")
    last = parsed.agg(F.max("number")).first()[0] or 0
    while True:
        spans = (spans.groupBy("conv_id", F.floor(F.col("number") / FAN_IN).alias("number"))
                 .agg(F.sort_array(F.collect_list(F.struct("number", "costs", "audits"))).alias("spans"))
                 .mapInArrow(run, f"conv_id bigint, number bigint, {CELL}, cost bigint, audit string"))
        last //= FAN_IN
        if not last:
            return spans.select("conv_id", "cost", "audit")
        spans = checkpointed(spans)


EDITS = "conv_id bigint, number bigint, at bigint, edit string, turn bigint, old_role string, digest string, role string"


def edits(parsed: DataFrame, whole: DataFrame) -> DataFrame:
    """One row for each turn of the repaired conversations: what was done, to which turn, and its role now."""
    ship_library()
    names = [f.split()[0] for f in EDITS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for seg in batch.to_pylist():
                state = int(seg["state"])
                letters, at = iter(seg["part_audit"]), 0
                for turn in [*seg["turns"], None]:
                    stays = turn is not None and turn["stays"]
                    skip = turn["copies"] - stays if turn else 0
                    for edit in letters if stays or turn is None else ():
                        if edit in "RI":
                            state = 3 if state == 2 else 2
                        elif edit == "K":
                            state = NEXT[state, turn["role"][0]]
                        if edit != "D":
                            source = turn if edit != "I" else {"turn": None, "role": None, "digest": None}
                            role = source["role"] if edit == "K" else ROLES[state]
                            out.append((seg["conv_id"], seg["number"], at, edit, source["turn"], source["role"], source["digest"], role))
                            at += 1
                        if edit != "I":
                            break
                    for _ in range(skip):
                        next(letters)
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 8, kinds)], names)

    # The digits between the segments' edits are the states they begin in.
    pieces = F.arrays_zip(F.split("audit", "[0-3]").alias("part_audit"),
                          F.concat(F.array(F.lit("0")), F.regexp_extract_all("audit", F.lit("([0-3])"), 1)).alias("state"))
    cut = whole.select("conv_id", F.posexplode(pieces).alias("number", "piece")).select("conv_id", "number", "piece.part_audit", "piece.state")
    return parsed.select("conv_id", "number", "turns").join(cut, ["conv_id", "number"]).mapInArrow(run, EDITS)


def _readable(turns: DataFrame) -> DataFrame:
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
    return turns.filter("conv_id is not null").select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), text("role"), text("text"))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(report, repaired): faults and edits of each conversation, and its turns after the repair.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  Turns stand
    in the order of their numbers, those without one first; equal numbers go by role and
    content.  A null role or text stands as one space, and turns without conv_id are left
    out.  A turn's first fault counts: blank, duplicate (role and text said before) or
    truncated (no closing mark at its end).  Blank and duplicate turns are always deleted.

    report: conv_id, gaps (missing turn numbers), blank, duplicate, truncated, illegal
    (neighbours whose roles can't follow each other), cost, audit (one letter for each edit:
    Keep, Relabel, Delete, Insert; the first in alphabetical order among the cheapest).
    repaired: conv_id, number and at (order), edit, role, text.
    An empty table gives two empty tables.
    """
    turns = _readable(turns)
    parsed = checkpointed(segments(turns))
    whole = checkpointed(combined(parsed))
    before = Window.partitionBy("conv_id").orderBy("number")
    meets = F.lag("last_role").over(before)
    border = parsed.select(
        "conv_id", *FAULTS, "n_turns", "first_turn", "last_turn",
        (meets.isNotNull() & ~F.concat(meets, "first_role").isin("su", "ua", "au")).cast("bigint").alias("border"),
        F.coalesce((F.lag("last_turn").over(before) == F.col("first_turn")).cast("bigint"), F.lit(0)).alias("same_turn"))
    sums = border.groupBy("conv_id").agg(
        *[F.sum(c).alias(c) for c in FAULTS], F.sum("border").alias("border"), F.sum(F.col("n_turns") - F.col("same_turn")).alias("n_turns"))
    span = turns.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1).alias("span"))
    report = sums.join(span, "conv_id").join(whole, "conv_id").select(
        "conv_id", F.coalesce(F.col("span") - F.col("n_turns"), F.lit(0)).alias("gaps"), "blank", "duplicate", "truncated",
        (F.col("illegal") + F.col("border")).alias("illegal"), "cost", F.translate("audit", "0123", "").alias("audit"))
    key = ["conv_id", "turn", "old_role", "digest"]
    texts = turns.groupBy("conv_id", "turn", F.col("role").alias("old_role"), F.sha2("text", 256).alias("digest")).agg(F.first("text").alias("text"))
    kept = edits(parsed, whole).alias("e")
    same = [F.col(f"e.{c}").eqNullSafe(F.col(f"t.{c}")) for c in key]
    repaired = kept.join(texts.alias("t"), same, "left").select(
        "e.conv_id", "number", "at", "edit", "role", F.coalesce("text", F.lit("")).alias("text"))
    return report, repaired


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The report for every conv_id of ``conversations``, with a digest of the repaired conversation.

    repaired_sha256 covers the lines ``role:text``.  A conversation without turns has zeros, an empty
    audit and the digest of an empty text.
    """
    report, repaired = repair_conversations(turns)
    lines = repaired.select("conv_id", "number", "at", F.concat_ws(":", "role", "text").alias("line"))
    digests = digest_in_order(lines, "conv_id", ["number", "at"], "line", "\n")
    counts = ["gaps", *FAULTS, "cost"]
    return (conversations.select("conv_id").distinct().join(report, "conv_id", "left").join(digests, "conv_id", "left")
            .select("conv_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
                    F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
