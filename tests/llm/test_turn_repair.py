"""Repair of chat logs against trying every edit, on conversations made up for these tests."""

from __future__ import annotations

import hashlib
import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from storepulse.llm import turn_repair

SCHEMA = "conv_id bigint, turn bigint, role string, text string, Role_ string, number string, digest string"
VALID = re.compile(r"(s?(ua)+)?")


def _faults(turns):
    """(role, text, fault) in order, from the definitions."""
    rows = sorted(((t is not None, t or 0, r or " ", x if x is not None else " ") for t, r, x in turns),
                  key=lambda r: (*r[:3], hashlib.sha256(r[3].encode()).hexdigest()))
    out, seen = [], set()
    for _, _, role, text in rows:
        end = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else ""
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def _cheapest(rows):
    """Least (cost, audit, repaired lines) over all edits with up to two insertions in a gap."""
    choices = []
    for role, text, fault in rows:
        extra = 5 if fault == "truncated" else 0
        options = [(2, "D", None)]
        if fault not in ("blank", "duplicate"):
            options += [(extra, "K", (role, text)), (1 + extra, "R", ("user", text)), (1 + extra, "R", ("assistant", text))]
        choices += [[()], options]
    added = [(5, "I", ("user", "")), (5, "I", ("assistant", ""))]
    gap = [(), *[(a,) for a in added], *itertools.product(added, repeat=2)]
    best = None
    for picked in itertools.product(*[gap if i % 2 == 0 else c for i, c in enumerate(choices)], gap):
        edits = [e for i, p in enumerate(picked) for e in (p if i % 2 == 0 else [p])]
        turns = [e[2] for e in edits if e[2]]
        if VALID.fullmatch("".join(r[:1] for r, _ in turns)):
            found = (sum(e[0] for e in edits), "".join(e[1] for e in edits), "\n".join(f"{r}:{x}" for r, x in turns))
            best = min(best, found) if best else found
    return best


def _conversations():
    rng = np.random.default_rng(3)
    roles, texts = ["system", "user", "assistant", "tool", None], ["Yes.", "No", "Why? ", " \t", "", None, "Go on!"]
    made = {}
    for conv in range(60):
        n = int(rng.integers(0, 4))
        made[conv] = [(None if rng.random() < .1 else int(rng.integers(0, 6)), roles[rng.integers(5)] if rng.random() < .4 else roles[1 + i % 2],
                       texts[rng.integers(7)]) for i in range(n)]
    return made


@pytest.mark.parametrize("segment_turns,fan_in", [(512, 32), (1, 2)])
def test_repair_is_the_cheapest_of_all_edits(spark, monkeypatch, segment_turns, fan_in):
    monkeypatch.setattr(turn_repair, "SEGMENT_TURNS", segment_turns)
    monkeypatch.setattr(turn_repair, "FAN_IN", fan_in)
    made = _conversations()
    rows = [(c, *t, "x", "y", "z") for c, turns in made.items() for t in turns]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    every = spark.createDataFrame([(c,) for c in made], "conv_id bigint")
    found = {r.conv_id: r for r in turn_repair.repair_report(turns, every).collect()}
    assert found.keys() == made.keys()
    for conv, given in made.items():
        listed, got = _faults(given), found[conv]
        cost, audit, text = _cheapest(listed)
        assert (got.cost, got.audit, got.repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest()), listed
        for fault in ("blank", "duplicate", "truncated"):
            assert got[fault] == sum(f == fault for *_, f in listed)
        initials = [r[:1] for r, *_ in listed]
        assert got.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        numbers = {t for t, *_ in given if t is not None}
        assert got.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_long_conversation_in_segments(spark):
    """2,000 turns with every tenth one cut off need the same edits however they are split."""
    rows = [(7, i, ("user", "assistant")[i % 2], f"Turn {i}" + ("" if i % 10 == 4 else "."), "", "", "") for i in range(2000)]
    report, repaired = turn_repair.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5))
    got = report.first()
    cell = turn_repair.parse(tuple((r[2][0], r[3][-1] != ".") for r in rows))
    assert (got.cost, got.audit) == turn_repair.cheapest(cell) and got.truncated == 200
    assert repaired.count() == len(got.audit.replace("D", ""))
    roles = [r.role[0] for r in repaired.orderBy("number", "at").select("role").collect()]
    assert VALID.fullmatch("".join(roles))


def test_no_turns(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert turn_repair.repair_report(nothing, nothing).count() == 0
    report, repaired = turn_repair.repair_conversations(nothing)
    assert report.count() == 0 and repaired.count() == 0
    lost = turn_repair.repair_report(nothing, spark.range(2).select(F.col("id").alias("conv_id"))).collect()
    assert {(r.cost, r.gaps, r.audit, r.repaired_sha256) for r in lost} == {(0, 0, "", hashlib.sha256(b"").hexdigest())}
