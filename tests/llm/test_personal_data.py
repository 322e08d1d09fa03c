"""Personal data: patterns against plain regular expressions, messages against exact marginals.

All names, addresses and numbers are made up for these tests.
"""

from __future__ import annotations

import hashlib
import itertools
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from storepulse.llm import personal_data as pd

SCHEMA = "doc_id bigint, text string, kind string, Spans string, start string"
PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _valid(kind, text):
    digits = [int(c) for c in text if c.isdigit()]
    twice = [2 * d - 9 * (d > 4) if i % 2 else d for i, d in enumerate(reversed(digits))]
    return {"email": True, "ip": all(int(p) <= 255 for p in text.split(".")) if kind == "ip" else False,
            "card": 14 <= len(digits) <= 19 and sum(twice) % 10 == 0, "phone": 10 <= len(digits) <= 15}[kind]


def _direct(text):
    found = [(m.start(), i, m.end(), kind) for i, (kind, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text or "") if _valid(kind, m.group())]
    return sorted(found)


PIECES = ["a", "Ä", "7", "12", "@", "@x.no", ".", "-", " ", "(", ")", "+", "+1 202 555 0143", "4111 1111 1111 1111", "10.0.0.255", "256", "\n", "me@mail", ".com", "日"]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=25).map("".join))
def test_patterns(text):
    starts = [len(text[:i].encode()) for i in range(len(text) + 1)]
    assert pd.pattern_spans(text.encode()) == [(starts[a], starts[b], kind) for a, kind, b, _ in _direct(text)]


def test_messages_give_exact_marginals_on_a_tree():
    rng = np.random.default_rng(1)
    n, labels = 5, pd.PLAIN + 1
    field = pd.Field(rng.normal(size=(pd.FIRST_VALUE[-1] + 1, labels)), rng.normal(size=(labels + 1, labels + 1)), np.zeros((labels + 1, labels + 1)))
    half = rng.normal(size=(labels, labels))
    field.skip[:labels, :labels] = half + half.T
    shapes = np.stack([rng.integers(0, size, n) for size in pd.FEATURES.values()], 1)
    chain, skip = np.array([[0, 1], [1, 2], [3, 4]]), np.array([[1, 4]])
    found = np.array([False, False, False, True, False])
    words = pd.Words(np.arange(n), np.arange(n), np.where(found, 2, pd.PLAIN), found, chain, skip, shapes)
    exact = np.zeros((n, labels))
    for y in itertools.product(range(labels), repeat=n):
        if y[3] != 2:
            continue
        score = pd._unary(shapes, field.unary)[range(n), y].sum() + sum(field.chain[y[a], y[b]] for a, b in chain) + sum(field.skip[y[a], y[b]] for a, b in skip)
        score += sum(field.chain[pd.ABSENT, y[i]] for i in (0, 3)) + sum(field.chain[y[i], pd.ABSENT] for i in (2, 4)) + sum(field.skip[pd.ABSENT, y[i]] for i in (0, 2, 3))
        exact[range(n), y] += np.exp(score)
    assert np.allclose(pd.marginals(words, field), exact / exact.sum(1, keepdims=True), atol=1e-6)


def _corpus():
    rng = np.random.default_rng(4)
    number = lambda: f"+1 ({rng.integers(200, 999)}) 555-{rng.integers(1000, 9999)}"
    words = "river stone was over the hill with Überraschung and then".split()
    write = lambda n: " ".join(rng.choice(words, n))
    rows = []
    for i in range(400):
        middle = (number(), f"me{i}@mail.example.com", f"10.{i % 256}.7.9", "4111 1111 1111 1111", "under version 4.0.", "on 2024-06-15 at 12:30", f"page {i}, line 7", "token = 0a9f7c31ffb2")[i % 8]
        rows.append(f"{write(9)} {middle} {write(8)}\n" + (f"{write(5)} {middle} {write(2)}" if i % 3 == 0 else ""))
    return rows


def test_repeated_numbers_and_clean_texts(spark):
    texts = _corpus()
    again = len(texts)
    texts += ["Überall: call +1 (212) 555-0187 today.\nLater ring 555-0187, or (212) 555.0187!", "Signed on 2023-01-31, version 3.11, 1,250 pieces for 99.50.", None, "", " ", texts[0]]
    docs = spark.createDataFrame([(i, t, "x", "y", "z") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    rows = {r.doc_id: r for r in pd.personal_data_report(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        found = _direct(text)
        base = [f"{kind}:{a}:{b}" for a, _, b, kind in found]
        assert rows[i].base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert [rows[i][f"n_{k}"] for k in PATTERNS] == [sum(f[3] == k for f in found) for k in PATTERNS]
        spans = [s for s in rows[i].spans.split(",") if s]
        assert set(base) <= set(spans)
        if i != again:
            assert spans == base, text
    added = [s.split(":") for s in rows[again].spans.split(",")][1:]
    assert [(k, texts[again][int(a):int(b)]) for k, a, b in added] == [("phone", "555-0187"), ("phone", "(212) 555.0187")]


def test_no_documents(spark):
    assert pd.personal_data_report(spark.createDataFrame([], SCHEMA)).count() == 0
