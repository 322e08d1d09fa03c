"""Token alignment against whole texts encoded at once, on texts made up for these tests."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from functools import reduce

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from storepulse.llm import token_alignment as ta

SCHEMA = "doc_id bigint, text string, row string, groups string, Slice string"
FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _texts():
    rng = np.random.default_rng(2)
    words = "river stone überstraße naïve don't 1,234.5 x=y; 日本語 -- 😀 <|endoftext|> <s> antidisestablishment".split()
    write = lambda n: " ".join(rng.choice(words, n))
    texts = [write(n) for n in (1, 3, 40, 40, 700, 3000)]
    return [*texts, texts[2], None, "", " ", "  two  spaces \n\n\tand a tab ", "a▁b", write(900) + " a▁b " + write(900), "x" * 5000, "\x1c \x85   end", "\r\n"]


def _direct(texts):
    """The report by definition: whole texts, all links listed."""
    import sentencepiece
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    letters = {**{chr(b): b for b in [*range(33, 127), *range(161, 173), *range(174, 256)]}}
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in letters.values())}
    docs = []
    for text in texts:
        raw = (" " + (text or "")).encode()
        a = first.encode(" " + (text or ""), add_special_tokens=False)
        b = second.encode(text or "")
        a_bytes = [bytes(letters[c] for c in t) for t in a.tokens]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(second.id_to_piece, b))]
        if not text or b"".join(a_bytes) != raw or b"".join(b_bytes) != raw:
            docs.append([])
            continue
        a_ends, b_ends = np.cumsum([len(t) for t in a_bytes]), np.cumsum([len(t) for t in b_bytes])
        groups, last = [], 0
        for end in sorted(set(a_ends) & set(b_ends)):
            groups.append(([i for i, e in zip(a.ids, a_ends) if last < e <= end], [i for i, e in zip(b, b_ends) if last < e <= end]))
            last = end
        docs.append(groups)
    links = [[(i, j) for a, b in groups for i in a for j in b] for groups in docs]
    held = Counter(pair for found in links for pair in set(found))
    most = {}
    for (i, _), n in held.items():
        most[i] = max(most.get(i, 0), n)
    for groups, found in zip(docs, links):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        yield (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(found), sum(held[p] == most[p[0]] for p in found),
               sum(held[p] for p in found), hashlib.sha256(text.encode()).hexdigest() if groups else "")


@pytest.mark.parametrize("range_chars,fan_in", [(1 << 18, 32), (600, 2)])
def test_report_equals_direct_alignment(spark, monkeypatch, range_chars, fan_in):
    monkeypatch.setattr(ta, "FAN_IN", fan_in)
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x", "y", "z") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    found = {r.doc_id: tuple(r)[1:] for r in ta.alignment_report(docs, *FILES, range_chars=range_chars).collect()}
    assert len(found) == len(texts)
    for i, expected in enumerate(_direct(texts)):
        assert found[i] == expected, texts[i] and texts[i][:50]


def test_no_documents(spark):
    assert ta.alignment_report(spark.createDataFrame([], SCHEMA), *FILES).count() == 0


@given(st.lists(st.integers(1, 4), min_size=1, max_size=12), st.lists(st.integers(1, 4), min_size=1, max_size=12), st.lists(st.integers(0, 60), max_size=4))
def test_fragments_compose_wherever_the_text_is_cut(first, second, cuts):
    """Token lengths of both sides and byte positions to cut at; a token belongs to the range it ends in."""
    second.append(max(1, sum(first) - sum(second)))
    first.append(sum(second) - sum(first)) if sum(second) > sum(first) else None
    tokens = [list(enumerate(np.cumsum(side).tolist())) for side in (first, second)]
    bounds = [0, *sorted(cuts), 1000]
    parts = [ta.fragment(*[[t for t in side if low < t[1] <= high] for side in tokens]) for low, high in zip(bounds, bounds[1:])]
    whole = ta.fragment(*tokens)
    assert reduce(ta.compose, parts, ta.EMPTY) == whole
    assert reduce(lambda right, left: ta.compose(left, right), reversed(parts), ta.EMPTY) == whole
