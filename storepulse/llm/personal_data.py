"""Personal data in texts: e-mail and IP addresses, payment cards and phone numbers.

Patterns find what is written in full.  A skip-chain conditional random field then labels
the words with digits or an at sign that the patterns left: neighbouring words share
potentials, and so do distant words with the same digits, whatever signs stand between
them.  A number that a document gives in full once is therefore recognised where it
returns in part or in another spelling.  Loopy belief propagation makes the labels of a
document agree.

The field is trained on the corpus itself, with the patterns' finds as labels, in two
pieces.  Shapes and neighbours get the weights of greatest pseudo-likelihood.  Words with
the same digits get the log ratio of how often two labels meet and would meet by chance;
trained together with the shapes, which explain the patterns' finds without them, they
would come out near zero.  Both depend only on how often each combination of a word's
shape and the labels around it occurs; Spark counts these over all documents.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.batches import slices
from storepulse.session import ship_library

KINDS = ("email", "ip", "card", "phone")
PLAIN, ABSENT = len(KINDS), len(KINDS) + 1  # labels: a kind, no personal data, and no neighbour at all
LOCAL_PART = b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
AT_HOST = re.compile(rb"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
FOUR_NUMBERS = re.compile(rb"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
SPACED_DIGITS = re.compile(rb"[0-9](?:[ -]?[0-9])++")
PLUS_NUMBER = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGITS = bytes(b for b in range(256) if not 48 <= b < 58)


def luhn(digits: bytes) -> bool:
    """Whether the last digit is the check digit of the others."""
    twice = bytes(48 + sum(divmod(2 * d, 10)) for d in range(10))
    value = digits[-1::-2] + digits[-2::-2].translate(bytes.maketrans(b"0123456789", twice))
    return (sum(value) - 48 * len(value)) % 10 == 0


def _is_ip(text: bytes) -> bool:
    parts = text.split(b".")
    return len(parts) == 4 and all(p.isdigit() and len(p.lstrip(b"0")) <= 3 and int(p[-3:]) <= 255 for p in parts)


def is_complete(kind: int, text: bytes) -> bool:
    """Whether a text of this kind has all its parts."""
    digits = text.translate(None, NOT_DIGITS)
    return (b"@" in text[1:-1], _is_ip(text), 14 <= len(digits) <= 19 and luhn(digits), 10 <= len(digits) <= 15)[kind]


def pattern_spans(data: bytes) -> list[tuple[int, int, int]]:
    """(start, end, kind) of all pattern finds, in bytes; each kind from left to right without overlaps."""
    found, end = [], 0
    for m in AT_HOST.finditer(data):
        before = data[end:m.start()]
        length = len(before) - len(before.rstrip(LOCAL_PART))
        if length:
            end = m.end()
            found.append((m.start() - length, end, 0))
    for kind, pattern in enumerate((FOUR_NUMBERS, SPACED_DIGITS, PLUS_NUMBER), 1):
        found += [(m.start(), m.end(), kind) for m in pattern.finditer(data) if is_complete(kind, m.group())]
    return sorted(found, key=lambda s: (s[0], s[2]))


# A word's shape: one value of each feature, with how many values it can take.
FEATURES = {"digits": 9, "at": 2, "dots": 5, "plus": 2, "bracket": 2, "hyphen": 2, "letters": 2, "check digit": 2}
FIRST_VALUE = np.cumsum([0, *FEATURES.values()])


def shape(word: bytes) -> tuple[int, ...]:
    digits = word.translate(None, NOT_DIGITS)
    size = int(np.searchsorted((0, 1, 3, 4, 6, 9, 13, 19), len(digits)))
    return (size, b"@" in word, min(word.strip(b".").count(b"."), 4), word.startswith(b"+"), b"(" in word or b")" in word,
            b"-" in word, any(65 <= c for c in word), 14 <= len(digits) <= 19 and luhn(digits))


class Words(NamedTuple):
    """The words with a digit or an at sign, in order."""

    start: np.ndarray
    end: np.ndarray
    label: np.ndarray  # the kind of a pattern's find, else PLAIN
    found: np.ndarray  # whether a pattern found it
    chain: np.ndarray  # pairs of words that follow each other in the text
    skip: np.ndarray  # pairs of words with the same digits and none of them in between
    shapes: np.ndarray


def words_of(data: bytes, bounds: np.ndarray, spans: list[tuple[int, int, int]]) -> Words:
    """Words of documents that lie end to end with a line break between; ``bounds`` are their starts."""
    raw = np.frombuffer(data, np.uint8)
    breaks = np.concatenate([[-1], np.flatnonzero((raw == 32) | ((raw >= 9) & (raw <= 13))), [len(raw)]])
    word = np.unique(np.searchsorted(breaks, np.flatnonzero(((raw >= 48) & (raw < 58)) | (raw == 64))))
    start, end = breaks[word - 1] + 1, breaks[word]
    label = np.full(len(word), PLAIN)
    for a, b, kind in reversed(spans):  # the first find counts where two share a word
        label[np.searchsorted(end, a, "right"):np.searchsorted(start, b)] = kind
    doc = np.searchsorted(bounds, start, "right")
    # Nothing but one white space between them, and the same document.
    chain = np.flatnonzero((np.diff(word) == 1) & (np.diff(doc) == 0))
    texts = [data[a:b] for a, b in zip(start.tolist(), end.tolist())]
    last, skip = {}, []
    for i, (d, text) in enumerate(zip(doc.tolist(), texts)):
        digits = text.translate(None, NOT_DIGITS)
        if len(digits) >= 4 or b"@" in text:
            key = d, text.lower() if b"@" in text else digits
            if key in last:
                skip.append((last[key], i))
            last[key] = i
    return Words(start, end, label, label != PLAIN, np.stack([chain, chain + 1], 1), np.array(skip, np.int64).reshape(-1, 2),
                 np.array([shape(t) for t in texts], np.int64).reshape(-1, len(FEATURES)))


def contexts(words: Words) -> np.ndarray:
    """One row for each word: its shape, the labels before, behind and at the same digits, and its own."""
    around = np.full((len(words.label), 3), ABSENT)
    for column, (of, at) in enumerate(((words.chain[:, 1], words.chain[:, 0]), (words.chain[:, 0], words.chain[:, 1]))):
        around[of, column] = words.label[at]
    around[words.skip[:, 0], 2] = words.label[words.skip[:, 1]]
    around[words.skip[:, 1], 2] = words.label[words.skip[:, 0]]
    return np.concatenate([words.shapes, around, words.label[:, None]], 1)


class Field(NamedTuple):
    """Log potentials: of each feature value, of neighbours, and of words with the same digits."""

    unary: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def _unary(shapes: np.ndarray, unary: np.ndarray) -> np.ndarray:
    return unary[-1] + unary[FIRST_VALUE[:-1] + shapes].sum(1)


def _agreement(own: np.ndarray, same: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Log ratio of observed and expected meetings of two labels at the same digits; 0 towards absent words."""
    met = np.zeros((ABSENT + 1, ABSENT + 1))
    np.add.at(met, (own, same), weight)
    met = (met + met.T)[:ABSENT, :ABSENT] / 2
    expected = met.sum(1, keepdims=True) * met.sum(0) / max(met.sum(), 1)
    return np.pad(np.log((met + 0.5) / (expected + 0.5)), (0, 1))


def fit(rows: np.ndarray, weight: np.ndarray, steps: int = 400, rate: float = 0.1, penalty: float = 1e-3) -> Field:
    """The field that fits the contexts best, by gradient steps with momentum.

    ``rows`` are distinct contexts and ``weight`` says how often each occurs.  Each also counts
    with its neighbours left out: patterns find a number only behind its plus sign, and the
    field must know its words without that.  Without any rows, every word counts as plain.
    """
    n, k = PLAIN + 1, len(FEATURES)
    unary, chain = np.zeros((FIRST_VALUE[-1] + 1, n)), np.zeros((n + 1, n + 1))
    if not len(rows):
        unary[-1, PLAIN] = 10
        return Field(unary, chain, np.zeros((n + 1, n + 1)))
    agreement = _agreement(rows[:, -1], rows[:, -2], weight)
    rows, share = np.tile(rows, (4, 1)), np.tile(weight / weight.sum() / 4, 4)[:, None]
    part = np.repeat(np.arange(4), len(rows) // 4)
    rows[part % 2 == 1, k] = ABSENT
    rows[part >= 2, k + 1] = ABSENT
    shapes, (before, behind, _, own) = rows[:, :k], rows[:, k:].T
    moved, scale = ([np.zeros_like(p) for p in (unary, chain)] for _ in range(2))
    for step in range(1, steps + 1):
        score = _unary(shapes, unary) + chain[before, :n] + chain[:n, behind].T
        p = np.exp(score - score.max(1, keepdims=True))
        error = -p / p.sum(1, keepdims=True)
        error[np.arange(len(own)), own] += 1
        error *= share
        gradients = [-penalty * p for p in (unary, chain)]
        for f in range(k):
            np.add.at(gradients[0], FIRST_VALUE[f] + shapes[:, f], error)
        gradients[0][-1] += error.sum(0)
        np.add.at(gradients[1][:, :n], before, error)
        np.add.at(gradients[1].T[:, :n], behind, error)
        for value, m, v, g in zip((unary, chain), moved, scale, gradients):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            value += rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return Field(unary, chain, agreement)


def marginals(words: Words, field: Field, rounds: int = 20, edges_at_once: int = 100_000) -> np.ndarray:
    """Belief in each label of each word after ``rounds`` of messages along all edges; finds of patterns are certain."""
    n = PLAIN + 1
    own = _unary(words.shapes, field.unary)
    ends = np.ones((len(own), 2), bool)  # no neighbour before, none behind
    ends[words.chain[:, 1], 0] = ends[words.chain[:, 0], 1] = False
    linked = np.zeros(len(own), bool)
    linked[words.skip.ravel()] = True
    own = own + ends[:, :1] * field.chain[ABSENT, :n] + ends[:, 1:] * field.chain[:n, ABSENT] + ~linked[:, None] * field.skip[ABSENT, :n]
    own[words.found] = -1e4
    own[words.found, words.label[words.found]] = 0
    one, two = np.concatenate([words.chain, words.skip]).T
    kind = np.repeat([0, 1], [len(words.chain), len(words.skip)])
    potential = np.stack([field.chain[:n, :n], field.skip[:n, :n]])
    # Messages of every edge, forward and back.
    source, target = np.concatenate([one, two]), np.concatenate([two, one])
    table = np.concatenate([potential, potential.transpose(0, 2, 1)])
    kind = np.concatenate([kind, kind + 2])
    back = np.roll(np.arange(len(source)), len(one))
    message = np.zeros((len(source), n))
    for _ in range(rounds if len(source) else 0):
        belief = own.copy()
        np.add.at(belief, target, message)
        new = np.empty_like(message)
        for i in range(0, len(source), edges_at_once):
            part = slice(i, i + edges_at_once)
            sent = (belief[source[part]] - message[back[part]])[:, :, None] + table[kind[part]]
            top = sent.max(1)
            new[part] = top + np.log(np.exp(sent - top[:, None]).sum(1))
        message = new - new.max(1, keepdims=True)
    belief = own.copy()
    np.add.at(belief, target, message)
    belief = np.exp(belief - belief.max(1, keepdims=True))
    return belief / belief.sum(1, keepdims=True)


def field_spans(data: bytes, words: Words, field: Field, least: float) -> list[tuple[int, int, int]]:
    """(start, end, kind) of the words that the field labels, neighbours of one kind together.

    Together they must be complete for their kind; else each word must be, or repeat the digits
    of a pattern's find of that kind.
    """
    if words.found.all():
        return []
    belief = marginals(words, field)
    label = np.where((belief.max(1) >= least) & ~words.found, belief.argmax(1), PLAIN)
    follows = np.zeros(len(label), bool)
    follows[words.chain[:, 1]] = label[words.chain[:, 0]] == label[words.chain[:, 1]]
    # Words that are linked through equal digits to a find of the same kind.
    known = words.found.copy()
    of_kind = np.where(words.found, words.label, label)
    for pairs in (words.skip, words.skip[::-1, ::-1]):
        for a, b in pairs.tolist():
            known[b] |= known[a] and of_kind[a] == of_kind[b]
    runs: list[list[int]] = []
    for i in np.flatnonzero(label != PLAIN).tolist():
        if follows[i]:
            runs[-1].append(i)
        else:
            runs.append([i])
    found = []
    for run in runs:
        whole = _trimmed(data, words.start[run[0]], words.end[run[-1]])
        kind = int(label[run[0]])
        if is_complete(kind, data[slice(*whole)]):
            found.append((*whole, kind))
            continue
        for i in run:
            one = _trimmed(data, words.start[i], words.end[i])
            if known[i] or is_complete(kind, data[slice(*one)]):
                found.append((*one, kind))
    return found


def _trimmed(data: bytes, start: int, end: int) -> tuple[int, int]:
    """The stretch without signs at its ends, brackets and a plus sign aside."""
    text = data[start:end]
    inside = text.lstrip(b"!\"#$%&'*,-./:;<=>?@[\\]^_`{|}~")
    first = int(start) + len(text) - len(inside)
    return first, first + len(inside.rstrip(b"!\"#$%&'(*+,-./:;<=>?@[\\]^_`{|}~"))


def _joined(batch: pa.RecordBatch) -> tuple[bytes, np.ndarray]:
    """The texts end to end with a line break behind each, which no pattern crosses, and their starts."""
    texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
    return b"\n".join([*texts, b""]), np.cumsum([0, *[len(t) + 1 for t in texts]])[:-1]


CONTEXT = [*FEATURES, "before", "behind", "same", "own"]


def train(docs: DataFrame) -> Field:
    """The field of a corpus.  Only counts of distinct contexts reach the driver, as many as word shapes and labels can combine."""
    ship_library()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in slices(batches):
            data, bounds = _joined(batch)
            rows, times = np.unique(contexts(words_of(data, bounds, pattern_spans(data))), axis=0, return_counts=True)
            for row, n in zip(rows.tolist(), times.tolist()):
                seen[tuple(row)] += n
        yield pa.RecordBatch.from_pydict({"context": pa.array(list(map(list, seen)), pa.list_(pa.int64())), "times": pa.array(list(seen.values()), pa.int64())})

    counted = (docs.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "context array<bigint>, times bigint")
               .groupBy("context").agg(F.sum("times").alias("times")).orderBy("context").collect())
    return fit(np.array([r.context for r in counted], np.int64).reshape(-1, len(CONTEXT)), np.array([r.times for r in counted], float))


def personal_spans(docs: DataFrame, field: Field | None = None, least: float = 0.8) -> DataFrame:
    """doc_id and spans of every row: an array of (start, kind_no, end, kind, by_pattern), ordered by start and kind.

    ``docs`` has doc_id and text; other columns are ignored.  Positions are code points and
    ``end`` is exclusive.  ``field`` is trained on ``docs`` unless given, and adds spans that it
    believes in by ``least`` or more; it never removes one.  A null or empty text has no spans.
    Repeated rows are documents of their own, and an empty table gives no rows.
    """
    field = field or train(docs)
    ship_library()
    span = pa.struct([("start", pa.int64()), ("kind_no", pa.int32()), ("end", pa.int64()), ("kind", pa.string()), ("by_pattern", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, bounds = _joined(batch)
            sure = pattern_spans(data)
            words = words_of(data, bounds, sure)
            spans = sorted([(*s, True) for s in sure] + [(*s, False) for s in field_spans(data, words, field, least)], key=lambda s: (s[0], s[2]))
            # Code points before each byte.
            points = np.concatenate([[0], np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80, dtype=np.int32)])
            of_doc = defaultdict(list)
            for start, end, kind, by_pattern in spans:
                doc = int(np.searchsorted(bounds, start, "right")) - 1
                first = points[bounds[doc]]
                of_doc[doc].append({"start": int(points[start] - first), "kind_no": kind, "end": int(points[end] - first),
                                    "kind": KINDS[kind], "by_pattern": by_pattern})
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "spans": pa.array(
                [of_doc.get(i, []) for i in range(batch.num_rows)], pa.list_(span))})

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, spans array<struct<start:bigint,kind_no:int,end:bigint,kind:string,by_pattern:boolean>>")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, number of pattern finds of each kind, their digest, and all spans as text.

    Spans are written ``kind:start:end`` and joined by commas.  Other cases: :func:`personal_spans`.
    """
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["by_pattern"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["by_pattern"] & (s["kind"] == kind))).cast("bigint")
    return personal_spans(docs).select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS],
                                       F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
