"""Language identification by cross-parsing against labelled text.

For each language a bounded sample of labelled passages becomes a suffix
automaton, which accepts exactly the substrings of that sample.  A text is
parsed into the longest phrases the automaton accepts; the fewer phrases a
language needs, per bit of its sample's length, the closer the text is to it
(the cross-parsing estimate of relative entropy).

The automata of all languages are one dense transition table whose size is set
by the sample bound.  A missing transition starts a new phrase at the same
character, so a parse is one table look-up per character and language, done for
thousands of text segments at a time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.llm.batches import slices
from storepulse.session import ship_library

SEGMENT = 1024
ALPHABET = 62
# Classes of characters: no letter, letters that no language was learned with, and learned ones outside the alphabet.
OTHER, UNKNOWN, RARE = range(3)


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``symbols``; state 0 is its start."""
    moves, link, longest, last = [{}], [-1], [0], 0
    for symbol in symbols:
        state, new = last, len(moves)
        moves.append({})
        link.append(0)
        longest.append(longest[last] + 1)
        while state >= 0 and symbol not in moves[state]:
            moves[state][symbol] = new
            state = link[state]
        if state >= 0:
            onward = moves[state][symbol]
            if longest[onward] == longest[state] + 1:
                link[new] = onward
            else:
                copy = len(moves)
                moves.append(dict(moves[onward]))
                link.append(link[onward])
                longest.append(longest[state] + 1)
                while state >= 0 and moves[state].get(symbol) == onward:
                    moves[state][symbol] = copy
                    state = link[state]
                link[onward] = link[new] = copy
        last = new
    return moves


class LanguageModel:
    """Transition tables of all languages, and the classes of characters they are over."""

    def __init__(self, passages: dict[str, list[str]]):
        self.languages = sorted(passages)
        letters = Counter(c.lower() for texts in passages.values() for t in texts for c in t if c.isalpha())
        self.classes = np.zeros(0x110000, np.uint8)
        every = [i for i in range(0x110000) if chr(i).isalpha()]
        self.classes[every] = UNKNOWN
        self.lower = np.arange(0x110000, dtype=np.uint32)
        self.lower[every] = [ord(chr(i).lower()[0]) for i in every]
        alphabet = {letter: k for k, (letter, _) in enumerate(sorted(letters.most_common(ALPHABET)), RARE + 1)}
        for letter in letters:
            for form in {letter, letter.upper()}:
                if len(form) == 1:
                    self.classes[ord(form)] = alphabet.get(letter, RARE)
        self.width = RARE + 1 + ALPHABET
        tables, self.roots, base = [], [], 0
        self.bits = np.ones(len(self.languages))
        for k, language in enumerate(self.languages):
            symbols = [s for text in passages[language] for s in [*self.symbols(text)[0].tolist(), OTHER]]
            moves = suffix_automaton(symbols)
            self.bits[k] = np.log2(max(2, len(symbols)))
            table = np.zeros((len(moves), self.width), np.int64)
            first = np.full(self.width, base)  # a character the language never has is a phrase of its own
            for symbol, to in moves[0].items():
                first[symbol] = base + to * self.width
            table[:] = 2 * first + 1  # odd: a new phrase begins; from the start state it always does
            for state, onward in enumerate(moves[1:], 1):
                for symbol, to in onward.items():
                    table[state, symbol] = 2 * (base + to * self.width)
            self.roots.append(base)
            tables.append(table.ravel().astype(np.int32))
            base += table.size
        self.table = np.concatenate([*tables, np.zeros(0, np.int32)])

    @classmethod
    def from_arrays(cls, arrays: dict) -> LanguageModel:
        """The model whose ``vars()`` these are; workers get plain arrays, which need no installed copy of the class."""
        model = cls.__new__(cls)
        vars(model).update(arrays)
        return model

    def symbols(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Classes of a text's characters, runs of non-letters as one, and how many symbols each character takes.

        A learned letter outside the alphabet takes four: a mark and its number in three digits, for
        which the alphabet's classes serve.  So no two letters look alike, however many there are.
        """
        points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
        found = self.classes[points]
        size = np.where(found == RARE, 4, 1)
        size[1:][(found[1:] == OTHER) & (found[:-1] == OTHER)] = 0
        out = np.repeat(found, size)
        rare = np.flatnonzero(found == RARE)
        at, number = (np.cumsum(size) - size)[rare], self.lower[points[rare]]
        for digit in range(1, 4):
            out[at + digit] = RARE + 1 + number % ALPHABET
            number = number // ALPHABET
        return out, size

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases each language needs for each text (texts x languages), and whether a text has a letter.

        Long texts are parsed in segments, which adds at most one phrase for each
        1,024 characters in every language alike.
        """
        symbols, taken = self.symbols("".join(texts))
        ends = np.concatenate([[0], np.cumsum(taken)])[np.cumsum([0, *map(len, texts)])]
        sizes = np.diff(ends)
        letters = np.diff(np.concatenate([[0], np.cumsum(symbols != OTHER)])[ends]) > 0
        pieces = -(-sizes // SEGMENT)
        text = np.repeat(np.arange(len(texts)), pieces)
        start = (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * SEGMENT
        length = np.minimum(SEGMENT, sizes[text] - start)
        order = np.argsort(-length, kind="stable")
        text, start, length = text[order], (start + ends[:-1][text])[order], length[order]
        state = 2 * np.repeat(np.array(self.roots, np.int32)[:, None], len(text), 1)
        count = np.zeros(state.shape, np.int32)
        active = np.searchsorted(-length, -np.arange(SEGMENT), "left") if len(length) else []
        for step, n in enumerate(active):
            if not n:
                break
            state = self.table[(state[:, :n] >> 1) + symbols[start[:n] + step]]
            count[:, :n] += state & 1
        return np.stack([np.bincount(text, row, len(texts)) for row in count], 1), letters

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text; ``und`` and 0 without a letter or a learned language.

        The score is how much cheaper the best language is than the second, 0 to
        1.  The first language in code-point order wins a tie.
        """
        if not self.languages:
            return ["und"] * len(texts), np.zeros(len(texts))
        phrases, letters = self.phrases(texts)
        cost = phrases * self.bits
        best = cost.argmin(1)
        ordered = np.sort(cost, 1)
        score = 1 - ordered[:, 0] / np.maximum(ordered[:, 1], 1e-9) if len(self.languages) > 1 else np.ones(len(texts))
        names = [self.languages[b] if has else "und" for b, has in zip(best.tolist(), letters.tolist())]
        return names, np.clip(np.where(letters, score, 0), 0, 1)


def sample_passages(labelled: DataFrame, passages: int = 64, passage_chars: int = 500) -> dict[str, list[str]]:
    """At most ``passages`` passages of ``passage_chars`` characters for each language.

    Passages come from anywhere in the texts, chosen by a hash of the text alone.  This is the model's whole training data, and bounds its size.
    """
    usable = labelled.filter("lang is not null and text is not null")
    pick = F.xxhash64("text")
    at = F.pmod(pick, F.greatest(F.lit(1), F.length("text") - passage_chars)) + 1
    ranked = usable.select("lang", pick.alias("pick"), F.substring(F.col("text"), at.cast("int"), F.lit(passage_chars)).alias("passage"))
    best = Window.partitionBy("lang").orderBy("pick", "passage")
    chosen = ranked.withColumn("nr", F.row_number().over(best)).filter(F.col("nr") <= passages)
    found: dict[str, list[str]] = {}
    for row in chosen.orderBy("lang", "nr").collect():
        found.setdefault(row.lang, []).append(row.passage)
    return found


def identify_languages(docs: DataFrame, labelled: DataFrame, passages: int = 64, passage_chars: int = 500) -> DataFrame:
    """``docs`` with lang_pred and score, learned from ``text`` and ``lang`` of ``labelled``.

    Every whole text is parsed.  A null text, or one without a letter, is
    ``und`` with score 0, as is everything when nothing is labelled.  Columns
    named lang_pred or score are replaced; all others pass through unread.
    """
    ship_library()
    learned = LanguageModel(sample_passages(labelled, passages, passage_chars))
    shared = docs.sparkSession.sparkContext.broadcast(vars(learned))
    rest = [c for c in docs.columns if c.lower() not in ("text", "lang_pred", "score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel.from_arrays(shared.value)
        for batch in slices(batches):
            names, score = model.predict([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(score, pa.float64())],
                                             [*batch.schema.names, "lang_pred", "score"])

    kinds = dict(docs.dtypes)
    inner = docs.select(*[F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(rest)], F.col("text").cast("string"))
    schema = ", ".join([*(f"_{i} {kinds[c]}" for i, c in enumerate(rest)), "text string, lang_pred string, score double"])
    return inner.mapInArrow(run, schema).toDF(*rest, "text", "lang_pred", "score")
