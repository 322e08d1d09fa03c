"""Harmonic packing of tokenised documents into fixed-length training sequences.

Lengths fall into reciprocal-capacity classes: class k holds pieces of up to
``capacity / k`` tokens, and a sequence of that class takes exactly k of them.
Documents may be cut, so the classes used are k = 1, 2, 4, ...: a document's
length is written as a sum of those piece lengths, longest first, and full
sequences are filled to the last token.  No class looks at another and no task
at another task, so packing needs no shuffle.

What a task has left over in a class at its end forms sequences of 1, 2, 4, ...
pieces.  Their lengths are powers of two, which trainers batch by shape without
padding.  What is left of a document below ``shortest`` tokens is one piece, which
bounds the number of fragments; each such length k is a class of its own, so a
full sequence of them lacks less than k tokens.

Token ids come from a ``tokenizers`` file whose pre-tokeniser never joins
characters across white space, so each distinct word is encoded once per task
and documents are assembled from the ids of their words.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.batches import slices
from storepulse.session import ship_library

SCHEMA = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")
KNOWN_WORDS = 600_000


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of all runs ``start, start + 1, ...`` of the given lengths, end to end."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)


class WordEncoder:
    """Token ids of white-space separated words; each distinct word is encoded once.

    Commas and full stops that close a word are tokens of their own, so ``word``
    and ``word,`` share one encoding.  At most ``KNOWN_WORDS`` encodings are
    kept; beyond that the encoder starts over, which costs time only.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values() if t.special]
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.starts, self.lengths = (np.zeros(0, np.int64) for _ in range(3))

    def _learn(self, words: list[str]) -> None:
        letters = [w for w in words if w.isalpha()]
        others = [w for w in words if not w.isalpha()]
        ids, lengths = [], []
        for i in range(0, len(letters), 500):
            block = letters[i:i + 500]
            got = np.array(self.tokenizer.encode(" ".join(block), add_special_tokens=False).ids, np.int64)
            ends = np.flatnonzero(self.ends_word[got]) + 1
            if len(ends) == len(block):
                ids.append(got)
                lengths.append(np.diff(ends, prepend=0))
            else:  # a letter whose lower case is several characters splits its word
                self._one_by_one(block, ids, lengths)
        self._one_by_one(others, ids, lengths)
        lengths = np.concatenate([*lengths, np.zeros(0, np.int64)]).astype(np.int64)
        self.known.update(zip(letters + others, range(len(self.known), len(self.known) + len(words))))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, *ids])

    def _one_by_one(self, words: list[str], ids: list, lengths: list) -> None:
        if words:
            got = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            ids.append(np.array([i for g in got for i in g], np.int64))
            lengths.append(np.array([len(g) for g in got], np.int64))

    def _entries(self, words: list[str]) -> np.ndarray:
        """Where the encodings of ``words`` stand."""
        new = [w for w in dict.fromkeys(words) if w not in self.known]
        if len(self.known) + len(new) > KNOWN_WORDS and self.known:
            self._forget()
            new = list(dict.fromkeys(words))
        self._learn(new)
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the number of ids of each.

        Texts that hold a special token, which is found before letters are lower-cased and
        may stand inside a word, are encoded as a whole.
        """
        texts = pc.fill_null(texts, "")
        whole = np.zeros(len(texts), bool)
        for token in self.special:
            whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        ids, lengths = self._encode_words(pc.if_else(pa.array(whole), "", texts) if whole.any() else texts)
        if not whole.any():
            return ids, lengths
        parts = np.split(ids, np.cumsum(lengths)[:-1])
        self.tokenizer.encode_special_tokens = False
        for i in np.flatnonzero(whole):
            parts[i] = np.array(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, np.int64)
        self.tokenizer.encode_special_tokens = True
        return np.concatenate(parts), np.array(list(map(len, parts)), np.int64)

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        stems = [s if (s := w.rstrip(",."))[-1:].isalnum() else w for w in words]
        both = self._entries(stems + [w[len(s):] for w, s in zip(words, stems)])
        stem, tail = both[:len(words)], both[len(words):]
        # Ids of each distinct word: its stem's and then its tail's.
        parts = np.stack([stem, tail], 1).ravel()
        flat = self.ids[gather(self.starts[parts], self.lengths[parts])]
        lengths = self.lengths[stem] + self.lengths[tail]
        starts = np.cumsum(lengths) - lengths
        used = coded.indices.to_numpy(zero_copy_only=False)
        ids = flat[gather(starts[used], lengths[used])]
        ends = np.concatenate([[0], np.cumsum(lengths[used])])
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))])
        return ids, np.diff(ends[np.where(bounds < 0, 0, bounds)])


def cut(tokens: np.ndarray, capacity: int, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of documents of the given lengths: document, start and class size, in reading order."""
    whole = tokens // capacity
    doc = [np.repeat(np.arange(len(tokens)), whole)]
    start = [(np.arange(len(doc[0])) - np.repeat(np.cumsum(whole) - whole, whole)) * capacity]
    size = [np.full(len(doc[0]), capacity)]
    length = capacity // 2
    while length >= shortest:
        has = np.flatnonzero(tokens & length)
        doc.append(has)
        start.append(tokens[has] // (2 * length) * (2 * length))
        size.append(np.full(len(has), length))
        length //= 2
    has = np.flatnonzero(tokens % shortest)
    doc.append(has)
    start.append(tokens[has] // shortest * shortest)
    size.append(tokens[has] % shortest)
    doc, start, size = map(np.concatenate, (doc, start, size))
    order = np.lexsort((start, doc))
    return doc[order], start[order], size[order]


def _sequences(pieces: pa.Table, capacity: int, shortest: int, next_id: int,
               last: bool) -> tuple[pa.Table, pa.Table, int]:
    """Fill each class's sequences; returns placed pieces, those that wait, and the next free id."""
    size, length = (pieces[c].to_numpy() for c in ("size", "length"))
    sequence, offset = np.full(len(size), -1), np.zeros(len(size), np.int64)
    for kind in np.unique(size):
        members = np.flatnonzero(size == kind)
        each = capacity // kind
        while each and len(members):
            n = len(members) // each
            placed = members[:n * each].reshape(n, each)
            sequence[placed] = next_id + np.arange(n)[:, None]
            offset[placed] = np.cumsum(length[placed], 1) - length[placed]
            next_id, members = next_id + n, members[n * each:]
            if not last or kind < shortest:
                break
            each //= 2
    if last:  # what short pieces are left share sequences, whatever their lengths
        used = capacity
        for piece in np.flatnonzero(sequence < 0):
            if used + length[piece] > capacity:
                next_id, used = next_id + 1, 0
            sequence[piece], offset[piece] = next_id - 1, used
            used += length[piece]
    done = sequence >= 0
    placed = (pieces.set_column(pieces.schema.get_field_index("sequence_id"), "sequence_id", pa.array(sequence))
              .set_column(pieces.schema.get_field_index("offset"), "offset", pa.array(offset)))
    return placed.filter(pa.array(done)), pieces.filter(pa.array(~done)), next_id


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1,
         shortest: int = 16) -> DataFrame:
    """Pieces of all documents with their token ids and their place in a sequence.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    doc_id, start (tokens of the document before the piece), length, ids
    (little-endian unsigned 32-bit integers), doc_tokens, sequence_id and
    offset.  Each document ends with ``end_id``; a null or empty text is that id
    alone.  Rows that share a doc_id, or have none, are packed as documents of
    their own.  An empty table gives no rows.
    """
    if capacity & (capacity - 1) or shortest & (shortest - 1) or not 1 <= shortest <= capacity:
        raise ValueError("capacity and shortest must be powers of two")
    ship_library()
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        next_id = TaskContext.get().partitionId() << 33
        encoder, waiting = None, None
        for batch in slices(batches):
            encoder = encoder or WordEncoder(tokenizer_json)
            ids, words = encoder.encode(batch.column("text"))
            tokens = words + 1
            ids = np.insert(ids, np.cumsum(words), end_id).astype("<u4")
            doc, start, size = cut(tokens, capacity, shortest)
            first = (np.cumsum(tokens) - tokens)[doc] + start
            offsets = pa.array(np.append(first, len(ids)) * 4, pa.int64())
            pieces = pa.table({
                "doc_id": batch.column("doc_id").take(pa.array(doc)), "start": start, "length": size,
                "ids": pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(first),
                                                        [None, offsets.buffers()[1], pa.py_buffer(ids)]),
                "doc_tokens": tokens[doc], "sequence_id": start, "offset": start, "size": size})
            if waiting is not None:
                pieces = pa.concat_tables([waiting, pieces])
            placed, waiting, next_id = _sequences(pieces, capacity, shortest, next_id, False)
            yield from _rows(placed)
        if waiting is not None:
            yield from _rows(_sequences(waiting, capacity, shortest, next_id, True)[0])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, SCHEMA)


def _rows(pieces: pa.Table) -> Iterator[pa.RecordBatch]:
    pieces = pieces.drop_columns(["size"])
    return iter(pieces.set_column(3, "ids", pieces["ids"].cast(pa.binary())).to_batches(max_chunksize=20_000))
