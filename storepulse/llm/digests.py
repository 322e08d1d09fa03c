"""Digests of texts that are spread over many rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def digest_in_order(parts: DataFrame, key: str, order: list[str], text: str, separator: str) -> DataFrame:
    """(key, sha256): lower-case hex digest of each key's texts, joined by ``separator`` in ``order``.

    Texts are hashed one after the other as they arrive, so a key of any length needs no
    memory of its own.  ``key`` is a bigint that is never null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            keys, found = [], []
            for k, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if state is not None and k == current:
                    state.update(separator.encode())
                else:
                    if state is not None:
                        keys.append(current)
                        found.append(state.hexdigest())
                    current, state = k, hashlib.sha256()
                state.update(value.encode())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(found, pa.string())], [key, "sha256"])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([state.hexdigest()])], [key, "sha256"])

    return parts.repartition(key).sortWithinPartitions(key, *order).select(key, text).mapInArrow(run, f"{key} bigint, sha256 string")
