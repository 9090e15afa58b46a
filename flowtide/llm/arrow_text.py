"""Helpers for functions that Spark runs over Arrow batches of texts.

Batches are cut into slices of bounded text size, so a task's memory does not
depend on how many rows Spark puts into a batch.  Words are hashed with a
polynomial prefix sum over the raw bytes, so no Python loop runs over them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

_MARK = np.zeros(256, dtype=bool)
_MARK[[ord(c) for c in ".,;:!?()[]*#$%&-"]] = True
_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut each batch where its texts reach ``max_bytes``; one longer text forms a slice of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def with_fields(df: DataFrame, added: str) -> StructType:
    """The schema of ``df`` with the fields of ``added``, which replace those of the same name."""
    new = StructType.fromDDL(added)
    return StructType([f for f in df.schema if f.name not in new.names] + list(new))


def with_columns(batch: pa.RecordBatch, added: dict[str, pa.Array]) -> pa.RecordBatch:
    """The batch that belongs to ``with_fields``."""
    return pa.record_batch({n: batch.column(n) for n in batch.schema.names if n not in added} | added)


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins (one more entry than texts); null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; by sorting, which takes much less time than ``np.unique`` does for integers."""
    values = np.sort(values)
    return values[np.concatenate((values[:1] == values[:1], values[1:] != values[:-1]))]


def groups(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Places of the values in their order, where each distinct value begins there and how often it occurs, and the place of one occurrence."""
    order = np.argsort(values)
    ranked = values[order]
    begins = np.concatenate((ranked[:1] == ranked[:1], ranked[1:] != ranked[:-1]))
    starts = np.flatnonzero(begins)
    return order, starts, np.diff(starts, append=len(values)), order[starts]


def _power(kind: str, base: np.uint64, size: int) -> np.ndarray:
    if len(_powers[kind]) < size:
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind]


class Words:
    """The words of a slice of texts: runs of bytes other than ASCII white space, A-Z in lower case.

    ``hashes`` has one 64-bit value per word, ``starts`` and ``ends`` its place in
    the bytes ``data``, and ``first`` the number of words before each text (one
    more entry than texts).  With ``split_marks``, punctuation after a Latin letter
    begins a word of its own.
    """

    def __init__(self, texts: pa.Array, split_marks: bool = False) -> None:
        data, offsets = raw_bytes(texts)
        self.data = data
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        lower = data + ((data - np.uint8(65) < 26).view(np.uint8) << np.uint8(5))
        np.cumsum((lower.astype(np.uint64) + np.uint64(1)) * _power("up", BASE, len(data) + 1)[: len(data)], out=self._sums[1:], dtype=np.uint64)
        inside = np.zeros(len(data) + 1, dtype=bool)
        inside[:-1] = (data - np.uint8(9) > 4) & (data != 32)
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[offsets] = True
        if split_marks and len(data) > 2:
            letter = lower - np.uint8(97) < 26
            accented = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
            letter[1:] |= accented
            edge[1:-1] |= letter[:-1] & _MARK[data[1:]]
        before = np.concatenate(([False], inside[:-1]))
        self.starts = np.flatnonzero(inside & (edge | ~before))
        self.ends = np.flatnonzero(before & (edge | ~inside))
        self.first = np.searchsorted(self.starts, offsets)
        self.hashes = self.prefix_hashes()

    def prefix_hashes(self, length: int | None = None) -> np.ndarray:
        """Hashes of the words, or of their first ``length`` bytes."""
        ends = self.ends if length is None else np.minimum(self.ends, self.starts + length)
        down = _power("down", BASE_INVERSE, len(self._sums))
        return mix((self._sums[ends] - self._sums[self.starts]) * down[self.starts])
