"""Fill-in-the-middle training texts, cut at line borders.

Where a document is cut depends on its number of lines, and the same passages
occur in many documents.  So texts are cut into chunks where a rolling hash of the
last bytes says so, which makes equal passages give equal chunks wherever they
stand.  A cache maps a chunk's full content to its summary: how many lines and
characters begin in it.  Sums of the summaries give a document's number of lines
and the chunk that holds each cut, and only that chunk is searched.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtide.llm.arrow_text import BASE, mix, raw_bytes, text_slices, with_columns, with_fields

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
WINDOW = 32
CHUNK_BITS = 11  # chunks of about 2,000 bytes
REMEMBERED_BYTES = 64 << 20
_SPREAD = mix(np.arange(1, 257, dtype=np.uint64))


def chunk_borders(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Ends of the chunks of all texts in ``data``: where the last 32 bytes hash to a chosen value, and at every text's end."""
    ends = np.zeros(len(data) + 1, dtype=bool)
    if len(data) > WINDOW:
        rolled, step = _SPREAD[data], 1
        power = BASE
        while step < WINDOW:  # hashes of twice as many bytes from those of two neighbours
            rolled = rolled[:-step] * power + rolled[step:]
            power, step = power * power, 2 * step
        ends[WINDOW:] = (rolled >> np.uint64(64 - CHUNK_BITS)) == 0
    ends[offsets] = True
    return np.flatnonzero(ends)


class ChunkCache:
    """Newlines and characters of chunks seen before; chunks count as equal only if all their bytes are."""

    def __init__(self) -> None:
        self.known: dict[bytes, tuple[int, int]] = {}
        self.size = 0

    def summary(self, chunk: bytes) -> tuple[int, int]:
        found = self.known.get(chunk)
        if found is None:
            if self.size > REMEMBERED_BYTES:
                self.known.clear()
                self.size = 0
            data = np.frombuffer(chunk, dtype=np.uint8)
            found = self.known[chunk] = (chunk.count(b"\n"), int(np.count_nonzero((data & 0xC0) != 0x80)))
            self.size += len(chunk)
        return found


class CutText:
    """One text as chunks ``data[ends[i]:ends[i + 1]]`` with their running counts."""

    def __init__(self, data: bytes, ends: list[int], cache: ChunkCache) -> None:
        self.data, self.ends = data, ends
        counts = np.array([(0, 0), *(cache.summary(data[a:b]) for a, b in pairwise(ends))], dtype=np.int64)
        self.newlines, self.characters = counts.cumsum(axis=0).T
        self.lines = int(self.newlines[-1]) + (ends[-1] > ends[0] and data[ends[-1] - 1] != 10)

    def cut(self, lines: int) -> tuple[int, int]:
        """Where the first ``lines`` lines end, as a position in ``data`` and in characters."""
        if lines == 0:
            return self.ends[0], 0
        if lines >= self.lines:
            return self.ends[-1], int(self.characters[-1])
        chunk = int(np.searchsorted(self.newlines, lines)) - 1
        at = self.ends[chunk] - 1
        for _ in range(lines - int(self.newlines[chunk])):
            at = self.data.index(b"\n", at + 1)
        inside = np.frombuffer(self.data, dtype=np.uint8, count=at + 1 - self.ends[chunk], offset=self.ends[chunk])
        return at + 1, int(self.characters[chunk]) + int(np.count_nonzero((inside & 0xC0) != 0x80))


def _numbers(seed: int, doc_id) -> np.ndarray:
    """Four 32-bit numbers from the SHA-256 digest of ``seed:doc_id``; a null id counts as empty."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return np.frombuffer(digest, dtype=">u4", count=4)


def transform(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """Add n_lines, form, prefix_chars, middle_chars and output to the columns of ``docs``; columns of these names are replaced.

    Lines end after each newline.  The two cuts, whether a text is transformed at all
    (``percent`` of them) and whether its suffix comes first follow from ``seed`` and
    ``doc_id`` alone, so repeated rows give equal results.  ``form`` is 'psm' (prefix,
    suffix, middle), 'spm' or 'plain'; plain texts stay as they are and have null
    lengths: null (as empty) and empty texts, those not chosen, and those that hold a
    marker already.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = ChunkCache()
        marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
        for part in text_slices(batches):
            data, offsets = raw_bytes(part.column("text"))
            ends = chunk_borders(data, offsets)
            data = data.tobytes()
            numbers = [_numbers(seed, i).tolist() for i in part.column("doc_id").to_pylist()]
            marked = any(m in data for m in marks)
            rows = []
            for (a, b), (one, other, chosen, order) in zip(pairwise(offsets.tolist()), numbers):
                text = CutText(data, [a, *ends[np.searchsorted(ends, a, side="right") : np.searchsorted(ends, b, side="right")].tolist()], cache)
                if a == b or chosen % 100 >= percent or (marked and any(data.find(m, a, b) >= 0 for m in marks)):
                    rows.append((text.lines, "plain", None, None, data[a:b]))
                    continue
                one, other = sorted((one % (text.lines + 1), other % (text.lines + 1)))
                (first, before), (second, until) = text.cut(one), text.cut(other)
                prefix, suffix = marks[0] + data[a:first], marks[1] + data[second:b]
                form = "spm" if order % 100 < suffix_first_percent else "psm"
                body = suffix + prefix if form == "spm" else prefix + suffix
                rows.append((text.lines, form, before, until - before, body + marks[2] + data[first:second]))
            lines, form, before, middle, output = zip(*rows)
            yield with_columns(part, {
                "n_lines": pa.array(lines, pa.int64()), "form": pa.array(form), "prefix_chars": pa.array(before, pa.int64()),
                "middle_chars": pa.array(middle, pa.int64()), "output": pa.array(output, pa.binary()).cast(pa.string()),
            })

    added = "n_lines bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
    return docs.mapInArrow(run, with_fields(docs, added))


def restore(output: Column, form: Column) -> Column:
    """The text from which ``transform`` made ``output``."""
    rest = F.split_part(output, F.lit(MIDDLE), F.lit(1))
    middle = F.split_part(output, F.lit(MIDDLE), F.lit(2))
    second = F.when(form == "psm", F.lit(SUFFIX)).otherwise(F.lit(PREFIX))
    parts = [F.substr(F.split_part(rest, second, F.lit(1)), F.lit(len(PREFIX) + 1)), F.split_part(rest, second, F.lit(2))]
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(parts[0], middle, parts[1]))
        .otherwise(F.concat(parts[1], middle, parts[0]))
    )
