"""Stretches of a text that repeat the same words over and over, at any period.

A run is a longest possible stretch of words in which words ``period`` apart are
equal, with the smallest such period, and which is at least twice and a given
number of words long.  Every run of a period between about two and four times a
power of two holds a block of that many words that returns one period later.  So
at each such scale, blocks of words are compared with the window of text that
follows them: the sums of squared differences between word numbers, for all
distances at once, come from a convolution by exact number-theoretic transforms.
Where a sum is zero the block returns, and its distance is followed word by word
in both directions to find the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from flowtide.llm.arrow_text import text_slices, with_columns, with_fields

PRIME = 2013265921  # 15 * 2**27 + 1, so that transforms of up to 2**27 values exist
ROOT = 31
SHORTEST_RUN = 12
CELLS_AT_ONCE = 1 << 20


def _twiddles(size: int, inverse: bool) -> list[np.ndarray]:
    """For each level of a transform of ``size`` values, the powers of its root of unity."""
    found = []
    while size > 1:
        root = pow(ROOT, (PRIME - 1) // size, PRIME)
        root = pow(root, -1, PRIME) if inverse else root
        powers = np.ones(size // 2, dtype=np.uint64)
        done = 1
        while done < len(powers):
            powers[done : 2 * done] = powers[:done] * np.uint64(pow(root, done, PRIME)) % PRIME
            done *= 2
        found.append(powers)
        size //= 2
    return found


def ntt(rows: np.ndarray, twiddles: list[np.ndarray]) -> np.ndarray:
    """The number-theoretic transform of every row, in bit-reversed order."""
    count, size = rows.shape
    for powers in twiddles:
        halves = rows.reshape(count, -1, 2, len(powers))
        one, other = halves[:, :, 0], halves[:, :, 1]
        rows = np.stack(((one + other) % PRIME, (one + PRIME - other) * powers % PRIME), axis=2)
    return rows.reshape(count, size)


def inverse_ntt(rows: np.ndarray, twiddles: list[np.ndarray]) -> np.ndarray:
    """Rows from their transforms in bit-reversed order."""
    count, size = rows.shape
    for powers in reversed(twiddles):
        halves = rows.reshape(count, -1, 2, len(powers))
        one, other = halves[:, :, 0], halves[:, :, 1] * powers % PRIME
        rows = np.stack(((one + other) % PRIME, (one + PRIME - other) % PRIME), axis=2)
    return rows.reshape(count, size) * np.uint64(pow(size, -1, PRIME)) % PRIME


def block_returns(words: np.ndarray, starts: np.ndarray, block: int, near: int, far: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the blocks of ``block`` words at ``starts`` occur again ``near`` to ``far`` words later: starts and distances.

    The sums are exact modulo a prime, so no return is missed; the few sums that
    are zero only modulo it are found out when the distance is followed.
    """
    span = far - near + block
    size = 1 << (span - 1).bit_length()
    forward, backward = _twiddles(size, False), _twiddles(size, True)
    squares = np.concatenate(([0], np.cumsum(words * words % PRIME)))
    found_starts, found_distances = [], []
    for first in range(0, len(starts), max(1, CELLS_AT_ONCE // size)):
        some = starts[first : first + max(1, CELLS_AT_ONCE // size)]
        windows = np.zeros((len(some), size), dtype=np.uint64)
        windows[:, :span] = words[some[:, None] + near + np.arange(span)]
        blocks = np.zeros((len(some), size), dtype=np.uint64)
        blocks[:, :block] = words[some[:, None] + np.arange(block)[::-1]]
        products = inverse_ntt(ntt(windows, forward) * ntt(blocks, forward) % PRIME, backward)[:, block - 1 : span]
        at = some[:, None] + near + np.arange(far - near + 1)
        sums = squares[at + block] - squares[at] + (squares[some + block] - squares[some])[:, None]
        row, column = np.nonzero(sums % PRIME == 2 * products.astype(np.int64) % PRIME)
        found_starts.append(some[row])
        found_distances.append(column + near)
    return np.concatenate([*found_starts, np.zeros(0, np.int64)]), np.concatenate([*found_distances, np.zeros(0, np.int64)])


def _stretch(words: np.ndarray, start: int, period: int) -> tuple[int, int]:
    """The longest stretch around ``start`` in which words ``period`` apart are equal; empty if those at ``start`` differ."""
    end, step = start, 64
    while end + period < len(words):
        stop = min(end + step, len(words) - period)
        differs = words[end:stop] != words[end + period : stop + period]
        if differs.any():
            end += int(differs.argmax())
            break
        end, step = stop, 2 * step
    begin, step = start, 64
    while begin > 0:
        stop = max(begin - step, 0)
        differs = (words[stop:begin] != words[stop + period : begin + period])[::-1]
        if differs.any():
            begin -= int(differs.argmax())
            break
        begin, step = stop, 2 * step
    return begin, end + period if end > start else begin


def find_runs(words: np.ndarray, longest: int, shortest: int = SHORTEST_RUN) -> np.ndarray:
    """All runs (start, end, period) of a sequence of word numbers, sorted; no run is longer than ``longest`` words.

    Blocks with a word that does not return within reach are left out before the
    convolution.  Distances within a run already found are multiples of its
    period, and not followed again.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    same = np.concatenate((words[order][1:] == words[order][:-1], [False])) if n else np.zeros(0, bool)
    last = np.empty(n, dtype=np.int64)  # the last place of each word
    ends = np.flatnonzero(~same)
    last[order] = np.repeat(order[ends], np.diff(np.concatenate(([-1], ends))))
    gap = np.full(n, n, dtype=np.int64)  # how far the word's next occurrence is
    gap[order[:-1][same[:-1]]] = (order[1:] - order[:-1])[same[:-1]]
    runs: dict[tuple[int, int], int] = {}
    block, step, near, far = 4, 3, 1, 14
    while near * 2 <= longest and near + block <= n:
        reach = np.concatenate(([0], np.cumsum((gap > far) | (last - np.arange(n) < near))))
        starts = np.arange(0, n - near - block + 1, step)
        starts = starts[reach[starts + block] == reach[starts]]
        padded = np.concatenate((words, np.arange(n, n + far + block)))  # numbers that no word has
        starts, distances = block_returns(padded, starts, block, near, far)
        if runs:
            known = np.array([(a, b, p) for (a, b), p in sorted(runs.items())])
            widest = np.maximum.accumulate(known[:, 1] * len(known) + np.arange(len(known))) % len(known)
            before = np.searchsorted(known[:, 0], starts, side="right") - 1
            a, b, p = known[widest[before]].T
            inside = (before >= 0) & (starts + distances + block <= b) & (distances % p == 0)
            starts, distances = starts[~inside], distances[~inside]
        order = np.lexsort((starts, distances))
        until, period = -1, 0
        for start, distance in zip(starts[order].tolist(), distances[order].tolist()):
            if distance == period and start < until:
                continue
            begin, end = _stretch(words, start, distance)
            until, period = end - distance, distance
            if end - begin >= max(shortest, 2 * distance):
                runs[begin, end] = min(distance, runs.get((begin, end), distance))
        block, near = 2 * block, 4 * block - 1
        step, far = block, 4 * block - 2
    return np.array([(a, b, p) for (a, b), p in sorted(runs.items())], dtype=np.int64).reshape(-1, 3)


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Add ``runs`` (start, length, period; by start, then period) and the ``collapsed`` text to the columns of ``docs``.

    Words are what stands between ASCII white space, numbered from 0.  Runs have at
    least twelve words.  The collapsed text keeps one period of each run and all
    words outside of runs, joined by blanks; a word that several runs hold stays
    only if none of them drops it.  Null and empty texts have no runs and an empty
    collapsed text.  Columns of these names are replaced.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            split = pc.ascii_split_whitespace(pc.fill_null(part.column("text"), ""))
            words, offsets = split.flatten(), split.offsets.to_numpy().astype(np.int64)
            filled = pc.not_equal(words, "")
            offsets = np.concatenate(([0], np.cumsum(filled.to_numpy(zero_copy_only=False))))[offsets - offsets[0]]
            words = words.filter(filled)
            sizes = np.diff(offsets)
            names = words.dictionary_encode().indices.to_numpy().astype(np.int64)
            text = np.repeat(np.arange(len(sizes)), sizes)
            _, numbers = np.unique(text * (len(names) + 1) + names, return_inverse=True)  # no word of one text equals one of another
            runs = find_runs(numbers, int(sizes.max(initial=0)))
            dropped = np.zeros(len(names) + 1, dtype=np.int64)
            np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
            np.add.at(dropped, runs[:, 1], -1)
            kept = np.cumsum(dropped)[:-1] == 0
            places = np.concatenate(([0], np.cumsum(kept)))[offsets]
            collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(places, pa.int32()), words.filter(pa.array(kept))), " ")
            order = np.lexsort((runs[:, 2], runs[:, 0]))
            starts, ends, periods = runs[order].T
            found = pa.StructArray.from_arrays(
                [pa.array(starts - offsets[text[starts]]), pa.array(ends - starts), pa.array(periods)], ["start", "length", "period"]
            )
            yield with_columns(part, {
                "runs": pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, offsets), pa.int32()), found), "collapsed": collapsed,
            })

    return docs.mapInArrow(run, with_fields(docs, "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"))
