"""Exact nearest-neighbour search through vector-approximation files.

Vectors are stored in blocks: their exact integer components, and beside them a
16-cell quantisation of every dimension.  For a block of queries, one matrix
product over the cells bounds every score from above and below.  Exact vectors
are then read in the order of their upper bound, until the k-th best score found
is out of reach for all that remain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowtide.llm.staging import staged

BLOCK_ROWS = 8192
CELLS = 16
READ_AT_ONCE = 64
MOST_PARTS = 2000
LARGEST = 2.0**24
ROUNDING = 1e-12
BLOCK_SCHEMA = "size int, ids binary, low binary, width binary, cells binary, exact binary"


def _pack(ids: np.ndarray, exact: np.ndarray) -> pa.RecordBatch:
    """A block of vectors; those with components too large for short integers keep them as 64-bit floats, which hold whole numbers exactly."""
    low = exact.min(axis=0)
    width = np.floor(exact.max(axis=0) / CELLS - low / CELLS) + 1
    cells = np.clip((exact / width - low / width), 0, CELLS - 1).astype(np.uint8)
    exact = exact.astype(np.int32 if np.abs(exact).max(initial=0) < LARGEST else np.float64)
    return pa.record_batch({"size": pa.array([exact.shape[1]], pa.int32())} | {
        name: pa.array([values.tobytes()], pa.binary())
        for name, values in (("ids", ids), ("low", low), ("width", width), ("cells", cells), ("exact", exact))
    })


def _quantise(scale: float):
    def blocks_of(ids: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        large = np.abs(values).max(axis=1, initial=0) >= LARGEST
        for rows in (~large, large):
            if rows.any():
                yield _pack(ids[rows], values[rows])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("vec_id").to_numpy()
            lists = batch.column("embedding")
            sizes = np.diff(lists.offsets.to_numpy())
            values = np.floor(np.nan_to_num(lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale))
            begins = np.cumsum(sizes) - sizes
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                for start in range(0, len(rows), BLOCK_ROWS):
                    part = rows[start : start + BLOCK_ROWS]
                    yield from blocks_of(ids[part], values[begins[part][:, None] + np.arange(size)])

    return run


def vector_file(vectors: DataFrame, scale: float) -> DataFrame:
    """Blocks of ``vectors`` (vec_id, embedding) with components floor(scale * x), one size of vector in each.

    Vectors without an id, null ones, and those with null or non-finite components
    are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).filter(F.col("vec_id").isNotNull() & finite)
    return staged(rows.mapInArrow(_quantise(scale), BLOCK_SCHEMA), "vector-file")


def _read(row: dict, prefix: str, name: str, kind: type) -> np.ndarray:
    """One column of vectors of a block, as a row for each vector."""
    count, size = len(row[prefix + "ids"]) // 8, row[prefix + "size"]
    return np.frombuffer(row[prefix + name], dtype=kind).reshape(count, size)


def _exact(row: dict, prefix: str) -> np.ndarray:
    is_short = len(row[prefix + "exact"]) * 2 == len(row[prefix + "ids"]) * row[prefix + "size"]
    return _read(row, prefix, "exact", np.int32 if is_short else np.float64)


def _scores(exact: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products; those beyond the range of a long become its largest or smallest value."""
    if exact.dtype == query.dtype == np.int32:
        return exact.astype(np.int64) @ query.astype(np.int64)
    query = [int(x) for x in query.tolist()]
    sums = [sum(int(x) * y for x, y in zip(row, query)) for row in exact.tolist()]
    return np.array([min(max(s, -(1 << 63) + 1), (1 << 63) - 1) for s in sums], dtype=np.int64)


def _best(query: np.ndarray, own_id: int, ids: np.ndarray, exact: np.ndarray, upper: np.ndarray, lower: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best rows for one query, ties to smaller ids; vectors are read until the k-th is certain."""
    other = np.flatnonzero(ids != own_id)
    if len(other) > k:
        reach = np.partition(lower[other], len(other) - k)[len(other) - k]
        other = other[upper[other] >= reach]
    order = other[np.argsort(-upper[other], kind="stable")]
    rows, scores = order[:0], np.zeros(0, dtype=np.int64)
    for start in range(0, len(order), READ_AT_ONCE):
        if len(rows) == k and upper[order[start]] < scores[-1]:
            break
        part = order[start : start + READ_AT_ONCE]
        rows = np.concatenate((rows, part))
        scores = np.concatenate((scores, _scores(exact[part], query)))
        best = np.lexsort((ids[rows], -scores))[:k]
        rows, scores = rows[best], scores[best]
    return rows, scores


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                query_ids, ids, low, width = (np.frombuffer(row[n], t) for n, t in (("q_ids", "i8"), ("ids", "i8"), ("low", "f8"), ("width", "f8")))
                queries, exact = _exact(row, "q_"), _exact(row, "")
                cells = _read(row, "", "cells", np.uint8).astype(np.float64)
                largest = np.maximum(np.abs(low), np.abs(low + CELLS * width))
                found = []
                for start in range(0, len(queries), 128):
                    q = queries[start : start + 128].astype(np.float64)
                    with np.errstate(over="ignore", invalid="ignore"):
                        base = (q * width) @ cells.T + (q @ low)[:, None]
                        rounding = ROUNDING * (np.abs(q) @ largest)
                        upper = np.nan_to_num(base + (np.maximum(q, 0) @ width + rounding)[:, None], nan=np.inf, posinf=np.inf, neginf=np.inf)
                        lower = np.nan_to_num(base + (np.minimum(q, 0) @ width - rounding)[:, None], nan=-np.inf, posinf=-np.inf, neginf=-np.inf)
                    for j in range(len(q)):
                        rows, scores = _best(queries[start + j], query_ids[start + j], ids, exact, upper[j], lower[j], k)
                        found.append((np.full(len(rows), query_ids[start + j]), ids[rows], scores))
                query_id, vec_id, score = (np.concatenate(x) for x in zip(*found))
                yield pa.record_batch({"query_id": pa.array(query_id), "vec_id": pa.array(vec_id), "score": pa.array(score)})

    return run


def top_k(vectors: DataFrame, is_query: Column, k: int, scale: float = 64.0) -> DataFrame:
    """The k highest inner products of every query vector with all other vectors of its length.

    Returns query_id, rank (from 1), vec_id and score; equal scores rank by vec_id.
    Scores beyond the range of a long count as its largest or smallest value.
    Every block of queries meets every block of vectors once, and each meeting
    yields at most k rows per query.
    """
    blocks = vector_file(vectors, scale)
    queries = vector_file(vectors.filter(is_query), scale).select("size", "ids", "exact").toDF("q_size", "q_ids", "q_exact")
    blocks = blocks.repartition(min(blocks.count(), MOST_PARTS) or 1)
    same_size = (F.col("size") <= F.col("q_size")) & (F.col("size") >= F.col("q_size"))  # no hash join: most blocks share one size
    near = blocks.join(queries, same_size).mapInArrow(_search(k), "query_id bigint, vec_id bigint, score bigint")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
