"""Packing of documents into full training windows, each filled with related texts.

Documents are sorted by their heaviest common words, so that related ones come to
lie together, and indexed in that order in shards of bounded size.  A BM25 inverted index over a
shard returns the neighbours of a seed document that no window has used yet; they
fill its window in the order of their scores.  The document cut at the window's
end continues in the next one and is its seed.  What remains at the end of a task
is cut into sequences whose lengths are powers of two, so nothing is padded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtide.llm.arrow_text import Words, distinct, text_slices, with_columns, with_fields
from flowtide.llm.bpe_codec import encoder_factory, most_frequent, repeated_words
from flowtide.llm.staging import staged

TERM_BITS = 18
SHARD_TOKENS = 1 << 20
SHARDS_PER_TASK = 3
LIKELY_NEIGHBOURS = 32
KEY_TERMS = 3
COMMON = 0.01
K1, B = 1.2, 0.75
PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def _terms(words: Words) -> np.ndarray:
    return (words.hashes >> np.uint64(64 - TERM_BITS)).astype(np.int64)


def _bm25(weights: np.ndarray, times: np.ndarray, sizes: np.ndarray, mean_words: float) -> np.ndarray:
    """The weight of words found so many times in documents of these sizes."""
    return weights * times * (K1 + 1) / (times + K1 * (1 - B + B * sizes / max(mean_words, 1)))


@dataclass(frozen=True)
class Terms:
    """Inverse document frequency of every hashed word, the mean and total number of words, and which words are common.

    Common words are in as many documents as fill a shard, or in the share ``COMMON`` of all if that is less.
    """

    weights: np.ndarray
    mean_words: float
    all_words: int
    common: np.ndarray


def corpus_words(docs: DataFrame) -> tuple[Terms, list[bytes]]:
    """In one pass over all texts, what the index needs to know of their words, and the most frequent ones for the encoder."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((1 << TERM_BITS) + 2, dtype=np.int64)
        for part in text_slices(batches):
            words = Words(part.column("text"), split_marks=True)
            owner = np.repeat(np.arange(part.num_rows), np.diff(words.first))
            once = distinct(owner << TERM_BITS | _terms(words)) & ((1 << TERM_BITS) - 1)
            sums[:-2] += np.bincount(once, minlength=1 << TERM_BITS)
            sums[-2:] += part.num_rows, len(words.hashes)
            found, n = repeated_words(words)
            yield pa.record_batch({"term": pa.nulls(len(n), pa.int32()), "word": found, "n": n})
        seen = np.flatnonzero(sums)
        yield pa.record_batch({"term": pa.array(seen, pa.int32()), "word": pa.nulls(len(seen), pa.binary()), "n": pa.array(sums[seen])})

    counted = docs.select("text").mapInArrow(count, "term int, word binary, n bigint").groupBy("term", "word").agg(F.sum("n").alias("n"))
    counted = staged(counted, "word-counts")
    found = counted.filter("term IS NOT NULL").select("term", "n").toArrow()
    counts = np.zeros((1 << TERM_BITS) + 2)
    counts[found.column("term").to_numpy()] = found.column("n").to_numpy()
    n, total = counts[-2:]
    mean_words = float(total / max(n, 1))
    common = counts[:-2] >= max(2, min(SHARD_TOKENS / max(mean_words, 1), COMMON * n))
    weights = np.log1p((n - counts[:-2] + 0.5).clip(0.5) / (counts[:-2] + 0.5)).astype(np.float32)
    return Terms(weights, mean_words, int(total), common), most_frequent(counted.filter("term IS NULL"))


def topic_keys(words: Words, corpus: Terms) -> np.ndarray:
    """The heaviest common words of each text, packed into one number with the heaviest first; 0 for missing ones."""
    sizes = np.diff(words.first)
    terms = _terms(words)
    chosen = corpus.common[terms]
    pairs, times = np.unique((np.repeat(np.arange(len(sizes)), sizes) << TERM_BITS | terms)[chosen], return_counts=True)
    owner, term = pairs >> TERM_BITS, pairs & ((1 << TERM_BITS) - 1)
    weight = _bm25(corpus.weights[term], times, sizes[owner], corpus.mean_words).astype(np.float32)
    lightness = 0xFFFFFFFF - weight.view(np.uint32).astype(np.int64)  # the bits of positive floats sort like the floats
    heaviest = np.argsort(owner << 32 | lightness)
    first = np.searchsorted(owner, np.arange(len(sizes) + 1))
    keys = np.zeros(len(sizes), dtype=np.int64)
    for k in range(KEY_TERMS):
        has = np.flatnonzero(first[:-1] + k < first[1:])
        keys[has] |= term[heaviest[first[has] + k]] << TERM_BITS * (KEY_TERMS - 1 - k)
    return keys


def by_topic(docs: DataFrame, corpus: Broadcast) -> DataFrame:
    """Sort ``docs`` (doc_id, text) over all tasks by their topic keys.

    Rows with equal keys also have a running number, so that Spark can deal a very common key to several tasks.
    The number of tasks follows that of words, so each has a few shards to fill at any size of the corpus.
    """

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = 0
        for part in text_slices(batches):
            keys = topic_keys(Words(part.column("text"), split_marks=True), corpus.value)
            yield with_columns(part, {"topic": pa.array(keys), "row": pa.array(np.arange(n, n + len(keys)))})
            n += len(keys)

    keyed = staged(docs.mapInArrow(add_keys, with_fields(docs, "topic bigint, row bigint")), "topic-keys")
    tasks = corpus.value.all_words // (SHARDS_PER_TASK * SHARD_TOKENS) + 1
    return keyed.repartitionByRange(tasks, "topic", "row").sortWithinPartitions("topic", "row").select("doc_id", "text")


class Shard:
    """An inverted index with the BM25 weight of every word in every document of the shard."""

    def __init__(self, terms: list[np.ndarray], corpus: Terms) -> None:
        sizes = np.array([len(t) for t in terms])
        owner = np.repeat(np.arange(len(terms)), sizes)
        pairs, times = np.unique(np.concatenate(terms) * len(terms) + owner, return_counts=True)
        term, self.documents = np.divmod(pairs, len(terms))
        self.weights = _bm25(corpus.weights[term], times, sizes[self.documents], corpus.mean_words)
        starts = np.flatnonzero(np.diff(term, prepend=-1))
        lengths = np.diff(np.append(starts, len(term)))
        by_document = np.argsort(self.documents, kind="stable")
        list_of = np.repeat(np.arange(len(starts)), lengths)[by_document]
        self.lists = np.split(list_of, np.cumsum(np.bincount(self.documents, minlength=len(terms)))[:-1])
        self.starts, self.lengths = starts, lengths

    def neighbours(self, seed: int, unused: np.ndarray) -> Iterator[int]:
        """All unused documents, best match for the seed first; equal scores keep their order.

        A few fill a window, so the others are only sorted where those were not enough.
        """
        own = self.lists[seed]
        sizes = self.lengths[own]
        ends = np.cumsum(sizes)
        at = np.repeat(self.starts[own] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
        scores = np.bincount(self.documents[at], weights=self.weights[at], minlength=len(unused))
        left = np.flatnonzero(unused)
        scores = scores[left]
        least = np.partition(scores, -LIKELY_NEIGHBOURS)[-LIKELY_NEIGHBOURS] if len(left) > LIKELY_NEIGHBOURS else -1.0
        for part in (scores >= least, scores < least):
            yield from left[part][np.argsort(-scores[part], kind="stable")].tolist()


class _Windows:
    """Cuts a stream of documents into windows."""

    def __init__(self, window: int, first_id: int) -> None:
        self.window, self.sequence = window, first_id
        self.filled, self.pieces = 0, []

    def add(self, doc_id: int | None, ids: np.ndarray) -> bool:
        """Append a document; whether a window's end was reached."""
        start = 0
        crossed = False
        while start < len(ids):
            length = min(len(ids) - start, self.window - self.filled)
            self.pieces.append((doc_id, start, length, ids[start : start + length], len(ids), self.sequence, self.filled))
            start += length
            self.filled += length
            if self.filled == self.window:
                self.sequence, self.filled, crossed = self.sequence + 1, 0, True
        return crossed

    def finished(self, close: bool = False) -> pa.RecordBatch:
        """Pieces of full windows; with ``close`` also the rest, cut into lengths that are powers of two."""
        done = [p for p in self.pieces if p[5] != self.sequence]
        rest = [p for p in self.pieces if p[5] == self.sequence]
        if close and rest:
            sizes = [1 << bit for bit in range(self.filled.bit_length() - 1, -1, -1) if self.filled >> bit & 1]
            offset = 0
            for doc_id, start, length, ids, total, _, _ in rest:
                while length:
                    part = min(length, sizes[0] - offset)
                    done.append((doc_id, start, part, ids[:part], total, self.sequence, offset))
                    start, length, ids, offset = start + part, length - part, ids[part:], offset + part
                    if offset == sizes[0]:
                        sizes.pop(0)
                        self.sequence, offset = self.sequence + 1, 0
            rest = []
        self.pieces = rest
        names = ("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")
        columns = list(zip(*done)) or [()] * len(names)
        columns[3] = [ids.astype("<u4").tobytes() for ids in columns[3]]
        return pa.record_batch({n: pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, columns)})


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, window: int = 4096) -> DataFrame:
    """Pack all documents, each followed by ``end_id``, into sequences of at most ``window`` tokens.

    One row per piece: doc_id, start (tokens of its document before it), length,
    ids (little-endian 32-bit), doc_tokens, sequence_id and offset in the sequence.
    Null and empty texts consist of ``end_id`` alone.
    """
    corpus, frequent = corpus_words(docs)
    make = encoder_factory(docs.sparkSession, frequent, tokenizer_file)
    shipped = docs.sparkSession.sparkContext.broadcast(corpus)

    def fill(windows: _Windows, ids: list, tokens: list[np.ndarray], terms: list[np.ndarray]) -> None:
        shard = Shard(terms, shipped.value)
        unused = np.ones(len(ids), dtype=bool)
        seed = 0
        while True:
            if unused[seed]:
                unused[seed] = False
                if windows.add(ids[seed], tokens[seed]) and windows.filled == 0:
                    if not unused.any():
                        return
                    seed = int(unused.argmax())
                    continue
            for i in shard.neighbours(seed, unused):
                seed, unused[i] = i, False
                if windows.add(ids[i], tokens[i]):
                    break
            if not unused.any():
                return

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = make()
        windows = _Windows(window, TaskContext.get().partitionId() << 40)
        ids, tokens, terms, size = [], [], [], 0
        for part in text_slices(batches):
            flat, offsets, words = encoder.encode(part.column("text"))
            ids += part.column("doc_id").to_pylist()
            tokens += [np.append(flat[a:b], np.int32(end_id)) for a, b in zip(offsets, offsets[1:])]
            terms += np.split(_terms(words), words.first[1:-1])
            size += len(flat)
            if size >= SHARD_TOKENS:
                fill(windows, ids, tokens, terms)
                yield windows.finished()
                ids, tokens, terms, size = [], [], [], 0
        if ids:
            fill(windows, ids, tokens, terms)
        yield windows.finished(close=True)

    return by_topic(docs.select(F.col("doc_id").cast("long"), "text"), shipped).mapInArrow(run, PIECE_SCHEMA)
