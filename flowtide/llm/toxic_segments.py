"""Toxicity scores from the maximum-scoring segments of a text.

Training gives every word the log-odds of appearing in toxic rather than clean
texts, shrunk by a Dirichlet prior that follows the word's overall frequency.
Words too rare to judge borrow the log-odds of their first letters.  A scan in
linear time then finds every maximal segment of words with a positive sum, and
extreme-value statistics say how far each exceeds what clean text of the same
length would show by chance.  The excesses add up to the text's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtide.llm.arrow_text import Words, mix, text_slices, with_columns, with_fields
from flowtide.llm.staging import staged

BUCKET_BITS = 18
PREFIXES = (None, 6, 4)
SEEDS = (0, 0x5851F42D4C957F2D)
TABLES = len(PREFIXES) * len(SEEDS)
PRIOR_TEXTS = 2.0
KNOWN_TEXTS = 30
DRIFT = 0.25
CHANCE = 0.05
MOST_UNSEEN = 0.2
MOST_LABELS = 1 << 17


@dataclass(frozen=True)
class ToxicityModel:
    """``scores`` per table and bucket (NaN where too rare), and the extreme-value rate and factor of clean text.

    Every kind of feature has two tables with different hashes.  A feature's score
    is the weaker of its two, so a harmless word that shares a bucket with a toxic
    one in one table is not mistaken for it.
    """

    scores: np.ndarray
    rate: float
    factor: float
    prior: float


def _buckets(words: Words) -> Iterator[np.ndarray]:
    for length in PREFIXES:
        hashes = words.hashes if length is None else words.prefix_hashes(length)
        for seed in SEEDS:
            yield (mix(hashes ^ np.uint64(seed)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _log_odds(toxic: np.ndarray, clean: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Log-odds under a Dirichlet prior proportional to overall frequency, shrunk where chance may explain them.

    Among so many features some lean to one class by chance.  The evidence that a
    feature's share of toxic texts differs from the average must exceed the log of
    the number of features; without it the log-odds are 0, or NaN in rare features.
    """
    toxic, clean = toxic.astype(np.float64), clean.astype(np.float64)
    total = toxic + clean
    average = texts[1] / texts.sum()
    prior = PRIOR_TEXTS * (total + 0.5) / texts.sum()
    odds = np.log((toxic + prior) / (texts[1] + PRIOR_TEXTS)) - np.log((clean + prior) / (texts[0] + PRIOR_TEXTS))
    share = np.clip(toxic / np.maximum(total, 1), 1e-12, 1 - 1e-12)
    evidence = toxic * np.log(share / average) + clean * np.log((1 - share) / (1 - average))
    sure = np.maximum(0, 1 - np.log((total > 0).sum() + 1) / np.maximum(evidence, 1e-9))
    return np.where((sure > 0) | (total >= KNOWN_TEXTS), odds * sure, np.nan)


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELS) -> DataFrame:
    """One document of each distinct text and label: text and toxic, for at most ``most`` labels, chosen by a hash of their ids.

    Only ids and digests of texts are compared.  The chosen ids are few enough to be
    sent to every task, which then finds their texts where it reads the documents.
    """
    known = labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    digest = F.xxhash64("text", F.length("text")).alias("digest")
    texts = docs.select("doc_id", "text")
    marked = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", digest)
    first = marked.groupBy("digest", "toxic").agg(F.min("doc_id").alias("doc_id")).select("doc_id", "toxic")
    return texts.join(F.broadcast(staged(first, "labelled-texts")), "doc_id").select("text", "toxic")


def train(labelled: DataFrame) -> ToxicityModel:
    """Learn from the rows of ``labelled`` (text, toxic 0 or 1), which should hold no text twice.

    Features count once per text, so neither copies nor a long text that repeats
    its words make them look typical of a class.  The share of toxic texts sets the
    score of a text without any toxic segment, but at most to ``MOST_UNSEEN``: labels
    are often picked to be balanced, or missing, which says nothing against such a text.  Tasks send back sums per class and hashed feature, a number of rows that is
    bounded by the number of buckets.
    """
    width = TABLES << BUCKET_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, width + 1), dtype=np.int32)
        for part in text_slices(batches):
            words = Words(part.column("text"))
            label = part.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
            sums[:, width] += np.bincount(label, minlength=2).astype(np.int32)
            owner = np.repeat(np.arange(len(label)), np.diff(words.first))
            for k, buckets in enumerate(_buckets(words)):
                once = np.unique(owner << BUCKET_BITS | buckets)
                of, buckets = label[once >> BUCKET_BITS], (once & ((1 << BUCKET_BITS) - 1)) + (k << BUCKET_BITS)
                for c in (0, 1):
                    np.add.at(sums[c], buckets[of == c], 1)
        seen = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch({"bucket": pa.array(seen, pa.int32()), "clean": pa.array(sums[0, seen]), "toxic": pa.array(sums[1, seen])})

    rows = labelled.filter("toxic IN (0, 1)").select("text", F.col("toxic").cast("int").alias("toxic"))
    sums = rows.mapInArrow(count, "bucket int, clean int, toxic int").groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    found = sums.toArrow()
    counts = np.zeros((2, width + 1), dtype=np.float32)
    for row, name in zip(counts, ("clean", "toxic")):
        row[found.column("bucket").to_numpy()] = found.column(name).to_numpy()
    texts, counts = counts[:, width].astype(np.float64) + 1, counts[:, :width]
    counts = counts.reshape(2, TABLES, -1)
    scores = np.array([_log_odds(toxic, clean, texts) for clean, toxic in zip(*counts)]) - DRIFT
    rate, factor = _extreme_values(scores[0], counts[0, 0])
    prior = min(np.log(texts[1] / texts[0]), np.log(MOST_UNSEEN / (1 - MOST_UNSEEN)))
    return ToxicityModel(scores.astype(np.float32), rate, factor, float(prior))


def _extreme_values(scores: np.ndarray, clean: np.ndarray) -> tuple[float, float]:
    """The rate at which clean text's chance of a segment falls with its score, and how many positive words it has.

    The rate solves sum(p * exp(rate * score)) = 1 over the words of clean text.
    """
    known = ~np.isnan(scores) & (clean > 0)
    p, s = clean[known] / max(1, clean[known].sum()), scores[known]
    if not len(s) or s.max() <= 0:
        return 1.0, 0.01
    low, high = 1e-3, 50.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if (p * np.exp(np.minimum(middle * s, 700))).sum() < 1 else (low, middle)
    return min(low, 2.0), max(1e-4, float(p[s > 0].sum()))


def word_scores(words: Words, model: ToxicityModel) -> np.ndarray:
    """Log-odds of every word; where a word is too rare, of its longest known beginning, else just the drift."""
    found = np.full(len(words.hashes), np.nan, dtype=np.float32)
    scores = [table[buckets] for table, buckets in zip(model.scores, _buckets(words))]
    for one, other in zip(scores[::2], scores[1::2]):
        weaker = np.where(np.abs(one) <= np.abs(other), one, other) + (one + other) * 0
        found = np.where(np.isnan(found), weaker, found)
    return np.nan_to_num(found, nan=-DRIFT)


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal segments (start, end, sum) with a positive sum, in one pass over the runs of positive scores."""
    positive = np.flatnonzero(scores > 0)
    if not len(positive):
        return []
    sums = np.concatenate(([0.0], np.cumsum(scores, dtype=np.float64)))
    breaks = np.flatnonzero(np.diff(positive) > 1)
    starts = positive[np.concatenate(([0], breaks + 1))]
    ends = positive[np.concatenate((breaks, [len(positive) - 1]))] + 1
    found: list[list[float]] = []  # start, end, sum before, sum after, and the last earlier segment that begins lower
    for start, end in zip(starts.tolist(), ends.tolist()):
        left, right = sums[start], sums[end]
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= left:
                j = found[j][4]
            if j < 0 or found[j][3] >= right:
                found.append([start, end, left, right, j])
                break
            start, left = found[j][0], found[j][2]
            del found[j:]
    return [(int(a), int(b), float(y - x)) for a, b, x, y, _ in found]


def assess(scores: np.ndarray, model: ToxicityModel) -> tuple[float, list[tuple[int, int, float]]]:
    """A text's probability of being toxic, and its significant segments.

    A segment is significant if clean text of this length shows one as high with a
    probability under ``CHANCE``; what it has beyond that counts as evidence.
    """
    level = np.log(model.factor * max(1, len(scores)) / CHANCE)
    found = [(a, b, model.rate * s - level) for a, b, s in segments(scores)]
    found = [x for x in found if x[2] > 0]
    evidence = model.prior + sum(x[2] for x in found)
    return float(1 / (1 + np.exp(-np.clip(evidence, -50, 50)))), found


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a score from 0 to 1 and the word ranges of the toxic ``segments`` to the columns of ``docs``.

    Columns of these names are replaced.  Null and empty texts get the score of a text without any toxic segment.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shipped.value
        for part in text_slices(batches):
            words = Words(part.column("text"))
            values = word_scores(words, model)
            results = [assess(values[a:b], model) for a, b in zip(words.first, words.first[1:])]
            yield with_columns(part, {
                "score": pa.array([r[0] for r in results], pa.float64()),
                "segments": pa.array([[{"start": a, "end": b} for a, b, _ in r[1]] for r in results], pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))),
            })

    return docs.mapInArrow(score, with_fields(docs, "score double, segments array<struct<start: bigint, end: bigint>>"))
